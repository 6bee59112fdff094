"""End-to-end jobs over the flight tables.

Every public function here takes a ``SparkSession`` and the folder holding
the Parquet tables and returns a DataFrame; jobs that the pipeline hands to
a later stage also write their result under the session's output folder.
"""
