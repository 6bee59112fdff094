"""Feature selection and binary classification on wide, imbalanced tables, on Spark.

The package turns a raw, headed flight table (one row per scheduled flight,
a rare boolean ``Cancelled`` label) into ranked features, reproducible train
and test tables, six fitted MLlib classifiers and their evaluation tables.
Every step is a DataFrame operator, so the same code runs on a laptop and on
a cluster; only per-feature summaries, category dictionaries and model
parameters ever reach the Spark driver.

Layout:

* ``sources``   reading and writing tables (Parquet, headed CSV, text lists)
* ``functions`` column expressions shared by the operators
* ``operators`` cleaning, encoding, scoring, sampling, models and metrics
* ``plans``     end-to-end jobs built from the operators
* ``streaming`` the row-wise cleaning and scoring steps on streaming input
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
