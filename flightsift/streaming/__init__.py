"""The row-wise steps on streaming input: clean and score flight files as they arrive.

Fitting (dictionaries, models) stays a batch job; cleaning, label encoding,
category indexing with a fitted dictionary and model scoring are row-wise,
so they apply unchanged to a Structured Streaming source.
"""
