"""Reproducible pseudo-random numbers derived from a row key.

``keyed_uniform(purpose, seed, key)`` is the integer value of the first eight
hex digits of ``md5('<purpose>:<seed>:<key>')`` divided by 2^32, a number in
[0, 1). It depends only on the key, so a split, a fold or an oversampling
decision is the same on every run, for every partitioning, on every retry of
a lost task, and for every copy of a re-sent row. Different purposes give
independent numbers, so the split does not correlate with the folds.
The same expression is easy to state in other SQL engines, which makes the
keyed operators checkable row by row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def keyed_uniform(purpose: str, seed: int, key: Column | str) -> Column:
    key_col = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{purpose}:{seed}:"), key_col.cast("string"))
    digits = F.substring(F.md5(text), 1, 8)
    return F.conv(digits, 16, 10).cast("bigint") / F.lit(TWO_POW_32)
