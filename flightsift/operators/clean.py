"""Cleaning: stray columns, NULL filling, the 0/1 label, column roles and clamping.

Every operator here is a single projection over the input, so Catalyst fuses
them with the scan and with each other into one code-generated stage; none
shuffles, and each keeps one output row per input row.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRAY_PATTERN = r"^_c[0-9]+$"
"""Names Spark gives to columns with a blank CSV header (``_c0``, ``_c62``, ...)."""

TEXT_FILL = "unknown"
NUMBER_FILL = 0

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)
FRACTIONAL_TYPES = (T.FloatType, T.DoubleType)


def quoted(name: str) -> Column:
    """A column reference that survives dots and spaces in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_numeric(data_type: T.DataType) -> bool:
    return isinstance(data_type, NUMERIC_TYPES)


def stray_columns(df: DataFrame, pattern: str = STRAY_PATTERN) -> list[str]:
    regex = re.compile(pattern)
    return [name for name in df.columns if regex.search(name)]


def drop_stray_columns(df: DataFrame, pattern: str = STRAY_PATTERN) -> DataFrame:
    """Drop columns whose whole name matches ``pattern`` (blank CSV headers).

    The default matches ``_c`` followed by digits only, so a real column such
    as ``_city`` stays; pass ``^_c`` to drop every name starting with ``_c``.
    """
    strays = set(stray_columns(df, pattern))
    return df.select(*[quoted(c) for c in df.columns if c not in strays])


def fill_missing(df: DataFrame, text: str = TEXT_FILL, number: int = NUMBER_FILL) -> DataFrame:
    """Replace NULLs by type: ``text`` in string columns, ``number`` in numeric ones.

    Only NULL is replaced: NaN and infinities stay, empty strings stay, and
    booleans and dates keep their NULLs. Column types never change.
    """
    out = []
    for f in df.schema.fields:
        c = quoted(f.name)
        if isinstance(f.dataType, T.StringType):
            out.append(F.coalesce(c, F.lit(text)).alias(f.name))
        elif is_numeric(f.dataType):
            out.append(F.coalesce(c, F.lit(number).cast(f.dataType)).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def clean(df: DataFrame, pattern: str = STRAY_PATTERN) -> DataFrame:
    """The cleaning stage: drop stray columns, then fill NULLs by type."""
    return fill_missing(drop_stray_columns(df, pattern))


def label_expression(df: DataFrame, label: str) -> Column:
    """The label as an int 0/1 column.

    A boolean label maps true to 1 and false or NULL to 0. Any other label is
    cast to int and must already be 0 or 1; the job fails otherwise.
    """
    data_type = df.schema[label].dataType
    c = quoted(label)
    if isinstance(data_type, T.BooleanType):
        encoded = F.when(c, F.lit(1)).otherwise(F.lit(0))
    else:
        encoded = c.cast("int")
    return F.when(encoded.isin(0, 1), encoded).otherwise(
        F.raise_error(F.lit(f"label column {label} holds a value outside 0 and 1"))
    ).cast("int")


def encode_label(df: DataFrame, label: str, output: str | None = None) -> DataFrame:
    """Replace (or, with ``output``, add) the label as an int 0/1 column."""
    target = output or label
    expr = label_expression(df, label).alias(target)
    cols = [expr if name == target else quoted(name) for name in df.columns]
    if target not in df.columns:
        cols.append(expr)
    return df.select(*cols)


@dataclass
class ColumnRoles:
    """Columns sorted by role, each list in schema order."""

    label: str | None
    keys: list[str] = field(default_factory=list)
    stray: list[str] = field(default_factory=list)
    categorical: list[str] = field(default_factory=list)
    numeric: list[str] = field(default_factory=list)
    ignored: list[str] = field(default_factory=list)
    roles: dict[str, str] = field(default_factory=dict)


def column_roles(df: DataFrame, label: str | None, exclude: tuple[str, ...] | list[str] = (),
                 pattern: str = STRAY_PATTERN) -> ColumnRoles:
    """Sort columns into label, key, stray, categorical, numeric and ignored roles.

    Strings are categorical, every numeric type is numeric (identifier-like
    numbers included; exclude keys by name), and booleans, dates and other
    types are ignored. Only the schema is read; no job runs.
    """
    regex = re.compile(pattern)
    roles = ColumnRoles(label=label)
    excluded = set(exclude)
    for f in df.schema.fields:
        name = f.name
        if name == label:
            role = "label"
        elif name in excluded:
            role = "key"
            roles.keys.append(name)
        elif regex.search(name):
            role = "stray"
            roles.stray.append(name)
        elif isinstance(f.dataType, T.StringType):
            role = "categorical"
            roles.categorical.append(name)
        elif is_numeric(f.dataType):
            role = "numeric"
            roles.numeric.append(name)
        else:
            role = "ignored"
            roles.ignored.append(name)
        roles.roles[name] = role
    return roles


def clamp_non_negative(df: DataFrame, cols: list[str], finite: bool = False) -> DataFrame:
    """Set negative, NULL, NaN and -Infinity values of ``cols`` to 0.

    +Infinity stays unless ``finite`` is set, in which case it becomes 0 too.
    Other columns pass unchanged and types are kept.
    """
    targets = set(cols)
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name in df.columns:
        if name not in targets:
            out.append(quoted(name))
            continue
        data_type = types[name]
        c = quoted(name)
        zero = F.lit(0).cast(data_type)
        good = c >= zero
        if isinstance(data_type, FRACTIONAL_TYPES):  # NaN counts as larger than any number, infinity included
            infinity = F.lit(float("inf")).cast(data_type)
            good &= c < infinity if finite else c <= infinity
        out.append(F.when(good, c).otherwise(zero).alias(name))
    return df.select(*out)


def clamp_finite(df: DataFrame, cols: list[str]) -> DataFrame:
    """Clamp ``cols`` to finite values of at least 0; infinities become 0 too."""
    return clamp_non_negative(df, cols, finite=True)


def schema_table_rows(df: DataFrame, first_position: int = 0) -> list[tuple[int, str, str]]:
    """(position, name, Spark type name) for each column, read from the schema."""
    return [(i + first_position, f.name, f.dataType.simpleString())
            for i, f in enumerate(df.schema.fields)]
