"""CSV and text hand-off: header naming, type inference, refusing to overwrite, exact lines."""

from __future__ import annotations

import os
import tempfile

import pytest

from flightsift.operators import clean as C
from flightsift.sources import files


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "part-0.csv")
    with open(path, "w") as f:
        f.write(text)
    return folder


def test_blank_header_is_named_by_position(spark):
    df = files.read_csv(spark, _write(",_city,x\n1,2,3\n"))
    assert df.columns == ["_c0", "_city", "x"]
    assert C.drop_stray_columns(df).columns == ["_city", "x"]


def test_inferred_types(spark):
    text = "big,na,blank,d\n5000000000,NA,,NaN\n1,x,,Infinity\n"
    types = {r["column_name"]: r["inferred_type"] for r in
             files.inferred_types(files.read_csv(spark, _write(text))).collect()}
    assert types == {"big": "bigint", "na": "string", "blank": "string", "d": "double"}


def test_second_write_to_a_path_fails(spark):
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-out-"), "t")
    files.write_csv(df, path)
    with pytest.raises(Exception) as err:
        files.write_csv(df, path)
    assert "PATH_ALREADY_EXISTS" in str(err.value) or "already exists" in str(err.value)


def test_feature_list_lines_are_exact(spark):
    lists = spark.createDataFrame(
        [("a", 2, "y "), ("a", 1, "X"), ("a", 3, "X"), ("b", 1, "z")], "list_name string, position int, feature string")
    root = os.path.join(tempfile.mkdtemp(prefix="lists-"), "out")
    files.write_feature_lists(lists, root)
    a = [line.rstrip("\n") for line in open(next(
        os.path.join(root, "list_name=a", f) for f in os.listdir(os.path.join(root, "list_name=a"))
        if f.endswith(".txt")))]
    assert a == ["X", "y ", "X"]
    with pytest.raises(Exception):
        files.write_feature_lists(lists, root)
