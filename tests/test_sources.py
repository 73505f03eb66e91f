"""Damaged and commented text, and repeated merges, on small files that the tests write."""

from __future__ import annotations

import csv
import datetime
import io
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T
from quarry.sources.tables import merge_rows

COLUMNS = (T.StructType().add("key", "long").add("a b", "string").add("n", "double").add("last", "string"))


def test_merging_again_adds_nothing(spark, tmp_path):
    day = datetime.date(2024, 1, 1).replace
    rows = [(1, None, day(month=1)), (1, None, day(month=1)), (1, 5, day(month=1)), (2, 5, None), (2, 5, day(month=2))]
    df = spark.createDataFrame(rows, "id long, n long, day date")
    path, month = f"{tmp_path}/held", F.month("day")
    assert merge_rows(df.limit(3), path, month) == 2
    assert merge_rows(df, path, month) == 2 and merge_rows(df, path, month) == 0 and merge_rows(df.limit(0), path, month) == 0
    held = spark.read.parquet(path).select(df.columns)
    assert sorted(map(tuple, held.collect()), key=str) == sorted(set(rows), key=str)
