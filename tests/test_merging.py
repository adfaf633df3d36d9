"""Keyed merges: one shuffle of the rows, hot and null keys, and tables split by an earlier hash."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orderlake.plans.merge import merge_into, read_merged
from orderlake.plans.versions import PART, VersionedTable


def test_rows_are_shuffled_once(spark, scratch, monkeypatch):
    seen, replace = [], VersionedTable.replace_parts

    def watch(table, rows, *args, **options):
        seen.append((rows._jdf.queryExecution().executedPlan().toString(), options))
        return replace(table, rows, *args, **options)

    monkeypatch.setattr(VersionedTable, "replace_parts", watch)
    for first in (0, 50):
        rows = spark.range(first, first + 100).select((F.col("id") * 3).alias("id"), F.lit(first).alias("v"))
        merge_into(rows, os.path.join(scratch, "t"), key=("id",), order=("v",), buckets=4)
    for plan, options in seen:
        assert options["dealt"] and plan.count("Exchange") == 1, plan
        assert plan.index("WindowGroupLimit") < plan.index("Exchange") < plan.rindex("WindowGroupLimit"), plan
    assert read_merged(spark, os.path.join(scratch, "t")).groupBy("v").count().orderBy("v").collect() == [(0, 50), (50, 100)]


@pytest.mark.parametrize(("keep", "expected"), [("max", 9), ("min", 1), ("new", 7)])
def test_one_row_a_key_is_kept(spark, scratch, keep, expected):
    path = os.path.join(scratch, "t")
    rows = lambda *values: spark.createDataFrame([(k, v) for k in ("hot", None) for v in values], "k string, v int")
    merge_into(rows(3, 9, None), path, key=("k",), order=("v",), keep=keep, buckets=3)
    merge_into(rows(*[1] * 500, 7), path, key=("k",), order=("v",), keep=keep, buckets=3)
    found = {r["k"]: r["v"] for r in read_merged(spark, path).collect()}
    assert found == {"hot": None if keep == "min" else expected, None: None if keep == "min" else expected}


def test_a_table_split_by_the_earlier_hash_is_taken_over(spark, scratch):
    path = os.path.join(scratch, "t")
    old = spark.range(40).withColumns({"v": F.lit(1), PART: F.pmod(F.xxhash64("id"), F.lit(4)).cast("string")})
    VersionedTable(spark, path).replace_parts(old, ["0", "1", "2", "3"], "hash4")
    for _ in range(2):
        merge_into(spark.range(39, 41).withColumn("v", F.lit(2)), path, key=("id",), order=("v",), buckets=4)
    found = sorted(tuple(r) for r in read_merged(spark, path).select("id", "v").collect())
    assert found == [(i, 1) for i in range(39)] + [(39, 2), (40, 2)]


@pytest.mark.parametrize("keep", ["max", "min", "new"])
def test_the_last_of_equal_rows_is_kept(spark, scratch, keep):
    path = os.path.join(scratch, "t")
    for words in ("abc", "dxe"):
        rows = spark.createDataFrame([("k", 1, w) for w in words], "k string, v int, w string").coalesce(1)
        merge_into(rows, path, key=("k",), order=("v",), keep=keep, buckets=2)
        assert [r["w"] for r in read_merged(spark, path).collect()] == [words[-1]]
