"""Helpers for data frames of documents."""

from __future__ import annotations

import time
from pathlib import Path

from pyspark.sql import functions as F

from orderlake.llm.frames import SHUFFLE_CLEANUP, no_rows, stored
from orderlake.llm.jaccard_join import drop_near_duplicates


def test_empty_tables_need_no_python_worker(spark):
    empty = no_rows(spark, "node long, root string")
    assert dict(empty.dtypes) == {"node": "bigint", "root": "string"} and empty.count() == 0
    joined = spark.range(3).join(empty, F.col("id") == F.col("node"), "left")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "ExistingRDD" not in plan and "Join" not in plan
    assert joined.count() == 3


def test_stored_tables_leave_no_shuffle_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    files = lambda: {f.name for folder in folders for f in Path(folder.getPath()).rglob("shuffle_*")}
    before, setting = files(), spark.conf.get(SHUFFLE_CLEANUP)
    kept = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count(), "counts")
    for _ in range(50):  # files go in the background
        if not (left := files() - before):
            break
        time.sleep(0.1)
    assert not left
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
    assert kept.agg(F.sum("count")).first()[0] == 1000


def test_kept_documents_are_shuffled_once(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, "other words"), (None, "other words"), (3, None), (3, None)], "doc_id long, text string")
    kept = drop_near_duplicates(docs)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    marked = plan[plan.index("Union") : plan.index("LeftSemi")]
    assert "Exchange" not in marked
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, text), (3, None), (3, None), (None, "other words")]
