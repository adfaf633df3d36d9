"""Corpus operators where they once failed or lost rows, their held-out accuracy, and the whole pipeline."""

from __future__ import annotations

import gzip
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderlake.llm import frames, jobs, language_id, warc
from orderlake.llm.workers import prepare


@pytest.fixture(scope="module", autouse=True)
def ready(spark):
    prepare(spark)


def test_a_small_share_of_a_huge_table_is_not_empty(spark):
    """Its share is far below a millionth."""
    rows = spark.range(300_000)
    assert 50 < frames.bounded_sample(rows, F.col("id"), 100).count() < 200

    class Huge:
        def count(self):
            return 3 * 10**10

        def where(self, condition):
            return condition

    share = frames.bounded_sample(Huge(), F.col("id"), 20_000)._jc.toString()
    assert int(share.rsplit(" ", 1)[-1].rstrip("L)")) > -(2**63)


def test_no_record_is_lost_behind_a_false_start(monkeypatch):
    """A made-up range that opens like a gzip member with a long name; that it is none shows only among the records."""
    monkeypatch.setattr(warc, "READ_BYTES", 64)
    monkeypatch.setattr(warc, "FEED_BYTES", 64)
    noise = random.Random(1).randbytes(500)
    records = [warc.VERSION + b" record %d" % i + noise for i in range(3)]
    data = b"\x1f\x8b\x08\x08" + b"x" * 500 + b"".join(map(gzip.compress, records))

    class File:
        def read_at(self, n, at):
            return data[at : at + n]

    assert list(warc.members(warc.Range(File(), len(data), 0), 0, len(data))) == records


def test_languages_without_labels_or_letters(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "½ ² 12", "en"), (3, None, "en")], "doc_id long, text string, lang string")
    for rows in (docs.where("false"), docs.where("doc_id = 1")):
        model = language_id.train(rows, "text", "lang", F.col("doc_id"))
        assert {r["lang_pred"] for r in language_id.with_language(docs, model).collect()} == {"und"}
    model = language_id.train(docs.union(spark.createDataFrame([(4, "hello there", "en")], docs.schema)), "text", "lang", F.col("doc_id"))
    assert {r["doc_id"]: r["lang_pred"] for r in language_id.with_language(docs, model).collect()} == {1: "en", 2: "und", 3: "und"}


def test_held_out_accuracy(spark, sf001):
    docs = jobs.documents(spark, sf001)
    languages = jobs.document_languages(spark, sf001).where("held_out and lang_pred != 'und'").join(docs, "doc_id").where("lang is not null")
    right, all_rows = languages.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert all_rows > 100 and right >= 0.95 * all_rows
    scores = jobs.document_quality_scores(spark, sf001).where("held_out").join(jobs.table(spark, sf001, "labels"), "doc_id")
    right, all_rows = scores.agg(F.count_if(F.col("quality") == F.col("predicted")), F.count("*")).first()
    assert all_rows > 40 and right >= 0.85 * all_rows


def test_pipeline_from_end_to_end(spark, scratch):
    """Made-up texts: one bad, two near copies, a shared passage and a benchmark passage; and columns the pipeline uses itself."""
    draw = random.Random(4)
    say = lambda n: " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 9))) for _ in range(n))
    good, passage, item = [say(150) for _ in range(5)], say(60), say(30)
    texts = [*good, "too short", good[0] + " end", say(90) + " " + passage, say(90) + " " + passage + " " + say(20), say(40) + " " + item, None]
    rows = [(i, t, "en", "web", 7, 1, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_tokens long, bpe int, digest string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert sorted(found) == [0, 1, 2, 3, 4, 7, 8]
    assert found[0]["text"] == good[0] and passage[20:-20] not in found[7]["text"] + found[8]["text"]
    assert all(r["n_tokens"] == 7 and r["digest"] == "x" and len(r["token_ids"]) == 4 * r["_n_tokens"] > 0 for r in found.values())
