"""The quality model: fitted on every labelled document and every pair of a good and a bad one."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from orderlake.llm import quality_classifier as quality
from orderlake.llm.workers import prepare


def test_every_labelled_document_counts(spark):
    prepare(spark)
    docs = spark.range(21_000).select(F.col("id").alias("doc_id"), F.expr("repeat('word ', int(id % 97))").alias("text"))
    model = quality.train(docs, docs.select("doc_id", F.when(F.col("doc_id") != 5, (F.col("doc_id") % 97 > 30).cast("int")).alias("quality")))
    words = np.array([i % 97 for i in range(21_000) if i != 5])
    assert np.isclose(model.centre[0], np.log1p(words).mean(), rtol=1e-12)
    assert np.isclose(model.scale[0], np.log1p(words).std() + 1e-6, rtol=1e-9)
    scored = quality.with_quality_score(docs, model).where(F.col("is_good") != (F.col("doc_id") % 97 > 30))
    assert scored.count() < 0.02 * 21_000


def test_weights_lower_the_loss_of_all_pairs(spark):
    prepare(spark)
    draw = np.random.default_rng(3)
    texts = ["".join(draw.choice(list("ab 1.\n"), draw.integers(0, 80))) for _ in range(300)]
    good = np.array([t.count("a") + draw.normal(0, 3) > 6 for t in texts])
    rows = [(quality.features(t).tobytes(), bool(g)) for t, g in zip(texts, good, strict=True)]
    model = quality.fit(spark.createDataFrame(rows, "x binary, good boolean"))

    z = quality.expand((np.array([quality.features(t) for t in texts]) - model.centre) / model.scale)
    raw = z @ model.weights
    lose = 1 / (1 + np.exp(raw[good][:, None] - raw[~good]))
    slope = 0.001 * model.weights + lose.mean(0) @ z[~good] / (~good).sum() - lose.mean(1) @ z[good] / good.sum()
    assert np.abs(slope).max() < 0.003
    assert abs((raw >= model.cut).sum() - good.sum()) <= 2


def test_labels_of_one_kind_prefer_nothing(spark):
    prepare(spark)
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    for labels in ([(1, 1), (2, 1)], [(1, None)], []):
        model = quality.train(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert {round(r["quality_score"], 9) for r in quality.with_quality_score(docs, model).collect()} == {0.3}
