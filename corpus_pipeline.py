"""Prepares a training corpus from raw documents, stage by stage.

Documents of poor quality go, one document of each group of near copies stays,
repeated passages are cut, documents with benchmark passages go, and the rest is
encoded.  Each stage takes what the one before it kept, from Parquet files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.bpe import default_path
from orderlake.llm.decontamination import with_contamination
from orderlake.llm.frames import free_name, stored
from orderlake.llm.jaccard_join import drop_near_duplicates
from orderlake.llm.jobs import documents, table
from orderlake.llm.lexicon import with_bpe
from orderlake.llm.quality_rules import with_quality
from orderlake.llm.repeated_text import drop_repeats
from orderlake.llm.workers import prepare


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    prepare(spark)
    return with_quality(docs).where("quality.kept").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    prepare(spark)
    return drop_near_duplicates(docs).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut every string of 200 bytes that occurs more than once; n_chars follows the text."""
    prepare(spark)
    cut = drop_repeats(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    prepare(spark)
    return with_contamination(docs, table(spark, sf_dir, "benchmark")).where("not contamination.contaminated").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's number of tokens and its token ids, as little-endian unsigned 32-bit integers.

    Columns of these names that are there already replace nothing: the new ones get
    an underscore before their names.
    """
    prepare(spark)
    encoded = with_bpe(docs.select(F.struct("*").alias("_row"), "text"), default_path(), decode=False)
    return encoded.select("_row.*", F.col("bpe.n_tokens").alias(free_name(docs, "n_tokens")), F.col("bpe.ids").alias(free_name(docs, "token_ids")))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_contaminated_documents),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; returns the encoded corpus."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
