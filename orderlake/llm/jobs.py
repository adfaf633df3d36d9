"""Corpus jobs over a folder of tables; each takes (spark, data_dir) and returns a data frame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import decontamination, hard_negatives as negatives, jaccard_join, language_id, lexicon, minhash, quality_classifier, quality_rules, repeated_text, spelling, token_counts, token_files, warc
from orderlake.llm.bpe import default_path
from orderlake.llm.workers import prepare
from orderlake.session import run_folder
from orderlake.sources.tables import read_table


def held_out(key: str = "doc_id") -> Column:
    """A fifth of the documents, kept out of training."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table, with the session ready for corpus jobs."""
    prepare(spark)
    return read_table(spark, data_dir, name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "documents")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and exact BPE tokens of every document, and whether it exceeds 512 tokens."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    counts = token_counts.with_token_counts(docs, default_path(), budget=512)
    return counts.select("doc_id", *(f"token_counts.{c}" for c in ("n_bytes", "n_tokens", "over_limit", "budget_chars")))


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, equal payloads once, and list the records read back."""
    pages = table(spark, data_dir, "pages")
    listing = warc.write_archives(pages, run_folder(spark, "page-archives"))
    kind = dict(pages.dtypes)["page_id"]
    return warc.read_archives(listing, keep_payload=False).select(
        F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"), "target_uri")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the rules keep it."""
    return quality_rules.with_quality(documents(spark, data_dir).select("doc_id", "text")).select("doc_id", "quality.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the language labels of four fifths of them."""
    docs = documents(spark, data_dir)
    model = language_id.train(docs.where(~held_out()), "text", "lang", F.col("doc_id"))
    found = language_id.with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of four fifths of the labelled ones."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    model = quality_classifier.train(docs, table(spark, data_dir, "labels").where(~held_out()))
    found = quality_classifier.with_quality_score(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"), F.col("is_good").cast("int").alias("predicted"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that occur in benchmark passages, and whether it is contaminated."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    found = decontamination.with_contamination(docs, table(spark, data_dir, "benchmark")).select("doc_id", "contamination.*")
    return found.select(
        "doc_id", "n_words", F.col("n_hit").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingles of every document and the smallest id among its near copies."""
    found = jaccard_join.near_duplicate_groups(documents(spark, data_dir))
    return found.select("doc_id", "n_shingles", F.col("first").alias("component_id"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's BPE ids and of the text decoded from them."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return lexicon.with_bpe(docs, default_path()).select(
        "doc_id", F.col("bpe.n_tokens").alias("n_tokens"), F.sha2("bpe.ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("bpe.decoded", "utf-8"), 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that repeat anywhere in the corpus, and a digest of the others."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    found = repeated_text.with_repeats_cut(docs).select("doc_id", "repeats.*")
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' tokens to range-coded files and list the documents read back from them."""
    docs = documents(spark, data_dir)
    listing = token_files.write_token_files(docs, run_folder(spark, "token-files"), default_path(), end_id=2)
    found = token_files.read_token_files(listing)
    return found.select(F.col("key").cast(dict(docs.dtypes)["doc_id"]).alias("doc_id"), "start", "n_tokens", "ids_crc32")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every frequent word of the texts with its more frequent spelling, if it has one, and where such spellings lead."""
    return spelling.variant_groups(spelling.word_counts(docs))


def minhash_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word pairs of every document, the smallest id among its near copies, and whether it is that one."""
    found = minhash.near_duplicate_groups(documents(spark, data_dir))
    return found.select("doc_id", "n_shingles", F.col("first").alias("component_id"), F.col("doc_id").eqNullSafe(F.col("first")).alias("kept"))


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth of the vectors (by vec_id), against all of them."""
    return negatives.mine(vectors, F.col("vec_id") % 100 == 0)
