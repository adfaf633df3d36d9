"""Finding benchmark passages in documents by winnowing.

A passage is a window of consecutive words of a benchmark item.  Documents keep
the smallest of the short-gram hashes in every such window of theirs; equal
neighbours are kept once.  Any window that occurs in both has the same smallest
hash in both, so a join on these fingerprints misses none.  Hits are extended to
whole windows and compared word for word.  Items with fewer words are one
window of their own length; a fingerprint for each length in use covers them.

All work is in data frame expressions.  Hits are kept by the text's digest, so a
text that many rows repeat is matched once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.frames import free_name, no_rows, stored

#: What separates words: ASCII characters other than digits and lower-case letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words in a hashed gram; fingerprints are chosen among all grams of a window.
GRAM = 5
#: Window starts in a part of a text; long texts are searched in parts.
PART = 512


def let(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    """Words of a text with A-Z in lower case; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower()), SEPARATORS), "")


def upto(n: Column) -> Column:
    """0 to n - 1; empty if n is not positive."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def smallest(hashes: Column, at: Column, n: int) -> Column:
    return F.get(hashes, at) if n == 1 else F.least(*(F.get(hashes, at + i) for i in range(n)))


def fingerprints(tokens: Column, length: int) -> Column:
    """Runs of windows of ``length`` words with the same smallest gram hash: (print, first, last)."""
    gram = min(GRAM, length)
    each = F.transform(tokens, lambda w: F.xxhash64(w))
    grams = let(each, lambda h: F.transform(upto(F.size(h) - (gram - 1)), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(gram)))))
    picks = let(grams, lambda g: F.transform(upto(F.size(g) - (length - gram)), lambda i: smallest(g, i, length - gram + 1)))

    def runs(p: Column) -> Column:
        starts = F.filter(upto(F.size(p)), lambda i: (i == 0) | (F.get(p, i) != F.get(p, i - 1)))
        return let(starts, lambda s: F.transform(s, lambda i, k: F.struct(
            F.get(p, i).alias("print"), i.alias("first"), (F.coalesce(F.get(s, k + 1), F.size(p)) - 1).alias("last"))))

    return let(picks, runs)


def item_windows(items: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """Distinct (item, length, passage) of all items; an item without words has none."""
    split = items.select(F.col(f"`{item_id}`").cast("string").alias("item"), words(F.col(f"`{text}`")).alias("words")).where(F.size("words") > 0)
    sized = split.withColumn("length", F.least(F.size("words"), F.lit(window)))
    passages = F.transform(upto(F.size("words") - F.col("length") + 1), lambda i: F.array_join(F.slice("words", i + 1, F.col("length")), " "))
    return sized.select("item", "length", F.explode(passages).alias("passage")).distinct()


def occurrences(docs: DataFrame, passages: DataFrame, length: int) -> DataFrame:
    """Where passages of ``length`` words occur: distinct (digest, passage, start, end)."""
    prints = stored(passages.select(F.explode(fingerprints(F.split("passage", " "), length)["print"]).alias("print")).distinct(), "benchmark-prints")

    def parts(w: Column) -> Column:
        starts = F.when(F.size(w) >= length, F.sequence(F.lit(0), F.size(w) - length, F.lit(PART)))
        return F.transform(starts, lambda i: F.struct(i.alias("from"), F.slice(w, i + 1, F.lit(PART + length - 1)).alias("words")))

    split = docs.select("digest", F.explode(let(words(F.col("text")), parts)).alias("part")).select("digest", "part.*")
    runs = split.select("digest", "from", "words", F.explode(fingerprints(F.col("words"), length)).alias("run"))
    size = F.col("run.last") - F.col("run.first")
    near = runs.select(
        "digest", F.col("run.print").alias("print"), (F.col("from") + F.col("run.first")).alias("first"), size.alias("more"),
        F.slice("words", F.col("run.first") + 1, size + length).alias("words"))
    hits = near.join(prints, "print", "left_semi")
    windows = F.transform(F.sequence(F.lit(0), F.col("more")), lambda i: F.struct(
        (F.col("first") + i).alias("start"), F.array_join(F.slice("words", i + 1, F.lit(length)), " ").alias("passage")))
    found = hits.select("digest", F.explode(windows).alias("w")).select("digest", "w.start", "w.passage")
    return found.join(passages.distinct(), "passage", "left_semi").distinct().withColumn("end", F.col("start") + length)


def with_contamination(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    window: int = 13, least_share: float = 0.05,
) -> DataFrame:
    """Adds ``contamination`` to each row: n_words, n_hit, items (ids, sorted as text) and contaminated.

    A word is hit if it lies in an occurrence of any item's window.  A document is
    contaminated if at least one word, and ``least_share`` of its words, are hit.
    Null texts and texts without words are clean.  Rows and other columns stay as
    they are; an existing column named ``contamination`` is replaced.
    """
    spark = docs.sparkSession
    passages = stored(item_windows(items, item_id, item_text, window), "benchmark-passages")
    lengths = [r["length"] for r in passages.select("length").distinct().collect()]
    column = F.col(f"`{text}`")
    digest = F.unhex(F.sha2(F.encode(column, "utf-8"), 256))
    texts = docs.select(digest.alias("digest"), column.alias("text"))
    found = no_rows(spark, "passage string, digest binary, start int, end int")
    for length in sorted(lengths):
        found = found.unionByName(occurrences(texts, passages.where(F.col("length") == length).select("passage"), length))
    found = stored(found, "benchmark-occurrences")

    earlier = Window.partitionBy("digest").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = found.groupBy("digest", "start").agg(F.max("end").alias("end"))
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0))))
    hit = spans.select("digest", fresh.alias("n")).groupBy("digest").agg(F.sum("n").alias("n_hit"))
    named = found.select("digest", "passage").distinct().join(passages.select("passage", "item"), "passage").groupBy("digest").agg(F.array_sort(F.collect_set("item")).alias("items"))
    hits = stored(hit.join(named, "digest").withColumnRenamed("digest", key := free_name(docs, "text_digest")), "contaminated-texts")

    taken = docs.drop("contamination")
    held = free_name(docs, "hits")
    n_words, n_hit = free_name(docs, "word_count"), F.coalesce(F.col(f"{held}.n_hit"), F.lit(0))
    joined = taken.withColumn(n_words, F.size(words(column)).cast("long")).withColumn(key, digest).join(
        hits.select(key, F.struct("n_hit", "items").alias(held)), key, "left")
    return joined.withColumn("contamination", F.struct(
        F.col(n_words).alias("n_words"), n_hit.alias("n_hit"),
        F.coalesce(F.col(f"{held}.items"), F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit >= least_share * F.col(n_words) - 1e-9)).alias("contaminated"),
    )).drop(key, n_words, held)
