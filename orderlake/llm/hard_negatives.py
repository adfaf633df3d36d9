"""Hard negatives for contrastive training: for an anchor and a positive, unlike rows that score nearly as high.

Scores are exact integer inner products, looked up the Four-Russians way.  For each
group of eight dimensions an anchor has a table of all its subset sums.  Candidates
are kept as bit planes, one byte for each plane and group; these bytes are the places
to look up, and the sums found for the planes are shifted and added.

Anchors meet all rows in blocks: every task has one block of anchors and some blocks
of candidates, and returns only the first candidates of each anchor.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.frames import stored

#: Rows in a block, about, and blocks of candidates in a task at most.
ANCHORS, CANDIDATES, BLOCKS = 1024, 4096, 32
#: Candidates scored at a time, so that their sums stay in the processor's cache.
STEP = 256
#: Scaled components take part below this size, which keeps sums of up to 16,000 products exact.
LARGEST = 1 << 24
SUBSETS = np.arange(256)[:, None] >> np.arange(8) & 1


def bit_planes(vectors: np.ndarray, planes: int) -> np.ndarray:
    """Bytes (row, plane, group): bit i of a byte is the plane's bit of the group's dimension i, in two's complement."""
    bits = vectors[:, None, :] >> np.arange(planes)[:, None] & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Table (group, byte, anchor): sums of the anchors' components that each byte selects."""
    padded = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8)))
    return np.stack([SUBSETS @ padded[:, i : i + 8].T for i in range(0, padded.shape[1], 8)])


def scores(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products (row, anchor) of all rows with all anchors."""
    total = np.zeros((len(planes), tables.shape[2]), tables.dtype)
    for at in range(0, len(planes), STEP):
        part = total[at : at + STEP]
        for i in reversed(range(planes.shape[1])):
            part <<= 1
            for table, places in zip(tables, planes[at : at + STEP, i].T):
                part += table[places]
            if i == planes.shape[1] - 1:  # the highest plane holds the signs
                np.negative(part, out=part)
    return total


def first_of_each(found: np.ndarray, most: int) -> np.ndarray:
    """The first columns of each anchor and range (anchor, range, found, score): higher scores first, then smaller ids."""
    found = found[:, np.lexsort((found[2], -found[3], found[1], found[0]))]
    starts = np.flatnonzero(np.diff(found[:2], axis=1, prepend=-1).any(0))
    return found[:, np.arange(found.shape[1]) - np.repeat(starts, np.diff(starts, append=found.shape[1])) < most]


def search(anchors: pd.DataFrame, blocks: pd.DataFrame, alike: bool, most: int) -> pd.DataFrame:
    """For each anchor (vec_id, label, vector, low, high) and each of its score ranges, the first rows of its own or of other labels."""
    kept, groups = np.empty((4, 0), np.int64), []
    for label, own in anchors.groupby("label"):
        vectors = np.stack(own["vector"].to_list()).astype(np.int64)
        small = np.abs(vectors).sum(1).max() << int(blocks["planes"].max()) < 1 << 31
        groups.append((label, own, subset_sums(vectors).astype(np.int32 if small else np.int64)))
    for block in blocks.itertuples():
        ids, labels = np.frombuffer(block.ids, np.int64), np.frombuffer(block.labels, np.int64)
        planes = np.frombuffer(block.bits, np.uint8).reshape(len(ids), block.planes, -1)
        pieces = [kept]
        for label, own, tables in groups:
            rows = np.flatnonzero((labels == label) == alike)
            lost = -scores(tables, planes[rows]).T.astype(np.int64)
            order = np.argsort(lost, axis=1, kind="stable")
            for anchor, low, high, by, places in zip(own["vec_id"], own["low"], own["high"], lost, order):
                by = by[places]
                begin, end = np.searchsorted(by, -high), np.searchsorted(by, -low, "right")
                for i, (a, b) in enumerate(zip(begin, np.minimum(end, begin + most + 1))):  # one more, as the anchor may be among them
                    if a < b:
                        pieces.append(np.stack([np.full(b - a, anchor), np.full(b - a, i), ids[rows[places[a:b]]], -by[a:b]]))
        found = np.concatenate(pieces, axis=1)
        kept = first_of_each(found[:, found[0] != found[2]], most)
    return pd.DataFrame(dict(zip(("anchor", "range", "found", "score"), kept)))


def mine(vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
         scale: int = 256, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), hardest negatives first.

    An anchor's positives are the rows of its label with the highest scores, its
    negatives those of other labels that score ``low`` to ``high`` percent of the
    positive; ties go to the smaller key.  Components count as ``floor(scale * x)``.
    Rows take no part when their key, label, vector or a component is null, or a
    component isn't finite or is too large (``LARGEST`` scaled).  Shorter vectors
    count as if they went on with zeros.  Of rows with the same key one counts, that
    with the smallest label and vector.
    """
    scaled = F.transform(F.col(f"`{vector}`"), lambda x: F.floor(scale * x.cast("double")))
    sound = F.forall(F.col(f"`{vector}`"), lambda x: F.coalesce(F.abs(scale * x.cast("double")) < LARGEST, F.lit(False)))
    used = vectors.where(sound & F.col(f"`{key}`").isNotNull() & F.col(f"`{label}`").isNotNull())
    rows = used.select(F.col(f"`{key}`").cast("long").alias("vec_id"), is_anchor.alias("is_anchor"), F.struct(F.col(f"`{label}`").cast("long").alias("label"), scaled.alias("vector")).alias("row"))
    rows = stored(rows.groupBy("vec_id").agg(F.first("is_anchor").alias("is_anchor"), F.min("row").alias("row")).select("vec_id", "is_anchor", "row.*"), "scaled-vectors")

    size = rows.agg(
        F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector")), F.max(F.array_max("vector")), F.min(F.array_min("vector"))).first()
    width, planes = size[2] or 1, max(size[3] or 0, -1 - (size[4] or 0)).bit_length() + 1
    n_blocks, n_groups = size[0] // CANDIDATES + 1, size[1] // ANCHORS + 1
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))))
    cores = rows.sparkSession.sparkContext.defaultParallelism
    parts = min(n_blocks, max(n_blocks // BLOCKS + 1, 2 * cores // n_groups))

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("vec_id")
        bits = bit_planes(np.stack(block["vector"].to_list()), planes)
        return pd.DataFrame({
            "part": [block["block"].iloc[0] % parts], "planes": planes, "ids": block["vec_id"].to_numpy(np.int64).tobytes(),
            "labels": block["label"].to_numpy(np.int64).tobytes(), "bits": bits.tobytes()})

    def dealt(df: DataFrame, name: str, n: int) -> DataFrame:
        """A copy of each row for each of n groups or parts, dealt to tasks by both."""
        return df.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(n - 1)))).repartition(n_groups * parts, "group", "part")

    in_blocks = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))).repartition(min(n_blocks, 8 * cores), "block")
    blocks = stored(in_blocks.groupBy("block").applyInPandas(pack, "part int, planes int, ids binary, labels binary, bits binary"), "bit-planes")
    anchors = rows.where("is_anchor").withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(n_groups)).cast("int"))

    def first(asked: DataFrame, alike: bool, most: int) -> DataFrame:
        both = dealt(asked, "part", parts).groupBy("group", "part").cogroup(dealt(blocks, "group", n_groups).groupBy("group", "part"))
        found = both.applyInPandas(lambda a, b: search(a, b, alike, most), "anchor long, range long, found long, score long")
        best = Window.partitionBy("anchor", "range").orderBy(F.desc("score"), "found")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)

    every = [F.array(F.lit(end).cast("long")).alias(name) for name, end in (("low", 1 - (1 << 63)), ("high", (1 << 63) - 1))]
    found = stored(first(anchors.select("*", *every), True, positives).select(
        F.col("anchor").alias("vec_id"), (F.col("rank") - 1).cast("long").alias("range"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    ranges = found.groupBy("vec_id").agg(F.sort_array(F.collect_list(F.struct("range", F.col("positive_score").cast("decimal(20,0)").alias("score")))).alias("p"))
    ranges = ranges.select(
        "vec_id", F.transform("p", lambda p: F.ceil(low * p["score"] / 100).cast("long")).alias("low"), F.transform("p", lambda p: F.floor(high * p["score"] / 100).cast("long")).alias("high"))
    hard = first(anchors.join(ranges, "vec_id"), False, negatives).withColumnRenamed("anchor", "vec_id")
    return hard.join(found, ["vec_id", "range"]).select(
        F.col("vec_id").alias("anchor_id"), "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
