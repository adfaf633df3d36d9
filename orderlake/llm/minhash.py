"""Near-duplicate documents by banded MinHash, with sequential Bayesian verification.

Documents whose shingle sets agree in all minimum hashes of some band share a block.
Further hashes, independent of the bands, are then compared batch by batch: a pair
is dropped as soon as the posterior probability that its similarity reaches the
threshold falls below a chosen one.  What survives is verified, first by parity bits,
which show a lower bound of the difference, then on the full sets.

Equal sets count as one.  Each block is first compared with one of its documents,
which joins most copies; then all pairs of different components are compared in the
blocks that are still open, large blocks in bounded parts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.components import components
from orderlake.llm.frames import no_rows, stored
from orderlake.llm.jaccard_join import complete_parts, different_blocks, shingle_set

#: Two sets of similarity 0.8 share no band with a probability of 4e-7.
BANDS, ROWS = 80, 8
#: Hashes for verification, compared BATCH at a time.  One byte of each is kept.
CHECKED, BATCH = 128, 32
#: A pair is dropped when the threshold is less likely than this.
MISS = 1e-7
#: Bits that show which of so many bins hold an odd number of shingles.
PARITY = 2048
#: Odd numbers; hash i of a shingle is its product with the i-th of them, modulo 2**32.
FACTORS = np.random.default_rng(0).integers(1, 1 << 32, BANDS * ROWS + CHECKED, np.uint32) | np.uint32(1)


def minimum_hashes(shingles: np.ndarray) -> np.ndarray:
    """For each hash function, the least value over the shingles (64-bit hashes)."""
    least = np.full(len(FACTORS), (1 << 32) - 1, np.uint32)
    short = (shingles.view(np.uint64) >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 64):
        np.minimum(least, (short[i : i + 64, None] * FACTORS).min(0), out=least)
    return least


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """One key for each band of each row of minimum hashes."""
    bands = hashes[:, : BANDS * ROWS].reshape(-1, BANDS, ROWS).astype(np.uint64)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for i in range(ROWS):
        key = (key ^ bands[:, :, i]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    return key.view(np.int64)


def least_matches(percent: int) -> list[int]:
    """After each batch, the matches without which a similarity of ``percent`` is less likely than MISS.

    With a uniform prior, the posterior probability that the share of matching bytes
    is at least p, after m matches of n, is that of m or fewer successes in n + 1
    trials of probability p.
    """
    p = percent / 100 + (1 - percent / 100) / 256
    least = []
    for n in range(BATCH, CHECKED + 1, BATCH):
        each = [math.comb(n + 1, k) * p**k * (1 - p) ** (n + 1 - k) for k in range(n + 1)]
        least.append(int(np.searchsorted(np.cumsum(each), MISS)))
    return least


def parity(shingles: np.ndarray) -> bytes:
    """Each shingle that two sets don't share changes one of these bits at most."""
    return np.packbits(np.bincount(shingles & (PARITY - 1), minlength=PARITY).astype(np.uint8) & 1).tobytes()


def likely(one: np.ndarray, others: np.ndarray, least: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Places and matches of the rows of ``others`` that no batch of hashes rules out; ``one`` is a row for all or one for each."""
    one = np.broadcast_to(one, others.shape)
    left, matches = np.arange(len(others)), np.zeros(len(others), np.int64)
    for i, needed in enumerate(least):
        batch = slice(i * BATCH, (i + 1) * BATCH)
        matches = matches + (one[left, batch] == others[left, batch]).sum(1)
        left, matches = left[matches >= needed], matches[matches >= needed]
    return left, matches


def stacked(column: Iterable[bytes], kind: type = np.uint8) -> np.ndarray:
    column = list(column)
    return np.frombuffer(b"".join(column), kind).reshape(len(column), -1)


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets have an intersection of at least ``percent`` of their union."""

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        found = []
        for x, y in zip(a, b):
            x, y = np.frombuffer(x, np.int64), np.frombuffer(y, np.int64)
            shared = len(np.intersect1d(x, y, assume_unique=True))
            found.append(100 * shared >= percent * (len(x) + len(y) - shared))
        return pd.Series(found, dtype=bool)

    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("one")), "a")
    both = both.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("other")), "b")
    return both.where(similar("one", "other")).select("a", "b")


def likely_in_parts(parts: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components in one part that sizes and hashes leave likely."""
    least = least_matches(percent)

    def pairs(part: list[tuple]) -> Iterator[tuple[int, int]]:
        nodes, roots, sizes = (np.array([r[i] for r in part], np.int64) for i in range(3))
        hashes, marks = stacked(r[4] for r in part), stacked((r[5] for r in part), np.uint64)
        for i in (i for i, r in enumerate(part) if r[3]):
            near = np.flatnonzero((roots != roots[i]) & (100 * sizes >= percent * sizes[i]) & (100 * sizes[i] >= percent * sizes))
            near = near[likely(hashes[i], hashes[near], least)[0]]
            differ = np.bitwise_count(marks[near] ^ marks[i]).sum(1, dtype=np.int64)
            for k in near[(100 + percent) * differ <= (100 - percent) * (sizes[near] + sizes[i])].tolist():
                yield min(nodes[i], nodes[k]), max(nodes[i], nodes[k])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (r for b in batches for r in zip(*(b[c] for c in ("block", "part", "node", "root", "n", "query", "checked", "parity"))))
        found = (p for _, part in groupby(rows, itemgetter(0, 1)) for p in pairs([r[2:] for r in part]))
        while some := list(islice(found, 10_000)):
            yield pd.DataFrame(some, columns=["a", "b"])

    return parts.repartition("block", "part").sortWithinPartitions("block", "part").mapInPandas(run, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 2, percent: int = 80) -> DataFrame:
    """(key, n_shingles, first) for each row of ``docs``.

    ``first`` is the smallest key among the rows that links reach, itself included.
    Texts of fewer than ``width`` words are one shingle; those without words, and
    null, link with nothing.  Words are split at ASCII white space, with A-Z in
    lower case.  Sets and shingles are told apart by 64-bit hashes.
    """

    def node(shingles: np.ndarray) -> int | None:
        return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63) if len(shingles) else None

    @F.pandas_udf("node long, n long, bands array<long>, checked binary, parity binary")
    def describe(texts: pd.Series) -> pd.DataFrame:
        found = [shingle_set(t, width) for t in texts]
        hashes = np.array([minimum_hashes(s) for s in found], np.uint32).reshape(-1, len(FACTORS))
        checked = (hashes[:, BANDS * ROWS :] >> np.uint32(8)).astype(np.uint8)
        return pd.DataFrame({
            "node": pd.array([node(s) for s in found], "Int64"), "n": [len(s) for s in found],
            "bands": list(band_keys(hashes)), "checked": [c.tobytes() for c in checked], "parity": [parity(s) for s in found]})

    @F.pandas_udf("node long, shingles binary")
    def full_set(texts: pd.Series) -> pd.DataFrame:
        found = [shingle_set(t, width) for t in texts]
        return pd.DataFrame({"node": pd.array([node(s) for s in found], "Int64"), "shingles": [s.tobytes() for s in found]})

    content = F.col(f"`{text}`")
    rows = stored(docs.select(F.col(f"`{key}`").alias("key"), describe.asNondeterministic()(content).alias("s")).select("key", "s.*"), "document-hashes")

    keys = rows.where("node is not null").select("node", F.explode("bands").alias("key"))
    shared = stored(keys.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a < b").select("key"), "shared-bands")
    blocks = stored(keys.join(shared, "key").distinct(), "shared-blocks")
    blocks = stored(blocks.join(different_blocks(blocks), "key"), "blocks")
    busy = stored(blocks.groupBy("node").agg(F.count("*").alias("busy")), "blocked")
    blocked = stored(rows.drop("key", "bands").join(busy, "node").dropDuplicates(["node"]), "blocked-hashes")
    sizes, hashes = blocked.select("node", "n", "busy"), blocked.select("node", "checked", "parity")
    # Only blocked documents need their full sets, which are as large as the texts.
    sets = docs.select(full_set.asNondeterministic()(content).alias("s")).select("s.*")
    sets = stored(sets.join(busy.select("node"), "node").dropDuplicates(["node"]), "blocked-sets")
    roots = no_rows(docs.sparkSession, "node long, root long")
    least = least_matches(percent)

    def open_blocks() -> DataFrame:
        """Rows of blocks whose documents belong to several components so far."""
        known = blocks.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        several = known.groupBy("key").agg(F.min("root").alias("a"), F.max("root").alias("b")).where("a < b").select("key")
        return stored(known.join(several, "key").join(sizes, "node"), "open-blocks")

    def joined(pairs: DataFrame) -> DataFrame:
        return components(linked(pairs, sets, percent).union(roots.select("node", "root")))

    @F.pandas_udf("long")
    def matches(a: pd.Series, b: pd.Series) -> pd.Series:
        found = np.zeros(len(a), np.int64)
        if len(a):
            left, same = likely(stacked(a), stacked(b), least)
            found[left] = same
        return pd.Series(found)

    now = open_blocks()
    hubs = now.groupBy("key").agg(F.max(F.struct("busy", "node", "n")).alias("hub"))
    fits = (100 * F.col("n") >= percent * F.col("hub.n")) & (100 * F.col("hub.n") >= percent * F.col("n"))
    pairs = now.join(hubs, "key").where(fits & (F.col("node") != F.col("hub.node"))).select("node", F.col("hub.node").alias("hub")).distinct()
    both = pairs.join(hashes.select("node", "checked"), "node").join(hashes.select(F.col("node").alias("hub"), F.col("checked").alias("other")), "hub")
    found = both.select("node", "hub", matches("checked", "other").alias("matches")).where("matches > 0")
    best = found.groupBy("node").agg(F.max(F.struct("matches", "hub")).alias("best"))
    roots = joined(stored(best.select(F.col("node").alias("a"), F.col("best.hub").alias("b")), "pairs"))

    parts = complete_parts(open_blocks()).join(hashes, "node")
    roots = joined(stored(likely_in_parts(parts, percent), "pairs"))

    named = rows.select("key", "n", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    firsts = named.where("root is not null").groupBy("root").agg(F.min("key").alias("first"))
    return named.join(firsts, "root", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.when(F.col("root").isNull(), F.col("key")).otherwise(F.col("first")).alias("first"))
