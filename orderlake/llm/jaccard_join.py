"""Near-duplicate documents: an exact Jaccard join on word shingles, by T-occurrence search.

Two sets link when they share enough shingles, so one of them must hold at least
one of the other's few rarest shingles.  Those form the blocks to search.  In each
block one document after another queries inverted lists of the rest: the short
lists are heap-merged, the long ones probed by binary search for what the merge
left over (DivideSkip), and documents that reach the needed overlap link.

Equal sets count as one, and so do blocks of the same documents.  The first rounds
take one query for each block, which joins most copies; blocks whose documents then
all belong together are done.  What is left is searched completely, large blocks in
bounded parts.  Only sets whose parity bits leave a link possible are fetched for a
query: each element that two sets don't share changes one bit at most.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.components import components
from orderlake.llm.frames import free_name, no_rows, stored

#: Shingles that one query is compared with in a task, about.
QUERY_SHINGLES = 100_000
#: Documents of a block that are all compared with each other in one task, about.
PART_DOCUMENTS = 1_000
#: Shingles are counted in so many bins, to tell rare from frequent ones.
BINS = 1 << 16
HUB_ROUNDS = 3
#: Parity bits of a set, in longs of 64, and further ones for sets of over LONG shingles.
MARK_LONGS = 16
WIDE_LONGS = 128
LONG = 1000


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of a text's distinct runs of ``width`` words, or of all its words if they are fewer."""
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    if not width:
        return hashes.view(np.int64)
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i : i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed.view(np.int64))


def parity(shingles: np.ndarray) -> np.ndarray:
    """Which bits an odd number of shingles falls on; a long set has wide marks after the narrow ones."""
    marks = []
    for longs in (MARK_LONGS, WIDE_LONGS)[: 1 + (len(shingles) > LONG)]:
        odd = np.bincount(shingles >> 20 & (64 * longs - 1), minlength=64 * longs) & 1
        marks.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
    return np.concatenate(marks)


class InvertedLists:
    """Which sets hold each shingle."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        self.shingles = shingles[order]
        self.owners = np.repeat(np.arange(len(sets)), self.sizes)[order]

    def linked(self, query: np.ndarray, percent: int) -> list[int]:
        """Sets whose intersection with ``query`` is at least ``percent`` of the union."""
        starts, ends = np.searchsorted(self.shingles, query), np.searchsorted(self.shingles, query, "right")
        lists = sorted((self.owners[a:b] for a, b in zip(starts.tolist(), ends.tolist()) if b > a), key=len)
        needed = -(-percent * len(query) // 100)
        if len(lists) < needed:
            return []
        aside = min(needed - 1, int(needed / (0.01 * math.log2(len(lists[-1]) + 1) + 1)))
        short, long = lists[: len(lists) - aside], lists[len(lists) - aside :]
        merged = heapq.merge(*(s.tolist() for s in short)) if len(short) > 1 else chain(*(s.tolist() for s in short))
        seen = {k: n for k, n in Counter(merged).items() if n >= needed - aside}
        if not seen:
            return []
        found, shared = np.array(list(seen)), np.array(list(seen.values()))
        for one in long:
            at = np.minimum(np.searchsorted(one, found), len(one) - 1)
            shared += one[at] == found
        return found[100 * shared >= percent * (len(query) + self.sizes[found] - shared)].tolist()


def search(rows: list[tuple], percent: int) -> Iterator[tuple[int, int]]:
    """Links that join documents of different components among the rows (node, root, query, shingles) of one part.

    Rows that are marked as queries are looked up among all others.
    """
    sets = [np.frombuffer(r[3], np.int64) for r in rows]
    parent: dict[int, int] = {}

    def root(c: int) -> int:
        while c in parent:
            c = parent[c]
        return c

    index = InvertedLists(sets)
    for (node, own, query, _), one in zip(rows, sets):
        for k in index.linked(one, percent) if query else ():
            a, b = root(own), root(rows[k][1])
            if a != b:
                parent[max(a, b)] = min(a, b)
                yield node, rows[k][0]


def links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Search for links among pairs (block, block_root, node, root, n); returns (a, b).

    Each block document queries the others that it is paired with, in parts of
    bounded size.
    """
    own = F.col("block_root")
    n_parts = pairs.groupBy("block", own).agg(F.ceil(F.sum("n") / QUERY_SHINGLES).alias("parts"))
    members = pairs.join(n_parts.select("block", "parts"), "block").select(
        "block", F.pmod(F.xxhash64("node"), "parts").alias("part"), "node", "root", F.lit(False).alias("query"))
    each = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    queries = n_parts.select("block", each.alias("part"), F.col("block").alias("node"), own.alias("root"), F.lit(True).alias("query"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (r for b in batches for r in zip(*(b[c] for c in ("block", "part", "node", "root", "query", "shingles"))))
        found = (link for _, part in groupby(rows, itemgetter(0, 1)) for link in search([r[2:] for r in part], percent))
        while some := list(islice(found, 10_000)):
            yield pd.DataFrame(some, columns=["a", "b"])

    parts = stored(members.union(queries), "search-parts")
    wanted = stored(parts.select("node").distinct(), "searched-nodes")
    once = sets.join(wanted, "node").groupBy("node").agg(F.first("shingles").alias("shingles"))
    rows = parts.join(once, "node").repartition("block", "part").sortWithinPartitions("block", "part")
    return rows.select("block", "part", "node", "root", "query", "shingles").mapInPandas(run, "a long, b long")


def rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """(key, node, n): for each set, the rarest shingles of which a linked set must hold one."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BINS, np.int64)
        for batch in batches:
            for s in batch["shingles"]:
                np.add.at(total, np.frombuffer(s, np.int64) & (BINS - 1), 1)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bin": used, "n": total[used]})

    bins = np.zeros(BINS, np.int64)
    for row in sets.select("shingles").mapInPandas(count, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).collect():
        bins[row["bin"]] = row["n"]
    counts = sets.sparkSession.sparkContext.broadcast(bins)

    @F.pandas_udf("array<long>")
    def rarest(column: pd.Series) -> pd.Series:
        def pick(data: bytes) -> np.ndarray:
            s = np.frombuffer(data, np.int64)
            n = len(s) - -(-percent * len(s) // 100) + 1
            return s[np.argsort(counts.value[s & (BINS - 1)], kind="stable")[:n]]

        return column.map(pick)

    return sets.select("node", F.col("n").cast("int").alias("n"), F.explode(rarest("shingles")).alias("key"))


def text_digest(text: Column) -> Column:
    return F.unhex(F.sha2(F.encode(text, "utf-8"), 256))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """(key, digest, n_shingles, first, first_digest) for each row of ``docs``.

    ``first`` is the smallest key among the rows that links reach, itself included,
    and ``first_digest`` the digest of that row's text.  Texts of fewer than
    ``width`` words are one shingle; those without words, and null, link with
    nothing.  Words are split at ASCII white space, with A-Z in lower case.  Sets
    and shingles are told apart by 64-bit hashes.
    """

    @F.pandas_udf("node long, n long, mark array<long>, shingles binary")
    def shingle(texts: pd.Series) -> pd.DataFrame:
        found = [shingle_set(t, width) for t in texts]
        nodes = [xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in found]
        return pd.DataFrame({"node": pd.array(nodes, "Int64"), "n": [len(s) for s in found], "mark": [parity(s) for s in found], "shingles": [s.tobytes() for s in found]})

    column = F.col(f"`{text}`")
    rows = docs.select(F.col(f"`{key}`").alias("key"), text_digest(column).alias("digest"), shingle.asNondeterministic()(column).alias("s"))
    rows = stored(rows.select("key", "digest", "s.*"), "shingle-sets")
    filled = rows.where("node is not null").select("node", "n", "shingles")

    keys = rare_shingles(filled, percent)
    shared = stored(keys.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a < b").select("key"), "shared-shingles")
    blocks = stored(keys.join(shared, "key").distinct(), "shared-keys")
    blocks = blocks.join(different_blocks(blocks), "key")
    busy = blocks.groupBy("node").agg(F.count("*").alias("busy"))
    blocks = stored(blocks.join(busy, "node"), "blocks")
    marks = stored(rows.join(busy, "node").groupBy("node").agg(F.first("mark").alias("mark")), "marks")
    roots = no_rows(docs.sparkSession, "node long, root long")

    def open_blocks() -> DataFrame:
        """Rows of blocks whose documents belong to several components so far."""
        known = blocks.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        several = known.groupBy("key").agg(F.min("root").alias("a"), F.max("root").alias("b")).where("a < b").select("key")
        return known.join(several, "key")

    def joined(found: DataFrame) -> DataFrame:
        return components(found.union(roots.select("node", "root")))

    for _ in range(HUB_ROUNDS):
        now = stored(open_blocks(), "open-blocks")
        hubs = now.groupBy("key").agg(F.max(F.struct("busy", "node", "root", "n")).alias("hub"))
        rest = now.join(hubs, "key").where("node != hub.node")
        fits = (100 * F.col("n") >= percent * F.col("hub.n")) & (100 * F.col("hub.n") >= percent * F.col("n"))
        pairs = rest.where(fits & (F.col("root") != F.col("hub.root"))).select(
            F.col("hub.node").alias("block"), F.col("hub.root").alias("block_root"), F.col("hub.n").alias("block_n"), "node", "root", "n").distinct()
        pairs = stored(possible(pairs, marks, percent), "pairs")
        roots = joined(links(pairs, filled, percent))
        blocks = stored(rest.select("key", "node", "n", "busy"), "blocks")

    left = complete_parts(stored(open_blocks(), "open-blocks")).join(marks, "node")
    roots = joined(links(stored(possible_in_parts(left, percent).distinct(), "pairs"), filled, percent))

    named = rows.select("key", "digest", "n", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    firsts = named.where("root is not null").groupBy("root").agg(F.min(F.struct(F.col("key").isNull(), "key", "digest")).alias("first"))
    return named.join(firsts, "root", "left").select(
        F.col("key").alias(key), "digest", F.col("n").alias("n_shingles"),
        F.when(F.col("root").isNull(), F.col("key")).otherwise(F.col("first.key")).alias("first"),
        F.when(F.col("root").isNull(), F.col("digest")).otherwise(F.col("first.digest")).alias("first_digest"))


def different_blocks(blocks: DataFrame) -> DataFrame:
    """One key for each set of documents among the blocks (key, node).

    Sets are told apart by smallest and largest node, size and all bits of the nodes' hashes.
    """
    sign = F.bit_xor(F.xxhash64("node"))
    same = blocks.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("b"), F.count("*").alias("c"), sign.alias("sign"))
    return same.groupBy("a", "b", "c", "sign").agg(F.min("key").alias("key")).select("key")


def possible(pairs: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """Pairs (block, node) whose parity bits differ in no more places than linked sets may."""
    both = pairs.join(marks, "node").join(marks.select(F.col("node").alias("block"), F.col("mark").alias("other")), "block")
    wide = (F.size("mark") > MARK_LONGS) & (F.size("other") > MARK_LONGS)
    used = [F.when(wide, F.slice(m, MARK_LONGS + 1, WIDE_LONGS)).otherwise(F.slice(m, 1, MARK_LONGS)) for m in ("mark", "other")]
    differ = F.aggregate(F.zip_with(*used, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda a, b: a + b)
    return both.where((100 + percent) * differ <= (100 - percent) * (F.col("n") + F.col("block_n"))).drop("mark", "other")


def complete_parts(rows: DataFrame) -> DataFrame:
    """Parts that bring every two documents of a block together.

    Blocks with the same documents are searched once.  Documents of a block's most
    frequent component need no query: any link to them is found from the other side.
    """
    each = rows.groupBy("key", "root").agg(
        F.min("node").alias("a"), F.max("node").alias("b"), F.count("*").alias("c"), F.bit_xor(F.xxhash64("node")).alias("sign"))
    blocks = each.groupBy("key").agg(
        F.max(F.struct("c", "root"))["root"].alias("main"), F.ceil(F.sum("c") / PART_DOCUMENTS).alias("parts"),
        F.min("a").alias("a"), F.max("b").alias("b"), F.sum("c").alias("c"), F.bit_xor("sign").alias("sign"))
    once = blocks.groupBy("a", "b", "c", "sign").agg(F.min(F.struct("key", "main", "parts")).alias("first")).select("first.*")
    own = F.pmod(F.xxhash64("node"), "parts")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")
    dealt = rows.join(once, "key").select("key", "node", "root", "n", "main", "parts", own.alias("own"), other)
    return dealt.select(
        F.col("key").alias("block"), (F.least("own", "other") * F.col("parts") + F.greatest("own", "other")).alias("part"),
        "node", "root", "n", (F.col("root") != F.col("main")).alias("query"))


def possible_in_parts(parts: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents of one part and different components that parity bits and sizes leave possible."""

    def pairs(part: list[tuple]) -> Iterator[tuple]:
        nodes, roots, sizes = (np.array([r[i] for r in part], np.int64) for i in range(3))
        marks = np.array([r[4][:MARK_LONGS] for r in part], np.int64).view(np.uint64)
        for i in [i for i, r in enumerate(part) if r[3]]:
            differ = np.bitwise_count(marks ^ marks[i]).sum(1, dtype=np.int64)
            near = ((100 + percent) * differ <= (100 - percent) * (sizes + sizes[i])) & (roots != roots[i])
            near &= (100 * sizes >= percent * sizes[i]) & (100 * sizes[i] >= percent * sizes)
            for k in np.flatnonzero(near).tolist():
                if min(len(part[i][4]), len(part[k][4])) > MARK_LONGS:
                    wide = np.bitwise_count((part[i][4] ^ part[k][4])[MARK_LONGS:].view(np.uint64)).sum(dtype=np.int64)
                    if (100 + percent) * wide > (100 - percent) * (sizes[i] + sizes[k]):
                        continue
                yield nodes[i], roots[i], nodes[k], roots[k], sizes[k]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (r for b in batches for r in zip(*(b[c] for c in ("block", "part", "node", "root", "n", "query", "mark"))))
        found = (p for _, part in groupby(rows, itemgetter(0, 1)) for p in pairs([r[2:] for r in part]))
        while some := list(islice(found, 10_000)):
            yield pd.DataFrame(some, columns=["block", "block_root", "node", "root", "n"])

    ordered = parts.repartition("block", "part").sortWithinPartitions("block", "part")
    return ordered.mapInPandas(run, "block long, block_root long, node long, root long, n long")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one row of each group: that with the smallest key.  Rows that link with nothing stay."""
    groups = near_duplicate_groups(docs, key, text)
    # Key and digest are one column, so that texts are shuffled once for both steps.
    row, column = free_name(docs, "row"), F.col(f"`{text}`")
    keep = groups.where("n_shingles > 0").select(F.struct(F.col("first").alias("key"), F.col("first_digest").alias("digest")).alias(row)).distinct()
    marked = docs.withColumn(row, F.struct(F.col(f"`{key}`").alias("key"), text_digest(column).alias("digest")))
    kept = marked.join(keep, marked[row] == keep[row], "left_semi").dropDuplicates([row])
    wordless = marked.where(~F.coalesce(column, F.lit("")).rlike(r"[^\x20\x09-\x0D]"))
    return kept.union(wordless).drop(row)
