"""Removing text that repeats within a corpus, found with suffix arrays.

A byte goes if any string of ``length`` bytes that covers it also starts somewhere
else.  Every such window is represented by the smallest hash of the short grams in
it.  Neighbouring windows with the same gram form a run, and equal windows
have equal representatives, so only runs that share one can hold repeats.

Runs that share a representative are brought together in shards; each shard's
suffix array, ordered as far as a window reaches, shows which windows repeat.  Of runs with equal
content two copies are searched, and what repeats in them goes from all.  Where many runs share a
representative, they are dealt over several shards.  Their windows are then merged across
shards, range by range, and looked up by binary search.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.frames import free_name, stored
from orderlake.llm.suffixes import ranked_suffixes

GRAM = 50
#: Window starts hashed at a time; longer texts are taken in overlapping pieces.
PIECE = 1 << 20
#: Bytes for one suffix array, about.
SHARD = 2_000_000
#: Bytes after which runs with the same representative are dealt over several shards.
SPLIT = 250_000
#: An odd base of a rolling hash modulo 2**64, and its inverse.
BASE = 0x9E3779B97F4A7C15
UNDO = pow(BASE, -1, 1 << 64)
PLACE = np.uint64((1 << 24) - 1)

RUNS = "doc long, start long, n long, print long, content long"
SPANS = "doc long, low long, high long"
WINDOWS = "print long, range long, hashes binary, docs binary, starts binary"
FOUND = f"content long, {SPANS}, {WINDOWS}"


class Grams:
    """Hashes of all grams of a byte array."""

    def __init__(self, most: int):
        self.up = np.cumprod(np.full(most, BASE, np.uint64))
        self.down = np.cumprod(np.full(most, UNDO, np.uint64))

    def __call__(self, data: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self.up[: len(data)], out=sums[1:])
        h = (sums[GRAM:] - sums[:-GRAM]) * self.down[: len(data) - GRAM + 1]
        h ^= h >> np.uint64(31)
        h *= np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(29)
        return h


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def pieces(texts: Iterable[tuple[int, str | None]], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Lists of (doc, offset, bytes) of bounded size.  Each window lies in exactly one piece; short texts have none."""
    held, size = [], 0
    for doc, text in texts:
        data = (text or "").encode()
        for at in range(0, len(data) - length + 1, PIECE):
            part = data[at : at + PIECE + length - 1]
            if held and size + len(part) > PIECE + length:
                yield held
                held, size = [], 0
            held.append((doc, at, part))
            size += len(part)
    if held:
        yield held


def runs(parts: list[tuple[int, int, bytes]], grams: Grams, length: int) -> pd.DataFrame:
    """Runs of windows with the same representative, in pieces of texts."""
    whole = b"".join(p[2] for p in parts)
    hashes = grams(np.frombuffer(whole, np.uint8))
    places = np.arange(len(hashes), dtype=np.uint64)
    least = least_in_windows((hashes & ~PLACE) | (PLACE - places), length - GRAM + 1)
    sizes = np.array([len(p[2]) for p in parts])
    begins = np.cumsum(sizes) - sizes
    first = np.ones(len(least), bool)
    first[1:] = least[1:] != least[:-1]
    first[begins] = True
    starts = np.flatnonzero(first)
    owner = np.searchsorted(begins, starts, "right") - 1
    ends = np.minimum(np.append(starts[1:], len(least)), (begins + sizes - length + 1)[owner])
    inside = starts < ends
    starts, ends, owner = starts[inside], ends[inside], owner[inside]
    view = memoryview(whole)
    content = [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(starts.tolist(), (ends + length - 1).tolist())]
    return pd.DataFrame({
        "doc": np.array([p[0] for p in parts], np.int64)[owner],
        "start": starts - begins[owner] + np.array([p[1] for p in parts])[owner],
        "n": ends - starts,
        "print": hashes[(PLACE - (least[starts] & PLACE)).astype(np.int64)].view(np.int64),
        "content": np.array(content, np.uint64).view(np.int64),
    })


def repeated_windows(texts: list[bytes], counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, offset, class) of the first ``counts`` windows of each text; equal windows have the same class."""
    data = np.frombuffer(b"".join(texts) + bytes(7), np.uint8)
    n = len(data) - 7
    codes = np.zeros(n, np.int64)
    for i in range(7):
        codes = codes << 8 | data[i : i + n]
    _, class_of = ranked_suffixes(codes, 7, length)
    sizes = np.array([len(t) for t in texts])
    text = np.repeat(np.arange(len(texts)), counts)
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return text, offset, class_of[np.repeat(np.cumsum(sizes) - sizes, counts) + offset]


def spans(docs: np.ndarray, starts: np.ndarray, length: int) -> pd.DataFrame:
    """Bytes covered by windows, as few spans."""
    order = np.lexsort((starts, docs))
    docs, starts = docs[order], starts[order]
    first = np.ones(len(docs), bool)
    first[1:] = (docs[1:] != docs[:-1]) | (starts[1:] > starts[:-1] + 1)
    last = np.append(first[1:], True)[: len(docs)]
    return pd.DataFrame({"doc": docs[first], "low": starts[first], "high": starts[last] + length})


def in_shards(rows: DataFrame, work) -> DataFrame:
    """Apply ``work`` to lists of rows of about a shard's size, never cutting a (print, shard) group."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, last = [], 0, None
        for batch in batches:
            for key, group in batch.groupby(["print", "shard"], sort=False):
                if size > SHARD and key != last:
                    yield work(pd.concat(held, ignore_index=True))
                    held, size = [], 0
                held.append(group)
                size += int(group["data"].map(len).sum())
                last = key
        if held:
            yield work(pd.concat(held, ignore_index=True))

    ordered = rows.repartition("print", "shard").sortWithinPartitions("print", "shard")
    return ordered.mapInPandas(run, FOUND)


def search(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Repeats in one shard, and the sorted windows of representatives that other shards share.

    Spans in runs with copies have the run's print and content for a doc, and count from its start.
    """
    text, offset, classes = repeated_windows(rows["data"].tolist(), rows["n"].to_numpy(), length)
    repeated = np.bincount(classes)[classes] > 1
    docs, starts = rows["doc"].to_numpy()[text], rows["start"].to_numpy()[text] + offset
    single = (rows["copies"] == 1).to_numpy()[text]
    found, common = repeated & single, repeated & ~single & (rows["copy"] == 0).to_numpy()[text]
    within = spans(text[common], offset[common], length)
    run = within.pop("doc").to_numpy()
    out = [spans(docs[found], starts[found], length), within.assign(**{c: rows[c].to_numpy()[run] for c in ("print", "content")})]
    for i in np.flatnonzero(np.diff(rows["print"], prepend=rows["print"].iloc[0] - 1)).tolist():
        ranges, key = int(rows["shards"].iloc[i]), rows["print"].iloc[i]
        if ranges == 1:
            continue
        at = np.flatnonzero((rows["print"] == key).to_numpy()[text])
        at = at[np.unique(classes[at], return_index=True)[1]]
        hashes = np.array([xxhash.xxh3_64_intdigest(rows["data"].iat[t][o : o + length]) for t, o in zip(text[at], offset[at])], np.uint64)
        order = np.argsort(hashes)
        hashes, at = hashes[order], at[order]
        done = repeated[at]
        edges = np.array([(k << 64) // ranges for k in range(1, ranges)], np.uint64)
        cuts = [0, *np.searchsorted(hashes, edges).tolist(), len(at)]
        out.append(pd.DataFrame([
            {"print": key, "range": r, "hashes": hashes[a:b].tobytes(), "docs": docs[at[a:b]].tobytes(), "starts": np.where(done[a:b], -1, starts[at[a:b]]).tobytes()}
            for r, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]))
    names = [c.split()[0] for c in FOUND.split(", ")]
    whole = {c: "Int64" for c in names[:6]}
    return pd.concat([o.reindex(columns=names).astype(whole) for o in out]).astype({c: object for c in names[6:]}).replace({float("nan"): None})


def merge(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Windows of one range that several shards hold."""
    parts = [np.frombuffer(h, np.uint64) for h in rows["hashes"]]
    distinct, shards = np.unique(np.concatenate(parts), return_counts=True)
    found = [shards[np.searchsorted(distinct, p)] > 1 for p in parts]
    again = np.concatenate(found)
    docs, starts = (np.concatenate([np.frombuffer(x, np.int64) for x in rows[c]]) for c in ("docs", "starts"))
    again &= starts >= 0
    return spans(docs[again], starts[again], length)


def text_key(text: Column) -> Column:
    return F.xxhash64(text, F.octet_length(text))


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """(doc, low, high): spans of repeated bytes in ``texts`` (doc, text); they may overlap."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams = Grams(PIECE + 2 * length)
        for batch in batches:
            for part in pieces(zip(batch["doc"], batch["text"]), length):
                yield runs(part, grams, length)

    every = stored(texts.mapInPandas(find, RUNS), "window-runs")
    shared = stored(every.groupBy("print").agg(F.count("*").alias("c")).where("c > 1").select("print"), "shared-prints")
    joined = stored(every.join(shared, "print"), "shared-runs")

    place = F.struct("doc", "start", "n")
    contents = joined.groupBy("print", "content").agg(F.count("*").alias("copies"), F.min(place).alias("a"), F.max(place).alias("b"))
    two = F.posexplode(F.when(F.col("copies") > 1, F.array("a", "b")).otherwise(F.array("a"))).alias("copy", "r")
    contents = stored(contents.select("print", "content", "copies", two).select("print", "content", "copies", "copy", "r.*"), "run-contents")

    shards = contents.groupBy("print").agg(F.ceil(F.sum(F.col("n") + length) / SPLIT).alias("shards"))
    wanted = contents.join(shards, "print").groupBy("doc").agg(F.collect_list(F.struct("print", "content", "copies", "copy", "start", "n", "shards")).alias("r"))

    data = F.encode("text", "utf-8")
    distinct = texts.groupBy("doc").agg(F.first("text").alias("text"))
    cut = distinct.join(wanted, "doc").select("doc", data.alias("all"), F.explode("r").alias("r")).select(
        "doc", "r.*", F.substring("all", F.col("r.start").cast("int") + 1, (F.col("r.n") + length - 1).cast("int")).alias("data"))
    rows = cut.withColumn("shard", F.pmod("content", "shards"))
    found = stored(in_shards(rows, lambda r: search(r, length)), "shard-repeats")

    split = found.where("range is not null").select("print", "range", "hashes", "docs", "starts")
    merged = split.groupBy("print", "range").applyInPandas(lambda r: merge(r, length), SPANS)
    common = found.where("content is not null").select("print", "content", "low", "high")
    copied = joined.join(common, ["print", "content"]).select("doc", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))
    return copied.union(found.where("doc is not null").select("doc", "low", "high")).union(merged)


def with_repeats_cut(docs: DataFrame, text: str = "text", length: int = 200, decode: bool = False) -> DataFrame:
    """Adds ``repeats`` to each row: n_bytes, n_removed, n_spans and ``kept``, the remaining bytes.

    With ``decode`` they come as ``text`` instead, without characters of which only
    some bytes are left.  Texts are UTF-8 bytes; matches never cross texts, and all copies of a repeated
    string go.  A null or empty text has no bytes.  Texts and strings are told apart
    by 64-bit hashes.  Rows and other columns stay as they are; an existing column
    named ``repeats`` is replaced.
    """
    column = F.col(f"`{text}`")
    found = repeated_spans(docs.select(text_key(column).alias("doc"), column.alias("text")), length)
    key, held = free_name(docs, "text_key"), free_name(docs, "spans")
    by_text = stored(found.groupBy(F.col("doc").alias(key)).agg(F.collect_set(F.struct("low", "high")).alias(held)), "repeated-spans")

    last = "text" if decode else "kept"

    @F.pandas_udf(f"n_bytes long, n_removed long, n_spans long, {last} {'string' if decode else 'binary'}")
    def cut(texts: pd.Series, marks: pd.Series) -> pd.DataFrame:
        rows = []
        for t, found in zip(texts, marks):
            data, kept, at, n = (t or "").encode(), [], 0, 0
            for low, high in sorted((s["low"], s["high"]) for s in found) if found is not None else ():
                if low > at or n == 0:
                    kept.append(data[at:low])
                    n += 1
                at = max(at, high)
            kept.append(data[at:])
            rest = b"".join(kept)
            rows.append((len(data), len(data) - len(rest), n, rest.decode("utf-8", "ignore") if decode else rest))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", last])

    joined = docs.drop("repeats").withColumn(key, text_key(column)).join(by_text, key, "left")
    result = free_name(joined, "cut_text")
    return joined.withColumn(result, cut.asNondeterministic()(column, F.col(held))).withColumn("repeats", F.col(result)).drop(key, held, result)


def drop_repeats(docs: DataFrame, text: str = "text", length: int = 200) -> DataFrame:
    """Cut repeated strings from every text; documents that lose all their words go.

    Characters of which only some bytes are left are dropped.  Null texts stay null.
    """
    column = F.col(f"`{text}`")
    changed = F.col("repeats.n_removed") > 0
    whole = with_repeats_cut(docs.withColumnRenamed("repeats", earlier := free_name(docs, "own_repeats")), text, length, decode=True)
    rest = whole.withColumn(text, F.when(column.isNull(), column).otherwise(F.col("repeats.text")))
    return rest.where(~changed | column.rlike(r"[^\x20\x09-\x0D]")).drop("repeats").withColumnRenamed(earlier, "repeats")
