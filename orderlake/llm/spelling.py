"""Groups spelling variants of a corpus: words one edit apart, each led to its most frequent form.

Two words of one edit's difference share the first or the second half of the
shorter one.  So each word goes to the shards of its halves, and every shard
searches its own words: it matches one half exactly in a bidirectional FM-index
of the shard's delimited words, then extends across the other half, allowing one
replaced or inserted letter.
"""

from __future__ import annotations

import math
import string

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.frames import stored
from orderlake.llm.suffixes import suffix_array

#: Words of one shard, about.  Its index takes some 100 bytes a letter for each letter of the alphabet used.
SHARD_WORDS = 8_000
#: Between words in an index; sorts before every letter.
MARK = " "


def word_counts(docs: DataFrame, text: str = "text", least_length: int = 6, least_count: int = 5) -> DataFrame:
    """(word, n): runs of Latin letters in all texts with A-Z in lower case, of enough letters and occurrences.  Null has none."""
    lower = F.translate(F.col(f"`{text}`"), string.ascii_uppercase, string.ascii_lowercase)
    runs = F.regexp_extract_all(lower, F.lit(r"[a-zÀ-ÿ]{%d,}" % least_length), 0)
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


class Intervals:
    """Where patterns occur: suffix ranks ``low`` up to ``low + size``, and from ``back`` on among the reversed text's suffixes."""

    def __init__(self, low: np.ndarray, back: np.ndarray, size: np.ndarray):
        self.low, self.back, self.size = low, back, size

    def __getitem__(self, at: np.ndarray) -> Intervals:
        return Intervals(self.low[at], self.back[at], self.size[at])

    def turned(self) -> Intervals:
        return Intervals(self.back, self.low, self.size)


class Side:
    """Extends patterns to the left in one direction of reading."""

    def __init__(self, symbols: np.ndarray, letters: int):
        self.order = suffix_array(symbols)
        before = symbols[self.order - 1]
        self.seen = np.zeros((len(symbols) + 1, letters), np.int32)
        self.seen[np.arange(1, len(symbols) + 1), before] = 1
        np.cumsum(self.seen, axis=0, out=self.seen)
        self.first = np.concatenate([[0], np.cumsum(self.seen[-1])[:-1]])

    def counts(self, at: Intervals) -> np.ndarray:
        """How often each letter precedes each pattern."""
        return self.seen[at.low + at.size] - self.seen[at.low]

    def extend(self, at: Intervals, letter: np.ndarray, counts: np.ndarray) -> Intervals:
        rows = np.arange(len(letter))
        smaller = np.cumsum(counts, axis=1)[rows, letter] - counts[rows, letter]
        return Intervals(self.first[letter] + self.seen[at.low, letter], at.back + smaller, counts[rows, letter])


class WordIndex:
    """Bidirectional FM-index of distinct words, set between marks."""

    def __init__(self, words: list[str]):
        text = np.frombuffer((MARK + MARK.join(words) + MARK).encode("utf-32-le"), np.uint32)
        letters, self.symbols = np.unique(text, return_inverse=True)
        self.starts = np.flatnonzero(self.symbols == 0)
        self.lengths = np.diff(self.starts) - 1
        self.left, self.right = Side(self.symbols, len(letters)), Side(self.symbols[::-1], len(letters))

    def near(self, queries: np.ndarray, first_half: bool) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, word): indexed words that are a query with one letter replaced or inserted past its exact half.

        Read from the border between its halves, a query has an exact part and a
        free part, each ended by a mark.  When the first half is exact, the free
        part is read to the right, else to the left.
        """
        if not len(queries):
            return queries, queries
        begin, n = self.starts[queries], self.lengths[queries]
        step = 1 if first_half else -1
        border = begin + n // 2 + (1 if first_half else 0)  # first letter of the free part
        end = np.where(first_half, begin + n + 1, begin)  # its mark
        exact, free = (self.left, self.right) if first_half else (self.right, self.left)

        total = np.full(len(queries), len(self.symbols))
        at = Intervals(np.zeros_like(total), np.zeros_like(total), total)
        reach, far = border - step, np.where(first_half, begin, begin + n + 1)
        while len(some := np.flatnonzero((far - reach) * step <= 0)):
            now = at[some]
            now = exact.extend(now, self.symbols[reach[some]], exact.counts(now))
            at.low[some], at.back[some], at.size[some] = now.low, now.back, now.size
            reach = reach - step

        at, who, place, changed = at.turned(), np.arange(len(queries)), border.copy(), []
        while len(who):
            counts = free.counts(at)
            other = counts.copy()
            other[:, 0] = 0  # a mark is neither inserted nor put in a letter's place
            row, letter = np.nonzero(other)
            wider = free.extend(at[row], letter, counts[row])
            changed.append((who[row], place[row], wider))
            put = (letter != self.symbols[place[row]]) & (place[row] != end[who[row]])
            changed.append((who[row][put], place[row][put] + step, wider[put]))
            at = free.extend(at, self.symbols[place], counts)
            on = place != end[who]
            at, who, place = at[on], who[on], place[on] + step

        who, place = (np.concatenate([c[i] for c in changed]) for i in (0, 1))
        at = Intervals(*(np.concatenate([getattr(c[2], k) for c in changed]) for k in ("low", "back", "size")))
        found = []
        while len(who):
            at = free.extend(at, self.symbols[place], free.counts(at))
            done = (at.size > 0) & (place == end[who])
            found.append(np.stack([who[done], (at.back if first_half else at.low)[done]]))
            on = (at.size > 0) & ~done
            at, who, place = at[on], who[on], place[on] + step
        who, rank = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)
        pairs = np.unique(np.stack([queries[who], np.searchsorted(self.starts, self.left.order[rank])]), axis=1)
        return pairs[0], pairs[1]


def near_in_shard(shard: pd.DataFrame) -> pd.DataFrame:
    """Near pairs among a shard's rows (word, n, first_half, query), each in both directions."""
    words = shard.drop_duplicates("word")
    index, n = WordIndex(words["word"].tolist()), words["n"].to_numpy()
    place = pd.Series(np.arange(len(words)), words["word"])
    word, found = words["word"].to_numpy(), []
    for first_half in (True, False):
        asked = shard.loc[shard["query"] & (shard["first_half"] == first_half), "word"]
        a, b = index.near(place[asked].to_numpy(np.int64), first_half)
        if not first_half:  # the other search has those that share the first half, too
            new = np.array([x[: len(x) // 2] != y[: len(x) // 2] for x, y in zip(word[a], word[b])], bool)
            a, b = a[new], b[new]
        found.append((a, b))
        longer = index.lengths[b] > index.lengths[a]
        found.append((b[longer], a[longer]))
    a, b = (np.concatenate([f[i] for f in found]) for i in (0, 1))
    return pd.DataFrame({"word": word[a], "near": word[b], "near_n": n[b]})


def near_words(counts: DataFrame) -> DataFrame:
    """(word, near, near_n) for every two words of ``counts`` (word, n) that are one inserted, deleted or replaced letter apart.

    ``counts`` has each word once, of two letters at least.
    """
    word, n = F.col("word"), F.length("word")
    rest = n - F.floor(n / 2)
    halves = [  # a word's own halves, and those of a word one letter shorter
        (True, F.left(word, F.floor(n / 2)), True), (True, F.left(word, rest - 1), False),
        (False, F.right(word, rest), True), (False, F.right(word, F.floor(n / 2)), False)]
    each = F.explode(F.array(*(F.struct(F.lit(a).alias("first_half"), b.alias("half"), F.lit(c).alias("query")) for a, b, c in halves)))
    rows = counts.select("word", "n", each.alias("h")).select("word", "n", "h.*")
    rows = rows.where(F.col("query") | (F.col("first_half") == (n % 2 == 0)))  # the others have the same half again
    shards = 3 * counts.count() // SHARD_WORDS + 1
    tasks = min(shards, max(shards // 8, 2 * counts.sparkSession.sparkContext.defaultParallelism))
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("first_half", "half"), F.lit(shards))).repartition(tasks, "shard")
    return dealt.groupBy("shard").applyInPandas(near_in_shard, "word string, near string, near_n long")


def variant_groups(counts: DataFrame, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each row of ``counts`` (word, n).

    ``form`` is the most frequent of a word's near words, if it is at least ``ratio``
    (2 or more) times as frequent as the word, else null; of equally frequent ones
    the first in code-point order.  ``root`` is where forms lead in the end, the
    word itself if it has none.  An empty table has no groups.
    """
    counts = stored(counts, "word-counts")
    best = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    near = counts.join(best, "word", "left").withColumn("form_n", -F.col("best.col1"))
    led = F.col("form_n") >= ratio * F.col("n")
    rows = stored(near.select(
        "word", F.when(led, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(led, F.col("form_n")).alias("form_n")), "forms")

    roots = rows.where("form is not null").select("word", F.col("form").alias("root"))
    most = counts.agg(F.max("n")).first()[0] or 1
    for _ in range(int(math.log(most, ratio)).bit_length()):  # each step is ratio times as frequent, and each round doubles the steps
        roots = stored(roots, "roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
