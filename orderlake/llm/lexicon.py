"""BPE through a compiled lexicon: a minimal acyclic transducer from words to token ids.

Frequent units of the corpus are compiled into an automaton whose words share
prefixes and suffixes.  Each transition carries how many lexicon words sort
before those that take it; the sum along a path is the word's number, which
leads to its token ids.  Workers map the compiled lexicon into memory and walk it
for many units at once; units it lacks are merged by BPE.
"""

from __future__ import annotations

import tempfile
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.bpe import UnitEncoder, read_vocabulary, slices, vocabulary
from orderlake.llm.frames import free_name, stored

#: Distinct units a task counts before it passes them on.
COUNTED_UNITS = 100_000


@dataclass(frozen=True)
class Lexicon:
    """The automaton as arrays: state 0 is the start, ``keys`` are state * 256 + byte in order."""

    keys: np.ndarray
    targets: np.ndarray
    skips: np.ndarray
    final: np.ndarray
    starts: np.ndarray
    ids: np.ndarray

    def mapped(self) -> Lexicon:
        """The same arrays in a memory-mapped file without a name, which goes when they do."""
        with tempfile.TemporaryFile() as file:
            parts = []
            for part in (self.keys, self.targets, self.skips, self.final, self.starts, self.ids):
                parts.append((part.dtype, file.tell(), part.size))
                file.write(part.tobytes() + bytes(-part.nbytes % 8 or 8))
            file.flush()
            return Lexicon(*(np.asarray(np.memmap(file, t, "r", at, (n,))) for t, at, n in parts))

    def find(self, words: list[bytes]) -> np.ndarray:
        """Each word's number in the lexicon, or -1."""
        sizes = np.array([len(w) for w in words], np.int64)
        letters = np.array(words, dtype=f"S{max(1, sizes.max(initial=0))}").view(np.uint8).reshape(len(words), -1)
        state = np.zeros(len(words), np.int64)
        number = np.zeros(len(words), np.int64)
        alive = np.full(len(words), len(self.keys) > 0)
        for i in range(letters.shape[1]):
            go = np.flatnonzero(alive & (sizes > i))
            if not len(go):
                break
            key = state[go] * 256 + letters[go, i]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[at] == key
            alive[go[~hit]] = False
            go, at = go[hit], at[hit]
            state[go] = self.targets[at]
            number[go] += self.skips[at]
        return np.where(alive & self.final[state], number, -1)

    def ids_of(self, numbers: np.ndarray) -> list[bytes]:
        """Token ids of the words with these numbers."""
        data = memoryview(self.ids)
        return [data[a:b].tobytes() for a, b in zip(self.starts[numbers].tolist(), self.starts[numbers + 1].tolist())]


def compile_lexicon(entries: dict[bytes, bytes]) -> Lexicon:
    """Build the minimal automaton for words with their ids (little-endian, 32 bits each).

    Words come in order, so everything off the newest word's path is finished
    and can be merged with an equal state at once.
    """
    words = sorted(w for w in entries if w)
    finished: dict[tuple, int] = {}
    states: list[tuple] = []

    def finish(state: tuple[bool, dict[int, int]]) -> int:
        frozen = (state[0], tuple(state[1].items()))
        if frozen not in finished:
            finished[frozen] = len(states)
            states.append(frozen)
        return finished[frozen]

    path: list[tuple[bool, dict[int, int]]] = [(False, {})]
    before = b""
    for word in [*words, b""]:
        same = next((i for i, (a, b) in enumerate(zip(before, word)) if a != b), min(len(before), len(word)))
        for i in range(len(before), same, -1):
            path[i - 1][1][before[i - 1]] = finish(path.pop())
        path += [(False, {}) for _ in range(len(word) - len(path) + 1)]
        if word:
            path[-1] = (True, path[-1][1])
        before = word
    root = finish(path[0])

    below = []
    for end, steps in states:
        below.append(end + sum(below[t] for _, t in steps))
    name = lambda s: 0 if s == root else s + 1
    rows = []
    for s, (end, steps) in enumerate(states):
        skip = int(end)
        for letter, target in steps:
            rows.append((name(s) * 256 + letter, name(target), skip))
            skip += below[target]
    table = np.array(sorted(rows), np.int64).reshape(-1, 3)
    final = np.zeros(len(states) + 1, bool)
    final[[name(s) for s, (end, _) in enumerate(states) if end]] = True
    return Lexicon(
        table[:, 0].copy(), table[:, 1].astype(np.int32), table[:, 2].astype(np.int32), final,
        np.cumsum([0, *(len(entries[w]) // 4 for w in words)]), np.frombuffer(b"".join(entries[w] for w in words), "<u4"),
    )


class LexiconEncoder(UnitEncoder):
    """Looks new units up in the lexicon first and merges those it lacks."""

    def __init__(self, vocab_text: str, lexicon: Lexicon):
        super().__init__(vocabulary(vocab_text))
        self.lexicon = lexicon.mapped()

    def learn(self, units: Iterable[str]) -> None:
        new = list(units)
        if not new:
            return
        numbers = self.lexicon.find([u.encode() for u in new])
        known = numbers >= 0
        self.cache.update(zip(compress(new, known.tolist()), self.lexicon.ids_of(numbers[known])))
        super().learn(compress(new, (~known).tolist()))

    def decode(self, ids: bytes) -> str:
        """The text of ids, special tokens included."""
        return b"".join(map(self.vocab.tokens.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


def frequent_units(docs: DataFrame, text: str, vocab_text, most: int) -> list[str]:
    """The most frequent units of all texts, ``most`` at most.

    Counts are combined in each task first.  Units are taken by levels of
    frequency, each about 5 % below the last, so only those taken reach Spark's driver.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        units = vocabulary(vocab_text.value).units
        counts: Counter[str] = Counter()
        for batch in batches:
            for part in (part for t in batch["text"] for part in slices(t)):
                counts.update(units(part))
                if len(counts) > COUNTED_UNITS:
                    yield pd.DataFrame(counts.items(), columns=["unit", "n"])
                    counts.clear()
        yield pd.DataFrame(counts.items(), columns=["unit", "n"]).astype({"unit": object, "n": "int64"})

    counts = docs.select(F.col(f"`{text}`").alias("text")).mapInPandas(count, "unit string, n long")
    counts = stored(counts.groupBy("unit").agg(F.sum("n").alias("n")), "unit-counts")
    level = F.floor(20 * F.log("n"))
    lowest, total = None, 0
    for row in sorted(counts.groupBy(level.alias("level")).agg(F.count("*").alias("units")).collect(), reverse=True):
        total += row["units"]
        if total > most:
            break
        lowest = row["level"]
    return [] if lowest is None else [row["unit"] for row in counts.where(level >= lowest).select("unit").collect()]


_encoders: dict[str, LexiconEncoder] = {}


def worker_encoder(key: str, vocab_text, lexicon) -> LexiconEncoder:
    """This worker's encoder for one run; both arguments are broadcasts, read at first use."""
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = LexiconEncoder(vocab_text.value, lexicon.value)
    return _encoders[key]


def with_bpe(docs: DataFrame, vocab_path: str, text: str = "text", lexicon_words: int = 50_000, decode: bool = True) -> DataFrame:
    """Adds ``bpe`` to each row: n_tokens, ids (little-endian unsigned 32-bit) and, unless left out, the decoded text.

    ``lexicon_words`` bounds the compiled lexicon, which holds the corpus's most
    frequent units.  Null and empty texts have no ids and decode to an empty text.
    Rows and other columns stay as they are; an existing column named ``bpe`` is
    replaced.
    """
    context = docs.sparkSession.sparkContext
    vocab_text = read_vocabulary(vocab_path)
    sent_text = context.broadcast(vocab_text)
    units = frequent_units(docs, text, sent_text, lexicon_words)
    encoder = UnitEncoder(vocabulary(vocab_text))
    encoder.learn(units)
    lexicon = context.broadcast(compile_lexicon({u.encode(): encoder.cache[u] for u in units}))
    key = uuid.uuid4().hex

    @F.pandas_udf("n_tokens long, ids binary" + ", decoded string" * decode)
    def encode(texts: pd.Series) -> pd.DataFrame:
        worker = worker_encoder(key, sent_text, lexicon)
        ids = worker.encode(texts)
        found = {"n_tokens": [len(i) // 4 for i in ids], "ids": ids}
        return pd.DataFrame(found | {"decoded": [worker.decode(i) for i in ids]} if decode else found)

    held = free_name(docs, "encoded")
    return docs.withColumn(held, encode.asNondeterministic()(F.col(f"`{text}`"))).withColumn("bpe", F.col(held)).drop(held)
