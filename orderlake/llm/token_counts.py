"""Exact token counts at every prefix of a text.

For each text the operator stores one signed byte per character: by how much
the token count changes when the prefix grows by that character.  Their
running sum is the exact count at every prefix, so truncation points and budget
questions are answered without encoding anything again.

Within a piece the counts come from a dynamic program over prefixes.  A
prefix's last token is the vocabulary entry ending there that BPE leaves apart
from the last token of the prefix before it; exactly one entry fits, and the
count is one more than at that earlier prefix.  Short pieces advance together,
one byte at a time.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, groupby

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.bpe import CACHE_UNITS, PIECE, UNIT, WHITE, Vocabulary, byte_sizes, read_vocabulary, vocabulary
from orderlake.llm.frames import free_name
from orderlake.llm.merges import Places

#: Bytes of a piece that is counted together with others.
SHORT = 32
#: Pairs of tokens that a worker remembers, at most.
PAIRS = 1 << 21
#: Characters of texts whose units are counted together, about.
TOGETHER = 1_500_000
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Pieces whose first two characters are two pieces when the third is cut off.
CONTRACTIONS = ("'re", "'ve", "'ll")

LEAD = regex.compile(f"[{WHITE}]*")


def changes(counts: list[int]) -> bytes:
    return bytes([(after - before) & 255 for before, after in zip([0, *counts], counts)])


class ShortPieces:
    """Changes of the token count in many short pieces at once."""

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        tokens = list(vocab.ids)
        sizes = np.array(list(map(len, tokens)))
        self.longest = int(sizes.max())
        self.ids = np.array(list(vocab.ids.values()), np.uint64)
        self.powers = np.cumprod(np.append(np.uint64(1), np.full(self.longest, BASE)))
        self.tokens = Places(self.sums(b"".join(tokens), sizes)[np.arange(len(tokens)), sizes])
        self.known = np.zeros(PAIRS, np.uint64)

    def sums(self, data: bytes, sizes: np.ndarray) -> np.ndarray:
        """Hashes of the prefixes of 0, 1, ... bytes of joined words."""
        letters = np.frombuffer(data + bytes(int(sizes.max())), np.uint8)
        starts = np.cumsum(sizes) - sizes
        sums = np.zeros((len(sizes), int(sizes.max()) + 1), np.uint64)
        for i in range(sums.shape[1] - 1):
            sums[:, i + 1] = sums[:, i] * BASE + letters[starts + i] + np.uint64(1)
        return sums

    def stay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether BPE keeps these neighbours apart; ``left`` is one more than an id, or 0 for the start."""
        pairs = (left << np.uint64(32) | right) + np.uint64(1)
        slots = (pairs * BASE >> np.uint64(40)).astype(np.int64) % PAIRS
        found = self.known[slots]
        new = np.flatnonzero(found >> np.uint64(1) != pairs)
        if len(new):
            some, first, back = np.unique(pairs[new], return_index=True, return_inverse=True)
            a, b = left[new[first]].astype(np.int64), right[new[first]].astype(np.int64)
            tokens = self.vocab.tokens
            words = [tokens[x - 1] + tokens[y] if x else tokens[y] for x, y in zip(a.tolist(), b.tolist())]
            ids, counts = self.vocab.merge_words(b"".join(words), np.array(list(map(len, words))))
            same = np.where(a > 0, (counts == 2) & (ids[np.cumsum(counts) - counts] == a - 1), counts == 1)
            answers = some << np.uint64(1) | same.astype(np.uint64)
            self.known[slots[new[first]]] = answers
            found[new] = answers[back]
        return (found & np.uint64(1)).astype(bool)

    def __call__(self, pieces: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each piece (of SHORT bytes at most) with the changes at each of its characters."""
        if not pieces:
            return
        pieces = sorted(pieces, key=len)
        text = "".join(pieces)
        sizes = byte_sizes(pieces, text.isascii())
        sums = self.sums(text.encode(), sizes)
        last, counts = np.zeros_like(sums), np.zeros(sums.shape, np.int16)
        for end in range(1, sums.shape[1]):
            rows = np.flatnonzero(sizes >= end)
            for length in range(min(end, self.longest), 0, -1):
                start = end - length
                token = self.tokens(sums[rows, end] - sums[rows, start] * self.powers[length])
                fits = np.flatnonzero(token < self.tokens.n)
                if not len(fits):
                    continue
                ids = self.ids[token[fits]]
                stay = self.stay(last[rows[fits], start], ids)
                done = rows[fits[stay]]
                last[done, end] = ids[stay] + np.uint64(1)
                counts[done, end] = counts[done, start] + 1
                rows = np.delete(rows, fits[stay])
                if not len(rows):
                    break
        steps, width = np.diff(counts, axis=1).astype(np.int8).tobytes(), sums.shape[1] - 1
        for i, (piece, size) in enumerate(zip(pieces, sizes.tolist())):
            if len(piece) == size:
                yield piece, steps[i * width : i * width + size]
            else:
                yield piece, changes(counts[i, np.cumsum(byte_sizes(list(piece), False))].tolist())


class PrefixCounter:
    """Counts tokens at every prefix of units, each distinct unit once."""

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        self.longest = max(map(len, vocab.ids))
        self.apart: dict[tuple[int, int], bool] = {}
        self.pieces: dict[bytes, tuple[list[int], list[int]]] = {}
        self.steps: dict[str, bytes] = {}
        self.short = ShortPieces(vocab)
        self.short_steps: dict[str, bytes] = {}
        self.special = tuple(vocab.special)

    def merge(self, word: bytes) -> list[int]:
        """BPE of a short word: join the best-ranked pair until none is left."""
        merges = self.vocab.merges
        ids = [self.vocab.ids[word[i : i + 1]] for i in range(len(word))]
        while len(ids) > 1:
            pairs = [merges[p] + (i,) for i, p in enumerate(zip(ids, ids[1:])) if p in merges]
            if not pairs:
                break
            _, new, at = min(pairs, key=lambda p: (p[0], p[2]))
            ids[at : at + 2] = [new]
        return ids

    def stays(self, left: int, right: int) -> bool:
        """Whether BPE keeps these neighbours as two tokens; -1 as left is the start."""
        known = self.apart.get((left, right))
        if known is None:
            tokens = self.vocab.tokens
            both = [right] if left < 0 else [left, right]
            known = self.merge(b"".join(tokens[t] for t in both)) == both
            self.apart[left, right] = known
        return known

    def piece(self, piece: bytes) -> list[int]:
        """Token counts of the piece's prefixes of 1, 2, ... bytes.

        Words share prefixes, so short ones start from the longest prefix that
        an earlier word left; long pieces keep theirs to themselves.
        """
        ids, apart, pieces = self.vocab.ids, self.apart, self.pieces
        size = len(piece)
        shared = size <= 24
        done = size if shared else 0
        while done and piece[:done] not in pieces:
            done -= 1
        last, counts = [-1], []
        if done:
            last, counts = pieces[piece[:done]]
            last, counts = last[: done + 1], counts[:done]
        for end in range(done + 1, size + 1):
            for start in range(max(0, end - self.longest), end):
                token = ids.get(piece[start:end])
                if token is not None:
                    pair = last[start], token
                    if apart[pair] if pair in apart else self.stays(*pair):
                        break
            last.append(token)
            counts.append(counts[start - 1] + 1 if start else 1)
        if shared:
            for end in range(done + 1, size + 1):
                pieces[piece[:end]] = last, counts
        return counts

    def characters(self, piece: str) -> list[int]:
        """Token counts of the piece's prefixes of 1, 2, ... characters."""
        data = piece.encode()
        counts = self.piece(data)
        if len(data) == len(piece):
            return list(counts)
        return [counts[end - 1] for end in np.cumsum([len(c.encode()) for c in piece]).tolist()]

    def unit(self, unit: str) -> list[int]:
        """Token counts at every prefix of a unit.

        White space that ends a prefix is one piece, whatever follows it in the
        unit; a cut contraction is an apostrophe and a letter.
        """
        counts: list[int] = []
        total = 0
        for piece in PIECE.findall(unit):
            own = self.characters(piece)
            if piece in CONTRACTIONS:
                own[1] = own[0] + 1
            counts += [total + c for c in own] if total else own
            total += own[-1]
        if unit[:2].isspace():
            lead = LEAD.match(unit)[0]
            counts[: len(lead)] = self.characters(lead)
        return counts

    def unit_steps(self, unit: str) -> bytes:
        """Changes of the count, one signed byte a character.

        A special string ends the unit it follows: prefixes that cut it are
        ordinary text, the whole of it is one token.
        """
        counts = self.unit(unit)
        for special in filter(unit.endswith, self.vocab.special):
            head = unit[: -len(special)]
            counts[-1] = (self.unit(head)[-1] if head else 0) + 1
        return changes(counts)

    def learn(self, units: Iterable[str]) -> None:
        """Count the tokens of units: those of short pieces together, others one by one."""
        split = {u: PIECE.findall(u) for u in units if not u[:2].isspace() and not u.endswith(self.special)}
        new = set(chain.from_iterable(split.values())).difference(self.short_steps, CONTRACTIONS)
        self.short_steps.update(self.short([p for p in new if len(p) <= SHORT and len(p.encode()) <= SHORT]))
        known = self.short_steps
        for unit in units:
            pieces = split.get(unit)
            whole = pieces is not None and all(p in known for p in pieces)
            self.steps[unit] = b"".join([known[p] for p in pieces]) if whole else self.unit_steps(unit)

    def units(self, text: str) -> list[str]:
        parts = self.vocab.sections(text)
        if len(parts) == 1 and text not in self.vocab.special:
            return UNIT.findall(text)
        units: list[str] = []
        joined = False
        for part in parts:
            if part in self.vocab.special:
                units[-1:] = [units[-1] + part] if units and not joined else [*units[-1:], part]
                joined = True
            else:
                units += UNIT.findall(part)
                joined = False
        return units

    def texts(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Changes of the token count at each character of each text; a null text has none."""
        texts = list(texts)
        known = self.steps
        for _, group in groupby(zip(texts, accumulate(len(t or "") for t in texts)), lambda t: t[1] // TOGETHER):
            split = [self.units(t) if t else [] for t, _ in group]
            self.learn(set().union(*split).difference(known))
            yield from [b"".join(map(known.__getitem__, units)) for units in split]
            if len(known) > 2 * CACHE_UNITS:
                known.clear()
            if len(self.pieces) > 2 * CACHE_UNITS:
                self.pieces.clear()
            if len(self.short_steps) > 4 * CACHE_UNITS:
                self.short_steps.clear()
            if len(self.apart) > 4 * CACHE_UNITS:
                self.apart.clear()


@functools.lru_cache(maxsize=2)
def prefix_counter(vocab_text: str) -> PrefixCounter:
    return PrefixCounter(vocabulary(vocab_text))


def count_at(steps: bytes, n_chars: int) -> int:
    """Tokens of the text's first ``n_chars`` characters."""
    return int(np.frombuffer(steps, np.int8)[:n_chars].sum(dtype=np.int64))


def longest_prefix(steps: bytes, budget: int) -> int:
    """Characters of the longest prefix with at most ``budget`` tokens."""
    counts = np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64)
    fits = np.flatnonzero(counts <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


def with_token_counts(docs: DataFrame, vocab_path: str, text: str = "text", budget: int = 512) -> DataFrame:
    """Adds ``token_counts`` to each row: n_bytes, n_tokens, over_limit, budget_chars, steps.

    ``budget_chars`` is where to cut the text so that at most ``budget`` tokens
    are left, ``steps`` the change of the count at each character.  Null and
    empty texts have 0 tokens.  Rows and other columns stay as they are; an
    existing column named ``token_counts`` is replaced.
    """
    vocab_text = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocab_path))
    schema = "n_bytes long, n_tokens long, over_limit boolean, budget_chars long, steps binary"

    @F.pandas_udf(schema)
    def count(texts: pd.Series) -> pd.DataFrame:
        counter = prefix_counter(vocab_text.value)
        steps = list(counter.texts(texts))
        n_tokens = [count_at(s, len(s)) for s in steps]
        return pd.DataFrame({
            "n_bytes": [len(t.encode()) if t else 0 for t in texts],
            "n_tokens": n_tokens,
            "over_limit": [n > budget for n in n_tokens],
            "budget_chars": [longest_prefix(s, budget) if n > budget else len(s) for s, n in zip(steps, n_tokens)],
            "steps": steps,
        })

    held = free_name(docs, "counts")
    return docs.withColumn(held, count.asNondeterministic()(F.col(f"`{text}`"))).withColumn("token_counts", F.col(held)).drop(held)
