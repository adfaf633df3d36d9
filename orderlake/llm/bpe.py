"""Byte-level BPE vocabularies: splitting texts into units and encoding each distinct unit once.

A unit is a run of white space with the run of other characters after it.
Byte-level BPE never joins a character with white space that follows it, so
the tokens of a text are those of its units, one after the other.  Words repeat,
so encoding distinct units and looking the rest up costs far less than
encoding whole texts, and memory stays bounded by the size of the unit cache.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct
from array import array
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, groupby

import numpy as np
import regex

from orderlake.llm.merges import Merges

#: The characters a tokenizer's ``\s`` matches.
WHITE = "\t-\r \x85\xa0  -     　"
UNIT = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
SLICE_END = re.compile(f"[^{WHITE}](?=[{WHITE}])")
SPACES = frozenset(re.findall(f"[{WHITE}]", "".join(map(chr, range(0x3001)))))

#: How byte-level BPE splits text before merging.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

SPECIAL_ID = struct.Struct("<I")

#: Longer units are merged by the tokenizer itself.
LONG_UNIT = 100

#: Characters of a text that are held as units at a time, about.
SLICE_CHARS = 250_000

#: Units kept in a worker's cache before it is emptied.
CACHE_UNITS = 120_000


def default_path(name: str = "byte_bpe_50k.json") -> str:
    """The vocabulary file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: printable
    Latin-1 characters stand for themselves, the others follow from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Tokens, merges and special strings of a byte-level BPE file."""

    def __init__(self, text: str):
        spec = json.loads(text)
        letters = byte_letters()
        self.text = text
        split, model = spec["pre_tokenizer"] or {}, spec["model"]
        #: Whether texts are split by PIECE and merged by rank alone.
        self.plain = (
            split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"] and not spec["normalizer"]
            and not any(model.get(k) for k in ("dropout", "ignore_merges", "continuing_subword_prefix", "end_of_word_suffix")))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.marker = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        plain = {k: i for k, i in spec["model"]["vocab"].items() if k not in self.special}
        self.ids = {bytes(letters[c] for c in k): i for k, i in plain.items()}
        self.plain = self.plain and all(bytes([b]) in self.ids for b in range(256))
        self.tokens: list[bytes] = [b""] * (1 + max([*self.ids.values(), *self.special.values()]))
        for b, i in self.ids.items():
            self.tokens[i] = b
        for s, i in self.special.items():
            self.tokens[i] = s.encode()

    @functools.cached_property
    def merges(self) -> dict[tuple[int, int], tuple[int, int]]:
        """Rank and resulting id of each pair of ids that may be merged."""
        model = json.loads(self.text)["model"]
        pairs = (pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"])
        ids = model["vocab"]
        return {(ids[left], ids[right]): (rank, ids[left + right]) for rank, (left, right) in enumerate(pairs)}

    @functools.cached_property
    def merge_words(self) -> Merges:
        """The same merges, for many words at once."""
        model = json.loads(self.text)["model"]
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        ids = model["vocab"]
        return Merges(
            np.array([(ids[left], ids[right]) for left, right in pairs], np.int64), np.array([ids[left + right] for left, right in pairs], np.int64),
            np.array([self.ids.get(bytes([b]), 0) for b in range(256)]))

    def sections(self, text: str) -> list[str]:
        """The text cut at special strings, which stand alone in the list."""
        if self.marker is None or not any(s in text for s in self.special):
            return [text]
        return [s for s in self.marker.split(text) if s]

    def units(self, text: str | None) -> list[str]:
        """Units of a text in order; a null text has none."""
        if not text:
            return []
        parts = self.sections(text)
        if len(parts) == 1 and text not in self.special:
            return UNIT.findall(text)
        return [u for s in parts for u in ([s] if s in self.special else UNIT.findall(s))]


def byte_sizes(parts: list[str], ascii: bool) -> np.ndarray:
    """UTF-8 bytes of each string; ``ascii`` says that all have only such characters."""
    return np.fromiter(map(len, parts if ascii else map(str.encode, parts)), np.int64, len(parts))


def slices(text: str | None) -> Iterator[str]:
    """The text in slices of about SLICE_CHARS, cut only where a unit ends and white space follows."""
    start, size = 0, len(text or "")
    while size - start > SLICE_CHARS:
        end = SLICE_END.search(text, start + SLICE_CHARS)
        if end is None:
            break
        yield text[start : end.end()]
        start = end.end()
    if size > start:
        yield text[start:]


@functools.lru_cache(maxsize=2)
def vocabulary(text: str) -> Vocabulary:
    """One parsed vocabulary per worker process."""
    return Vocabulary(text)


def read_vocabulary(path: str) -> str:
    """The file's text; jobs read it where they start and send it to the workers."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class UnitEncoder:
    """Ids of units, as little-endian unsigned 32-bit integers in bytes."""

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        self.lengths = np.array([len(t) for t in vocab.tokens])
        self.cache: dict[str, bytes] = {}

    @functools.cached_property
    def tokenizer(self):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self.vocab.text)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def merged(self, text: str) -> np.ndarray:
        """Ids of a text of short units without special strings."""
        if not self.vocab.plain:
            return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
        return self.vocab.merge_words(text.encode(), byte_sizes(PIECE.findall(text), text.isascii()))[0]

    def learn(self, units: Iterable[str]) -> None:
        """Encode units that the cache lacks.

        Short units that start with white space and end without it are encoded as
        one text and cut apart by the byte lengths of its tokens.
        """
        new = list(units)
        run = [u for u in new if u[0] in SPACES and u[-1] not in SPACES and len(u) <= LONG_UNIT]
        for i in range(0, len(run), 20_000):
            part = run[i : i + 20_000]
            text = "".join(part)
            ids = self.merged(text)
            cuts = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum(byte_sizes(part, text.isascii()))) + 1
            data, ends = ids.tobytes(), (4 * cuts).tolist()
            self.cache.update(zip(part, map(data.__getitem__, map(slice, [0, *ends], ends))))
        alone = [u for u in new if u not in self.cache]
        short = [u for u in alone if self.vocab.plain and len(u) <= LONG_UNIT and u not in self.vocab.special]
        if short:
            split, text = list(map(PIECE.findall, short)), "".join(short)
            ids, counts = self.vocab.merge_words(text.encode(), byte_sizes(list(chain(*split)), text.isascii()))
            data, ends = ids.tobytes(), (4 * np.cumsum(counts)[np.cumsum(list(map(len, split))) - 1]).tolist()
            self.cache.update(zip(short, map(data.__getitem__, map(slice, [0, *ends], ends))))
        self.cache.update((u, SPECIAL_ID.pack(i)) for u, i in self.vocab.special.items())
        others = [u for u in alone if u not in self.cache]
        if others:
            for u, e in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
                self.cache[u] = array("I", e.ids).tobytes()

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of whole texts; a null or empty text has none.

        About SLICE_CHARS are split into units at a time: several short texts together,
        or a slice of a long one.
        """
        texts = list(texts)
        done: list[bytes] = []
        for _, group in groupby(zip(texts, accumulate(len(t or "") for t in texts)), lambda t: t[1] // SLICE_CHARS):
            together = [t for t, _ in group]
            if len(together) > 1 and len(together[0] or "") <= SLICE_CHARS:
                done += self.encode_together(together)
            else:
                done += [b"".join(self.encode_together([part])[0] for part in slices(t)) for t in together]
        return done

    def encode_together(self, texts: list[str | None]) -> list[bytes]:
        """Ids of texts whose units are all held at once."""
        if len(self.cache) > CACHE_UNITS:
            self.cache.clear()
        split = [self.vocab.units(t) for t in texts]
        self.learn(u for u in set().union(*split) if u not in self.cache)
        return [b"".join(map(self.cache.__getitem__, units)) for units in split]


@functools.lru_cache(maxsize=2)
def unit_encoder(text: str) -> UnitEncoder:
    """One encoder, with its cache, per worker process."""
    return UnitEncoder(vocabulary(text))
