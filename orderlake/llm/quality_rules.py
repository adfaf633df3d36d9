"""Rules that reject texts made of repetition or too few words.

Repetition is measured on a suffix array over the words of each text.  Its
longest-common-prefix intervals are the maximal repeated word sequences; the
rules limit the share of words that their spans cover and the length of the
longest one.  Texts are taken in chunks of bounded size, one suffix array for
each chunk, in which words of different texts never match.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.frames import free_name
from orderlake.llm.suffixes import covered, longest_repeats, suffix_array

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
#: Words for one suffix array; a longer text gets its own.
CHUNK_WORDS = 1_000_000

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "repeat_share double, longest_repeat long, base_failed boolean, kept boolean"
)


def chunks(texts: list[str], most: int) -> Iterator[list[list[bytes]]]:
    """Words of the texts in lists of about ``most`` words."""
    part: list[list[bytes]] = []
    size = 0
    for text in texts:
        words = text.encode().split()
        if part and size + len(words) > most:
            yield part
            part, size = [], 0
        part.append(words)
        size += len(words)
    if part:
        yield part


def repetition(texts: list[list[bytes]], window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text: words in repeats of ``window`` words or more, and the longest repeat."""
    sizes = np.array([len(w) for w in texts], np.int64)
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    words = np.fromiter((numbers[w] for text in texts for w in text), np.int64, sizes.sum())
    owner = np.repeat(np.arange(len(texts)), sizes)
    symbols = owner * max(1, len(numbers)) + words
    repeats = longest_repeats(symbols, suffix_array(symbols))
    inside = np.bincount(owner[covered(repeats, window)], minlength=len(texts))
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, owner, repeats)
    return inside, longest


def line_repeats(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def with_quality(
    docs: DataFrame, text: str = "text", window: int = 5, least_words: int = 10,
    most_repeated: float = 0.2, longest_share: float = 0.1, longest_words: int = 50,
) -> DataFrame:
    """Adds ``quality`` to each row: counts, base_failed and the verdict ``kept``.

    A text fails the base rules with fewer than ``least_words`` words or more
    than ``most_repeated`` of them in repeats of ``window`` words.  It is kept if
    it passes them and its longest repeated sequence has at most
    ``longest_words`` words or ``longest_share`` of the text, whichever is more.
    A null text counts as empty and fails.  Rows and other columns stay as they
    are; an existing column named ``quality`` is replaced.
    """

    @F.pandas_udf(MEASURES)
    def measure(texts: pd.Series) -> pd.DataFrame:
        whole = ["" if t is None else t for t in texts]
        parts = [repetition(part, window) + ([len(w) for w in part],) for part in chunks(whole, CHUNK_WORDS)]
        repeated, longest, n_words = (np.concatenate([p[i] for p in parts] or [np.empty(0, int)]) for i in range(3))
        failed = (n_words < least_words) | (repeated > most_repeated * n_words + 1e-9)
        return pd.DataFrame({
            "n_words": n_words,
            "word_chars": [len(t) - sum(map(t.count, SPACES)) for t in whole],
            "n_symbols": [sum(map(t.count, SYMBOLS)) for t in whole],
            "n_dup_lines": [line_repeats(t) for t in whole],
            "n_repeat_words": repeated,
            "repeat_share": repeated / np.maximum(n_words, 1),
            "longest_repeat": longest,
            "base_failed": failed,
            "kept": ~failed & (longest <= np.maximum(longest_words, longest_share * n_words)),
        })

    held = free_name(docs, "measures")
    return docs.withColumn(held, measure.asNondeterministic()(F.col(f"`{text}`"))).withColumn("quality", F.col(held)).drop(held)
