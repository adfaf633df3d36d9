"""Language identification by words first, then by ever shorter character n-grams.

A known word is scored by its log frequency in each language.  A word the model
doesn't know is covered by its longest known character n-grams, down to single
letters.  A text's language is the one with the highest sum over its words.

The model is counted on a bounded sample of labelled texts and keeps the most
frequent words and n-grams, so its size is bounded too; texts are read whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.frames import bounded_sample, free_name

LETTERS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
LONGEST_GRAM = 4
#: Scored words a worker keeps before it starts over.
CACHE_WORDS = 300_000


def grams(word: str) -> Iterator[str]:
    """Character n-grams of a word between marks for its start and end."""
    word = f"<{word}>"
    for size in range(1, LONGEST_GRAM + 1):
        for i in range(len(word) - size + 1):
            yield word[i : i + size]


@dataclass
class LanguageModel:
    """Log frequencies: a row for each known word or n-gram, a column for each language."""

    languages: list[str]
    words: dict[str, int]
    pieces: dict[str, int]
    logs: np.ndarray
    cache: dict[str, np.ndarray] = field(default_factory=dict, repr=False)

    def backed_off(self, word: str) -> np.ndarray:
        """The mean over the word's positions of the longest known n-gram that starts there."""
        marked, found = f"<{word}>", []
        for i in range(len(marked) - 1):
            for size in range(LONGEST_GRAM, 0, -1):
                row = self.pieces.get(marked[i : i + size])
                if row is not None:
                    found.append(row)
                    break
        return self.logs[found].mean(0) if found else np.zeros(len(self.languages))

    def word(self, word: str) -> np.ndarray:
        row = self.words.get(word)
        return self.logs[row] if row is not None else self.backed_off(word)

    def predict(self, texts: Iterable[str | None]) -> tuple[list[str], list[float]]:
        """Language and its posterior for each text; ``und`` and 0 without a letter."""
        split = [LETTERS.findall(t.lower()) if t else [] for t in texts]
        if len(self.cache) > CACHE_WORDS:
            self.cache.clear()
        names, scores = [], []
        for words in split:
            if not self.languages or not any(c.isalpha() for w in words for c in w):  # fractions and the like are no letters
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            counts = Counter(words)
            for w in counts:
                if w not in self.cache:
                    self.cache[w] = self.word(w)
            total = np.fromiter(counts.values(), float, len(counts)) @ np.array([self.cache[w] for w in counts])
            chance = np.exp(total - total.max())
            best = int(total.argmax())
            names.append(self.languages[best])
            scores.append(float(chance[best] / chance.sum()))
        return names, scores


def train(
    labelled: DataFrame, text: str, language: str, key: Column,
    most_docs: int = 20_000, most_words: int = 50_000, most_grams: int = 50_000,
) -> LanguageModel:
    """Count words and n-grams by language in about ``most_docs`` texts at most.

    Rows without a text or a language are left out.  The ``most_words`` words and
    ``most_grams`` n-grams with the highest counts are known to the model.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    rows = bounded_sample(rows, key, most_docs).select(F.col(language).alias("language"), F.col(text).alias("text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for name, texts in batch.groupby("language")["text"]:
                words = Counter(w for t in texts for w in LETTERS.findall(t.lower()))
                parts: Counter[str] = Counter()
                for w, n in words.items():
                    for g in grams(w):
                        parts[g] += n
                out += [(name, True, w, n) for w, n in words.items()] + [(name, False, g, n) for g, n in parts.items()]
            yield pd.DataFrame(out, columns=["language", "whole", "part", "n"])

    counts = rows.mapInPandas(count, "language string, whole boolean, part string, n long")
    by_part = counts.groupBy("whole", "part", "language").agg(F.sum("n").alias("n")).groupBy("whole", "part").agg(
        F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("language", "n"))).alias("by"))
    by_part = by_part.checkpoint()
    known = [by_part.where(F.col("whole") == w).orderBy(F.desc("total"), "part").limit(n).collect()
             for w, n in ((True, most_words), (False, most_grams))]
    languages = sorted({name for part in known for row in part for name in row["by"]})
    logs = []
    for part in known:
        table = np.array([[row["by"].get(name, 0) for name in languages] for row in part], float).reshape(len(part), len(languages))
        logs.append(np.log((table + 0.5) / (table.sum(0) + 0.5 * len(part) + 1)))
    n_words = len(known[0])
    return LanguageModel(
        languages, {row["part"]: i for i, row in enumerate(known[0])},
        {row["part"]: n_words + i for i, row in enumerate(known[1])}, np.vstack(logs),
    )


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``lang_score`` (0 to 1) to each row.

    Null texts and texts without a letter get ``und`` and 0.  Existing columns of
    these names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("name string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = sent.value.predict(texts)
        return pd.DataFrame({"name": names, "score": scores})

    held = free_name(docs, "language")
    found = docs.withColumn(held, predict.asNondeterministic()(F.col(f"`{text}`")))
    return found.withColumns({"lang_pred": F.col(held)["name"], "lang_score": F.col(held)["score"]}).drop(held)
