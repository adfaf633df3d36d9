"""Document quality learned from preference pairs (Bradley-Terry).

A document's worth is a linear score of its text features.  The chance that one
document is preferred to another is the logistic function of the difference of
their scores, so the weights come from logistic loss on feature differences of
all (good, bad) pairs.  A quantile of the training scores then separates good from
bad, at the share of bad documents seen in training.

The model is fitted on all labelled documents, in passes over their features that
Spark adds up; scoring reads every whole text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.frames import free_name, stored

#: Marks whose share of the text is a feature each.
MARKS = ".,;:!?#*$%&|<>@/(){}=_-'\"\n"

#: Raw scores are told apart up to this size, in bins this wide while fitting and for the cut.
REACH, BIN, FINE_BIN = 50, 0.25, 0.001


def features(text: str | None) -> np.ndarray:
    """Fixed-length numbers that describe a whole text; a null text counts as empty."""
    text = text or ""
    words = text.split()
    counts = Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]
    n_chars, n_words, n_lines = max(1, len(text)), max(1, len(words)), max(1, len(lines))
    shape = [
        np.log1p(len(words)), np.log1p(len(lines)), len(text) / n_words / 10,
        len(counts) / n_words, max(counts.values(), default=0) / n_words, len(set(lines)) / n_lines,
        np.log1p(n_words / n_lines), float(len(words) < 10), float(len(words) < 30),
        sum(map(text.count, "0123456789")) / n_chars,
        sum(1 for w in words if w[:1].isupper()) / n_words,
        sum(1 for w in words if not w[-1].isalnum()) / n_words,
    ]
    marks = [min(1.0, 20 * text.count(m) / n_chars) for m in MARKS]
    return np.array(shape + marks)


@dataclass(frozen=True)
class PairwiseRanking:
    """Weights of a linear score and the score that parts good from bad."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float
    spread: float
    threshold: float

    def raw(self, x: np.ndarray) -> np.ndarray:
        return expand((x - self.centre) / self.scale) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 that reach ``threshold`` where the raw score reaches the cut."""
        shift = np.log(self.threshold / (1 - self.threshold))
        z = (self.raw(x) - self.cut) / self.spread + shift
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def expand(z: np.ndarray) -> np.ndarray:
    """Standardised features, clipped, with their squares: good texts often lie in the middle."""
    z = np.clip(z, -4, 4)
    return np.hstack([z, z * z / 4])


def total(rows: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``measure(x, good)``, a flat array of fixed length, summed over all rows: in each task first, then in a tree."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = sum(measure(np.frombuffer(b"".join(b["x"])).reshape(len(b), -1), b["good"].to_numpy(bool)) for b in batches if len(b))
        if np.ndim(held):
            yield pd.DataFrame({"held": [held.astype(float).tobytes()]})

    parts = rows.mapInPandas(add, "held binary").rdd.map(lambda r: np.frombuffer(r["held"]))
    return parts.treeAggregate(0.0, lambda a, b: a + b, lambda a, b: a + b)


def bins(raw: np.ndarray, width: float) -> np.ndarray:
    """Numbers from 0 of the bins that raw scores fall into; those beyond REACH count as REACH."""
    return np.rint((np.clip(raw, -REACH, REACH) + REACH) / width).astype(int)


def fit(rows: DataFrame, threshold: float = 0.3, rounds: int = 30) -> PairwiseRanking:
    """Fit on every row of ``x`` (features as bytes) and ``good``, over all (good, bad) pairs.

    The chance that a good row loses to a bad one depends on their scores alone, so
    counts and feature sums by bins of the score stand for all pairs.  Each round
    takes one of Newton's steps, halved while it doesn't lower the loss.

    With no good or no bad rows there is nothing to prefer: every weight is 0 and
    every text gets the score ``threshold``.
    """
    width = len(features(""))
    sums = total(rows, lambda x, good: np.concatenate([[len(x), good.sum()], x.sum(0)])) + np.zeros(width + 2)
    n, n_good = sums[:2]
    centre = sums[2:] / max(1, n)
    scale = np.sqrt((total(rows, lambda x, good: ((x - centre) ** 2).sum(0)) + np.zeros(width)) / max(1, n)) + 1e-6
    weights = np.zeros(2 * width)
    if not 0 < n_good < n:
        return PairwiseRanking(centre, scale, weights, 0.0, 1.0, threshold)

    at = np.arange(-REACH, REACH + BIN / 2, BIN)
    lose = 1 / (1 + np.exp(np.clip(at[:, None] - at, -30, 30)))  # good ones by row, bad ones by column
    bend = lose * (1 - lose)
    sizes = np.array([n - n_good, n_good])
    move, loss = np.zeros_like(weights), np.inf
    for _ in range(rounds):
        trial = weights + move

        def tally(x: np.ndarray, good: np.ndarray, trial: np.ndarray = trial) -> np.ndarray:
            z = expand((x - centre) / scale)
            found, held = bins(z @ trial, BIN) + len(at) * good, np.zeros((2 * len(at), 1 + z.shape[1]))
            np.add.at(held, found, np.hstack([np.ones((len(z), 1)), z]))
            return held.ravel()

        bad, good = total(rows, tally).reshape(2, len(at), -1) / sizes[:, None, None]
        now = good[:, 0] @ -np.log(1 - lose) @ bad[:, 0] + 0.0005 * trial @ trial
        if now > loss:
            move = move / 2
            continue
        weights, gain, loss = trial, loss - now, now
        if gain < 1e-6:
            break
        slope = 0.001 * weights + (good[:, 0] @ lose) @ bad[:, 1:] - (lose @ bad[:, 0]) @ good[:, 1:]
        share = np.concatenate([good[:, 0] @ bend, bend @ bad[:, 0]]) / np.repeat(sizes, len(at))

        def curve(x: np.ndarray, good: np.ndarray, weights: np.ndarray = weights, share: np.ndarray = share) -> np.ndarray:
            z = expand((x - centre) / scale)
            return (z.T @ (z * share[bins(z @ weights, BIN) + len(at) * good][:, None])).ravel()

        both = good[:, 1:].T @ bend @ bad[:, 1:]
        move = -np.linalg.solve(total(rows, curve).reshape(both.shape) - both - both.T + 0.001 * np.eye(len(both)), slope)

    fine = np.arange(-REACH, REACH + FINE_BIN / 2, FINE_BIN)
    counts = total(rows, lambda x, good: np.bincount(bins(expand((x - centre) / scale) @ weights, FINE_BIN), minlength=len(fine)))
    below, above = fine[np.searchsorted(np.cumsum(counts), [n - n_good, n - n_good + 1])]
    cut = below + (above - below) * n_good / n
    mean = counts @ fine / n
    return PairwiseRanking(centre, scale, weights, float(cut), float(np.sqrt(counts @ (fine - mean) ** 2 / n) + 1e-6), threshold)


def train(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", threshold: float = 0.3,
) -> PairwiseRanking:
    """Fit on all labelled documents.

    The label 1 is good, others are bad; rows without a label are left out.
    Features are taken before labels are joined, so that no text is shuffled.
    """
    known = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("key"), (F.col(label) == 1).alias("good"))

    @F.pandas_udf("binary")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t).tobytes() for t in texts], dtype=object)

    rows = docs.select(F.col(key).alias("key"), measure(F.col(text)).alias("x")).join(known, "key")
    return fit(stored(rows.select("x", "good"), "quality-features"), threshold)


def with_quality_score(docs: DataFrame, model: PairwiseRanking, text: str = "text") -> DataFrame:
    """Adds ``quality_score`` (0 to 1, higher is better) and ``is_good`` to each row.

    Null and empty texts are scored like any other.  Existing columns of these
    names are replaced.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype=float)
        return pd.Series(model.score(np.array([features(t) for t in texts])))

    held = free_name(docs, "score")
    scored = docs.withColumn(held, score.asNondeterministic()(F.col(f"`{text}`")))
    return scored.withColumns({"quality_score": F.col(held), "is_good": F.col(held) >= model.threshold}).drop(held)
