"""Ranking windows of text, and searching each text once for all its copies."""

from __future__ import annotations

import numpy as np

from orderlake.llm import repeated_text
from orderlake.llm.suffixes import ranked_suffixes


def test_suffixes_are_ranked_as_far_as_asked():
    symbols = np.tile(np.random.default_rng(0).integers(0, 3, 150), 2)
    order, rank = ranked_suffixes(symbols, 1, 5)
    strings = [tuple(symbols[i : i + 5]) for i in range(len(symbols))]
    assert [strings[i] for i in order] == sorted(strings)
    assert len(set(zip(strings, rank.tolist()))) == len(set(strings)) == len(set(rank.tolist()))


def test_each_text_is_cut_once_for_all_its_copies(spark, monkeypatch):
    plans, in_shards = [], repeated_text.in_shards
    monkeypatch.setattr(repeated_text, "in_shards", lambda rows, work: plans.append(rows._jdf.queryExecution().optimizedPlan().toString()) or in_shards(rows, work))
    text = " ".join(map(str, range(300)))
    rows = repeated_text.with_repeats_cut(spark.createDataFrame([(text,), (text,)], "text string")).collect()
    assert [r["repeats"]["n_removed"] for r in rows] == [len(text)] * 2
    assert "first(data" not in plans[0]
