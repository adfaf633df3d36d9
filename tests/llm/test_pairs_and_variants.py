"""Hard negatives, spelling variants and MinHash groups against plain versions of what they compute."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import hard_negatives, minhash, spelling
from orderlake.llm.jaccard_join import shingle_set
from orderlake.llm.workers import prepare

VECTORS = "vec_id long, embedding array<double>, label int, row string, found int"


@pytest.fixture(scope="module", autouse=True)
def ready(spark):
    prepare(spark)


def made_up_vectors() -> list[tuple]:
    """Random vectors of three labels with copies, ties, nulls, odd components and different lengths."""
    draw = random.Random(3)
    rows = [(i, [round(draw.uniform(-1, 1), 1) for _ in range(11)], i % 3) for i in range(150)]
    rows += [(i + 1000, rows[i][1], (i + 1) % 3) for i in range(40)]  # copies under another label
    rows += [(2000, None, 1), (2010, [0.5] * 11, None), (None, [0.5] * 11, 1), (2020, [math.nan] * 11, 1), (2030, [math.inf, 1.0], 2),
             (2040, [None, 1.0], 2), (2050, [1e300], 0), (2060, [], 0), (2070, [0.9, -0.9], 1), (2080, [70.0, 3.0], 1), rows[7]]
    return rows


def plain_negatives(rows: list[tuple]) -> set[tuple]:
    sound = lambda v: v is not None and all(x is not None and math.isfinite(x) and abs(x) < 1e6 for x in v)
    used = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows if i is not None and label is not None and sound(v)}
    found = set()
    for a, (label, v) in used.items():
        if a % 10:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(v, w)), i) for i, (_, w) in used.items() if i != a)
        for s, p in [(-s, p) for s, p in ranked if used[p][0] == label][:5]:
            hard = [(i, -n) for n, i in ranked if used[i][0] != label and 30 * s <= -100 * n <= 90 * s]
            found |= {(a, p, k + 1, i, s, n) for k, (i, n) in enumerate(hard[:10])}
    return found


@pytest.mark.parametrize("anchors, candidates", [(1024, 4096), (4, 20)])
def test_hard_negatives(spark, monkeypatch, anchors, candidates):
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors)
    monkeypatch.setattr(hard_negatives, "CANDIDATES", candidates)
    rows = made_up_vectors()
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], VECTORS)
    found = [tuple(r) for r in hard_negatives.mine(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) > 500
    assert set(found) == plain_negatives(rows)


def test_no_hard_negatives_in_an_empty_table(spark):
    table = spark.createDataFrame([], VECTORS)
    assert hard_negatives.mine(table, F.lit(True)).count() == 0
    alone = spark.createDataFrame([(1, [1.0], 1, "x", 1)], VECTORS)
    assert hard_negatives.mine(alone, F.lit(True)).count() == 0


def test_scores_are_inner_products():
    draw = np.random.default_rng(1)
    a, b = draw.integers(-300, 300, (5, 13)), draw.integers(-512, 512, (700, 16))
    assert (hard_negatives.scores(hard_negatives.subset_sums(a), hard_negatives.bit_planes(b, 10)) == b[:, :13] @ a.T).all()


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("shard", [8_000, 5])
def test_spelling_variants(spark, monkeypatch, shard):
    monkeypatch.setattr(spelling, "SHARD_WORDS", shard)
    draw = random.Random(5)
    words = {"".join(draw.choice("abÀ") for _ in range(draw.randint(6, 8))) for _ in range(120)} | {"colour", "color", "colours", "naïvely", "naively"}
    text = [w for w in sorted(words) for _ in range(draw.choice([1, 4, 5, 6, 30, 200, 1500]))]
    text += ["harbor"] * 300 + ["harbors"] * 40 + ["harborss"] * 6
    draw.shuffle(text)
    docs = [" ".join(text), "COLOURS-Colours_colours" * 3, None, "", "5 ÷ 7"]
    docs = spark.createDataFrame([(t, "w", 1) for t in docs], "text string, word string, n int")
    low = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    n = Counter(w for r in docs.collect() for w in re.findall("[A-Za-zÀ-ÿ]+", low(r["text"])))
    n = {w: c for w, c in n.items() if len(w) >= 6 and c >= 5}
    near = {w: [v for v in n if one_apart(w, v)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= 5 * n[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    rows = spelling.variant_groups(spelling.word_counts(docs)).collect()
    assert any(root(w) != form[w] for w in form)
    assert sorted(map(tuple, rows)) == sorted((w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n)


def test_no_spelling_variants_without_words(spark):
    docs = spark.createDataFrame([(None,), ("12",)], "text string")
    assert spelling.variant_groups(spelling.word_counts(docs)).count() == 0


def similar_texts() -> list[str | None]:
    """Random words with copies, chains of near copies and texts just under the threshold."""
    draw = random.Random(11)
    say = lambda n: [f"w{draw.randrange(3000)}" for _ in range(n)]
    texts = [None, "", " \n", "one", "ONE", "one two", "one two three", "One two\x0bthree", " ".join(say(9000))]
    for size in (12, 60, 300, 1500):
        text = say(size)
        for _ in range(6):
            texts.append(" ".join(text))
            text = [w if draw.random() > 0.05 else "new" + w for w in text]
    return texts + texts[9:12]


def test_minhash_groups(spark):
    texts = similar_texts()
    sets = [set(shingle_set(t, 2).tolist()) for t in texts]
    first = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            first[i] = min([first[i], *(first[k] for k, b in enumerate(sets) if a and 100 * len(a & b) >= 80 * len(a | b))])
    docs = spark.createDataFrame([(i, t, 1, "b") for i, t in enumerate(texts)], "doc_id long, text string, node int, bands string")
    rows = minhash.near_duplicate_groups(docs.repartition(3)).collect()
    assert sorted(map(tuple, rows)) == [(i, len(s), f) for i, (s, f) in enumerate(zip(sets, first))]


def test_minhash_groups_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b"), (None, None), (None, "c d")], "doc_id long, text string")
    assert sorted(map(str, minhash.near_duplicate_groups(docs).collect())) == sorted(
        f"Row(doc_id={k}, n_shingles={n}, first={f})" for k, n, f in [(None, 1, 3), (3, 1, 3), (3, 1, 3), (None, 0, None), (None, 1, None)])
    assert minhash.near_duplicate_groups(docs.where("false")).count() == 0


def test_hashes_rule_out_unlike_sets_only():
    """Of 200 made-up pairs of each similarity, those at the threshold share a band and pass; those well below don't pass."""
    draw, least = np.random.default_rng(2), minhash.least_matches(80)
    for shared, passes in ((160, True), (60, False)):
        for _ in range(200):
            sets = draw.integers(-(1 << 63), (1 << 63) - 1, 400 - shared + shared % 2)
            extra = (200 - shared) // 2
            a, b = sets[: shared + extra], np.concatenate([sets[:shared], sets[shared + extra : shared + 2 * extra]])
            hashes = np.stack([minhash.minimum_hashes(x) for x in (a, b)])
            keys, checked = minhash.band_keys(hashes), (hashes[:, minhash.BANDS * minhash.ROWS :] >> 8).astype(np.uint8)
            assert (len(minhash.likely(checked[0], checked[1:], least)[0]) == 1) == passes
            assert not passes or (keys[0] == keys[1]).any()
