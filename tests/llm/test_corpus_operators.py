"""Corpus operators against plain versions of what they compute, on small odd tables."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlake.llm import decontamination, jaccard_join, lexicon, quality_rules, repeated_text, token_counts, token_files, warc
from orderlake.llm.bpe import default_path
from orderlake.llm.range_coder import decode_group, encode_group
from orderlake.llm.suffixes import suffix_array

SCHEMA = "doc_id long, text string, key string, digest int, hits string, spans int"


def made_up_texts() -> list[str | None]:
    """Random words with copies, near copies, shared passages, odd characters and a long text."""
    draw = random.Random(7)
    words = ["".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 8))) for _ in range(400)]
    say = lambda n: " ".join(draw.choice(words) for _ in range(n))
    base, passage = say(120), say(60)
    near = base.split()
    near[50] = "changed"
    return [
        None, "", "  \n\t", "one", "One  TWO three", "one two three", "a" * 450, "a" * 450, "é　ñ 日本語 <|endoftext|> \x00 \x85x",
        base, base, " ".join(near), " ".join(near[:118]), base.upper(), say(40) + " " + passage + " " + say(30), passage + say(90), say(8000), *(say(50) for _ in range(5)),
    ]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i if i != 3 else None, t, "k", i, "h", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[9]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_path())


def by_text(rows) -> dict:
    return {r["text"]: r for r in rows}


def test_token_counts_at_every_prefix_match_the_library(docs, texts, tokenizer):
    rows = token_counts.with_token_counts(docs, default_path(), budget=512).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert r["token_counts"]["n_tokens"] == len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids)


def test_bpe_round_trip(docs, tokenizer):
    for r in lexicon.with_bpe(docs, default_path(), lexicon_words=50).collect():
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["bpe"]["ids"], "<u4").tolist() == ids
        assert r["bpe"]["decoded"] == (r["text"] or "")


def test_token_files_round_trip(spark, docs, scratch, tokenizer):
    found = token_files.read_token_files(token_files.write_token_files(docs, f"file://{scratch}/t", default_path(), end_id=2))
    rows = sorted(found.collect(), key=lambda r: r["start"])
    wanted = sorted(docs.collect(), key=lambda r: -1 if r["doc_id"] is None else r["doc_id"])
    start = 0
    for r, w in zip(rows, wanted, strict=True):
        ids = tokenizer.encode(w["text"] or "", add_special_tokens=False).ids + [2]
        assert (r["start"], r["n_tokens"], np.frombuffer(r["ids"], "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_range_coder_finds_damage():
    ids = np.random.default_rng(1).zipf(1.3, 9000) % 50_000
    data = bytearray(encode_group(ids))
    assert (decode_group(bytes(data)) == ids).all()
    data[-3] ^= 1
    with pytest.raises(ValueError):
        decode_group(bytes(data))


@pytest.mark.parametrize("n", [0, 1, 255, 5000, 70_000])
def test_range_coder_round_trip(n):
    ids = np.random.default_rng(n).zipf(1.2, n) % 131_072
    assert decode_group(encode_group(ids)).tolist() == ids.tolist()


def test_range_coder_nears_the_entropy_in_little_memory():
    n = 400_000
    ids = np.random.default_rng(3).permutation(50_000)[np.random.default_rng(2).geometric(0.003, n)]
    share = np.unique(ids, return_counts=True)[1] / n
    tracemalloc.start()
    data = encode_group(ids)
    used = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert 8 * len(data) < 1.1 * n * -(share * np.log2(share)).sum()
    assert used < 60 * n
    assert (decode_group(data) == ids).all()


def test_contaminated_words(spark, docs, texts):
    items = [("b", " ".join(texts[14].split()[45:75])), ("a", "One two"), ("c", ""), ("d", None), ("a", "one TWO")]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {tuple(w[i : i + min(13, len(w))]): k for k, t in items if (w := words(t)) for i in range(max(1, len(w) - 12))}
    found = decontamination.with_contamination(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        w, hit, named = words(r["text"]), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    named.add(windows[tuple(w[i : i + n])])
        got = r["contamination"]
        assert (got["n_words"], got["n_hit"], got["items"]) == (len(w), len(hit), sorted(named))
        assert got["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(w))


@pytest.mark.parametrize("rounds", [0, 3])
def test_near_copies(docs, texts, monkeypatch, rounds):
    monkeypatch.setattr(jaccard_join, "HUB_ROUNDS", rounds)
    monkeypatch.setattr(jaccard_join, "PART_DOCUMENTS", 2)
    found = {(r["doc_id"], r["first"]) for r in jaccard_join.near_duplicate_groups(docs).collect()}
    group = {9: 9, 10: 9, 11: 9, 12: 9, 13: 9, 5: 4, 7: 6}
    assert found == {(None, None)} | {(i, group.get(i, i)) for i in range(len(texts)) if i != 3}


def test_one_near_copy_stays(docs, texts):
    kept = Counter(r["doc_id"] for r in jaccard_join.drop_near_duplicates(docs).collect())
    assert kept == Counter(i if i != 3 else None for i in range(len(texts)) if i not in (5, 7, 10, 11, 12, 13))


def test_only_blocks_of_the_same_documents_are_merged(spark):
    """The low 30 bits of the hashes of 49 and 250 have the same sum as those of 210 and 219."""
    pairs = {1: (49, 250), 2: (210, 219), 3: (49, 250)}
    rows = spark.createDataFrame([(k, n, n, 10) for k, p in pairs.items() for n in p], "key long, node long, root long, n long")
    assert {r["block"] for r in jaccard_join.complete_parts(rows).collect()} == {1, 2}
    wider = rows.select("key", F.explode(F.array("node", F.lit(0), F.lit(1000))).alias("node")).distinct()
    assert {r["key"] for r in jaccard_join.different_blocks(wider).collect()} == {1, 2}


@pytest.mark.parametrize("split", [250_000, 500])
def test_repeated_strings_go(docs, monkeypatch, split):
    monkeypatch.setattr(repeated_text, "SPLIT", split)
    rows = repeated_text.with_repeats_cut(docs).collect()
    data = [(r["text"] or "").encode() for r in rows]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    for r, d in zip(rows, data):
        gone = {k for i in range(len(d) - 199) if seen[d[i : i + 200]] > 1 for k in range(i, i + 200)}
        assert r["repeats"]["kept"] == bytes(b for i, b in enumerate(d) if i not in gone)
        assert r["repeats"]["n_spans"] == sum(i - 1 not in gone for i in gone)


def test_whole_copies_are_found_by_suffix_arrays(spark, monkeypatch):
    searched, in_shards = [], repeated_text.in_shards
    monkeypatch.setattr(repeated_text, "in_shards", lambda rows, work: searched.extend(rows.collect()) or in_shards(rows, work))
    text = " ".join(map(str, range(300)))
    rows = repeated_text.with_repeats_cut(spark.createDataFrame([(text,), (text,), (text,)], "text string")).collect()
    assert [r["repeats"]["n_removed"] for r in rows] == [len(text)] * 3
    assert searched and set(Counter(r["data"] for r in searched).values()) == {2}


def test_quality_counts(docs):
    for r in quality_rules.with_quality(docs).collect():
        w = (r["text"] or "").encode().split()
        windows = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        inside = {k for i in range(len(w) - 4) if windows[tuple(w[i : i + 5])] > 1 for k in range(i, i + 5)}
        q = r["quality"]
        assert (q["n_words"], q["n_repeat_words"]) == (len(w), len(inside))
        assert q["base_failed"] == (len(w) < 10 or 100 * len(inside) > 20 * len(w))


def test_suffix_array_sorts_suffixes():
    s = np.random.default_rng(0).integers(0, 3, 200)
    assert suffix_array(s).tolist() == sorted(range(200), key=lambda i: s[i:].tolist())


def test_archives_round_trip(spark, scratch):
    page = "<p>" + "x" * 200
    rows = [(1, "http://a/1", page), (2, "http://a/\n%", page), (3, None, None), (4, "u", "short"), (5, "u", "short")]
    listing = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"file://{scratch}/w")
    found = {r["record_id"]: r for r in warc.read_archives(listing, range_bytes=100).collect()}
    assert {k: (r["record_type"], r["refers_to"], r["target_uri"]) for k, r in found.items()} == {
        "1": ("response", None, rows[0][1]), "2": ("revisit", "1", rows[1][1]), "3": ("response", None, None),
        "4": ("response", None, "u"), "5": ("response", None, "u")}
    assert found["2"]["payload_bytes"] == len(page) and found["1"]["payload"] == page


def test_empty_tables(spark, docs):
    none = docs.where("false")
    items = spark.createDataFrame([], "item_id string, text string")
    assert jaccard_join.near_duplicate_groups(none).count() == 0
    assert repeated_text.with_repeats_cut(none).count() == 0
    assert lexicon.with_bpe(none, default_path()).count() == 0
    assert decontamination.with_contamination(docs, items).where("contamination.contaminated").count() == 0


def test_long_texts_are_encoded_in_slices_without_changing_ids():
    from tokenizers import Tokenizer

    from orderlake.llm.bpe import SLICE_CHARS, UnitEncoder, default_path, read_vocabulary, slices, vocabulary

    vocab = read_vocabulary(default_path())
    text = "  A word,\n\n and <|endoftext|> naïve 词 more\t " * (3 * SLICE_CHARS // 40)
    unbroken = "x1" * SLICE_CHARS
    assert len(list(slices(text))) > 2 and "".join(slices(text)) == text
    assert list(slices(None)) == list(slices("")) == []
    whole = Tokenizer.from_str(vocab)
    for t, ids in zip([text, "short", unbroken], UnitEncoder(vocabulary(vocab)).encode([text, "short", unbroken])):
        assert memoryview(ids).cast("I").tolist() == whole.encode(t, add_special_tokens=False).ids
