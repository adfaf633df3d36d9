"""Encoding many words at once, against the tokenizers library."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderlake.llm import bpe

#: Made up: contractions, white space, several scripts, a special string and long words.
TEXTS = [None, "", "they're we'll it's", "'re  'v ", " two  \n\n lines\t", "naïve 日本語の文章 ½x", "a<|endoftext|> b<|endoftext|>", "ab" * 40 + " " + "c" * 150, "12 345;;; --x"]


@pytest.fixture(scope="module")
def vocab():
    return bpe.vocabulary(bpe.read_vocabulary(bpe.default_path()))


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(bpe.default_path())


def random_words(n: int) -> list[str]:
    draw = random.Random(3)
    return ["".join(draw.choice("etaoinshrdlu") for _ in range(draw.randint(1, 14))) for _ in range(n)]


def test_words_are_merged_together(vocab, tokenizer):
    words = [*random_words(3000), "", "é日本", "z" * 70]
    ids, counts = vocab.merge_words("".join(words).encode(), np.array([len(w.encode()) for w in words]))
    found = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert found == [tokenizer.encode(w, add_special_tokens=False).ids for w in words]


def test_common_units_need_no_tokenizer(vocab, tokenizer):
    encoder = bpe.UnitEncoder(vocab)
    texts = [t for t in TEXTS if t is None or len(t) < 100]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids
    assert "tokenizer" not in vars(encoder)
