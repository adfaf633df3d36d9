"""Token counts at all prefixes of texts, against the tokenizers library."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

from orderlake.llm import bpe
from orderlake.llm.token_counts import PrefixCounter

#: Made up: contractions, white space, several scripts, a special string and long words.
TEXTS = [None, "", "they're we'll it's", "'re  'v ", " two  \n\n lines\t", "naïve 日本語の文章 ½x", "a<|endoftext|> b<|endoftext|>", "ab" * 40 + " " + "c" * 150, "12 345;;; --x"]


def test_tokens_of_all_prefixes_are_counted_together():
    tokenizer, counter = Tokenizer.from_file(bpe.default_path()), PrefixCounter(bpe.vocabulary(bpe.read_vocabulary(bpe.default_path())))
    for text, steps in zip(TEXTS, counter.texts(TEXTS), strict=True):
        counts = np.cumsum(np.frombuffer(steps, np.int8)).tolist()
        assert counts == [len(tokenizer.encode((text or "")[:n], add_special_tokens=False).ids) for n in range(1, len(text or "") + 1)]
