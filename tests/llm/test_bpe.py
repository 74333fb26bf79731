"""Streaming BPE against the tokenizers library and a whole-word reference."""

from __future__ import annotations

import os
import random
from itertools import chain

import pytest
from tokenizers import Tokenizer

from tripflow.llm.bpe import MergeList, StreamingTokenizer, encoded, encoded_and_decoded, round_trip


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def ours(path):
    with open(path, encoding="utf-8") as file:
        return StreamingTokenizer(file.read())


ODD = ["", "  ", "\n", "a\x1cb", "don't I'LL we've 's", "<|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>", "12345 3.14",
       "a" * 5000, "ab" * 3000 + " x", "the" * 4000, "!" * 777, "\x00 a", "in" * 700 + "g", "é e\N{COMBINING ACUTE ACCENT}",
       "\N{GREEK CAPITAL LETTER SIGMA}A\N{GREEK CAPITAL LETTER SIGMA}", "\N{GRINNING FACE}" * 3, "a\N{NO-BREAK SPACE}b\r\n\tc"]


def test_equals_the_library(ours, path):
    library = Tokenizer.from_file(path)
    rng = random.Random(5)
    long_words = ["".join(rng.choices(["the", "in", "g", "an", "d", "ing", "er", "s"], k=900)) for _ in range(8)]
    for text in ODD + long_words:
        ids = library.encode(text, add_special_tokens=False).ids
        assert [*chain.from_iterable(ours.encode(text))] == ids
        for step in (1, 7, 5000):
            pieces = ours.decode(ids[k:k + step] for k in range(0, len(ids), step))
            assert "".join(pieces) == library.decode(ids, skip_special_tokens=False)


def test_lookahead_is_sufficient():
    """Random small merge lists: the stream gives the tokens of the whole word."""
    rng = random.Random(11)
    for _ in range(60):
        tokens, merges = ["a", "b", "c"], []
        while len(merges) < 12:
            pair = (rng.choice(tokens), rng.choice(tokens))
            if "".join(pair) not in tokens:
                merges.append(pair)
                tokens.append("".join(pair))
        merge_list = MergeList({t: i for i, t in enumerate(tokens)}, merges)
        word = rng.choices("abc", k=3 * (merge_list.lookahead + 64))
        assert [*merge_list.tokens(iter(word))] == merge_list.merged(word)


def test_documents(spark, ours, path):
    rows = [(1, None, 5), (2, "", 5), (2, "Same same", 5), (2, "Same same", 5), (None, "x " * 9000, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = sorted((tuple(r) for r in encoded_and_decoded(docs, path).collect()), key=str)
    assert got == sorted(((i, *round_trip(t or "", ours)) for i, t, _ in rows), key=str)
    assert encoded_and_decoded(docs.limit(0), path).count() == 0
    assert sorted(len(r[0]) for r in docs.select(encoded("text", path)).collect()) == [0, 0, 2, 2, 9000]
