"""Aligned tokens against the definition, with the tokenizers' own encodings."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tripflow.llm.alignment import align_tokenizers, linked_tokens

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def spans(pieces):
    ends = [sum(map(len, pieces[:k + 1])) for k in range(len(pieces))]
    return list(zip([0, *ends], ends))


def by_definition(rows):
    """Compares every token with every other."""
    import sentencepiece

    a_side = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    # The letters that stand for bytes come in the order of the bytes they name, printable ones first.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    value = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    assert set(value) == set(ByteLevel.alphabet())
    documents, counts = [], Counter()
    for doc_id, text in rows:
        a = a_side.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        pieces = ([bytes(value[c] for c in a_side.id_to_token(i)) for i in a],
                  [bytes([int(b_side.id_to_piece(i)[1:-1], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode() for i in b])
        if not text or any(b"".join(p) != f" {text}".encode() for p in pieces):
            documents.append((doc_id, [], [], [], ""))
            continue
        of_a, of_b = map(spans, pieces)
        links = [(i, j) for i, x in enumerate(of_a) for j, y in enumerate(of_b) if x[0] < y[1] and y[0] < x[1]]
        shared = sorted({e for _, e in of_a} & {e for _, e in of_b})
        inside = lambda side, ids, start, end: ",".join(str(ids[k]) for k, s in enumerate(side) if start < s[1] <= end)
        groups = ";".join(f"{inside(of_a, a, s, e)}|{inside(of_b, b, s, e)}" for s, e in zip([0, *shared], shared))
        pairs = [(a[i], b[j]) for i, j in links]
        counts.update(pairs)
        documents.append((doc_id, a, b, pairs, groups))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return sorted([(doc_id, len(a), len(b), groups.count(";") + 1 if groups else 0, len(pairs), sum(counts[p] == best[p[1]] for p in pairs),
                    sum(counts[p] for p in pairs), hashlib.sha256(groups.encode()).hexdigest() if groups else "")
                   for doc_id, a, b, pairs, groups in documents], key=str)


@pytest.mark.parametrize("table_pairs", [1 << 22, 150])
def test_equals_the_definition(spark, table_pairs):
    """Few counts in a table make several passes."""
    rng = random.Random(3)
    words = "the of antidisestablishmentarianism naïve Straße don't 12345 ... <|endoftext|> </s> <0x41> \U0001f600 中文 x_y=z;".split(" ")
    words += ["a\nb", "\n", "\t\t", "", "", "tokenization", "\r\n", "é", "'LL"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 40)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, " "), (103, "under▁score"), (104, " x "), (5, rows[5][1]), (5, "other"), (None, "no id")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_best int")
    found = align_tokenizers(docs, os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model"), table_pairs)
    assert sorted(map(tuple, found.collect()), key=str) == by_definition(rows)


def test_long_text_and_no_documents(spark):
    files = os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model")
    long = spark.createDataFrame([(1, "a word or two " * 100_000)], "doc_id long, text string")
    row = align_tokenizers(long, *files).first()
    assert row.n_groups == row.n_links == row.n_a == 400_001
    assert align_tokenizers(long.limit(0), *files).count() == 0


def test_links_of_random_ends():
    rng = random.Random(8)
    for _ in range(300):
        length = rng.randrange(1, 60)
        a, b = (sorted({*rng.sample(range(1, length + 1), rng.randrange(length)), length}) for _ in range(2))
        starts = lambda ends: [0, *ends]
        want = [(i, j) for i, e in enumerate(a) for j, f in enumerate(b) if starts(a)[i] < f and starts(b)[j] < e]
        assert list(zip(*map(np.ndarray.tolist, linked_tokens(np.array(a), np.array(b))))) == want
