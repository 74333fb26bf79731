"""Memoised ids, token files and packing against the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tripflow.llm import tokenizing
from tripflow.llm.packing import WINDOW, non_negative_least_squares, pack_documents
from tripflow.llm.token_files import read_file, read_token_files, write_token_files
from tripflow.llm.tokenizing import IdEncoder, id_encoder

WORDS = ["the", "river", "walks", "Stone,", "it's", "x.", "##", "##,", "42", "<|endoftext|>", "\n", "", "\t", "\N{NO-BREAK SPACE}", "e\N{COMBINING ACUTE ACCENT}!"]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts(seed: int, count: int, longest: int) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice([" ", "", "\n"]).join(rng.choices(WORDS, k=rng.randint(0, longest))) for _ in range(count)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(name):
    library = Tokenizer.from_file(tokenizer_file(name))
    with open(tokenizer_file(name), encoding="utf-8") as file:
        encoder = id_encoder(file.read())
    for text, ids in zip(all_texts := texts(1, 5000, 9), encoder.encode(all_texts)):
        assert np.frombuffer(ids, encoder.dtype).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_known_words_are_not_asked_for_again(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_PIECES", 5)
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = IdEncoder(file.read())
    asked, ask = [], encoder._ask
    monkeypatch.setattr(encoder, "_ask", lambda pieces: asked.extend(pieces) or ask(pieces))
    for text in ("Stone the river walks.\nStone, walks", "Stone the river", "walks the river walks."):
        ids = np.frombuffer(encoder.encode([text])[0], encoder.dtype).tolist()
        assert ids == encoder.library.encode(text, add_special_tokens=False).ids
    # A word at the start of a line, or met again after the memory was full, is known.
    assert sorted(asked) == sorted([" Stone", " river", " the", " walks", ",", ".", ".\n", "Stone", "walks"])


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, i) for i, t in enumerate(texts(2, 150, 400))] + [(7000, "river walks " * 9000, 0), (7001, None, 0), (7002, "", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(3).cache()


def expected(docs, name: str) -> dict[int, np.ndarray]:
    library = Tokenizer.from_file(tokenizer_file(name))
    return {r.doc_id: np.array(library.encode(r.text or "", add_special_tokens=False).ids + [2], "<u4") for r in docs.collect()}


def test_token_files_round_trip(spark, docs, tmp_path):
    manifest, codec = write_token_files(docs, tokenizer_file("byte_bpe_50k.json"), str(tmp_path / "ids"))
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_token_files(manifest, codec).collect()}
    want, start = expected(docs, "byte_bpe_50k.json"), 0
    for doc_id in sorted(want):
        assert got[doc_id] == (start, len(want[doc_id]), zlib.crc32(want[doc_id].tobytes()))
        start += len(want[doc_id])
    path = manifest.orderBy("part").first().path
    (_, at, ids), = read_file(path, codec, only=3)
    assert at == len(want[0]) and (ids == want[3]).all()


def test_token_files_of_odd_tables(spark, tmp_path):
    path = tokenizer_file("byte_bpe_50k.json")
    rows = spark.createDataFrame([(None, "a"), (5, "b c"), (5, "b c"), (5, None)], "doc_id long, text string")
    got = sorted((r.start, r.doc_id, r.n_tokens) for r in read_token_files(*write_token_files(rows, path, str(tmp_path / "a"))).collect())
    assert [g[:2] for g in got][0] == (0, None) and [g[1] for g in got[1:]] == [5, 5, 5]
    assert sorted(g[2] for g in got) == [1, 2, 3, 3]
    assert read_token_files(*write_token_files(rows.limit(0), path, str(tmp_path / "b"))).count() == 0


def test_packing_covers_every_id_once(docs):
    want, pieces, sequences = expected(docs, "word_bpe_49k.json"), defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, tokenizer_file("word_bpe_49k.json")).collect():
        ids = want[r.doc_id][r.start:r.start + r.length]
        assert (len(ids), zlib.crc32(ids.tobytes()), len(want[r.doc_id])) == (r.length, r.ids_crc32, r.doc_tokens)
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for spans, size in [(p, len(want[i])) for i, p in pieces.items()] + [(s, None) for s in sequences.values()]:
        at = 0
        for start, length in sorted(spans):
            assert start == at
            at += length
        # A sequence is full or, at the end of a task, as long as a power of two.
        assert at == size if size else at == WINDOW or at & (at - 1) == 0
    assert pieces.keys() == want.keys()
    assert pack_documents(docs.limit(0), tokenizer_file("word_bpe_49k.json")).count() == 0


def test_least_squares_recovers_non_negative_weights():
    rng = np.random.default_rng(3)
    matrix = rng.random((12, 8))
    weights = np.array([0, 2, 0, 1.5, 0, 0, 3, 0])
    assert np.allclose(non_negative_least_squares(matrix, matrix @ weights), weights)
    assert (non_negative_least_squares(matrix, -np.ones(12)) == 0).all()
