"""Fingerprints: equal texts, edits, neighbours over slices, and odd rows."""

from __future__ import annotations

import hashlib
import random

import pytest

from tripflow.llm.fingerprints import common_pieces, compare_with_neighbours, edited_text, fingerprint, likeness


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9))) for _ in range(n))


def test_common_pieces_is_the_longest_common_subsequence():
    def slow(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            new = [0]
            for j, y in enumerate(b):
                new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
            row = new
        return row[-1]

    rng = random.Random(3)
    for _ in range(200):
        a, b = ([rng.choice("abcd") for _ in range(rng.randint(0, 12))] for _ in range(2))
        assert common_pieces(a, b) == slow(a, b)


def test_likeness_follows_the_shared_part():
    text = words(1, 600)
    assert likeness(fingerprint(text), fingerprint(text)) == 1
    assert likeness(fingerprint(text), fingerprint(text.replace(text[1000:1010], "##", 1))) > 0.9
    assert 0.5 < likeness(fingerprint(text), fingerprint(edited_text(text, words(2, 600)))) < 0.85
    assert likeness(fingerprint(text), fingerprint(words(2, 600))) < 0.15
    assert likeness(fingerprint(""), fingerprint(None)) == 1
    assert likeness(fingerprint(""), fingerprint(text)) == 0
    assert likeness(fingerprint("wh " * 900), fingerprint(edited_text("wh " * 900, text))) > 0.4


@pytest.mark.parametrize("size", [0, 1, 2, 57])
def test_neighbours_match_a_plain_loop(spark, size):
    rows = [(i * 7, None if i % 11 == 5 else words(i, i % 13 * 9), "x") for i in range(size)]
    got = {r.doc_id: r for r in compare_with_neighbours(
        spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(3)).collect()}
    order = sorted(rows, reverse=True)
    assert len(got) == size
    for (doc_id, text, _), (_, following, _) in zip(order, order[1:] + order[:1]):
        text, following = text or "", following or ""
        edited = edited_text(text, following)
        row = got[doc_id]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (row.fingerprint, row.edited_fingerprint) == (fingerprint(text), fingerprint(edited))
        assert row.near_next == likeness(fingerprint(text), fingerprint(following))


def test_missing_and_repeated_ids_keep_every_row(spark):
    rows = [(None, "a b"), (None, "a b"), (4, "c d"), (4, "c d"), (4, None), (9, "")]
    got = compare_with_neighbours(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id is not None, r.doc_id or 0) for r in got.collect()) == [(False, 0)] * 2 + [(True, 4)] * 3 + [(True, 9)]
