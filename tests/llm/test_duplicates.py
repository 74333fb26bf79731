"""Near-duplicate groups, components and repeated lines against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tripflow.llm import near_dedup
from tripflow.llm.components import connected_components
from tripflow.llm.hashing import shingle_set
from tripflow.llm.near_dedup import joint_estimate, near_duplicates, sketch


def union(pairs, nodes):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_random_graphs_and_a_chain(spark):
    rng = random.Random(1)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(1000 + i, 1001 + i) for i in range(60)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    want = union(pairs, {x for p in pairs for x in p if p[0] != p[1]})
    assert got == {n: c for n, c in want.items() if n in got} and all(c == n for n, c in want.items() if n not in got)


def test_sketches_merge_and_estimate():
    rng = np.random.default_rng(5)
    a, b = (rng.integers(0, 1 << 63, 4000, dtype=np.uint64) for _ in range(2))
    b[:3000] = a[:3000]
    assert (np.maximum(sketch(a), sketch(b)) == sketch(np.union1d(a, b))).all()
    size = np.array([4000.0])
    assert abs(joint_estimate(sketch(a)[None], sketch(b)[None], size, size)[0] - 0.6) < 0.12


@pytest.mark.parametrize("cell", [2048, 7])
def test_groups_match_brute_force(spark, monkeypatch, cell):
    """A small cell makes groups meet in parts."""
    monkeypatch.setattr(near_dedup, "CELL", cell)
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for group in range(12):
        base = rng.choices(vocabulary, k=rng.randint(3, 120))
        for _ in range(rng.choice([1, 2, 9, 25])):
            words = [rng.choice(vocabulary) if rng.random() < 0.05 else w for w in base]
            rows.append((len(rows) * 2, rng.choice([" ", "\n", "  "]).join(words).title()))
    rows += [(900, None), (901, ""), (902, "solo"), (903, "SOLO"), (904, "a b"), (905, "b a")]
    sets = {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        sets[doc_id] = {*zip(words, words[1:])} if len(words) > 1 else {*words}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = union(pairs, sets)
    docs = spark.createDataFrame([(*r, 1) for r in [*rows, (None, "a b")]], "doc_id long, text string, component int")
    got = near_duplicates(docs, 2, 80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id is not None} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in sets}
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]


def test_similar_documents_behind_unrelated_ones(spark):
    """Every band of the first long text starts with a short text that has just the words deciding that band."""
    words = [f"w{i}" for i in range(100)]
    alone = {w: sketch(shingle_set(w, 1)) for w in words}
    first, second = words[:90], words[10:]
    whole = sketch(shingle_set(" ".join(first), 1))
    bands = [slice(at, at + near_dedup.ROWS) for at in range(0, near_dedup.REGISTERS, near_dedup.ROWS)]
    short = [[w for w in first if (alone[w][band] == whole[band]).any()] for band in bands]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate([*short, first, second])], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(docs, 1, 80).collect()}
    assert got[len(short)] == got[len(short) + 1] == len(short)


def test_lower_similarity(spark):
    """Pairs of texts that share 60 of 120 words."""
    text = lambda pair, words: " ".join(f"p{pair}w{i}" for i in words)
    rows = [(2 * p + k, text(p, range(30 * k, 30 * k + 90))) for p in range(40) for k in range(2)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 1, 50).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i, _ in rows}


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
