"""Repeated passages against a plain program, with made-up texts."""

from __future__ import annotations

import random

import pytest

from tripflow.llm.line_dedup import clauses, deduplicate_passages


def by_loop(rows, least_words):
    """Marks single characters; every clause but the first of its kind counts as repeated."""
    order = sorted({(-1 if i is None else i, t or "") for i, t in rows})
    seen, cut = set(), {}
    for doc in order:
        drop, run = [False] * len(doc[1]), []
        for start, end, words in [*clauses(doc[1]), (0, 0, None)]:
            if words and tuple(words) in seen:
                run.append((start, end, len(words)))
                continue
            if sum(n for *_, n in run) >= least_words:
                first, last = run[0][0], run[-1][1]
                if first and doc[1][first - 1] != "\n" and doc[1][last - 1] == "\n":
                    last -= 1
                drop[first:last] = [True] * (last - first)
            run = []
            seen.add(tuple(words or ()))
        cut[doc] = "".join(c for c, gone in zip(doc[1], drop) if not gone)
    return sorted([(i, None if t is None else cut[-1 if i is None else i, t]) for i, t in rows], key=str)


@pytest.mark.parametrize("least_words", [1, 12, 25])
def test_equals_a_plain_program(spark, least_words):
    rng = random.Random(least_words)
    words = [f"w{i}" for i in range(2000)]
    prose = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", ", ", ". ", ".\n", "\n\n", "  "]) for _ in range(n))
    stock = [prose(rng.randrange(2, 80)) for _ in range(12)]
    rows = [(i, "".join(rng.choice([prose(rng.randrange(30)), rng.choice(stock), rng.choice(stock).upper()]) for _ in range(4))) for i in range(50)]
    rows += [(60, None), (61, ""), (62, "\n"), (63, "..." * 50_000), (7, rows[7][1]), (7, stock[0]), (None, stock[0] + stock[1]), (64, stock[2] * 500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = deduplicate_passages(docs, least_words).collect()
    assert sorted([(r.doc_id, r.text) for r in found], key=str) == by_loop(rows, least_words)


@pytest.mark.parametrize("size", [60, 120, 200])
def test_passage_within_lines(spark, size):
    """All copies but the earliest go, with nothing around them, and texts that share short lines stay whole."""
    passage = " ".join(f"p{i}{',' if i % 7 == 6 else ''}" for i in range(size)) + "."
    rows = [(i, f"Beginning of text {i}, {passage} End of text {i}.\nAll rights reserved.") for i in range(5)]
    rows += [(i, f"Text {i} is clean.\nAll rights reserved.\nHome\nNews") for i in range(5, 9)]
    found = {r.doc_id: r for r in deduplicate_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i].text == text and not found[i].removed for i, text in rows if i in (0, 5, 6, 7, 8))
    for i in range(1, 5):
        assert found[i].text == f"Beginning of text {i}, End of text {i}.\nAll rights reserved."
        assert [rows[i][1][s.start:s.end] for s in found[i].removed] == [passage + " "]


def test_clashing_columns_and_no_documents(spark):
    rows = [(1, "x", 5, "a", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id int, removed string, `row.text` int")
    assert [tuple(r) for r in deduplicate_passages(docs, spans=None).collect()] == rows
    assert deduplicate_passages(docs).columns == ["doc_id", "text", "id", "row.text", "removed"]
    assert deduplicate_passages(docs.limit(0)).count() == 0
