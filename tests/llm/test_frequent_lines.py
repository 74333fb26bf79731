"""Frequent lines against a plain loop."""

from __future__ import annotations

import random

from tripflow.llm.frequent_lines import drop_frequent_lines


def by_loop(rows, least_documents=3, least_chars=20):
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    key = lambda line: "".join(c.lower() if c in upper else c for c in line.strip(" \t\n\v\f\r"))
    holders = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(-1 if doc_id is None else doc_id)
    found = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < least_chars or len(holders[key(line)]) < least_documents
                or max(holders[key(line)]) == (-1 if doc_id is None else doc_id)]
        found.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(found, key=str)


def test_equals_a_plain_loop(spark):
    """Lines with odd white space, letters beyond ASCII and characters of two code units."""
    rng = random.Random(4)
    stock = [f"{w} {w} line number {i}" for i, w in enumerate(["menu", "ÄRGER", "\U0001f600 smile", "x" * 300, "a ", "tab\there"])]
    stock += ["short", "", "exactly nineteen ch", "exactly twenty chars"]
    rows = []
    for doc_id in range(60):
        lines = [rng.choice(["", " ", "\t", "\r", "\v "]) + rng.choice([str.upper, str.lower, str])(rng.choice(stock)) + rng.choice(["", " ", "\r"])
                 if rng.random() < 0.3 else f"own line {rng.random()} of {doc_id}" for _ in range(rng.randrange(12))]
        rows.append((doc_id, "\n".join(lines)))
    rows += [(100, None), (101, ""), (102, "\n"), (7, rows[7][1]), (7, stock[0]), (None, stock[0] + "\n" + stock[1]), (None, stock[0])]
    rows.append((50, "\n".join(["a line that comes back", stock[0]] * 3000)))
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, n_lines string, id int")
    found = drop_frequent_lines(docs)
    assert found.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert sorted(map(tuple, found.collect()), key=str) == by_loop(rows)
    assert sorted(map(tuple, drop_frequent_lines(docs, 2, 1).collect()), key=str) == by_loop(rows, 2, 1)


def test_no_documents(spark):
    assert drop_frequent_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
