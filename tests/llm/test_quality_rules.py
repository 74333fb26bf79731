"""Quality rules against a plain count per text, and the distance against its formula."""

from __future__ import annotations

import math
import random
import re

from pyspark.sql import functions as F

from tripflow.llm.quality_rules import distance, judge_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words, places, covered = WORD.findall(text), {}, set()
    for i in range(len(words) - 2):
        places.setdefault(tuple(words[i:i + 3]), []).append(i)
    for starts in places.values():
        if len(starts) > 1:
            covered.update(i + k for i in starts for k in range(3))
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(covered), failed)


def test_counts_and_verdicts(spark):
    rng = random.Random(4)
    usual = [" ".join(rng.choices(["the", "of", "and", "stone", "river", "Tree.", "walks"], k=rng.randint(60, 300)))
             for _ in range(60)]
    odd = [None, "", " \t\n", "a a a a", "one two", "x\r\nx\r\nx\n\n\nx", "\x0b\x0cb\x1cc \N{NO-BREAK SPACE}",
           "the cat sat " * 40, "é" * 70000, "\n".join(["same line here"] * 30),
           " ".join(f"#{'*$%&'[i % 4]}{i}#" for i in range(200))]
    rows = [(i, t, [None, "en", "xx"][i % 3], 1) for i, t in enumerate(usual + odd)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, words int")
    got = {r.doc_id: r for r in judge_documents(docs).collect()}
    assert len(got) == len(rows)
    for i, t, _, _ in rows:
        assert tuple(got[i])[1:7] == plain_counts(t), repr(t)[:60]
        assert got[i].kept is (not got[i].base_failed and i < len(usual))
    assert judge_documents(docs.limit(0)).count() == 0


def test_rare_and_missing_languages(spark):
    """Two texts among thousands are German, one of them without saying so; both are usual German."""
    rng = random.Random(6)
    fillers = [a + b + "mm" for a in "bdfgklmnprst" for b in "aeiou"]
    text = lambda common: " ".join(rng.choice(common if rng.random() < 0.4 else fillers) for _ in range(200))
    english, german = ["the", "of", "and", "to", "in"], ["der", "die", "und", "den", "von"]
    rows = [(i, text(english), "en") for i in range(2500)] + [(2500, text(german), "de"), (2501, text(german), None), (2502, text(english), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in judge_documents(docs).where("kept").collect()} == set(range(2503))
    nowhere = docs.where("doc_id < 50").withColumn("lang", F.lit(None).cast("string"))
    assert judge_documents(nowhere).where("kept").count() == 50


def test_distance(spark):
    row = spark.range(1).select(
        distance(F.array(F.lit(1.0), F.lit(0.0)), F.array(F.lit(0.0), F.lit(1.0))).alias("apart"),
        distance(F.array(F.lit(0.5), F.lit(0.5)), F.array(F.lit(0.5), F.lit(0.5))).alias("same"),
        distance(F.array(F.lit(1.0), F.lit(0.0)), F.array(F.lit(0.5), F.lit(0.5))).alias("half")).first()
    assert row.apart == 1 and row.same == 0
    assert math.isclose(row.half, math.sqrt((math.log2(4 / 3) + 0.5 * math.log2(2 / 3) + 0.5) / 2))
