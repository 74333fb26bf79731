"""Language and quality classifiers: held-out accuracy on made-up texts, and odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tripflow.llm.language import fit_language_model, predicted_language
from tripflow.llm.quality_model import fit_quality_model, quality_score, statistics
from tripflow.llm.samples import labelled_sample, remainder

#: Invented languages: each draws its words from its own syllables.
SYLLABLES = {"aa": ["ka", "lo", "mi", "ter"], "bb": ["sch", "ung", "en", "ka"], "cc": ["eau", "lo", "que", "é"]}
DOCS = "doc_id long, text string, lang string, score double"


def text(lang: str, rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def test_languages_held_out(spark):
    rng = random.Random(1)
    rows = [(i, text(lang, rng, rng.randint(5, 60)), lang, 0.0) for i, lang in enumerate(rng.choices([*SYLLABLES], k=300))]
    rows += [(900, None, "aa", 0.0), (901, "", "aa", 0.0), (902, "123 !!", "bb", 0.0), (None, text("cc", rng, 30), None, 0.0)]
    docs = spark.createDataFrame(rows, DOCS)
    held_out = remainder(F.col("doc_id"), 4) == 2
    model = fit_language_model(docs, ~held_out)
    got = docs.select("doc_id", "lang", "text", held_out.alias("held_out"), predicted_language(F.col("text"), model).alias("p")).collect()
    tested = [r for r in got if r.held_out and (r.doc_id or 900) < 900]
    assert len(tested) > 40
    assert sum(r.p.lang_pred == r.lang for r in tested) >= 0.97 * len(tested)
    assert {r.p.lang_pred for r in got if r.doc_id in (900, 901, 902)} == {"und"}
    assert all(0 <= r.p.score <= 1 for r in got)
    assert fit_language_model(docs.limit(0), ~held_out) is None
    assert {r[0] for r in docs.select(predicted_language(F.col("text"), None)["lang_pred"]).collect()} == {"und"}


def test_quality_held_out(spark):
    rng = random.Random(2)
    good = {i: i % 4 != 0 for i in range(400)}
    spoil = [str.upper, lambda t: t.replace(" ", "### "), lambda t: " ".join(w for w in t.split() for _ in range(5))]
    texts = {i: text("aa", rng, rng.randint(30, 90)) for i in good}
    rows = [(i, texts[i] if good[i] else rng.choice(spoil)(texts[i]), "aa", 0.0) for i in good]
    docs = spark.createDataFrame([*rows, (950, None, None, None), (951, "", None, None)], DOCS)
    labels = spark.createDataFrame([(i, int(g)) for i, g in good.items()] + [(5, 1), (None, 0), (7, None)],
                                   "doc_id long, quality int")
    may_learn = remainder(F.col("doc_id"), 5) != 0
    model = fit_quality_model(docs, labels, may_learn)
    got = docs.select("doc_id", may_learn.alias("learned"), quality_score(F.col("text"), model).alias("s")).collect()
    tested = [r for r in got if not r.learned and r.doc_id < 950]
    assert len(tested) > 40
    assert sum((r.s >= 0.3) == good[r.doc_id] for r in tested) >= 0.97 * len(tested)
    assert all(0 <= r.s <= 1 for r in got) and len(got) == 402
    assert fit_quality_model(docs, labels.where("quality = 1"), may_learn) is None
    assert (statistics(None) == statistics("")).all()


def test_sample_shares_the_total_between_labels(spark):
    rows = spark.createDataFrame([(i, "rare" if i % 50 == 0 else "often") for i in range(1000)], "doc_id long, lang string")
    got = [r.lang for r in labelled_sample(rows, "lang", 100, 60).collect()]
    assert (got.count("rare"), got.count("often")) == (20, 40)
