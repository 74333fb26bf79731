"""Removal of passages that repeat across or within documents.

Lines are cut into clauses, because a repeated passage seldom starts and ends with
a line. Each clause is normalised (white space, letter case) and digested, and the
digests are grouped over all documents. The occurrence in the smallest document,
furthest up, stays. Neighbouring clauses that occurred before form a run, and a run
with enough words is cut out; its place in the original text is reported. A short
phrase that texts share by chance therefore stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.ordering import id_key
from tripflow.session import ship_package

#: Repeated runs of fewer words stay.
LEAST_WORDS = 25
#: A clause ends after punctuation that white space follows, and with its line.
CLAUSE_END = re.compile(r"(?<=[.!?,;:])[^\S\n]+|\n")

DIGEST = np.dtype([("a", "<i8"), ("b", "<i4"), ("rest", "<i4")])


def clauses(text: str) -> list[tuple[int, int, list[str]]]:
    """Start, end and lower-case words of every clause that has words."""
    found, at = [], 0
    for end in [*(match.end() for match in CLAUSE_END.finditer(text)), len(text)]:
        words = text[at:end].lower().split()
        if words:
            found.append((at, end, words))
        at = end
    return found


def digests(text: str) -> np.ndarray:
    """A digest of 96 bits for each clause, as two numbers."""
    return np.frombuffer(b"".join(xxhash.xxh3_128_digest(" ".join(words).encode("utf-8", "replace")) for _, _, words in clauses(text)), DIGEST)


def repeated_spans(text: str, repeated: set[int], least_words: int) -> list[tuple[int, int]]:
    """Start and end of each run of clauses at ``repeated`` positions that has enough words.

    A run that starts within a line leaves that line its end.
    """
    spans, start, end, words = [], 0, 0, 0
    for k, (first, last, own) in enumerate([*clauses(text), (len(text), len(text), [])]):
        if k in repeated:
            start, end, words = (start if words else first), last, words + len(own)
            continue
        if words >= least_words:
            within = start > 0 and text[start - 1] != "\n"
            spans.append((start, end - 1 if within and text[end - 1] == "\n" else end))
        words = 0
    return spans


def deduplicate_passages(docs: DataFrame, least_words: int = LEAST_WORDS, spans: str | None = "removed") -> DataFrame:
    """Replace ``text`` by the text without repeated passages of at least ``least_words`` words.

    The column named by ``spans`` lists the ``start`` and ``end`` (characters in
    the original text) of each cut; it takes the place of an input column of that
    name, and None leaves it out. All other columns, and all rows, stay. A null
    text stays null. Rows without an id rank first; rows that repeat both id and
    text count as one document, so neither loses its passages to the other.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("a array<bigint>, b array<int>")
    def digested(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [digests(text or "") for text in texts]
            yield pd.DataFrame({"a": [d["a"] for d in found], "b": [d["b"] for d in found]})

    @F.pandas_udf("text string, spans array<struct<start:bigint,end:bigint>>")
    def cut(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        rows = []
        for text, positions in zip(texts, repeated):
            found = [] if positions is None or text is None else repeated_spans(text, set(positions), least_words)
            ends = [0, *(end for _, end in found)]
            kept = "".join(text[a:b] for a, b in zip(ends, [*(start for start, _ in found), None])) if found else text
            rows.append((kept, [{"start": start, "end": end} for start, end in found]))
        return pd.DataFrame(rows, columns=["text", "spans"])

    key = [id_key().alias("id"), F.hash("text").alias("version")]
    units = (docs.select(*key, digested("text").alias("d")).select("id", "version", F.arrays_zip("d.a", "d.b").alias("d")).checkpoint()
             .select("id", "version", F.posexplode("d").alias("at", "d")).select("id", "version", "at", "d.a", "d.b"))
    place = F.struct("id", "version", "at")
    seen = units.groupBy("a", "b").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("a", "b", "first")
    repeated = (units.join(seen, ["a", "b"]).where(place != F.col("first"))
                .groupBy("id", "version").agg(F.collect_set("at").alias("repeated")))
    done = (docs.select(*key, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")).join(repeated, ["id", "version"], "left")
            .select("row", cut("row.text", "repeated").alias("cut")))
    kept = [F.col("cut.text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != spans]
    return done.select(*kept, *([F.col("cut.spans").alias(spans)] if spans else []))
