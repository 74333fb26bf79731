"""Removal of lines that many documents share, such as menus and legal notices.

Lines are normalised, digested and counted over the distinct documents that hold
them. A line that reaches the threshold stays in the document with the largest id
only. Everything runs in the JVM; a line that a third of all documents hold is
combined within tasks and over (line, document) before its documents are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.ordering import id_key

#: Shorter lines stay, and so do those in fewer documents.
LEAST_CHARS, LEAST_DOCUMENTS = 20, 3
#: White space at the ends of a line doesn't count, nor does the case of these letters.
BLANKS = " \t\n\v\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _keys(text: Column, least_chars: int) -> Column:
    """Position and two digests of every line that is long enough."""
    keys = F.transform(_lines(F.translate(text, UPPER, LOWER)), lambda line, i: F.struct(F.btrim(line, F.lit(BLANKS)).alias("key"), i.alias("at")))
    long = F.filter(keys, lambda k: F.length(k["key"]) >= least_chars)
    return F.transform(long, lambda k: F.struct(
        k["at"].alias("at"), F.xxhash64(k["key"]).alias("a"), F.xxhash64(F.lit(1), k["key"]).alias("b")))


def drop_frequent_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Each row's ``doc_id`` and ``text`` without frequent lines, with ``n_lines`` (before) and ``n_dropped``.

    Lines whose normalised form has at least ``least_chars`` characters and stands
    in at least ``least_documents`` documents go, except from the document with the
    largest id, which keeps all of them. A null or empty text has one empty line,
    and a null one comes back empty. Rows that repeat an id count as one
    document; rows without an id count as one that ranks below all others.
    Other columns are left out.
    """
    key = [id_key().alias("id"), F.xxhash64("text").alias("version")]
    lines = docs.select(*key, F.inline(_keys(F.col("text"), least_chars)))
    frequent = (lines.groupBy("a", "b", "id").agg(F.lit(1).alias("one"))
                .groupBy("a", "b").agg(F.count("one").alias("documents"), F.max("id").alias("keeper"))
                .where(F.col("documents") >= least_documents).select("a", "b", "keeper"))
    dropped = (lines.join(frequent, ["a", "b"]).where("id != keeper")
               .groupBy("id", "version").agg(F.collect_set("at").alias("dropped")))

    def without(text: Column, positions: Column) -> Column:
        """The lines at other positions; the one-element array makes Spark split the text only once."""
        return F.transform(F.array(_lines(text)), lambda lines: F.struct(
            F.concat_ws("\n", F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions),
                                          lambda at: F.get(lines, at))).alias("text"),
            F.size(lines).cast("bigint").alias("n_lines")))[0]

    positions = F.coalesce("dropped", F.array().cast("array<int>"))
    return (docs.select("doc_id", "text", *key).join(dropped, ["id", "version"], "left")
            .select("doc_id", without(F.col("text"), positions).alias("rest"), F.size(positions).cast("bigint").alias("n_dropped"))
            .select("doc_id", "rest.text", "rest.n_lines", "n_dropped"))
