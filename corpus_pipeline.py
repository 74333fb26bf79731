"""Corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and
works on all documents its predecessor kept; all but the last return documents
with their original columns. ``run`` applies them to the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import language, line_dedup, near_dedup, packing, quality_model
from tripflow.session import scratch_path

#: A text whose best language scores less is taken for none that the model knows.
LEAST_LANGUAGE_SCORE = 0.1


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the labels table, rejects."""
    model = quality_model.fit_quality_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), F.lit(True))
    return docs.where(quality_model.quality_score(F.col("text"), model) >= quality_model.THRESHOLD)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter or in none of the languages of the table."""
    model = language.fit_language_model(docs, F.lit(True))
    predicted = language.predicted_language(F.col("text"), model)
    return docs.where(predicted["score"] >= LEAST_LANGUAGE_SCORE) if model else docs.where(F.col("text").rlike(r"\p{L}"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id of each group of near-duplicates."""
    copies = near_dedup.near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document or line already has; ``n_chars`` follows the text."""
    cut = line_dedup.deduplicate_passages(docs, spans=None)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences; needs the folder ``TOKENIZER_DIR`` names."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the checkpoint folder and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, data_dir)
