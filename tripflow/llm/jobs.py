"""Jobs of the form ``job(spark, data_dir) -> DataFrame`` over a folder of corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import (alignment, bpe, fingerprints, frequent_lines, language, line_dedup, near_dedup, packing, quality_model, quality_rules,
                          samples, token_files, whitening)
from tripflow.session import scratch_path


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piecewise fingerprints of all documents, compared with an edited copy and the next document."""
    return fingerprints.compare_with_neighbours(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of the ids is held out from learning."""
    docs = read(spark, data_dir, "documents")
    held_out = samples.remainder(F.col("doc_id"), 4) == 2
    model = language.fit_language_model(docs, ~held_out)
    return (docs.select("doc_id", held_out.alias("held_out"), language.predicted_language(F.col("text"), model).alias("p"))
            .select("doc_id", "held_out", "p.lang_pred", "p.score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document; a fifth of the ids is held out from learning."""
    docs = read(spark, data_dir, "documents")
    held_out = samples.remainder(F.col("doc_id"), 5) == 0
    model = quality_model.fit_quality_model(docs, read(spark, data_dir, "labels"), ~held_out)
    return (docs.select("doc_id", held_out.alias("held_out"), quality_model.quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= quality_model.THRESHOLD).cast("int")))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts, repetition and divergence rules for every document."""
    return quality_rules.judge_documents(read(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document with the lower-case word vocabulary."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encoded_and_decoded(read(spark, data_dir, "documents"), path)


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                         folder: str | None = None) -> DataFrame:
    """Write the byte-level ids of all documents to token files and read them back.

    ``folder`` defaults to a new one below the session's checkpoint folder.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    manifest, codec = token_files.write_token_files(
        read(spark, data_dir, "documents"), path, folder or scratch_path(spark, "token-files"))
    return token_files.read_token_files(manifest, codec)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the ids of all documents into training sequences of 4,096 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(read(spark, data_dir, "documents"), path)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose sets of word pairs are at least 80 percent alike."""
    return near_dedup.near_duplicates(read(spark, data_dir, "documents"), shingle_words=2, similarity=80)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document or line already has."""
    return line_dedup.deduplicate_passages(read(spark, data_dir, "documents").select("doc_id", "text"))


def documents_without_frequent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from every document because three documents or more share them, and a digest of what stays."""
    return (frequent_lines.drop_frequent_lines(read(spark, data_dir, "documents"))
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 strongest components of all embeddings, scaled to unit variance; ``deviation`` is null if it needs over 64 bits."""
    return (whitening.whiten(read(spark, data_dir, "embeddings"))
            .withColumn("deviation", F.col("deviation").try_cast("bigint")))


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How byte-level and SentencePiece tokens cover every document, and how usual their pairs are."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return alignment.align_tokenizers(read(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"),
                                      os.path.join(folder, "piece_bpe_32k.model"))
