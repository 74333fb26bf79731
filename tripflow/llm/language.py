"""Language identification with string kernels.

A text is the set of its hashed byte n-grams (one to four bytes, lower case):
the blended-spectrum presence kernel of two texts is the normalised number of
n-grams both have. Kernel ridge regression, one language against the rest, is
fitted on a few landmark texts (Nystroem approximation). The landmark weights
fold into one weight per n-gram and language, so scoring a batch of texts is a
single matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.samples import labelled_sample
from tripflow.session import ship_package

#: Longest n-gram in bytes, and bits of an n-gram's hash.
LONGEST, BITS = 4, 15
#: Texts scored by one matrix product.
BLOCK = 64
#: Labelled texts used for fitting: per language, in all, and those that serve as landmarks.
PER_LANGUAGE, SAMPLE, LANDMARKS = 600, 4000, 400
UNDETERMINED = "und"
HAS_LETTER = regex.compile(r"\p{L}")


def presence(texts: list[str | None]) -> np.ndarray:
    """A row per text, a column per hashed n-gram: 1 where the text has it."""
    found = np.zeros((len(texts), 1 << BITS), np.float32)
    for row, text in zip(found, texts):
        data = np.frombuffer((text or "").lower().encode("utf-8", "replace"), np.uint8).astype(np.uint32)
        grams = np.zeros(len(data), np.uint32)
        for n in range(1, min(LONGEST, len(data)) + 1):
            grams = (grams[:len(data) - n + 1] << np.uint32(8)) | data[n - 1:]
            row[((grams + np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)] = 1
    return found


def normalised(found: np.ndarray) -> np.ndarray:
    return found / np.sqrt(np.maximum(found.sum(1, keepdims=True), 1))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Regression value of every language for every text: near 1 for its own, near 0 for others."""
        return np.concatenate([normalised(presence(texts[k:k + BLOCK])) @ self.weights
                               for k in range(0, len(texts), BLOCK)]).clip(0, 1)


def fit(languages: list[str], bits: np.ndarray, ridge: float = 1e-3) -> LanguageModel:
    """Fit on the packed bits of one row of :func:`presence` per text; the first rows are the landmarks.

    Rows are unpacked a block at a time, so the driver holds the landmarks and
    one block in full.
    """
    names = sorted(set(languages))
    rows = lambda start, end: normalised(np.unpackbits(bits[start:end], axis=1).astype(np.float32))
    landmarks = rows(0, LANDMARKS)
    kernel = np.concatenate([rows(k, k + BLOCK) @ landmarks.T for k in range(0, len(bits), BLOCK)]).astype(np.float64)
    targets = (np.array(languages)[:, None] == np.array(names)).astype(np.float64)
    gram = kernel.T @ kernel + ridge * len(kernel) * kernel[:len(landmarks)] + 1e-6 * np.eye(len(landmarks))
    dual = np.linalg.solve(gram, kernel.T @ targets)
    return LanguageModel(names, (landmarks.T @ dual).astype(np.float32))


def fit_language_model(docs: DataFrame, may_learn: Column) -> LanguageModel | None:
    """Learn the languages of ``docs`` (``doc_id``, ``text``, ``lang``) from a bounded sample.

    Only rows where ``may_learn`` holds and ``lang`` isn't null are used. Executors
    turn the sampled texts into n-gram bits (4 KB each), and the driver fits on
    those. None if no row qualifies.
    """
    ship_package(docs.sparkSession)
    known = docs.where(may_learn & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    chosen = labelled_sample(known, "lang", PER_LANGUAGE, SAMPLE)

    @F.pandas_udf("binary")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series([np.packbits(presence([t])[0] > 0).tobytes() for t in texts])

    rows = (known.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
            .select("doc_id", "lang", bits("text").alias("bits")).orderBy(F.xxhash64("doc_id"), "doc_id").collect())
    if not rows:
        return None
    return fit([r.lang for r in rows], np.frombuffer(b"".join(r.bits for r in rows), np.uint8).reshape(len(rows), -1))


def predicted_language(text: Column, model: LanguageModel | None) -> Column:
    """A struct of ``lang_pred`` and ``score`` (0 to 1) for each whole text.

    Texts that are null or have no letter, and all texts without a model, get
    ``und`` with score 0.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, best = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            rows = [i for i, t in enumerate(texts) if t and HAS_LETTER.search(t)] if model else []
            if rows:
                scores = model.scores([texts.iloc[i] for i in rows])
                names[rows] = np.array(model.languages, object)[scores.argmax(1)]
                best[rows] = scores.max(1)
            yield pd.DataFrame({"lang_pred": names, "score": best})

    return predict(text)
