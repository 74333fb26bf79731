"""Quality classifier: regularised quadratic discriminant analysis of text statistics.

Each class is a Gaussian over transformed statistics of a text. Its covariance
shrinks towards the pooled one and that towards its diagonal, so small classes
and constant statistics stay well-conditioned. The score is the posterior of
the good class, from the difference of both log densities; their Mahalanobis
distances use Cholesky factors computed once per fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.hashing import IS_SPACE, span_hashes, word_spans
from tripflow.llm.samples import labelled_sample
from tripflow.session import ship_package

#: Labelled rows used for fitting, per class.
PER_CLASS = 1000
#: Weight of the pooled covariance in each class, and of the diagonal in the pooled one.
TO_POOLED, TO_DIAGONAL = 0.2, 0.1
#: Scores from here on count as good.
THRESHOLD = 0.3
CLASSES = np.full(256, 5, np.uint8)
for _number, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&<>", b"|", b"!")):
    CLASSES[list(_bytes)] = _number


def statistics(text: str | None) -> np.ndarray:
    """Transformed statistics of a whole text; an empty text gives zeros."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    starts, ends = word_spans(data)
    if not len(starts):
        return np.zeros(10)
    words = span_hashes(data, starts, ends)
    upper, digits, symbols, bars, calls = np.bincount(CLASSES[data], minlength=6)[:5]
    letters = len(data) - np.count_nonzero(IS_SPACE[data])
    doubled = np.count_nonzero(words[1:] == words[:-1])
    triples = words[2:] + 3 * words[1:-1] + 7 * words[:-2]
    repeated = len(triples) - len(np.unique(triples))
    shares = np.array([upper / letters, digits / letters, symbols / letters, bars / letters, calls / letters,
                       doubled / len(words), repeated / len(words)])
    return np.concatenate([np.log(shares + 0.005), [np.log(len(words)), np.log(letters / len(words)),
                                                   np.log(len(np.unique(words)) / len(words))]])


@dataclass(frozen=True)
class QualityModel:
    """Per class (bad, good): mean, inverse Cholesky factor of the covariance, log density at the mean plus log prior."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    offsets: list[float]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Posterior of the good class, 0 to 1."""
        bad, good = (offset - 0.5 * np.square((rows - mean) @ factor.T).sum(1)
                     for mean, factor, offset in zip(self.means, self.factors, self.offsets))
        return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))


def fit(rows: np.ndarray, good: np.ndarray, prior: float) -> QualityModel:
    """Fit on statistics and labels; ``prior`` is the share of good texts."""
    groups = [rows[~good], rows[good]]
    centred = np.concatenate([g - g.mean(0) for g in groups])
    pooled = centred.T @ centred / len(rows)
    diagonal = np.diag(np.diag(pooled) + 1e-3)
    pooled = (1 - TO_DIAGONAL) * pooled + TO_DIAGONAL * diagonal
    factors, offsets = [], []
    for group, share in zip(groups, (1 - prior, prior)):
        own = np.cov(group.T, bias=True)
        factor = np.linalg.cholesky((1 - TO_POOLED) * own + TO_POOLED * pooled)
        factors.append(np.linalg.inv(factor))
        offsets.append(float(np.log(share) - np.log(np.diag(factor)).sum()))
    return QualityModel([g.mean(0) for g in groups], factors, offsets)


def fit_quality_model(docs: DataFrame, labels: DataFrame, may_learn: Column) -> QualityModel | None:
    """Learn ``labels.quality`` (0 or 1) from a bounded sample of the labelled documents.

    ``may_learn`` is a condition on ``doc_id``. A document with contradicting
    labels counts by its lowest one. None if a class has no labelled text.
    """
    ship_package(docs.sparkSession)
    known = (labels.where(may_learn & F.col("quality").isin(0, 1)).groupBy("doc_id")
             .agg(F.min("quality").alias("quality")))
    shares = known.agg(F.avg("quality")).first()[0]
    chosen = labelled_sample(known, "quality", PER_CLASS, 2 * PER_CLASS)

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("quality", measured("text").alias("row")).collect())
    good = np.array([r.quality == 1 for r in rows], bool)
    if good.all() or not good.any():
        return None
    return fit(np.array([r.row for r in rows]), good, min(max(shares, 0.01), 0.99))


def quality_score(text: Column, model: QualityModel | None) -> Column:
    """The score of each whole text, 0 to 1; 1 for all texts without a model."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            if model is None or not len(texts):
                yield pd.Series(np.ones(len(texts)))
            else:
                yield pd.Series(model.scores(np.stack([statistics(t) for t in texts])))

    return score(text)
