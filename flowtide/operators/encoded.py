"""Anomaly scores in an encoded feature space.

The encoder is fitted on all flows: it scales each feature and projects onto the leading
principal components. A flow's score is a discounted distance to the encodings of some
remembered normal flows, in which the nearest one counts most.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowtide.operators.anomaly import MEMORY_ROWS, N_FEATURES
from flowtide.session import ship_package

DISCOUNT = (1.0, 0.5, 0.25)  # weights of the nearest remembered flows, nearest first
VARIANCE = 0.95
CELLS = 4_000_000  # differences held at once by a task


@dataclass
class EncodedModel:
    """Scaling and components of the encoder, one column per component, and the encoded memory."""

    mean: np.ndarray
    std: np.ndarray
    components: np.ndarray
    memory: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the tables ``scaling``, ``encoder`` and ``memory`` into a new folder."""
        scaling = [(i, float(m), float(s)) for i, (m, s) in enumerate(zip(self.mean, self.std))]
        spark.createDataFrame(scaling, "feature int, mean double, std double").coalesce(1).write.parquet(f"{path}/scaling")
        for name, rows in (("encoder", self.components), ("memory", self.memory)):
            table = [(i, [float(v) for v in row]) for i, row in enumerate(rows)]
            spark.createDataFrame(table, "row int, v array<double>").coalesce(1).write.parquet(f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> EncodedModel:
        scaling = spark.read.parquet(f"{path}/scaling").orderBy("feature").collect()
        encoder, memory = ([r.v for r in spark.read.parquet(f"{path}/{n}").orderBy("row").collect()] for n in ("encoder", "memory"))
        components = np.array(encoder, float).reshape(N_FEATURES, -1)
        return cls(
            np.array([r["mean"] for r in scaling]), np.array([r["std"] for r in scaling]), components,
            np.array(memory, float).reshape(-1, components.shape[1]) if components.shape[1] else np.zeros((len(memory), 0)),
        )

    def encode(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) / self.std @ self.components

    def score(self, x: np.ndarray) -> np.ndarray:
        """Discounted mean distance (L1) of each row's encoding to the nearest remembered ones."""
        weights = np.array(DISCOUNT[: len(self.memory)])
        if not len(weights):
            return np.zeros(len(x))
        z, out = self.encode(x), np.empty(len(x))
        step = max(1, CELLS // max(self.memory.size, 1))
        for i in range(0, len(z), step):
            away = np.abs(z[i : i + step, None, :] - self.memory).sum(axis=2)
            nearest = np.sort(np.partition(away, len(weights) - 1, axis=1)[:, : len(weights)], axis=1)
            out[i : i + step] = nearest @ weights / weights.sum()
        return out


def fit_encoder(features: DataFrame, order: list[str], variance: float = VARIANCE, memory_rows: int = MEMORY_ROWS) -> EncodedModel:
    """Fit on every row of ``features`` and remember the first ``memory_rows`` by ``order``.

    The encoder keeps the fewest components that hold ``variance`` of the total. A feature
    that never varies counts as 0; if none does, there are no components and every score is 0."""
    f = [F.col("features")[i] for i in range(N_FEATURES)]
    pairs = [(i, j) for i in range(N_FEATURES) for j in range(i, N_FEATURES)]
    sums = features.agg(*[F.avg(x) for x in f], *[F.covar_pop(f[i], f[j]) for i, j in pairs]).first()
    mean = np.array([m or 0.0 for m in sums[:N_FEATURES]])
    covariance = np.zeros((N_FEATURES, N_FEATURES))
    for (i, j), value in zip(pairs, sums[N_FEATURES:]):
        covariance[i, j] = covariance[j, i] = value or 0.0
    std = np.sqrt(np.diag(covariance))
    std = np.where(std == 0, 1.0, std)
    values, vectors = np.linalg.eigh(covariance / np.outer(std, std))
    values, vectors = np.maximum(values[::-1], 0), vectors[:, ::-1]
    held = np.cumsum(values)
    kept = int(np.searchsorted(held, variance * held[-1])) + 1 if held[-1] > 0 else 0
    model = EncodedModel(mean, std, vectors[:, :kept], np.zeros((0, kept)))
    first = features.orderBy(*order).limit(memory_rows).select("features").collect()
    model.memory = model.encode(np.array([r["features"] for r in first], float).reshape(-1, N_FEATURES))
    return model


def score_encoded(features: DataFrame, model: EncodedModel) -> DataFrame:
    """``features`` with ``score``; higher is more unusual."""
    ship_package(features.sparkSession)

    @F.pandas_udf(T.DoubleType())
    def score(x: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array(x.tolist(), float).reshape(-1, N_FEATURES)))

    return features.withColumn("score", score("features"))
