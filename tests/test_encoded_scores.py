"""Encoded anomaly scores against plain numpy, and saved models."""

import numpy as np
import pytest
from flowtide.operators.encoded import EncodedModel, fit_encoder, score_encoded


def plain_scores(x, memory_rows):
    std = x.std(axis=0)
    z = (x - x.mean(axis=0)) / np.where(std == 0, 1, std)
    _, values, vectors = np.linalg.svd(z, full_matrices=False)
    share = np.cumsum(values**2) / (values**2).sum()
    code = z @ vectors[: int(np.argmax(share >= 0.95)) + 1].T
    away = np.sort([[np.abs(a - b).sum() for b in code[:memory_rows]] for a in code], axis=1)[:, :3]
    weights = np.array([1, 0.5, 0.25])[: away.shape[1]]
    return away @ weights / weights.sum()


def frame(spark, x):
    return spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "n int, features array<double>").repartition(3)


@pytest.mark.parametrize("memory_rows", [2, 50])
def test_scores_equal_numpy_after_saving(spark, tmp_path, memory_rows):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((300, 5)) @ rng.standard_normal((5, 16)) * np.arange(16) + 1e3  # the first feature never varies
    features = frame(spark, x)
    model = fit_encoder(features, ["n"], memory_rows=memory_rows)
    model.save(spark, f"{tmp_path}/m")
    again = EncodedModel.load(spark, f"{tmp_path}/m")
    scores = [r.score for r in score_encoded(features, model).orderBy("n").collect()]
    assert scores == [r.score for r in score_encoded(features, again).orderBy("n").collect()]
    assert np.allclose(scores, plain_scores(x, memory_rows), atol=1e-8)


def test_equal_or_no_flows(spark, tmp_path):
    for n in (0, 3):
        features = frame(spark, np.ones((n, 16)))
        fit_encoder(features, ["n"]).save(spark, f"{tmp_path}/{n}")
        assert [r.score for r in score_encoded(features, EncodedModel.load(spark, f"{tmp_path}/{n}")).collect()] == [0.0] * n
