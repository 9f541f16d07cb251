"""Whitened embeddings against an eigendecomposition of the exact covariance."""

import numpy as np

from shelfflow.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, n string"


def test_components_equal_an_eigendecomposition(spark):
    rng = np.random.default_rng(5)
    points = rng.standard_normal((400, 12)) * np.linspace(3, 1, 12)
    points = np.vstack([points, points[:50]])
    odd = [None, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12, []]
    rows = [(i, [float(e) for e in p], "clash") for i, p in enumerate(points)] + [(900 + i, v, "") for i, v in enumerate(odd)]
    found = whitening.whitened_vectors(spark.createDataFrame(rows, SCHEMA)).toPandas().sort_values(["vec_id", "component"])
    assert found["vec_id"].tolist() == [i for i in range(450) for _ in range(4)]

    x = np.floor(256 * points).astype(np.int64)
    different = np.unique(x, axis=0)
    n, sums = len(different), different.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(different.T, bias=True))
    want = (x - sums / n) @ directions[:, :-5:-1] / np.sqrt(variances[:-5:-1])
    got = found["whitened"].to_numpy().reshape(-1, 4)
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-9
    assert np.allclose(found["explained"][:4], variances[:-5:-1] / variances.sum(), rtol=1e-9)
    assert [int(d) for d in found["deviation"][::4]] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert found["n"].eq(n).all() and found["identity_error"].max() < 1e-9


def test_equal_variances_and_flat_directions(spark):
    # All entries but the first four are constant; those four have the same variance.
    rows = [(2 * k + s, [float((1 - 2 * s) * (i == k)) for i in range(4)] + [7.0, 7.0], "") for k in range(4) for s in range(2)]
    found = whitening.whitened_vectors(spark.createDataFrame(rows, SCHEMA), components=6).toPandas()
    assert sorted(found["component"].unique()) == [1, 2, 3, 4]
    assert np.allclose(found["explained"], 0.25) and found["identity_error"].max() < 1e-9


def test_nothing_to_whiten(spark):
    rows = [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], ""), (3, None, "")]
    table = spark.createDataFrame(rows, SCHEMA)
    assert whitening.whitened_vectors(table).count() == 0
    assert whitening.whitened_vectors(table.where("vec_id > 3")).count() == 0
