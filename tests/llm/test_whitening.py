import numpy as np
import pytest

from costline.llm.whitening import jacobi, pivoted_cholesky, whiten

SCHEMA = "vec_id long, embedding array<float>, n string, component string"


def test_components_equal_those_of_a_library(spark):
    random = np.random.default_rng(5)
    vectors = (random.normal(size=(400, 12)) * np.arange(1, 13) + 3).astype(np.float32)
    bad = [None, [], [float("nan")] * 12, [1.0] * 11 + [float("inf")], [None] * 12]
    rows = [(i, v.tolist(), "n", "c") for i, v in enumerate(vectors)] + [(-i, v, None, None) for i, v in enumerate(bad, 1)] + [(0, vectors[0].tolist(), "n", "c")]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).toPandas().sort_values(["vec_id", "component"], kind="stable")
    assert len(found) == 401 * 8 and found.vec_id.min() == 0
    steps = np.floor(1024 * np.vstack([vectors[:1], vectors]).astype(float)).astype(int)
    far = 401 * steps - steps.sum(axis=0)
    covariance = (far / 401).T @ (far / 401) / 401
    values, directions = (x[..., ::-1][..., :8] for x in np.linalg.eigh(covariance))
    whitened = found.sort_values(["component", "vec_id"]).whitened.to_numpy().reshape(8, 401).T
    assert np.allclose(np.abs(whitened), np.abs(far / 401 @ directions / np.sqrt(values)))
    assert np.allclose(whitened.T @ whitened / 401, np.eye(8)) and found.identity_error.max() < 1e-9
    assert np.allclose(found.explained[-8:], values / np.trace(covariance))
    assert {*zip(found.vec_id, found.deviation)} == {*zip([0, *range(400)], (far ** 2).sum(axis=1).tolist())}


def test_fewer_components_than_asked_for(spark):
    flat = [(i, [float(i % 5), 2.0 * (i % 5), 7.0], "n", "c") for i in range(20)]
    assert {r.component for r in whiten(spark.createDataFrame(flat, SCHEMA)).collect()} == {1}
    assert whiten(spark.createDataFrame(flat[:1], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(ValueError):
        whiten(spark.createDataFrame([*flat, (1, [1.0], "n", "c")], SCHEMA))


def test_distances_beyond_64_bits_are_unknown(spark):
    found = whiten(spark.createDataFrame([(1, [3e9, 0.0], "n", "c"), (2, [-3e9, 1.0], "n", "c"), (3, [0.0, 0.5], "n", "c")], SCHEMA)).collect()
    assert {r.vec_id for r in found if r.deviation is None} == {1, 2}


@pytest.mark.parametrize("rank", [1, 4, 7])
def test_factor_and_eigenvalues(rank):
    half = np.random.default_rng(rank).normal(size=(7, rank))
    matrix = half @ half.T
    factor = pivoted_cholesky(matrix)
    values, vectors = jacobi(factor)
    assert factor.shape == (7, rank) and np.allclose(factor @ factor.T, matrix)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:rank]) and np.allclose(matrix @ vectors, vectors * values)
