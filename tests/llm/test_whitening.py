"""Whitened vectors against the same steps on one small array."""

import math

import numpy as np
import pytest

from tidewater.llm import whitening

VECTORS = "vec_id long, embedding array<float>, n long, block string"


def _table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], 1, "x") for i, v in rows], VECTORS).repartition(3)


def _expected(vectors):
    x = np.floor(np.array(vectors, np.float32).astype(np.float64) * 1024).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    covariance = centred.T @ centred / n
    variances, directions = np.linalg.eigh(covariance)
    return ((n * x - sums) ** 2).sum(axis=1), centred @ directions[:, ::-1] / np.sqrt(variances[::-1]), variances[::-1] / np.trace(covariance)


@pytest.mark.parametrize("columns, entries", [(512, 1 << 20), (3, 12)])
def test_equals_direct_whitening_in_blocks_of_any_size(spark, monkeypatch, columns, entries):
    monkeypatch.setattr(whitening, "BLOCK_COLUMNS", columns)
    monkeypatch.setattr(whitening, "BLOCK_ENTRIES", entries)
    monkeypatch.setattr(whitening, "TASK_BLOCKS", 2)
    made = np.random.default_rng(3)
    vectors = (made.normal(size=(70, 7)) * np.arange(1, 8)).astype(np.float32)
    vectors[10] = vectors[11]
    rows = whitening.whiten(_table(spark, enumerate(vectors.tolist())), components=5).collect()
    deviations, whitened, explained = _expected(vectors)
    assert len(rows) == 70 * 5
    found = np.zeros((70, 5))
    for r in rows:
        found[r.vec_id, r.component - 1] = r.whitened
        assert (r.n, int(r.deviation)) == (70, deviations[r.vec_id])
        assert math.isclose(r.explained, explained[r.component - 1], rel_tol=1e-9) and r.identity_error < 1e-9
    signs = np.sign((found * whitened[:, :5]).sum(axis=0))
    assert np.allclose(found * signs, whitened[:, :5], atol=1e-9)


def test_unusable_vectors_are_left_out_and_repeated_rows_stay(spark):
    good = [(1, [1, 2]), (1, [1, 2]), (2, [4, 0]), (None, [-3, 5])]
    odd = [(3, None), (4, []), (5, [1, None]), (6, [math.nan, 1]), (7, [math.inf, 1]), (8, [1e20, 0]), (9, [1, 2, 3])]
    rows = whitening.whiten(_table(spark, good + odd)).collect()
    assert sorted((r.vec_id or 0, r.component) for r in rows) == [(0, 1), (0, 2), (1, 1), (1, 1), (1, 2), (1, 2), (2, 1), (2, 2)]
    assert {r.n for r in rows} == {4}


def test_deviations_stay_exact_beyond_64_bits(spark):
    rows = whitening.whiten(_table(spark, [(1, [2.0 ** 29]), (2, [-2.0 ** 29]), (3, [0.5])])).collect()
    x = [math.floor(v * 1024) + 100_000 for v in (2.0 ** 29, -2.0 ** 29, 0.5)]
    assert {r.vec_id: int(r.deviation) for r in rows} == {i + 1: (3 * v - sum(x)) ** 2 for i, v in enumerate(x)}


@pytest.mark.parametrize("rows", [[], [(1, [1, 2])], [(1, [1, 2]), (2, [1, 2])], [(1, None)]])
def test_no_rows_without_variance(spark, rows):
    assert whitening.whiten(_table(spark, rows)).count() == 0
