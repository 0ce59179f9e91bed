"""Hard negatives and whitening against plain numpy, on vectors made up for the test."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from trellis.llm import hard_negatives
from trellis.llm.whitening import leading_eigenpairs, whiten_vectors
from trellis.session import run_folder

SCHEMA = "vec_id long, embedding array<float>, label int, rows int, x string"


@pytest.fixture(scope="module")
def vectors():
    r = np.random.default_rng(3)
    rows = [(i, (r.standard_normal(6) * [1, .5, .5, .2, .1, .1]).round(2).tolist(), int(r.integers(3))) for i in range(400)]
    rows += [(400 + i, rows[7][1], 1) for i in range(60)]  # repeated rows tie
    rows += [(500, None, 1), (501, [1.0, None, 0.0], 1), (502, [math.nan] * 6, 1), (503, [math.inf] + [0.0] * 5, 2),
             (504, [0.5] * 6, None), (505, [0.5, 0.5], 2), (506, [], 0), (507, [0.0] * 6, 0)]
    return rows


@pytest.fixture(scope="module")
def table(spark, vectors):
    return spark.createDataFrame([(i, v, l, 1, "x") for i, v, l in vectors], SCHEMA)


def _usable(vectors, factor):
    rows = [(i, [*v, *[0] * (6 - len(v))], l) for i, v, l in vectors if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    values = np.array([np.floor(np.float32(v).astype(float) * factor) for _, v, _ in rows], np.int64)
    return np.array([r[0] for r in rows]), values, [r[2] for r in rows]


@pytest.mark.parametrize("blocks", [(8192, 2048), (50, 7)])
def test_hard_negatives_match_a_full_comparison(spark, vectors, table, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", blocks[0])
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", blocks[1])
    found = hard_negatives.mine(table, F.col("vec_id") % 10 == 0, run_folder(spark, "t"))
    ids, x, labels = _usable(vectors, 256)
    expected = []
    for a in np.flatnonzero(ids % 10 == 0):
        if labels[a] is None:
            continue
        scores = x @ x[a]
        order = [i for i in np.lexsort((ids, -scores)) if labels[i] is not None and i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            near = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            expected += [(ids[a], ids[p], k + 1, ids[i], scores[p], scores[i]) for k, i in enumerate(near[:5])]
    assert len(expected) > 100 and sorted(map(tuple, found.collect())) == sorted(expected)


def test_no_vectors(spark, table):
    none = table.where("vec_id < 0")
    assert hard_negatives.mine(none, F.lit(True), run_folder(spark, "t")).count() == 0
    rows, model, error = whiten_vectors(none, run_folder(spark, "t"))
    assert rows.count() == 0 and model.n == 0 and error == 0


def test_whitening_matches_a_library_decomposition(spark, vectors, table):
    rows, model, error = whiten_vectors(table, run_folder(spark, "t"), components=4)
    ids, x, _ = _usable(vectors, 64)
    centred = x - x.mean(axis=0)
    values, parts = np.linalg.eigh(centred.T @ centred / len(x))
    expected = np.abs(centred @ parts[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))
    got = {r["id"]: r for r in rows.collect()}
    assert sorted(got) == sorted(ids) and error < 1e-9
    assert np.allclose(np.abs([got[i]["whitened"] for i in ids]), expected, atol=1e-9)
    assert [got[i]["deviation"] for i in ids] == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert np.allclose(model.explained, values[::-1][:4] / values.sum())


def test_directions_without_variance_are_left_out(spark):
    rows = spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0]) for i in range(9)], "vec_id long, embedding array<double>")
    whitened, model, error = whiten_vectors(rows, run_folder(spark, "t"))
    assert len(model.values) == 1 and error < 1e-9 and whitened.count() == 9


@pytest.mark.parametrize("values", [[5, 5, 5, 2, 1], [3, 3 - 1e-9, 1, 0, 0], [1e-8, 1e-9, 0, 0, 0], [0] * 5, [7, 2, 1, -1, -9]])
def test_close_and_repeated_eigenvalues(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((5, 5)))[0]
    a = turn @ np.diag(np.array(values, float)) @ turn.T
    a = (a + a.T) / 2
    found, parts = leading_eigenpairs(a, 4)
    assert np.allclose(found, sorted(values, reverse=True)[:4], atol=1e-13 * max(map(abs, values), default=1) + 1e-300)
    assert np.allclose(parts @ parts.T, np.eye(4), atol=1e-9)
