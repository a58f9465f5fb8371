"""Whitened embeddings against a plain eigendecomposition, and odd vectors."""

import numpy as np
import pytest

from cuadra.llm.whitening import eigenvectors, whitened

SCHEMA = "vec_id long, embedding array<float>, n int"


@pytest.mark.parametrize("spectrum", [[5.0, 3, 2, 1], [1.0] * 6, [4.0, 4, 4, 1, 1, 0], [1e8, 1, 1e-3], [2.0 ** -i for i in range(40)], [0.0, 0], [7.0]])
def test_eigenvectors_of_known_spectra(spectrum):
    q = np.linalg.qr(np.random.default_rng(1).standard_normal((len(spectrum),) * 2))[0]
    a = q * spectrum @ q.T
    a = (a + a.T) / 2
    values, vectors = eigenvectors(a)
    scale = max(spectrum) or 1
    assert np.allclose(values, sorted(spectrum, reverse=True), atol=1e-13 * scale)
    assert np.allclose(vectors.T @ vectors, np.eye(len(a)), atol=1e-12)
    assert np.allclose(vectors * values @ vectors.T, a, atol=1e-13 * scale * len(a))


def test_components_equal_a_plain_recomputation(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((300, 5)) * [3, 2, 1, 0.5, 0] + 1).astype(np.float32)
    odd = [None, [], [1.0], [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] * 5, [1e30] * 5]
    rows = [(i // 2, v.tolist(), i) for i, v in enumerate(vectors)] + [(None, v, None) for v in odd]
    got = whitened(spark.createDataFrame(rows, SCHEMA).repartition(5), most=3).orderBy("vec_id", "component", "deviation", "whitened").collect()

    x = np.floor(vectors.astype(float) * 64).astype(int) + 1_000_000
    centred = x - x.mean(axis=0)
    values, basis = np.linalg.eigh(centred.T @ centred / 300)
    values, basis = values[::-1], basis[:, ::-1]
    expected = centred @ basis / np.sqrt(np.maximum(values, 1e-9))
    deviation = [sum((300 * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(axis=0))) for row in x]
    assert len(got) == 900 and got[0].n == 300 and got[0].identity_error < 1e-9
    for k in (1, 2, 3):
        mine = sorted((r.vec_id, r.deviation, abs(r.whitened)) for r in got if r.component == k)
        plain = sorted((i // 2, deviation[i], abs(expected[i, k - 1])) for i in range(300))
        assert [m[:2] for m in mine] == [p[:2] for p in plain]
        assert np.allclose([m[2] for m in mine], [p[2] for p in plain], atol=1e-9)
        assert all(r.explained == pytest.approx(values[k - 1] / values.sum()) for r in got if r.component == k)


def test_tables_without_spread_give_no_rows(spark):
    for rows in ([], [(1, None, 1)], [(1, [1.0, 2.0], 1)] * 3):
        assert whitened(spark.createDataFrame(rows, SCHEMA)).count() == 0
