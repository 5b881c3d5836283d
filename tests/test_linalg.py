import numpy as np

from tidewater.operators.linalg import principal_components, project_rows, singular_values, sparse_rows


def _matrix(spark):
    rng = np.random.default_rng(3)
    dense = rng.random((40, 12)) * (rng.random((40, 12)) < 0.3)
    dense[5] = 0.0  # a row with no entries
    cells = [(i, j, float(dense[i, j])) for i in range(40) for j in range(12) if dense[i, j]]
    df = spark.createDataFrame(cells, "doc long, index int, weight double")
    return dense, sparse_rows(df)


def _close_up_to_sign(a, b, tol=1e-8):
    for j in range(b.shape[1]):
        assert min(np.abs(a[:, j] - b[:, j]).max(), np.abs(a[:, j] + b[:, j]).max()) < tol


def test_principal_components_match_numpy(spark):
    dense, rows = _matrix(spark)
    lam, comps, mu = principal_components(rows, 12, 40, 3)
    cov = np.cov(dense, rowvar=False)
    evals, evecs = np.linalg.eigh(cov)
    order = np.argsort(evals)[::-1][:3]
    assert np.allclose(lam, evals[order], rtol=1e-8)
    assert np.allclose(mu, dense.mean(axis=0))
    _close_up_to_sign(comps, evecs[:, order])
    coords = dict((r[0], r[1:]) for r in project_rows(rows, comps, mu @ comps).collect())
    want = (dense - dense.mean(axis=0)) @ comps
    for i, c in coords.items():
        assert np.allclose(c, want[i])


def test_singular_values_match_numpy(spark):
    dense, rows = _matrix(spark)
    s, v = singular_values(rows, 12, 3)
    _, s_np, vt = np.linalg.svd(dense, full_matrices=False)
    assert np.allclose(s, s_np[:3], rtol=1e-8)
    _close_up_to_sign(v, vt[:3].T, tol=1e-6)


def test_singular_values_of_a_matrix_of_lower_rank(spark):
    cells = [(i, j, float((i + 1) * (j + 1) if j < 3 else i % 2)) for i in range(6) for j in range(5)]
    dense = np.array([c[2] for c in cells]).reshape(6, 5)
    rows = sparse_rows(spark.createDataFrame(cells, "doc long, index int, weight double"))
    s, v = singular_values(rows, 5, 3)
    assert v.shape == (5, 3) and np.allclose(s, np.linalg.svd(dense)[1][:3], atol=1e-5)
