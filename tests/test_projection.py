import math
import re
from collections import Counter

import numpy as np

from tidewater.plans import projection as pr
from tidewater.sources.tables import read_table


def _dense(rows):
    """Dense unit TF-IDF of the rows, df over all rows, every term."""
    n = len(rows)
    df = Counter()
    toks = [re.findall(r"[^\W]{2,}", (t or "").lower()) for t, _, _ in rows]
    for ts in toks:
        df.update(set(ts))
    vocab = sorted(df)
    pos = {w: i for i, w in enumerate(vocab)}
    x = np.zeros((n, len(vocab)))
    for r, ts in enumerate(toks):
        for w, c in Counter(ts).items():
            x[r, pos[w]] = c * (math.log((n + 1) / (df[w] + 1)) + 1)
        nrm = np.linalg.norm(x[r])
        if nrm:
            x[r] /= nrm
    return x


def _by_row(rows, coords):
    """Coordinates per (text, lang); repeated rows share their coordinates."""
    out = {}
    for (t, l, _), c in zip(rows, coords):
        out[(t, l)] = tuple(c)
    return out


def _assert_up_to_sign(got: dict, want: dict, tol=1e-6):
    keys = sorted(want)
    g = np.array([got[k] for k in keys])
    w = np.array([want[k] for k in keys])
    scale = max(1.0, np.abs(w).max())
    for j in range(w.shape[1]):
        err = min(np.abs(g[:, j] - w[:, j]).max(), np.abs(g[:, j] + w[:, j]).max())
        assert err < tol * scale, (j, err)


def test_pca_and_svd_match_numpy(spark, sf0001):
    corpus = read_table(spark, sf0001, "lang_corpus")
    rows = [tuple(r) for r in corpus.collect()]
    x = _dense(rows)
    xc = x - x.mean(axis=0)
    _, _, vt = np.linalg.svd(xc, full_matrices=False)
    want_pca = _by_row(rows, xc @ vt[:3].T)
    _, _, vt2 = np.linalg.svd(x, full_matrices=False)
    want_svd = _by_row(rows, x @ vt2[:3].T)

    pca = pr.pca_projection(spark, corpus, k=3).collect()
    assert len(pca) == len(rows)
    got = {(r.text, r.lang): (r.pc1, r.pc2, r.pc3) for r in pca}
    _assert_up_to_sign(got, want_pca)
    means = np.array([[r.pc1, r.pc2, r.pc3] for r in pca]).mean(axis=0)
    assert np.allclose(means, 0, atol=1e-9)

    pca2 = pr.pca_projection(spark, corpus, k=2).collect()
    assert all(r.pc3 is None for r in pca2)

    svd = pr.svd_projection(spark, corpus, k=3).collect()
    assert len(svd) == len(rows)
    got = {(r.text, r.lang): (r.sv1, r.sv2, r.sv3) for r in svd}
    _assert_up_to_sign(got, want_svd)


def test_sample_is_exact_and_reproducible(spark, sf001):
    corpus = read_table(spark, sf001, "lang_corpus")
    a = sorted(tuple(r) for r in pr.corpus_sample(corpus, 100, 3).collect())
    b = sorted(tuple(r) for r in pr.corpus_sample(corpus.repartition(5), 100, 3).collect())
    assert a == b and len(a) == 100
    whole = Counter(tuple(r) for r in corpus.collect())
    for row, c in Counter(a).items():
        assert c <= whole[row]
    assert len(pr.corpus_sample(corpus, 10**6, 3).collect()) == corpus.count()
