"""Leading eigenvectors and singular vectors of large sparse matrices.

The matrix is a distributed table of sparse rows; it is never densified.  Principal
components come from subspace iteration on the covariance operator
``C v = (X^T (X v) - n mu (mu . v)) / (n - 1)``: each iteration is one pass over the
rows that sums ``x (x . V)`` inside every task (a tree aggregate of vocabulary-by-block
partial products), so centring costs nothing and only a ``d x b`` block lives on the
driver.  Uncentred singular vectors come from the same iteration on ``X^T X``.  Rows are
stacked into batches once, so that a pass multiplies whole batches.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import islice

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_ROWS = 4096


def sparse_rows(weights: DataFrame, doc: str = "doc", index: str = "index", value: str = "weight"):
    """RDD of (doc, indices, values) numpy rows from a long-form (doc, index, value) table."""
    grouped = weights.groupBy(doc).agg(
        F.sort_array(F.collect_list(F.struct(F.col(index).alias("i"), F.col(value).alias("v")))).alias("e")
    )

    def to_row(r):
        e = r["e"]
        return (
            r[doc],
            np.fromiter((x["i"] for x in e), dtype=np.int64, count=len(e)),
            np.fromiter((x["v"] for x in e), dtype=np.float64, count=len(e)),
        )

    return grouped.rdd.map(to_row)


def _stacked(rows):
    """The sparse rows in batches: row starts, entries by row, and the same entries by column."""

    def stack(it):
        held = (r[1:] for r in it if r[1].size)
        while batch := list(islice(held, BATCH_ROWS)):
            sizes = np.array([idx.size for idx, _ in batch])
            idx, val = (np.concatenate(part) for part in zip(*batch))
            order = np.argsort(idx, kind="stable")
            columns, firsts = np.unique(idx[order], return_index=True)
            row = np.repeat(np.arange(len(batch)), sizes)[order]
            yield np.cumsum(sizes) - sizes, idx, val, columns, firsts, row, val[order]

    return rows.mapPartitions(stack).persist(StorageLevel.MEMORY_AND_DISK)


def _gram_times(batches, block: np.ndarray, depth: int = 2) -> np.ndarray:
    """``X^T X B`` for the stacked rows and a dense ``d x b`` block (one pass)."""
    sc = batches.context
    b = sc.broadcast(block)

    def part(it):
        m = b.value
        acc = np.zeros_like(m)
        for starts, idx, val, columns, firsts, row, by_column in it:
            y = np.add.reduceat(val[:, None] * m[idx], starts)
            acc[columns] += np.add.reduceat(by_column[:, None] * y[row], firsts)
        yield acc

    try:
        return batches.mapPartitions(part).treeReduce(np.add, depth=depth)
    finally:
        b.unpersist()


def column_means(rows, d: int, n: int) -> np.ndarray:
    def part(it):
        acc = np.zeros(d)
        for _, idx, val in it:
            np.add.at(acc, idx, val)
        yield acc

    return rows.mapPartitions(part).treeReduce(np.add) / float(n)


def _eigenpairs(times: Callable, d: int, k: int, seed: int = 0, tol: float = 1e-9, max_iter: int = 1000):
    """Top-k eigenpairs of the symmetric ``d x d`` operator ``times``, by subspace iteration.

    Iteration stops when every leading Ritz pair has relative residual ``||C v - l v|| / l``
    below ``tol``; values far below the first are measured against that one, as they may be 0.
    """
    b = min(d, max(2 * k + 6, k + 4))
    rng = np.random.default_rng(seed)
    v, _ = np.linalg.qr(rng.standard_normal((d, b)))
    for _ in range(max_iter):
        y = times(v)
        h = v.T @ y
        h = (h + h.T) / 2
        evals, w = np.linalg.eigh(h)
        order = np.argsort(evals)[::-1]
        evals, w = evals[order], w[:, order]
        vecs = v @ w
        cv = y @ w
        lam = evals[:k]
        least = max(abs(lam[0]) * 1e-4, 1e-300)
        resid = np.linalg.norm(cv[:, :k] - vecs[:, :k] * lam, axis=0) / np.maximum(np.abs(lam), least)
        if np.all(resid < tol):
            return lam, vecs[:, :k]
        v, _ = np.linalg.qr(cv)
    raise RuntimeError(f"no convergence after {max_iter} passes; largest relative residual {resid.max():.3g}")


def principal_components(
    rows, d: int, n: int, k: int, seed: int = 0, tol: float = 1e-9, max_iter: int = 1000
):
    """Top-k eigenpairs of the covariance of the rows: (variances, components d x k, column means)."""
    mu = column_means(rows, d, n)
    scale = 1.0 / max(n - 1, 1)
    batches = _stacked(rows)
    try:
        lam, vecs = _eigenpairs(
            lambda v: (_gram_times(batches, v) - n * np.outer(mu, mu @ v)) * scale, d, k, seed, tol, max_iter
        )
    finally:
        batches.unpersist()
    return lam, vecs, mu


def fix_signs(vecs: np.ndarray) -> np.ndarray:
    """Make the largest-magnitude entry of each vector positive (a stable convention)."""
    out = vecs.copy()
    for j in range(out.shape[1]):
        i = int(np.argmax(np.abs(out[:, j])))
        if out[i, j] < 0:
            out[:, j] = -out[:, j]
    return out


def project_rows(rows, vecs: np.ndarray, shift: np.ndarray | None = None):
    """RDD of (doc, coordinates) with coordinates ``x . V - shift``."""
    sc = rows.context
    b = sc.broadcast(vecs)
    s = np.zeros(vecs.shape[1]) if shift is None else shift

    def part(it):
        m = b.value
        for doc, idx, val in it:
            c = (val @ m[idx]) if idx.size else np.zeros(m.shape[1])
            yield (doc, *[float(x) for x in (c - s)])

    return rows.mapPartitions(part)


def singular_values(rows, d: int, k: int):
    """Top-k singular values and right singular vectors (d x k) of the uncentred rows."""
    batches = _stacked(rows)
    try:
        lam, vecs = _eigenpairs(lambda v: _gram_times(batches, v), d, k, tol=1e-11)
    finally:
        batches.unpersist()
    return np.sqrt(np.maximum(lam, 0.0)), vecs
