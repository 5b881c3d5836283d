"""Nearest neighbours by Euclidean distance with a vantage-point tree per shard.

Each inner node splits its rows at the median distance from one of them, the vantage point, and
keeps the range of distances on either side.  By the triangle inequality a side cannot hold a
row nearer to the query than the gap between the query's distance and that range.  A side is
skipped when that gap, multiplied by ``relax``, exceeds the distance of the query's k-th
nearest row so far: with 1 the search is exact, larger factors skip more and may miss some.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.vector_search import complete_vectors, keep_largest, search_shards
from tidewater.sources.tables import read_table
from tidewater.workspace import checkpoint_root

LEAF_ROWS = 64
RELAX = 1.1


def distances(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Every point's distance to every row, from the differences in double precision."""
    out = np.empty((len(points), len(rows)))
    for i, point in enumerate(points):
        apart = rows - point
        out[i] = np.sqrt((apart * apart).sum(axis=1))
    return out


def build_tree(ids: np.ndarray, rows: np.ndarray, leaf_rows: int = LEAF_ROWS):
    """A leaf (ids, rows), or a node (vantage point, sides) with sides (low, high, subtree)."""
    if len(ids) <= leaf_rows:
        return ids, rows
    point = rows[int(np.argmin(ids))]
    away = distances(point[None], rows)[0]
    order = np.argsort(away, kind="stable")
    half = len(order) // 2
    sides = [(away[o[0]], away[o[-1]], build_tree(ids[o], rows[o], leaf_rows)) for o in (order[:half], order[half:])]
    return point, sides


class _Search:
    def __init__(self, ids: np.ndarray, points: np.ndarray, k: int, relax: float) -> None:
        self.ids, self.points, self.k, self.relax = ids, points, k, relax
        self.lengths = (points * points).sum(axis=1)  # squared
        self.near = np.full((len(ids), k), -np.inf)  # negated distances, so that the largest are nearest
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def first(self, tree, active: np.ndarray) -> None:
        """Take each query to the leaf on its own side of every vantage point."""
        if not len(active):
            return
        if isinstance(tree[1], np.ndarray):
            self._leaf(tree, active)
            return
        point, (inner, outer) = tree
        inside = distances(point[None], self.points[active])[0] <= (inner[1] + outer[0]) / 2
        self.first(inner[2], active[inside])
        self.first(outer[2], active[~inside])

    def rest(self, tree, active: np.ndarray) -> None:
        """Visit every side that may hold nearer rows."""
        if isinstance(tree[1], np.ndarray):
            self._leaf(tree, active)
            return
        point, sides = tree
        away = distances(point[None], self.points[active])[0]
        for low, high, below in sides:
            gap = np.maximum(np.maximum(low - away, away - high), 0.0) - 1e-9
            kept = active[gap * self.relax <= -self.near[active, -1]]
            if len(kept):
                self.rest(below, kept)

    def _leaf(self, leaf, active: np.ndarray) -> None:
        """Measure only the pairs that a quick estimate of their distance does not rule out."""
        ids, rows = leaf
        lengths = self.lengths[active, None] + (rows * rows).sum(axis=1)
        farther = lengths * (1 - 1e-9) - 2 * (self.points[active] @ rows.T) > self.near[active, -1:] ** 2
        at, row = np.nonzero(~farther)
        who, names = active[at], ids[row]
        new = (names != self.ids[who]) & (self.found[who] != names[:, None]).all(axis=1)
        who, names, apart = who[new], names[new], self.points[who[new]] - rows[row[new]]
        if len(who):
            keep_largest(self.near, self.found, who, -np.sqrt((apart * apart).sum(axis=1)), names)


def nearest_in_tree(tree, ids: np.ndarray, points: np.ndarray, k: int, relax: float = 1.0):
    """(query id, row id, distance) of the rows found nearest to each point, its own id left out."""
    search = _Search(ids, points, k, relax)
    everyone = np.arange(len(ids))
    search.first(tree, everyone)
    search.rest(tree, everyone)
    at, place = np.nonzero(np.isfinite(search.near))
    return list(zip(ids[at].tolist(), search.found[at, place].tolist(), (-search.near[at, place]).tolist()))


def nearest_neighbours(
    rows: DataFrame, every: int, k: int = 10, relax: float = RELAX, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows of each row whose id ``every`` divides.

    Score is the Euclidean distance; ties go to the smaller id.  Vectors that are null, all
    zero, or hold null or non-finite parts take no part.
    """
    checkpoint_root(rows.sparkSession)
    held = complete_vectors(rows, key, vector).where(F.exists("v", lambda x: x != 0))
    return search_shards(
        held, F.col("id") % every == 0, build_tree,
        lambda tree, ids, points: nearest_in_tree(tree, ids, points, k, relax), k, largest_first=False,
    )


def nearest_neighbours_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth embedding."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), 100)
