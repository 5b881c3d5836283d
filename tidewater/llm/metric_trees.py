"""Exact top-k rows by inner product with an M-tree per shard, searched best first.

Every page of the tree has a pivot, a radius that covers all rows below it, and, for each
entry, the entry's distance from the page's pivot.  For a query q, a pivot p and a row x at
distance d from p, the inner product q.x is at most q.p + |q| d.  Pages wait in a queue by
their bound q.p + |q| radius, and the search ends when the best bound is below the k-th score.
Stored distances bound an entry before its own inner product is computed, so entries that
cannot enter the result cost nothing more.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.vector_search import complete_vectors, keep_largest, search_shards
from tidewater.sources.tables import read_table
from tidewater.workspace import checkpoint_root

PAGE_ROWS = 128
FAN_OUT = 16
_SLACK = 1e-6


def _away(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(((rows - point) ** 2).sum(axis=1))


def build_page(ids: np.ndarray, rows: np.ndarray, page_rows: int = PAGE_ROWS) -> dict:
    """A page over the rows: a leaf with the rows themselves, or one with pages below it."""
    pivot = rows.mean(axis=0)
    apart = _away(rows, pivot)
    page = {"pivot": pivot, "radius": float(apart.max())}
    if len(ids) <= page_rows:
        return page | {"ids": ids, "rows": rows, "apart": apart}
    seeds = rows[np.argsort(ids, kind="stable")[:: -(-len(ids) // FAN_OUT)]]
    nearest = np.stack([_away(rows, s) for s in seeds]).argmin(axis=0)
    if np.bincount(nearest).max() > 0.9 * len(ids):  # mostly equal rows: deal them evenly
        nearest = np.arange(len(ids)) % FAN_OUT
    below = [build_page(ids[nearest == i], rows[nearest == i], page_rows) for i in np.unique(nearest)]
    pivots = np.stack([p["pivot"] for p in below])
    return page | {"below": below, "rows": pivots, "apart": _away(pivots, pivot), "radii": np.array([p["radius"] for p in below])}


def best_in_tree(tree: dict, ids: np.ndarray, points: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """(query id, row id, inner product): each point's ``k`` best rows, its own id left out.

    All points search together.  The page that promises any of them most comes first, and is
    read once for those whose bound admits it.
    """
    lengths = np.sqrt((points**2).sum(axis=1))
    best = np.full((len(ids), k), -np.inf)
    names = np.full((len(ids), k), np.iinfo(np.int64).max)
    everyone = np.arange(len(ids))
    waiting = [(-np.inf, 0, tree, everyone, points @ tree["pivot"], np.full(len(ids), np.inf))]
    count = 0
    while waiting:
        _, _, page, who, at_pivot, bound = heapq.heappop(waiting)
        live = bound >= best[who, -1] - _SLACK
        who, at_pivot = who[live], at_pivot[live]
        if not len(who):
            continue
        reach = at_pivot[:, None] + lengths[who, None] * (page["apart"] + page.get("radii", 0.0))
        admitted = reach >= best[who, -1:] - _SLACK
        entries = np.flatnonzero(admitted.any(axis=0))
        scores, admitted = points[who] @ page["rows"][entries].T, admitted[:, entries]
        if "below" in page:
            for i, entry in enumerate(entries.tolist()):
                chosen = admitted[:, i]
                at_entry = scores[chosen, i]
                bounds = at_entry + lengths[who[chosen]] * page["radii"][entry]
                count += 1
                heapq.heappush(waiting, (-float(bounds.max()), count, page["below"][entry], who[chosen], at_entry, bounds))
            continue
        good = (scores >= best[who, -1:]) & (page["ids"][entries] != ids[who, None])
        at, entry = np.nonzero(good)
        if len(at):
            keep_largest(best, names, who[at], scores[at, entry], page["ids"][entries[entry]])
    at, place = np.nonzero(np.isfinite(best))
    return list(zip(ids[at].tolist(), names[at, place].tolist(), best[at, place].tolist()))


def top_products(
    rows: DataFrame, every: int, k: int = 5, scale: int = 256, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows with the largest integer inner products.

    Components are scaled and rounded down to integers first.  Queries are the rows whose id
    ``every`` divides; ties go to the smaller id.  Vectors that are null or hold null or
    non-finite parts take no part.  Sums up to 2^53 are exact.
    """
    checkpoint_root(rows.sparkSession)
    whole = F.transform("v", lambda x: F.floor(x * scale).cast("double"))
    held = complete_vectors(rows, key, vector).select("id", whole.alias("v"))
    found = search_shards(
        held, F.col("id") % every == 0, build_page,
        lambda tree, ids, points: best_in_tree(tree, ids, points, k), k, largest_first=True,
    )
    return found.withColumn("score", F.col("score").cast("long"))


def top_products_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest integer inner products of every fiftieth embedding with all others."""
    return top_products(read_table(spark, tables_dir, "embeddings"), 50)
