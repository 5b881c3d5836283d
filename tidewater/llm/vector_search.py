"""Search a stated set of query vectors against all rows, shard by shard.

Rows are dealt by a hash of their id into shards of bounded size, and queries into blocks of
bounded size.  Every block meets every shard in a group of its own, which indexes the shard and
searches it, and the best rows of all shards are merged per query.  So no group grows with the
tables, and indexes never leave the task that made them.  The index type is the caller's.

An id that occurs more than once counts once, with its smallest vector.  Only rows with vectors
of the query's length are compared.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 16_384
BLOCK_ROWS = 16_384
MOST_TASKS = 4000


def complete_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, v array<double>) without vectors that are null, empty or hold null or non-finite parts."""
    v = F.col(vector).cast("array<double>")
    odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    held = rows.where(F.col(key).isNotNull() & (F.size(v) > 0)).select(F.col(key).cast("long").alias("id"), v.alias("v"), odd.alias("odd"))
    return held.where(~F.col("odd")).groupBy("id").agg(F.min("v").alias("v"))


def keep_largest(best: np.ndarray, names: np.ndarray, who: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
    """Put the scores of rows ``ids`` for points ``who`` among each point's best, in place."""
    k = best.shape[1]
    points = np.unique(who)
    who = np.concatenate((np.repeat(points, k), who))
    scores, ids = np.concatenate((best[points].ravel(), scores)), np.concatenate((names[points].ravel(), ids))
    order = np.lexsort((ids, -scores, who))
    starts = np.searchsorted(who[order], points)
    kept = order[starts[:, None] + np.arange(k)]
    best[points], names[points] = scores[kept], ids[kept]


def search_shards(
    rows: DataFrame,
    is_query: Column,
    build: Callable[[np.ndarray, np.ndarray], Any],
    search: Callable[[Any, np.ndarray, np.ndarray], list[tuple[int, int, float]]],
    k: int,
    largest_first: bool,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best other rows of every row with ``is_query``.

    ``build(ids, vectors)`` makes a shard's index; ``search(index, ids, vectors)`` returns
    (query id, row id, score) with at least the best ``k`` of the shard for each query.
    """
    held = rows.checkpoint()
    queries = held.where(is_query)
    shards, blocks = max(1, -(-held.count() // shard_rows)), max(1, -(-queries.count() // block_rows))
    group = ["width", "shard", "block"]
    shard = F.pmod(F.xxhash64("id"), F.lit(shards))
    block = F.pmod(F.xxhash64("id", F.lit("block")), F.lit(blocks))

    def meet(part: DataFrame, shard: Column, block: Column):
        placed = part.select("id", "v", F.size("v").alias("width"), shard.alias("shard"), block.alias("block"))
        return placed.repartition(min(shards * blocks, MOST_TASKS), *group).groupBy(*group)

    def visit(indexed: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(indexed) and len(asked):
            (ids, vectors), points = ((p["id"].to_numpy(np.int64), np.stack(p["v"].to_numpy())) for p in (indexed, asked))
            found = search(build(ids, vectors), *points)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    every_shard, every_block = (F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))) for n in (shards, blocks))
    found = meet(held, shard, every_block).cogroup(meet(queries, every_shard, block)).applyInPandas(
        visit, "query_id long, vec_id long, score double"
    )
    order = F.desc("score") if largest_first else F.asc("score")
    ranks = Window.partitionBy("query_id").orderBy(order, "vec_id")
    return found.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
