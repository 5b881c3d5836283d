"""Generic relational steps shared by the jobs: counts, top-k, size-checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest table the jobs will ship whole to every task.  Lookup tables of fixed size
# (lexicon, place aliases) sit far below it; anything that grows with the data is
# left to the planner and adaptive execution, which measure it at run time.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it holds at most ``limit`` rows.

    Beyond the limit the frame is returned unmarked, so the join falls back to a
    shuffle join (with adaptive skew handling) instead of exhausting executor memory.
    The check counts at most ``limit + 1`` rows, so it stays cheap for large inputs.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def value_counts(df: DataFrame, *cols: str, name: str = "count") -> DataFrame:
    """Rows per distinct value of ``cols`` (nulls form their own group)."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def top_values(
    df: DataFrame, key: str, k: int, name: str = "count", rank: str = "rank"
) -> DataFrame:
    """The ``k`` most frequent values of ``key``, ties by ``key`` ascending, ranked 1..k.

    The limit is planned as a partial top-k per task plus a final merge of k rows per
    task, so only ``k * tasks`` rows ever move.
    """
    counts = value_counts(df, key, name=name)
    top = counts.orderBy(F.col(name).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(name).desc(), F.col(key).asc())
    return top.withColumn(rank, F.row_number().over(w).cast("int"))


def spread(df: DataFrame) -> DataFrame:
    """Repartition to the session's parallelism when the input has fewer partitions.

    Iterative fits pass over their training table many times; a table read as one
    or two large splits would run every pass in one or two tasks.  Tables that already
    have enough partitions are left as they are (no shuffle).
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
