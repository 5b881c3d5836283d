"""Consecutive ids over a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.workspace import checkpoint_root


def with_row_ids(
    df: DataFrame, order: list[str], id_col: str = "id", start: int = 1, rows_per_partition: int = 2_000_000
) -> DataFrame:
    """Number rows ``start, start+1, ...`` without gaps in ``order``, over many tasks.

    The number of ranges grows with the row count (``rows_per_partition`` each), so
    every task sorts a bounded slice however large the table is.
    Rows are range-partitioned and sorted on ``order``; each task numbers its rows,
    the per-partition counts (one row per partition) give each partition's offset, and
    the offsets are broadcast back.  The sorted, numbered rows are checkpointed so that
    both uses see the same partition contents.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    rows = df.count()
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // rows_per_partition), 1)
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_p"),
        F.monotonically_increasing_id().alias("_m"),
    ).checkpoint(eager=True)
    sizes = tagged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_p", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    local = F.col("_m") - F.shiftleft(F.col("_p").cast("long"), 33)
    return tagged.join(F.broadcast(offsets), on="_p").select(
        (F.col("_off") + local + F.lit(start)).alias(id_col), *df.columns
    )
