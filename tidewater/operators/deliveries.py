"""Collapse repeated deliveries of a status to one row per ``id_str``.

A status may be delivered several times (exact copies, or later copies with higher
engagement counts).  Picking one delivery is a ``max_by``/``min_by`` aggregate on the
delivery time: it is computed partially inside each task before the shuffle on
``id_str``, and needs no sort, unlike a ranking window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, key: str, order: str, latest: bool) -> DataFrame:
    others = [c for c in df.columns if c != key]
    row = F.struct(*[F.col(c) for c in others])
    pick = F.max_by if latest else F.min_by
    return df.groupBy(key).agg(pick(row, F.col(order)).alias("_d")).select(key, "_d.*")


def latest_delivery(df: DataFrame, key: str = "id_str", order: str = "received_at") -> DataFrame:
    """One row per key: the delivery with the latest ``order`` (ties: any of them)."""
    return _pick(df, key, order, latest=True)


def earliest_delivery(df: DataFrame, key: str = "id_str", order: str = "received_at") -> DataFrame:
    """One row per key: the delivery with the earliest ``order`` (ties: any of them)."""
    return _pick(df, key, order, latest=False)


def latest_delivery_where(
    df: DataFrame, cond, key: str = "id_str", order: str = "received_at"
) -> DataFrame:
    """Statuses whose latest delivery satisfies ``cond``, one row each.

    A status can only qualify if one of its deliveries does, so those keys are found
    first and only their deliveries go through the collapse; adaptive execution
    broadcasts the key set when it is small, and the shuffle then carries just the
    candidates' deliveries.  ``cond`` is applied again to each latest delivery, so the
    result is exactly the latest-delivery rule.
    """
    candidates = df.filter(cond).select(key)
    return latest_delivery(df.join(candidates, on=key, how="left_semi"), key, order).filter(cond)
