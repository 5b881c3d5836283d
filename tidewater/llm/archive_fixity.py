"""Audit replicas of web archive files with Merkle trees, to find damaged records.

A record's leaf is the SHA-256 of its bytes.  Leaves are gathered by ranges of file offsets:
a node of the lowest level hashes the records that start in its range, in order of offset, and
each higher node the ``FAN_OUT`` ranges below it, up to one root per file.  An audit compares
the roots of two replicas and goes down only into ranges that differ, so that sound files cost
one comparison, and sound ranges of damaged files none of their records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.workspace import checkpoint_root

RANGE_BYTES = 1 << 20
FAN_OUT = 16


def record_leaves(records: DataFrame, file: str = "file", offset: str = "offset", record: str = "record") -> DataFrame:
    """(file, offset, size, digest) of every place with records; null bytes are read as none.

    Several records at one file and offset share a leaf: the total of their sizes, and the
    SHA-256 of all their digests in order.
    """
    data = F.coalesce(F.col(record).cast("binary"), F.lit(b""))
    leaves = records.select(
        F.col(file).alias("file"), F.col(offset).cast("long").alias("offset"),
        F.octet_length(data).cast("long").alias("size"), F.unhex(F.sha2(data, 256)).alias("digest"),
    )
    all_digests = F.array_sort(F.collect_list("digest")).alias("all")
    joined = F.concat_ws(",", F.transform("all", F.hex))
    digest = F.when(F.size("all") == 1, F.col("all")[0]).otherwise(F.unhex(F.sha2(joined, 256)))
    held = leaves.groupBy("file", "offset").agg(F.sum("size").alias("size"), all_digests)
    return held.select("file", "offset", "size", digest.alias("digest"))


def _parents(nodes: DataFrame, span: int) -> DataFrame:
    """Nodes over successive ranges of ``span`` places of the nodes below."""
    content = F.array_sort(F.collect_list(F.struct("place", "digest")))
    joined = F.concat_ws(",", F.transform(content, lambda x: F.concat_ws(":", x["place"].cast("string"), F.hex(x["digest"]))))
    return (
        nodes.groupBy("file", F.floor(F.col("place") / span).alias("range"))
        .agg(F.unhex(F.sha2(joined, 256)).alias("digest")).withColumnRenamed("range", "place")
    )


def merkle_levels(leaves: DataFrame, depth: int, range_bytes: int = RANGE_BYTES, fan_out: int = FAN_OUT) -> list[DataFrame]:
    """Levels (file, place, digest) over the leaves, the roots first."""
    levels = [_parents(leaves.select("file", F.col("offset").alias("place"), "digest"), range_bytes)]
    for _ in range(depth):
        levels.append(_parents(levels[-1], fan_out))
    return levels[::-1]


def audit_replicas(
    original: DataFrame, replica: DataFrame, range_bytes: int = RANGE_BYTES, fan_out: int = FAN_OUT
) -> DataFrame:
    """(file, offset, damage, original_size, replica_size) of each record that differs.

    Both take records as (file, offset, record).  Damage is ``changed``, ``missing`` (only in
    the original) or ``extra`` (only in the replica).  Equal replicas give no rows.
    """
    checkpoint_root(original.sparkSession)
    sides = [record_leaves(side).checkpoint() for side in (original, replica)]
    last = max((side.agg(F.max("offset")).first()[0] or 0) // range_bytes for side in sides)
    depth = 0
    while last:
        last, depth = last // fan_out, depth + 1
    ours, theirs = (merkle_levels(side, depth, range_bytes, fan_out) for side in sides)
    suspect = None
    for left, right in zip(ours, theirs):
        if suspect is not None:
            left, right = (_below(side, suspect, "place", fan_out) for side in (left, right))
        suspect = _differing(left, right, "place").select("file", "place").checkpoint()
    left, right = (_below(side, suspect, "offset", range_bytes) for side in sides)
    return _differing(left, right, "offset").select(
        "file", "offset",
        F.when(F.col("d2").isNull(), "missing").when(F.col("d1").isNull(), "extra").otherwise("changed").alias("damage"),
        F.col("s1").alias("original_size"), F.col("s2").alias("replica_size"),
    )


def _below(nodes: DataFrame, suspect: DataFrame, at: str, span: int) -> DataFrame:
    """The nodes that lie in a suspect range of the level above."""
    above = suspect.select("file", F.col("place").alias("above"))
    return nodes.withColumn("above", F.floor(F.col(at) / span)).join(above, ["file", "above"], "left_semi").drop("above")


def _differing(left: DataFrame, right: DataFrame, at: str) -> DataFrame:
    """Nodes of either side without an equal one at the same place of the other."""
    size = [F.col("size")] if "size" in left.columns else [F.lit(None).cast("long")]
    one = left.select("file", at, F.col("digest").alias("d1"), *[s.alias("s1") for s in size])
    two = right.select("file", at, F.col("digest").alias("d2"), *[s.alias("s2") for s in size])
    return one.join(two, ["file", at], "full").where(~F.col("d1").eqNullSafe(F.col("d2")))
