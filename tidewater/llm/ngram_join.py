"""Link documents whose sets of word shingles have a high Jaccard similarity.

A grouped prefix join.  All shingles are put in one order, rare ones first; two sets can only
reach the threshold if the first few of each (its prefix) have one in common.

1. A sketch of fixed size counts the shingles of all documents.  It only serves the order, so
   its errors cost time and never a link.
2. Documents with equal sets become one class; classes with equal size and prefix one group.
3. Groups that share a prefix shingle are candidates if their sizes, and the shingle's place in
   both, allow the threshold.
   Each is first compared with one group per shingle; classes found similar are joined into
   components.  Then only candidates in different components are compared, so that a large
   group of near copies is never compared pair by pair.
4. Candidate groups are expanded into their classes, whose whole sets are compared.

A null or blank text has no shingles and is linked with nothing.  Rows with the same id are
treated as separate documents that happen to share it.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.shingles import all_shingles, distinct_shingles
from tidewater.llm.texts import documents, map_rows
from tidewater.operators.relational import bounded_broadcast
from tidewater.workspace import checkpoint_root

SKETCH_BITS = 20
_PARTS = 1024  # of the shingle hashes, with one parity bit each
_SLICE = 1 << 14
_FLUSH = 1 << 21


def shingle_counts(docs: DataFrame, text: str, width: int) -> np.ndarray:
    """Shingles of all documents per counter, each counter standing for a part of the hashes.

    A shingle's counter also counts others, but evenly spread ones vary little: a shingle found
    in some dozens of documents is rarely among those with the lowest counters.
    """
    size = 1 << SKETCH_BITS

    def count(rows):
        total, held, n = np.zeros(size, np.int64), [], 0
        for (content,) in rows:
            held.append(all_shingles(content, width) >> np.uint64(64 - SKETCH_BITS))
            n += len(held[-1])
            if n >= _FLUSH:
                total += np.bincount(np.concatenate(held).astype(np.int64), minlength=size)
                held, n = [], 0
        if held:
            total += np.bincount(np.concatenate(held).astype(np.int64), minlength=size)
        for start in range(0, size, _SLICE):
            yield start, total[start : start + _SLICE].tolist()

    def add(rows):
        sums: dict[int, np.ndarray] = {}
        for start, counts in rows:
            sums[start] = sums.get(start, 0) + np.array(counts, np.int64)
        for start, counts in sums.items():
            yield start, counts.tolist()

    schema = "start int, counts array<long>"
    parts = map_rows(docs.select(text), count, schema, 8).repartition(size // _SLICE, "start")
    total = np.zeros(size, np.int64)
    for row in map_rows(parts, add, schema, 8).collect():
        total[row["start"] : row["start"] + _SLICE] = row["counts"]
    return np.minimum(total, 2**32 - 1).astype(np.uint32)


def _digest(values: np.ndarray, *more: int) -> int:
    return int.from_bytes(hashlib.blake2b(values.tobytes() + repr(more).encode(), digest_size=8).digest(), "little", signed=True)


def describe_sets(docs: DataFrame, counts: np.ndarray, threshold: int, width: int, text: str, key: str) -> DataFrame:
    """(id, n, class, grp, prefix, parity, bits) per row: size, digests of set and prefix, the prefix.

    ``parity`` holds a bit for each of at least ``n`` parts of the shingle hashes (a power of
    two, ``_PARTS`` or more): whether the set has an odd number of shingles there.  ``bits``
    holds the same for ``_PARTS`` parts.
    """

    def describe(rows):
        for k, content in rows:
            held = distinct_shingles(content, width)
            n = len(held)
            first = n - -(-threshold * n // 100) + 1 if n else 0
            frequency = counts[(held >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
            start = held[np.argsort(frequency, kind="stable")[:first]]
            parts = max(_PARTS, 1 << (n - 1).bit_length()) if n else _PARTS
            odd = np.bincount((held & np.uint64(parts - 1)).astype(np.int64), minlength=parts) & 1
            parity, bits = (
                np.packbits(x.astype(bool)).view(np.int64).tolist() for x in (odd, odd.reshape(-1, _PARTS).sum(axis=0) & 1)
            )
            yield k, n, _digest(held), _digest(start, n), start.view(np.int64).tolist(), parity, bits

    schema = (
        f"id {dict(docs.dtypes)[key]}, n long, class long, grp long, prefix array<long>, parity array<long>, bits array<long>"
    )
    return map_rows(docs.select(key, text), describe, schema, 1000)


def _may_link(threshold: int, apart: Column) -> Column:
    """Whether sets of sizes n1 and n2 can reach the threshold, with ``apart`` differing parities.

    Twice the common shingles is at most the sum of the sizes less the parts of the hashes in
    which only one of the sets has an odd number.
    """
    total = F.col("n1") + F.col("n2")
    return (100 * F.least("n1", "n2") >= threshold * F.greatest("n1", "n2")) & (
        (total - F.coalesce(apart, F.lit(0))) * (100 + threshold) >= 2 * threshold * total
    )


def _may_begin(threshold: int) -> Column:
    """Whether a shingle at place1 and place2 of two ordered sets can be the first that similar ones share.

    It is not if the shingles just before it are equal too, or if too few follow in either set
    to reach the threshold.  Similar sets pass at their first common shingle.
    """
    left = F.least(F.col("n1") - F.col("place1"), F.col("n2") - F.col("place2"))
    enough = left * (100 + threshold) >= threshold * (F.col("n1") + F.col("n2"))
    return enough & F.coalesce(F.col("before1") != F.col("before2"), F.lit(True))


def _bits_apart() -> Column:
    """Differing parities among ``_PARTS`` parts, from bits1 and bits2 (null if either is null)."""
    return sum((F.bit_count(F.col("bits1")[i].bitwiseXOR(F.col("bits2")[i])) for i in range(_PARTS // 64)), F.lit(0))


def _parities_apart() -> Column:
    """Differing parities of parity1 and parity2; the longer one is folded to the other's length."""
    words = F.least(F.size("parity1"), F.size("parity2"))

    def folded(parity: str, i: Column) -> Column:
        word = F.col(parity)[i]
        return F.when(F.size(parity) > words, word.bitwiseXOR(F.col(parity)[i + words])).otherwise(word)

    def step(total: Column, i: Column) -> Column:
        return total + F.bit_count(folded("parity1", i).bitwiseXOR(folded("parity2", i)))

    return F.when(
        F.greatest(F.size("parity1"), F.size("parity2")) <= 2 * words,
        F.aggregate(F.sequence(F.lit(0), words - 1), F.lit(0), step),
    )


def _side(frame: DataFrame, number: int, *columns: str) -> DataFrame:
    """``frame`` with a number after the names of its columns."""
    return frame.select(*[F.col(c).alias(f"{c}{number}") for c in columns])


def _verified(pairs: DataFrame, classes: DataFrame, texts: DataFrame, threshold: int, width: int) -> DataFrame:
    """The pairs (class1, class2) whose whole sets reach the threshold, as (a, b).

    Texts rather than sets meet, since they take less room.
    """
    fields = ("class", "id", "n", "parity")
    pairs = pairs.distinct().join(_side(classes, 1, *fields), "class1").join(_side(classes, 2, *fields), "class2")
    pairs = pairs.where(_may_link(threshold, _parities_apart())).select("class1", "class2", "id1", "id2").checkpoint()
    first = texts.join(bounded_broadcast(pairs), texts["id"] == pairs["id1"]).select(
        "class1", "class2", "id2", F.col("text").alias("text1")
    )
    wanted = pairs.select("id2").distinct()
    second = texts.join(bounded_broadcast(wanted), texts["id"] == wanted["id2"]).select("id2", F.col("text").alias("text2"))

    def compare(rows):
        last = held = None
        for a, b, text1, text2 in rows:
            if held is None or text2 != last:
                last, held = text2, distinct_shingles(text2, width)
            own = distinct_shingles(text1, width)
            common = len(np.intersect1d(own, held, assume_unique=True))
            # Rows that share an id may hold other texts.
            if 100 * common >= threshold * (len(own) + len(held) - common) and _digest(own) == a and _digest(held) == b:
                yield a, b

    both = first.join(second, "id2").select("class1", "class2", "text1", "text2")
    return map_rows(both, compare, "a long, b long").distinct()


def link_documents(docs: DataFrame, threshold: int = 85, width: int = 4, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, n_shingles, component_id) of every row; ``threshold`` is in hundredths.

    ``component_id`` is the smallest key reachable over links between similar documents.
    """
    checkpoint_root(docs.sparkSession)
    counts = shingle_counts(docs, text, width)
    rows = describe_sets(docs, counts, threshold, width, text, key).checkpoint()
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))

    classes = rows.where("n > 0").groupBy("class", "grp", "n").agg(
        F.min("id").alias("id"), F.first("parity").alias("parity"), F.count(F.lit(1)).alias("copies")
    ).checkpoint()
    # Most groups are a single row, which leads itself; only the others are sent to every task.
    lead = F.min(F.struct("class", "id")).alias("lead")
    groups = classes.groupBy("grp").agg(lead, F.count(F.lit(1)).alias("members"), F.sum("copies").alias("copies"))
    groups = groups.where("copies > 1").select("grp", "lead", "members").checkpoint()
    led = rows.where("n > 0 and id is not null").join(bounded_broadcast(groups), "grp", "left").where(
        "members is null or (class = lead.class and id = lead.id)"
    )
    bits = F.when(F.coalesce("members", F.lit(1)) == 1, F.col("bits")).alias("bits")
    heads = led.select("grp", "n", "class", bits).dropDuplicates(["grp"]).checkpoint()

    entries = F.transform(
        "prefix", lambda x, i: F.struct(x.alias("shingle"), i.alias("place"), F.get("prefix", i - 1).alias("before"))
    )
    postings = led.select("grp", F.inline(entries))
    shared = postings.groupBy("shingle").agg(F.count(F.lit(1)).alias("c")).where("c > 1").select("shingle")
    postings = postings.join(shared, "shingle").distinct().checkpoint()

    # One comparison per group and shingle, with the shingle's first group in one of four orders.
    order = F.xxhash64("grp", F.pmod("shingle", F.lit(4)))
    hubs = postings.groupBy("shingle").agg(F.min(F.struct(order.alias("order"), "grp")).alias("x")).select("shingle", F.col("x.grp").alias("hub"))
    near = postings.join(hubs, "shingle").where("grp != hub").select(F.col("grp").alias("grp1"), F.col("hub").alias("grp2")).distinct()
    fields = ("grp", "n", "class", "bits")
    near = near.join(_side(heads, 1, *fields), "grp1").join(_side(heads, 2, *fields), "grp2").where(_may_link(threshold, _bits_apart()))
    members = classes.select(F.col("grp").alias("grp1"), F.col("class").alias("class1"))
    leads = groups.where("members > 1").select(F.col("grp").alias("grp1"), F.col("lead.class").alias("class2"))
    stars = near.select("grp1", "class2").union(leads).join(members, "grp1").where("class1 != class2").select("class1", "class2")
    joined = connected_components(_verified(stars, classes, texts, threshold, width))

    # Then every candidate pair that is not yet in one component.
    labels = classes.join(joined, classes["class"] == joined["node"], "left").select(
        "grp", "class", F.coalesce("component", "class").alias("label")
    ).checkpoint()
    ranges = labels.groupBy("grp").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    marks = heads.select("grp", "n", "bits").join(ranges, "grp").checkpoint()
    fields = ("grp", "n", "low", "high", "bits")
    hub_label = hubs.join(marks.select(F.col("grp").alias("hub"), F.col("low").alias("hub_label")), "hub").select("shingle", "hub_label")
    placed = postings.join(marks, "grp")
    strays = placed.join(hub_label, "shingle").where("low != hub_label or high != hub_label")
    fields += ("shingle", "place", "before")
    one, two = _side(strays, 1, *fields), _side(placed, 2, *fields)
    apart = "grp1 != grp2 and (low1 != low2 or high1 != high2 or low1 != high1)"
    possible = F.expr(apart) & _may_begin(threshold) & _may_link(threshold, _bits_apart())
    pairs = one.join(two, F.col("shingle1") == F.col("shingle2")).where(possible).select(
        F.least("grp1", "grp2").alias("grp1"), F.greatest("grp1", "grp2").alias("grp2")
    ).distinct()
    mixed = ranges.where("low != high").select(F.col("grp").alias("grp1"), F.col("grp").alias("grp2"))
    rest = (
        pairs.union(mixed).join(_side(labels, 1, "grp", "class", "label"), "grp1")
        .join(_side(labels, 2, "grp", "class", "label"), "grp2").where("label1 != label2").select("class1", "class2")
    )
    more = _verified(rest, classes, texts, threshold, width)
    final = connected_components(joined.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    found = classes.join(final, classes["class"] == final["node"], "left").select(
        "class", "id", F.coalesce("component", "class").alias("component")
    )
    least = found.groupBy("component").agg(F.min("id").alias("component_id"))
    by_class = found.join(least, "component").select("class", "component_id")
    return rows.select("id", "n", "class").join(by_class, "class", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )


def linked_documents_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and component of every document, linked from a similarity of 0.85."""
    return link_documents(documents(spark, tables_dir))
