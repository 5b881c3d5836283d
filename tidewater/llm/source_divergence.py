"""Compare how often the sources of each language use its terms.

Terms are runs of letters and non-ASCII characters, A-Z lower-cased.  Each language keeps those
in at least ``LEAST_DOCUMENTS`` of its documents.  A source's share of a term is smoothed by one
occurrence and counted in whole billionths, so that all results are exact integers.  The
divergence of share p from share q is (p - q)^2 / q, rounded down.

Every pair of a language's sources is compared over all its terms.  The matrix of counts, sources
by terms, is cut into blocks of terms, and each block's cells with a count form a quadtree.  A pair
of tree nodes without any count is priced at once: all its terms have the same two shares.  Other
pairs of nodes are followed down together until single cells.

Null texts, languages and sources are read as empty ones.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.texts import documents, map_rows
from tidewater.workspace import checkpoint_root

LEAST_DOCUMENTS = 3
BLOCK_TERMS = 4096
TERM_RANKS = 200
_SHARE = 1_000_000_000
_HELD_TERMS = 200_000
_NODES = 1 << 18  # pairs of tree nodes followed at a time

# Bytes of a UTF-8 text: A-Z become a-z, other ASCII characters but letters become spaces.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences and documents of each term in each group."""

    def count(rows):
        groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        for lang, source, text in rows:
            n, docs = groups.setdefault((lang, source), (Counter(), Counter()))
            found = text.encode().translate(_LETTERS).split()
            n.update(found)
            docs.update(set(found))
            if len(n) > _HELD_TERMS:
                yield from _counted({(lang, source): groups.pop((lang, source))})
            elif len(groups) > 1 and sum(len(held) for held, _ in groups.values()) > 2 * _HELD_TERMS:
                yield from _counted(groups)
                groups.clear()
        yield from _counted(groups)

    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    parts = map_rows(texts, count, "lang string, source string, term string, n long, docs long", 20_000)
    # Each task has counted its rows already.  All counts of a language's term meet in one task.
    met = parts.repartition("lang", "term")
    return met.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _counted(groups):
    for (lang, source), (n, docs) in groups.items():
        for term, total in n.items():
            yield lang, source, term.decode(), total, docs[term]


def _share(n: Column, size: Column) -> Column:
    """Smoothed share in billionths, exact beyond the range of a long."""
    return (1 + F.call_function("div", (n + 1).cast("decimal(20,0)") * F.lit(_SHARE), size.cast("decimal(20,0)"))).cast("long")


def _divergence(p, q):
    return (p - q) * (p - q) // q


def price_pairs(rest: np.ndarray, rows: np.ndarray, terms: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Divergence of every row from every other one, summed over a block of terms.

    Row r has the share ``shares[i]`` of term ``terms[i]`` where ``rows[i]`` is r, and ``rest[r]``
    of all other terms.  Terms are numbered from 0 without gaps.
    """
    height, width = len(rest), int(terms.max()) + 1
    depth = max(height - 1, width - 1).bit_length()
    order = np.lexsort((terms, rows))
    rows, terms, shares = rows[order], terms[order], shares[order]
    nodes = [np.unique(rows >> up << 32 | terms >> up) for up in range(depth + 1)]
    total = np.zeros((height, height), np.int64)
    unused = np.zeros((height, height), np.int64)  # terms that neither row has
    everyone = np.arange(height)

    def find(up: int, row: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        wanted = row << 32 | term
        at = np.minimum(np.searchsorted(nodes[up], wanted), len(nodes[up]) - 1)
        return at, nodes[up][at] == wanted

    waiting = [(depth, np.zeros((3, 1), np.int64))]
    while waiting:
        up, (one, two, term) = waiting.pop()
        (at1, held1), (at2, held2) = find(up, one, term), find(up, two, term)
        used = held1 | held2
        if not used.all():
            many = np.zeros(((height - 1 >> up) + 1,) * 2, np.int64)
            spans = np.minimum(term + 1 << up, width) - (term << up)
            np.add.at(many, (one[~used], two[~used]), spans[~used])
            unused += many[np.ix_(everyone >> up, everyone >> up)]
        one, two, term = one[used], two[used], term[used]
        if up:
            below = np.array([(a, b, c) for a in (0, 1) for b in (0, 1) for c in (0, 1)]).T
            parts = [(2 * x[:, None] + y).ravel() for x, y in zip((one, two, term), below)]
            up -= 1
            real = (parts[0] <= parts[1]) & (parts[1] << up < height) & (parts[2] << up < width)
            children = np.stack(parts)[:, real]
            waiting += [(up, children[:, i : i + _NODES]) for i in range(0, children.shape[1], _NODES)]
        else:
            p = np.where(held1[used], shares[at1[used]], rest[one])
            q = np.where(held2[used], shares[at2[used]], rest[two])
            np.add.at(total, (one, two), _divergence(p, q))
            other = one != two
            np.add.at(total, (two[other], one[other]), _divergence(q, p)[other])
    # Nodes were followed for first row <= second row only.
    unused = np.triu(unused)
    unused += np.triu(unused, 1).T
    return total + unused * _divergence(rest[:, None], rest[None, :])


def audit_sources(docs: DataFrame, block_terms: int = BLOCK_TERMS, term_ranks: int = TERM_RANKS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` lists the other sources of the language, with the divergence from each.  Part
    ``term`` lists the ``term_ranks`` terms that the source uses more than its language does,
    with their divergence from the language's share.
    """
    checkpoint_root(docs.sparkSession)
    by_term = count_terms(docs).groupBy("lang", "term").agg(
        F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("found")
    )
    kept = by_term.where(F.col("docs") >= LEAST_DOCUMENTS).drop("docs").checkpoint()
    cells = kept.select("lang", "term", "total", F.inline("found"))

    languages = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("all_terms"))
    used = cells.groupBy("lang", "source").agg(F.sum("n").alias("used"))
    places = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = (
        docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
        .join(used, ["lang", "source"], "left").join(languages, "lang", "left")
        .select(
            "lang", "source", places.alias("row"), (F.coalesce("used", F.lit(0)) + F.col("terms")).alias("size"),
            (F.col("all_terms") + F.col("terms")).alias("lang_size"),
        ).checkpoint()
    )
    shared = cells.join(sources, ["lang", "source"]).select(
        "lang", "source", "row", "term", "total", _share(F.col("n"), F.col("size")).alias("p"),
        _share(F.col("total"), F.col("lang_size")).alias("q"),
    )

    blocks = max(1, -(-kept.count() // block_terms))
    fields = ("row", "term", "total", "p")
    by_block = shared.groupBy("lang", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct(*fields)).alias("cells")
    )
    rests = sources.where("size is not null").groupBy("lang").agg(
        F.array_sort(F.collect_list(F.struct("row", _share(F.lit(0), F.col("size")).alias("rest")))).alias("rests")
    )

    def price(rows):
        for lang, rest, row, term, total, p in rows:
            row, total, p = (np.array(x, np.int64) for x in (row, total, p))
            common_first = np.argsort(-total, kind="stable")  # so that used cells lie together
            numbers = pd.factorize(np.array(term, object)[common_first])[0]
            values = price_pairs(np.array(rest, np.int64), row[common_first], numbers, p[common_first])
            for one, other in zip(*np.nonzero(values)):
                yield lang, int(one), int(other), int(values[one, other])

    met = by_block.join(rests, "lang").select("lang", "rests.rest", *[f"cells.{c}" for c in fields])
    priced = map_rows(met, price, "lang string, row int, other int, value long", 20_000)
    priced = priced.groupBy("lang", "row", "other").agg(F.sum("value").alias("value"))

    own, others = sources.select("lang", "source", "row"), sources.select("lang", F.col("source").alias("item"), F.col("row").alias("other"))
    pairs = own.join(others, "lang").where("row != other").join(priced, ["lang", "row", "other"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")
    )
    terms = shared.where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        F.expr("(p - q) * (p - q) div q").alias("value"),
    )
    ranks = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", ranks).union(terms.withColumn("rank", ranks).where(F.col("rank") <= term_ranks))


def source_divergence_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence between the sources of each language, and the terms that mark each source."""
    return audit_sources(documents(spark, tables_dir))
