"""Text features in long form: one row per (document, term) with its weight.

Long form keeps every step relational and distributed: term statistics are grouped
aggregates (computed partially per task, so a very common term is summed inside each
task before it is shuffled), and weights reach the documents through joins on the
term.  The term-statistics side is bounded by the vocabulary and is broadcast up to a
checked number of terms; otherwise the join stays a shuffle join whose hot terms are
split by adaptive skew handling.

Documents are identified by a ``doc`` column the caller provides (a row id when rows
repeat).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.text import WORD_CHARS
from tidewater.operators.relational import bounded_broadcast

# Class tables (one row per label) are broadcast only up to this many rows.
CLASS_LIMIT = 10_000


def unicode_terms(c) -> F.Column:
    """Lower-cased maximal runs of two or more Unicode word characters."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract_all(F.lower(F.coalesce(c, F.lit(""))), F.lit(f"[{WORD_CHARS}]{{2,}}"), 0)


def term_counts(docs: DataFrame, doc: str, tokens: str) -> DataFrame:
    """(doc, term, tf) from an array-of-tokens column."""
    return (
        docs.select(doc, F.explode(tokens).alias("term"))
        .groupBy(doc, "term")
        .agg(F.count(F.lit(1)).cast("int").alias("tf"))
    )


def vocabulary(
    docs: DataFrame, tokens: str, size: int, min_rows: int
) -> DataFrame:
    """The ``size`` most frequent terms found in at least ``min_rows`` rows.

    Returns (term, index, occurrences, rows); ties in occurrences are broken by term
    in code-point order and ``index`` counts from 0 in that order.  Each row emits its
    tokens and its distinct tokens in one explode (linear in the row's length), so
    occurrences and containing rows come from one aggregate without a row id.
    """
    t = F.col(tokens)
    each = F.transform(t, lambda x: F.struct(x.alias("term"), F.lit(1).alias("o"), F.lit(0).alias("r")))
    once = F.transform(F.array_distinct(t), lambda x: F.struct(x.alias("term"), F.lit(0).alias("o"), F.lit(1).alias("r")))
    exploded = docs.select(F.explode(F.concat(each, once)).alias("e")).select("e.*")
    stats = exploded.groupBy("term").agg(
        F.sum("o").cast("long").alias("occurrences"), F.sum("r").cast("long").alias("rows")
    )
    top = stats.filter(F.col("rows") >= min_rows).orderBy(
        F.col("occurrences").desc(), F.col("term").asc()
    ).limit(size)
    w = Window.orderBy(F.col("occurrences").desc(), F.col("term").asc())
    return top.select(
        "term", (F.row_number().over(w) - 1).cast("int").alias("index"), "occurrences", "rows"
    )


def smoothed_idf(n_docs: int, df_col: str = "df") -> F.Column:
    """``ln((N + 1) / (df + 1))``."""
    return F.log(F.lit(float(n_docs + 1)) / (F.col(df_col) + F.lit(1.0)))


def unit_tfidf(
    counts: DataFrame, doc: str, fit_docs: DataFrame, n_fit: int
) -> DataFrame:
    """Unit-length smoothed TF-IDF from long-form counts.

    ``fit_docs`` holds the (doc, term) pairs that define the vocabulary and document
    frequencies (for example the training rows) and ``n_fit`` their number of
    documents.  Weight before scaling is ``tf * (ln((N+1)/(df+1)) + 1)``; terms outside
    the vocabulary are dropped; each document is then divided by its L2 norm.
    """
    dfs = fit_docs.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = dfs.select("term", (smoothed_idf(n_fit) + F.lit(1.0)).alias("idf"))
    raw = counts.join(bounded_broadcast(idf), on="term", how="inner").select(
        doc, "term", (F.col("tf") * F.col("idf")).alias("raw")
    )
    norm = raw.groupBy(doc).agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("_norm"))
    return raw.join(norm, on=doc).select(doc, "term", (F.col("raw") / F.col("_norm")).alias("weight"))


def weighted_chi2(weights: DataFrame, doc_labels: DataFrame, doc: str, label: str) -> DataFrame:
    """Chi-squared dependence of each term's summed weights on the label.

    With ``O_c`` the term's summed weight in class ``c``, ``T`` its total and
    ``E_c = T * n_c / N``, the score is ``sum_c (O_c - E_c)^2 / E_c``, which equals
    ``sum_c O_c^2 / E_c - T``: only classes where the term occurs are needed.
    Returns (term, score).
    """
    sizes = doc_labels.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    n_total = F.sum("n_c").over(Window.partitionBy(F.lit(1)))
    shares = sizes.select(label, (F.col("n_c") / n_total).alias("share"))
    per_class = (
        weights.join(doc_labels, on=doc, how="inner")
        .groupBy("term", label)
        .agg(F.sum("weight").alias("o"))
    )
    with_share = per_class.join(bounded_broadcast(shares, CLASS_LIMIT), on=label)
    per_term = with_share.groupBy("term").agg(
        F.sum(F.col("o") * F.col("o") / F.col("share")).alias("s"), F.sum("o").alias("t")
    )
    return per_term.select("term", ((F.col("s") / F.col("t")) - F.col("t")).alias("score"))


def top_terms(scores: DataFrame, k: int, score: str = "score") -> DataFrame:
    """The ``k`` highest-scoring terms, ties by term, ranked from 1."""
    top = scores.orderBy(F.col(score).desc(), F.col("term").asc()).limit(k)
    w = Window.orderBy(F.col(score).desc(), F.col("term").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "term", score)


def categorical_chi2(
    counts: DataFrame, doc_labels: DataFrame, doc: str, label: str, terms: DataFrame
) -> DataFrame:
    """Pearson chi-squared test of each term's count value against the label.

    Each distinct count value of a term (0 for documents without it) is a category.
    Only cells holding documents with the term are materialised.  The statistic is
    ``sum O^2 / E - N``; the value-0 cells follow from the class sizes minus the
    documents holding the term, summed in closed form per term, so nothing enumerates
    term-by-class pairs.  Returns (term, statistic, dof).
    """
    n_docs = float(doc_labels.count())
    classes = doc_labels.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    n_classes = classes.count()
    classes = bounded_broadcast(classes, CLASS_LIMIT)
    present = (
        counts.join(terms.select("term"), on="term", how="left_semi")
        .join(doc_labels, on=doc, how="inner")
        .groupBy("term", F.col("tf").alias("value"), label)
        .agg(F.count(F.lit(1)).alias("o"))
        .join(classes, on=label)
    )
    value_tot = present.groupBy("term", "value").agg(F.sum("o").alias("rv"))
    nonzero = (
        present.join(value_tot, on=["term", "value"])
        .groupBy("term")
        .agg(
            F.sum(F.col("o") * F.col("o") * F.lit(n_docs) / (F.col("rv") * F.col("n_c"))).alias("s1"),
            F.countDistinct("value").alias("values"),
        )
    )
    held = present.groupBy("term", label, "n_c").agg(F.sum("o").alias("held"))
    per_term = held.groupBy("term").agg(
        F.sum("held").alias("held_total"),
        F.sum(
            ((F.col("n_c") - F.col("held")) ** 2 - F.col("n_c") ** 2) / F.col("n_c")
        ).alias("adj"),
    )
    rv0 = F.lit(n_docs) - F.col("held_total")
    zero_part = F.when(
        rv0 > 0, F.lit(n_docs * n_docs) / rv0 + F.col("adj") * F.lit(n_docs) / rv0
    ).otherwise(F.lit(0.0))
    stat = nonzero.join(per_term, on="term")
    values = F.col("values") + F.when(rv0 > 0, 1).otherwise(0)
    return stat.select(
        "term",
        (F.col("s1") + zero_part - F.lit(n_docs)).alias("statistic"),
        ((values - 1) * F.lit(n_classes - 1)).cast("int").alias("dof"),
    )


def chi2_survival(x: float, dof: int) -> float:
    """Upper-tail probability of the chi-squared distribution, ``Q(dof/2, x/2)``.

    Regularised upper incomplete gamma by its series (small ``x``) or continued
    fraction (large ``x``).
    """
    if dof <= 0:
        return float("nan")
    if x <= 0:
        return 1.0
    a, z = dof / 2.0, x / 2.0
    gln = math.lgamma(a)
    if z < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in range(10000):
            ap += 1.0
            term *= z / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(-z + a * math.log(z) - gln))
    tiny = 1e-300
    b = z + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return math.exp(-z + a * math.log(z) - gln) * h
