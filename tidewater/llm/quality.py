"""Document quality by pairwise ranking (a Bradley-Terry model).

Each labelled document of good quality is preferred to some of poor quality.  A logistic
regression without intercept on the differences of their features learns weights, so that
the weighted sum is a document's log-strength.  The cut between good and poor is the
quantile of the labelled documents' strengths that matches the share of poor labels.

Features describe form, not vocabulary: how often each kind of character follows each other
kind, how many words are distinct, how many repeat the word before, and word and text length.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shingles import word_hashes
from tidewater.llm.texts import add_columns, documents
from tidewater.operators.ids import with_row_ids
from tidewater.sources.tables import read_table
from tidewater.workspace import checkpoint_root

CUT_SCORE = 0.3
PAIRS_PER_DOCUMENT = 3
PAIRS_PER_TASK = 50_000

_KINDS = np.full(256, 6, np.int64)  # other symbols
_KINDS[[9, 32]] = 0
_KINDS[[10, 13]] = 1
_KINDS[97:123] = 2
_KINDS[65:91] = 3
_KINDS[48:58] = 4
_KINDS[[ord(c) for c in ".,;:?'\"-()"]] = 5
_KINDS[128:] = 7


def features(text: str | None) -> np.ndarray:
    """Form features of a whole text; a null or empty text has only zeros."""
    data = (text or "").encode("utf-8", "surrogatepass")
    out = np.zeros(69)
    if not data:
        return out
    kinds = _KINDS[np.frombuffer(data, np.uint8)]
    steps = np.bincount(kinds[:-1] * 8 + kinds[1:], minlength=64)
    out[:64] = np.sqrt(steps / len(data))
    words = word_hashes(data)
    if len(words):
        out[64] = len(np.unique(words)) / len(words)
        out[65] = np.count_nonzero(words[1:] == words[:-1]) / len(words)
        out[66] = math.log1p(len(data) / len(words))
        out[67] = math.log1p(len(words)) / 10
        out[68] = out[64] * out[67]
    return out


def labelled_features(docs: DataFrame, labels: DataFrame, text: str, key: str, label: str) -> DataFrame:
    """(k, label, f): the features of every document labelled 1 or 0, with its key as text.

    Features meet the labels, since they take far less room than whole texts.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).alias("label"))
    described = add_columns(docs, text, lambda texts: ((features(t).tolist(),) for t in texts), "f array<double>", [key])
    return described.join(known.hint("merge"), key).select(F.col(key).cast("string").alias("k"), "label", "f")


def fit_ranking(
    docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality"
) -> tuple[list[float], float]:
    """Feature weights and the strength at the cut, learned from documents labelled 1 or 0.

    Uses all labelled documents.  If one of the labels is missing, all weights are 0.
    """
    checkpoint_root(docs.sparkSession)
    rows = labelled_features(docs, labels, text, key, label).checkpoint()
    count = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(count) < 2:
        return [0.0] * 69, 0.0
    draw = F.explode(F.sequence(F.lit(1), F.lit(PAIRS_PER_DOCUMENT))).alias("draw")
    slot = F.pmod(F.xxhash64("k", "draw"), F.lit(count[0])).alias("slot")
    good = rows.where("label = 1").select("k", F.col("f").alias("f1"), draw).select("k", "f1", "draw", slot)
    poor = rows.where("label = 0").select(F.col("f").alias("f0"), F.xxhash64("k").alias("h"))
    poor = with_row_ids(poor, ["h"], "slot", start=0).select("f0", "slot")
    turned = F.pmod(F.xxhash64("k", "draw", F.lit("side")), F.lit(2))
    pairs = good.join(poor, "slot").select(
        turned.cast("double").alias("label"),
        F.zip_with("f1", "f0", lambda a, b: (a - b) * (turned * 2 - 1)).alias("d"),
    )
    # Every pass of the solver runs a task for each partition, so there are no more than the pairs need.
    parts = max(docs.sparkSession.sparkContext.defaultParallelism, -(-PAIRS_PER_DOCUMENT * count[1] // PAIRS_PER_TASK))
    model = LogisticRegression(fitIntercept=False, regParam=1e-4, maxIter=60).fit(
        pairs.select("label", array_to_vector("d").alias("features")).coalesce(parts)
    )
    weights = model.coefficients.toArray().tolist()
    # The cut lies halfway between the last poor and the first good place.
    ranked = with_row_ids(rows.select(strength(F.col("f"), weights).alias("s")), ["s"], "place", start=0)
    beside = ranked.where(F.col("place").isin(count[0] - 1, count[0]))
    return weights, beside.agg(F.avg("s")).first()[0]


def strength(described: Column, weights: list[float]) -> Column:
    """Weighted sum of an array column of features."""
    held = F.array(*[F.lit(w) for w in weights])
    return F.aggregate(F.zip_with(described, held, lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)


def score_quality(docs: DataFrame, weights: list[float], cut: float, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row with its score and predicted label.

    The score runs from 0 to 1, with ``CUT_SCORE`` at the cut.
    """
    w, shift = np.array(weights), math.log(CUT_SCORE / (1 - CUT_SCORE))

    def rate(texts):
        for content in texts:
            at = float(features(content) @ w) - cut + shift
            score = 1 / (1 + math.exp(-min(max(at, -700.0), 700.0)))
            yield score, int(score >= CUT_SCORE)

    return add_columns(docs, text, rate, "score double, predicted int", keep)


def held_out_rows(key: str = "doc_id") -> Column:
    """A fifth of the documents, by checksum of their id, whose labels are kept out of learning."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def quality_by_document_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of the documents not held out."""
    docs, labels = documents(spark, tables_dir), read_table(spark, tables_dir, "labels")
    weights, cut = fit_ranking(docs, labels.where(~held_out_rows()))
    found = score_quality(docs, weights, cut, ["doc_id"])
    return found.select("doc_id", held_out_rows().alias("held_out"), "score", "predicted")
