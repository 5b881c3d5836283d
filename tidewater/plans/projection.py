"""Low-dimensional coordinates of every corpus sentence, for plotting by language.

Features are unit-length smoothed TF-IDF over every term, with document frequencies
over all rows.  PCA centres the features implicitly and projects on the leading
covariance eigenvectors; SVD projects the uncentred rows on the leading right singular
vectors (``u_j s_j = X v_j``).  Both keep the matrix sparse and distributed; only the
vocabulary-by-k component block is held on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.ids import with_row_ids
from tidewater.operators.linalg import (
    fix_signs,
    principal_components,
    project_rows,
    singular_values,
    sparse_rows,
)
from tidewater.operators.splits import sample_n
from tidewater.operators.textfeatures import unit_tfidf
from tidewater.plans.language import corpus_counts, numbered
from tidewater.sources.tables import read_table

SAMPLE_SIZE = 1000
SAMPLE_SEED = 42


def corpus_features(corpus: DataFrame):
    """Numbered rows, long-form unit TF-IDF with term indices, and the matrix shape."""
    rows = numbered(corpus)
    counts = corpus_counts(rows).checkpoint()
    n = rows.count()
    weights = unit_tfidf(counts, "doc", counts.select("doc", "term"), n).checkpoint()
    terms = with_row_ids(weights.select("term").distinct(), ["term"], id_col="index", start=0)
    d = terms.count()
    indexed = weights.join(terms, on="term").select("doc", "index", "weight")
    return rows, indexed, n, d


def _attach(spark: SparkSession, rows: DataFrame, rdd, names: list[str], default) -> DataFrame:
    """Join projected coordinates to the rows; rows without terms get ``default``."""
    schema = T.StructType(
        [T.StructField("doc", T.LongType())] + [T.StructField(c, T.DoubleType()) for c in names]
    )
    coords = spark.createDataFrame(rdd, schema)
    out = rows.select("doc", "text", "lang").join(coords, on="doc", how="left")
    filled = [F.coalesce(F.col(c), F.lit(float(default[j]))).alias(c) for j, c in enumerate(names)]
    return out.select("text", "lang", *filled)


def pca_projection(spark: SparkSession, corpus: DataFrame, k: int = 2) -> DataFrame:
    """Centred coordinates on the first k principal components (pc3 null when k = 2)."""
    if k not in (2, 3):
        raise ValueError("k must be 2 or 3")
    rows, indexed, n, d = corpus_features(corpus)
    sparse = sparse_rows(indexed).cache()
    try:
        _, comps, mu = principal_components(sparse, d, n, k)
        comps = fix_signs(comps)
        shift = mu @ comps
        names = [f"pc{j + 1}" for j in range(k)]
        out = _attach(spark, rows, project_rows(sparse, comps, shift), names, -shift)
        if k == 2:
            out = out.withColumn("pc3", F.lit(None).cast("double"))
        return _materialise(out)
    finally:
        sparse.unpersist()


def svd_projection(spark: SparkSession, corpus: DataFrame, k: int = 3) -> DataFrame:
    """Uncentred rank-k coordinates ``sv_j = s_j u_j = x . v_j``."""
    rows, indexed, n, d = corpus_features(corpus)
    sparse = sparse_rows(indexed).cache()
    try:
        _, vecs = singular_values(sparse, d, k)
        vecs = fix_signs(vecs)
        names = [f"sv{j + 1}" for j in range(k)]
        out = _attach(spark, rows, project_rows(sparse, vecs), names, [0.0] * k)
        return _materialise(out)
    finally:
        sparse.unpersist()


def _materialise(df: DataFrame) -> DataFrame:
    """Write the coordinates to the checkpoint folder so the cached rows can be freed."""
    return df.checkpoint(eager=True)


def corpus_sample(corpus: DataFrame, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    return sample_n(corpus.select("text", "lang", "corpus"), n, seed)


# ---------------------------------------------------------------------------------
# Queries on a data folder
# ---------------------------------------------------------------------------------


def corpus_projection_pca_from_tables(spark, root, k: int = 2) -> DataFrame:
    return pca_projection(spark, read_table(spark, root, "lang_corpus"), k)


def corpus_projection_svd_from_tables(spark, root, k: int = 3) -> DataFrame:
    return svd_projection(spark, read_table(spark, root, "lang_corpus"), k)


def corpus_sample_from_tables(spark, root, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED):
    return corpus_sample(read_table(spark, root, "lang_corpus"), n, seed)
