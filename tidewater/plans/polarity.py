"""Polarity corpus: profiling, word features and a ridge logistic-regression classifier.

Rows are (polarity, id, date, query, user, text), polarity ``'0'`` negative, ``'4'``
positive (rarely ``'2'``).  Tokens are the lower-cased text split at every character
other than ASCII letters, digits and underscore, with the job's stop tokens removed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, RegexTokenizer, StopWordsRemover, StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.text import nonword_tokens
from tidewater.operators.metrics import weighted_f1
from tidewater.operators.relational import spread, value_counts
from tidewater.operators.splits import hash_split
from tidewater.operators.textfeatures import categorical_chi2, chi2_survival, vocabulary
from tidewater.sources.files import read_csv
from tidewater.sources.schemas import POLARITY_CORPUS
from tidewater.sources.tables import read_table
from tidewater.workspace import checkpoint_root, run_folder

# Stop tokens of the polarity job, compared ignoring case.
STOP_TOKENS = ["http", "https", "amp", "rt", "t", "c", "the", "RT", "@"]
VOCAB_SIZE = 10_000
MIN_ROWS = 5
SPLIT_WEIGHTS = (0.7, 0.3)
SPLIT_SEED = 100


def polarity_tokens(corpus: DataFrame) -> DataFrame:
    stop = sorted({t.lower() for t in STOP_TOKENS})
    toks = F.filter(nonword_tokens("text"), lambda t: ~F.lower(t).isin(stop))
    return corpus.select("id", "text", toks.alias("tokens"))


def polarity_vocabulary(corpus: DataFrame) -> DataFrame:
    return vocabulary(polarity_tokens(corpus), "tokens", VOCAB_SIZE, MIN_ROWS)


def label_index_frequency(corpus: DataFrame, label: str = "polarity") -> DataFrame:
    """Classes numbered from 0 by descending row count, ties by label."""
    counts = value_counts(corpus, label, name="rows")
    w = Window.orderBy(F.col("rows").desc(), F.col(label).asc())
    return counts.select(label, "rows", (F.row_number().over(w) - 1).cast("int").alias("index"))


def polarity_chi2_features(corpus: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vocabulary terms whose count values depend most on polarity.

    The statistic is computed per term by Spark; the p-value of each term's
    (statistic, dof) is a vectorised function over the vocabulary-sized result.
    """
    checkpoint_root(corpus.sparkSession)
    rows = corpus.select(
        F.monotonically_increasing_id().alias("doc"), "polarity", "text"
    ).checkpoint(eager=True)
    toks = polarity_tokens(rows.select("doc", F.col("doc").cast("string").alias("id"), "text"))
    toks = toks.select(F.col("id").cast("long").alias("doc"), "tokens")
    counts = toks.select("doc", F.explode("tokens").alias("term")).groupBy("doc", "term").agg(
        F.count(F.lit(1)).cast("int").alias("tf")
    )
    vocab = vocabulary(toks, "tokens", VOCAB_SIZE, MIN_ROWS)
    stats = categorical_chi2(counts, rows.select("doc", "polarity"), "doc", "polarity", vocab)
    p_value = F.pandas_udf(_p_values, T.DoubleType())(F.col("statistic"), F.col("dof"))
    scored = stats.join(vocab.select("term", "index"), on="term").select(
        "term", "index", "statistic", "dof", p_value.alias("p_value")
    )
    top = scored.orderBy(F.col("p_value").asc(), F.col("index").asc()).limit(k)
    w = Window.orderBy(F.col("p_value").asc(), F.col("index").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "term", "statistic", "dof", "p_value"
    )


def _p_values(stat, dof):
    import pandas as pd

    return pd.Series([chi2_survival(float(s), int(d)) for s, d in zip(stat, dof)])


# ---------------------------------------------------------------------------------
# Training
# ---------------------------------------------------------------------------------


def polarity_pipeline(vocab_size: int = VOCAB_SIZE, min_df: int = MIN_ROWS) -> Pipeline:
    """Tokens, stop tokens, word counts, class index and ridge logistic regression."""
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^a-zA-Z0-9_]", gaps=True),
            StopWordsRemover(
                inputCol="words", outputCol="filtered", stopWords=STOP_TOKENS, caseSensitive=False
            ),
            CountVectorizer(
                inputCol="filtered", outputCol="features", vocabSize=vocab_size, minDF=float(min_df)
            ),
            StringIndexer(
                inputCol="polarity", outputCol="label", stringOrderType="frequencyDesc"
            ),
            LogisticRegression(maxIter=20, regParam=0.3, elasticNetParam=0.0),
        ]
    )


def train_polarity(
    spark: SparkSession, corpus: DataFrame, model_path: str, report_dir: str | None = None
) -> DataFrame:
    """Profile the corpus, fit on 70% of texts, report weighted F1 on the rest, save.

    Rows with equal text fall on the same side of the split (it hashes the text), so
    repeated texts cannot leak from training into evaluation.
    """
    corpus = corpus.select(
        "polarity", F.coalesce(F.col("text"), F.lit("")).alias("text")
    )
    if report_dir:
        value_counts(corpus, "polarity").write.parquet(f"{report_dir}/classes")
        value_counts(corpus, "text").orderBy(F.col("count").desc(), "text").limit(20).write.parquet(
            f"{report_dir}/repeated_texts"
        )
    sided = hash_split(corpus, "text", SPLIT_WEIGHTS, SPLIT_SEED, names=("train", "test"))
    train = spread(sided.filter(F.col("side") == "train"))
    test = sided.filter(F.col("side") == "test")
    model = polarity_pipeline().fit(train)
    model.write().overwrite().save(model_path)
    saved = PipelineModel.load(model_path)
    # Without its input column the label indexer stands aside, so a class without training rows
    # is scored like any other.
    scored = saved.transform(test.withColumnRenamed("polarity", "truth"))
    names = next(stage.labels for stage in saved.stages if isinstance(stage, StringIndexerModel))
    decoded = F.array(*[F.lit(name) for name in names])[F.col("prediction").cast("int")]
    f1 = weighted_f1(scored.select(F.col("truth").alias("label"), decoded.alias("prediction"))).first()["weighted_f1"]
    counts = sided.groupBy().agg(
        F.count(F.when(F.col("side") == "train", 1)).alias("train_rows"),
        F.count(F.when(F.col("side") == "test", 1)).alias("test_rows"),
    )
    return counts.select("train_rows", "test_rows", F.lit(float(f1 or 0.0)).alias("weighted_f1"))


def read_polarity_csv(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Read the corpus as headerless CSV with six named string columns.

    Quoted fields may hold line breaks, so files are parsed whole (one task per file).
    """
    return read_csv(spark, path, POLARITY_CORPUS, header=False, multi_line=True, line_sep=line_sep)


def train_polarity_file(spark: SparkSession, csv_path: str, out: str, line_sep: str | None = None) -> DataFrame:
    """The polarity training job over a headerless corpus CSV; outputs go under ``out``."""
    corpus = read_polarity_csv(spark, csv_path, line_sep)
    return train_polarity(spark, corpus, f"{out}/polarity.model", report_dir=out)


# ---------------------------------------------------------------------------------
# Queries on a data folder
# ---------------------------------------------------------------------------------


def _corpus(spark, root):
    return read_table(spark, root, "polarity_corpus")


def polarity_tokens_from_tables(spark, root) -> DataFrame:
    return polarity_tokens(_corpus(spark, root))


def polarity_vocabulary_from_tables(spark, root) -> DataFrame:
    return polarity_vocabulary(_corpus(spark, root))


def label_index_frequency_from_tables(spark, root) -> DataFrame:
    return label_index_frequency(_corpus(spark, root))


def repeated_texts_from_tables(spark, root) -> DataFrame:
    return value_counts(_corpus(spark, root), "text")


def polarity_class_counts_from_tables(spark, root) -> DataFrame:
    return value_counts(_corpus(spark, root), "polarity")


def polarity_chi2_features_from_tables(spark, root) -> DataFrame:
    return polarity_chi2_features(_corpus(spark, root))


def polarity_training_from_tables(spark, root, model_path: str | None = None) -> DataFrame:
    out = run_folder(spark, "polarity_training")
    model_path = model_path or f"{out}/polarity.model"
    return train_polarity(spark, _corpus(spark, root), model_path, report_dir=out)


# ---------------------------------------------------------------------------------
# The same results stated in SQL (DuckDB), used by the tests.
# ---------------------------------------------------------------------------------

_TOKENS = (
    "list_filter(regexp_split_to_array(lower(text), '[^a-zA-Z0-9_]'), "
    "lambda x: x <> '' AND x NOT IN ('http', 'https', 'amp', 'rt', 't', 'c', 'the', '@'))"
)

POLARITY_TOKENS_SQL = f"SELECT id, text, {_TOKENS} AS tokens FROM polarity_corpus"

POLARITY_VOCABULARY_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, {_TOKENS} AS tokens FROM polarity_corpus),
t AS (SELECT rid, unnest(tokens) AS term FROM r),
s AS (SELECT term, count(*) AS occurrences, count(DISTINCT rid) AS rows FROM t GROUP BY term)
SELECT term, CAST(row_number() OVER (ORDER BY occurrences DESC, term) - 1 AS INTEGER) AS index,
       occurrences, rows
FROM s WHERE rows >= 5 ORDER BY occurrences DESC, term LIMIT 10000
"""

LABEL_INDEX_FREQUENCY_SQL = """
SELECT polarity, count(*) AS rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, polarity) - 1 AS INTEGER) AS index
FROM polarity_corpus GROUP BY polarity
"""

REPEATED_TEXTS_SQL = "SELECT text, count(*) AS count FROM polarity_corpus GROUP BY text"

POLARITY_CLASS_COUNTS_SQL = "SELECT polarity, count(*) AS count FROM polarity_corpus GROUP BY polarity"
