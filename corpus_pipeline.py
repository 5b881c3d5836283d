"""Turn raw documents into packed training sequences.

Each stage takes the documents that the one before it kept, and all but the last return
documents with the same columns.  Stages are written as Parquet in the shared folder of the
session and read again, so that a failed run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import language_id, ngram_join, packing, quality, secret_scan
from tidewater.sources.tables import read_table
from tidewater.workspace import run_folder

LEAST_LANGUAGE_SCORE = 0.2


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with numbered columns, whose names clash with none, and the text's new name."""
    names = [f"column {i}" for i in range(len(docs.columns))]
    return docs.toDF(*names), names[docs.columns.index("text")]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and those unlike every language learned from the others."""
    held, text = _numbered(docs)
    found = language_id.identify(held, language_id.fit_profiles(docs), held.columns, text)
    known = (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).select(*held.columns).toDF(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that rank below the cut learned from the quality labels."""
    weights, cut = quality.fit_ranking(docs, read_table(spark, sf_dir, "labels"))
    held, text = _numbered(docs)
    found = quality.score_quality(held, weights, cut, held.columns, text)
    return found.where("predicted = 1").select(*held.columns).toDF(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group linked by five-word shingles with similarity 0.8.

    It is the row with the smallest id.  As ids may be missing or repeated, rows are told apart by
    their place in the files of ``docs``, which must be read from Parquet.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    rows = docs.withColumn("_row", place)
    linked = ngram_join.link_documents(rows, threshold=80, width=5, key="_row")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    first = linked.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select("first._row"), "_row", "left_semi").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark."""
    return secret_scan.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place every piece, with its token ids, in a training sequence."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    return packing.pack(packing.token_pieces(docs, tokenizer))


STAGES = [
    ("language ID", keep_known_languages),
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
