"""Streaming jobs run over a data folder, returning each job's result view.

The post files of the folder are read as a stream and processed with an
``availableNow`` trigger (everything that has arrived, then stop).  Jobs that score
with a saved model first train it from the same folder's tables and save it in the
run's output folder, then load it by path as a deployed scorer would.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.clock import utc_date
from tidewater.functions.posts import full_text, tracked
from tidewater.functions.text import clean_stream_text
from tidewater.operators.deliveries import earliest_delivery
from tidewater.plans.opinion import logged_posts
from tidewater.plans.polarity import train_polarity
from tidewater.plans.posts import FULL_TEXT, TRACKED, encode_records
from tidewater.sources.files import append_table
from tidewater.sources.schemas import OPINION_RESULTS
from tidewater.sources.tables import read_table
from tidewater.workspace import checkpoint_root, run_folder


def polarity_model(spark, root, out: str) -> str:
    path = f"{out}/polarity.model"
    train_polarity(spark, read_table(spark, root, "polarity_corpus"), path)
    return path


def score_tracked_posts(posts: DataFrame, model_path: str) -> DataFrame:
    """Batch scoring of every tracked status with a saved stance pipeline."""
    model = PipelineModel.load(model_path)
    logged = logged_posts(posts).select("id_str", "tweet")
    return model.transform(logged).select(
        "id_str", "tweet", F.col("prediction").cast("int").alias("opinion")
    )


def score_missed_posts(posts: DataFrame, results_path: str, model_path: str) -> DataFrame:
    """Score the tracked posts without a line in the scorer's results, and append their lines there.

    Returns (id_str, tweet, opinion) of the posts scored.  They are stored before the append, so
    that a failure leaves the results as they were and a second run finds nothing to do.
    """
    spark = posts.sparkSession
    checkpoint_root(spark)
    known = spark.read.schema(OPINION_RESULTS).parquet(results_path).select("tweet")
    missed = logged_posts(posts).select("id_str", "tweet", "received_at").join(known, "tweet", "left_anti")
    opinion = F.col("prediction").cast("int").alias("opinion")
    scored = PipelineModel.load(model_path).transform(missed).select("id_str", "tweet", "received_at", opinion).checkpoint()
    window = F.window("received_at", "20 seconds", "20 seconds")["start"].alias("window_start")
    append_table(scored.select(window, F.col("opinion").cast("float").alias("opinion"), "tweet"), results_path)
    return scored.drop("received_at")


# ---------------------------------------------------------------------------------
# The same results stated in SQL (DuckDB), used by the tests.
# ---------------------------------------------------------------------------------

STREAM_SLIDING_WINDOW_SQL = """
SELECT ws AS window_start, ws + INTERVAL 20 SECOND AS window_end, id_str, received_at
FROM (SELECT time_bucket(INTERVAL 10 SECOND, received_at) AS ws, id_str, received_at FROM posts
      UNION ALL
      SELECT time_bucket(INTERVAL 10 SECOND, received_at) - INTERVAL 10 SECOND, id_str, received_at FROM posts)
"""
