"""The opinion study: train the stance models, score arriving posts with the best one, report by country.

A run trains only if no earlier one on the same folder did, scores the status files that arrived
since, and reports on all of them.  So a study can be stopped at any point and run again.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.places import with_country
from tidewater.plans.opinion import opinions_by_location, write_opinion_reports
from tidewater.plans.stance import compare_stance_models
from tidewater.sources.files import append_table
from tidewater.streaming import jobs
from tidewater.streaming.core import read_batches

ACCURACY_SCHEMA = "model string, test_rows long, accuracy double, deployed boolean"


def deploy_best_model(spark: SparkSession, prepared: DataFrame, out: str) -> str:
    """Save all four stance models, and the most accurate one again at the path returned.

    The accuracy table ``<out>/accuracy`` is written last: with it, the models are complete and
    are not trained again.
    """
    deployed = f"{out}/deployed"
    if read_batches(spark, f"{out}/accuracy", ACCURACY_SCHEMA).isEmpty():
        found = compare_stance_models(spark, prepared, f"{out}/models")
        best = found.orderBy(F.desc("accuracy"), "model").first()["model"]
        PipelineModel.load(f"{out}/models/{best}").write().overwrite().save(deployed)
        append_table(found.withColumn("deployed", F.col("model") == best), f"{out}/accuracy")
    return deployed


def study_opinions(
    spark: SparkSession, prepared: DataFrame, posts: DataFrame, aliases: DataFrame, out: str, reports: str
) -> DataFrame:
    """(location, posts, denies, believes, neutral) of all tracked statuses that have arrived.

    ``prepared`` holds the labelled annotations and ``posts`` is a stream of deliveries.  Models,
    the post log, predictions as CSV and the progress are kept under ``out``; the opinion
    reports of this run go to the new folder ``reports``.
    """
    model = deploy_best_model(spark, prepared, f"{out}/stance")
    jobs.ingest_tee(posts, f"{out}/posts", available_now=True)
    jobs.live_window_scoring(posts, model, f"{out}/scored", available_now=True, slide="20 seconds")  # one row per status
    opinions = jobs.scored_statuses_view(spark, f"{out}/scored").select("id_str", F.col("prediction").cast("int").alias("opinion"))
    logged = jobs.first_logged(spark, f"{out}/posts", "tweet", "user_location")
    merged = with_country(logged.join(opinions, "id_str"), aliases, "user_location")
    paths = write_opinion_reports(merged, reports)
    return opinions_by_location(spark.read.parquet(paths["location_opinion_table"]))
