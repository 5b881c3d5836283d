"""Opinion reports: attach scorer opinions to logged posts and count them by country.

The post log holds one row per tracked status (earliest delivery) with the stream-
cleaned text; the scorer's results hold (window, opinion, text) lines, usually twice
per line because windows overlap.  Results are reduced to distinct (text, opinion)
pairs *before* the join on text, which halves the join input and makes the joined
rows distinct already: a status has one logged row, so (id_str, opinion) is unique.

The three count reports share one scan: the country-by-opinion counts are computed
once and the two margins are summed from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.clock import utc_date
from tidewater.functions.posts import full_text, tracked
from tidewater.functions.text import clean_stream_text
from tidewater.operators.deliveries import earliest_delivery
from tidewater.operators.ids import with_row_ids
from tidewater.operators.places import with_country
from tidewater.plans.posts import FULL_TEXT, TRACKED, country_sql
from tidewater.sources.files import write_report
from tidewater.sources.tables import read_table
from tidewater.workspace import run_folder

TRACKED_PHRASES = ("global warming",)
OPINIONS = ("denies", "believes", "neutral")  # by code
MERGED_COLUMNS = ["id_str", "tweet", "opinion", "country"]


def logged_posts(posts: DataFrame) -> DataFrame:
    """Logged posts: tracked English statuses, earliest delivery, stream-cleaned text.

    Only the fields the reports use are carried through the delivery collapse.
    """
    hits = posts.filter(tracked(TRACKED_PHRASES, ("en",))).select(
        "id_str",
        "received_at",
        "created_at",
        clean_stream_text(full_text()).alias("tweet"),
        F.col("user.location").alias("user_location"),
        F.col("user.id").alias("user_id"),
    )
    return earliest_delivery(hits)


def attach_opinions(logged: DataFrame, results: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct (id_str, tweet, opinion, country) of logged posts with results, with when and who wrote them."""
    opinions = results.select("tweet", F.col("opinion").cast("int").alias("opinion")).distinct()
    joined = logged.join(opinions, on="tweet", how="inner")
    located = with_country(joined, aliases, "user_location", "country")
    return located.select(*MERGED_COLUMNS, "created_at", *[c for c in located.columns if c == "user_id"])


def location_opinion_counts(merged: DataFrame) -> DataFrame:
    return merged.groupBy(F.col("country").alias("location"), "opinion").agg(
        F.count(F.lit(1)).alias("count")
    )


def opinion_counts(by_pair: DataFrame) -> DataFrame:
    """Opinion margin of the country-by-opinion counts."""
    return by_pair.groupBy("opinion").agg(F.sum("count").cast("long").alias("count"))


def location_counts(by_pair: DataFrame) -> DataFrame:
    """Country margin of the country-by-opinion counts."""
    return by_pair.groupBy("location").agg(F.sum("count").cast("long").alias("count"))


def opinions_by_location(by_pair: DataFrame) -> DataFrame:
    """(location, posts, denies, believes, neutral) from the country-by-opinion counts."""
    held = [F.sum(F.when(F.col("opinion") == code, F.col("count")).otherwise(0)).alias(name) for code, name in enumerate(OPINIONS)]
    return by_pair.groupBy("location").agg(F.sum("count").alias("posts"), *held)


def daily_opinion_counts(merged: DataFrame) -> DataFrame:
    return merged.groupBy(utc_date("created_at").alias("day"), "opinion").agg(
        F.count(F.lit(1)).alias("count")
    )


def weekly_opinion_by_country(merged: DataFrame) -> DataFrame:
    """(week_start, location, opinion, count, share): weeks start on Monday, shares are of a week and country."""
    week = F.date_trunc("week", utc_date("created_at")).cast("date").alias("week_start")
    counts = merged.groupBy(week, F.col("country").alias("location"), "opinion").agg(F.count(F.lit(1)).alias("count"))
    all_opinions = F.sum("count").over(Window.partitionBy("week_start", "location"))
    return counts.withColumn("share", F.col("count") / all_opinions)


def opinion_by_people(merged: DataFrame) -> DataFrame:
    """(location, authors, denies, believes, neutral, undecided): each author of a country counts once.

    An author holds the opinion of most of their posts there, or is undecided between several.
    """
    counts = [F.count(F.when(F.col("opinion") == code, 1)).alias(name) for code, name in enumerate(OPINIONS)]
    people = merged.where("user_id is not null").groupBy(F.col("country").alias("location"), "user_id").agg(*counts)
    leads = [F.col(name) == F.greatest(*OPINIONS) for name in OPINIONS]
    ties = sum((lead.cast("int") for lead in leads), F.lit(0))
    return people.groupBy("location").agg(
        F.count(F.lit(1)).alias("authors"),
        *[F.count(F.when(lead & (ties == 1), 1)).alias(name) for name, lead in zip(OPINIONS, leads)],
        F.count(F.when(ties > 1, 1)).alias("undecided"),
    )


def opinion_changes(merged: DataFrame) -> DataFrame:
    """(from_opinion, to_opinion, steps, authors, share) from each author's post to their next one.

    Statuses with several opinions are left out.  All posts are sorted and numbered together by
    author and time, so that the posts of a prolific author are spread over many tasks.
    """
    single = merged.where("user_id is not null").groupBy("id_str", "user_id", "created_at").agg(
        F.min("opinion").alias("opinion"), F.max("opinion").alias("highest")
    ).where("opinion = highest").drop("highest")
    posts = with_row_ids(single, ["user_id", "created_at", "id_str"], "place").select("place", "user_id", "opinion")
    after = posts.select((F.col("place") - 1).alias("place"), "user_id", F.col("opinion").alias("to_opinion"))
    steps = posts.withColumnRenamed("opinion", "from_opinion").join(after, ["place", "user_id"])
    counts = steps.groupBy("from_opinion", "to_opinion").agg(
        F.count(F.lit(1)).alias("steps"), F.count_distinct("user_id").alias("authors")
    )
    return counts.withColumn("share", F.col("steps") / F.sum("steps").over(Window.partitionBy("from_opinion")))


def opinion_reports(
    spark: SparkSession, posts: DataFrame, results: DataFrame, aliases: DataFrame, out: str
) -> dict[str, str]:
    """Attach the scorer's opinions to the logged posts and write the reports under ``out``."""
    return write_opinion_reports(attach_opinions(logged_posts(posts), results, aliases), out)


def write_opinion_reports(merged: DataFrame, out: str) -> dict[str, str]:
    """Write merged rows and their three count reports under ``out``.

    The merged rows are written once as Parquet (cutting the lineage of the join), then
    the TSV files are produced from that table: the merged rows, the combined report,
    and its two margins.
    """
    spark = merged.sparkSession
    paths = {
        "merged_table": f"{out}/merged.parquet",
        "merged": f"{out}/merged.tsv",
        "opinion": f"{out}/opinion_count.tsv",
        "location": f"{out}/location_count.tsv",
        "location_opinion": f"{out}/opinion_location_count.tsv",
        "location_opinion_table": f"{out}/by_pair.parquet",
    }
    merged.write.parquet(paths["merged_table"])
    table = spark.read.parquet(paths["merged_table"])
    write_report(table.select(*MERGED_COLUMNS), paths["merged"])
    by_pair = location_opinion_counts(table)
    by_pair.write.parquet(paths["location_opinion_table"])
    by_pair = spark.read.parquet(paths["location_opinion_table"])
    write_report(by_pair, paths["location_opinion"])
    write_report(opinion_counts(by_pair), paths["opinion"])
    write_report(location_counts(by_pair), paths["location"])
    return paths


# ---------------------------------------------------------------------------------
# Queries on a data folder
# ---------------------------------------------------------------------------------


def _inputs(spark, root):
    return (
        read_table(spark, root, "posts"),
        read_table(spark, root, "opinion_results"),
        read_table(spark, root, "place_aliases"),
    )


def _merged(spark, root) -> DataFrame:
    posts, results, aliases = _inputs(spark, root)
    return attach_opinions(logged_posts(posts), results, aliases)


def opinion_by_country_from_tables(spark, root, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "opinion_by_country")
    paths = opinion_reports(spark, *_inputs(spark, root), out)
    return spark.read.parquet(paths["merged_table"]).select(*MERGED_COLUMNS)


def _report(spark, root, name: str, make) -> DataFrame:
    out = f"{run_folder(spark, name)}/{name}.tsv"
    by_pair = location_opinion_counts(_merged(spark, root)).checkpoint()  # the report and the result share it
    result = make(by_pair)
    write_report(result, out)
    return result


def opinion_counts_from_tables(spark, root) -> DataFrame:
    return _report(spark, root, "opinion_counts", opinion_counts)


def location_counts_from_tables(spark, root) -> DataFrame:
    return _report(spark, root, "location_counts", location_counts)


def location_opinion_counts_from_tables(spark, root) -> DataFrame:
    return _report(spark, root, "location_opinion_counts", lambda x: x)


def daily_opinion_counts_from_tables(spark, root) -> DataFrame:
    return daily_opinion_counts(_merged(spark, root))


def weekly_opinion_by_country_from_tables(spark, root) -> DataFrame:
    return weekly_opinion_by_country(_merged(spark, root))


def opinion_by_people_from_tables(spark, root) -> DataFrame:
    return opinion_by_people(_merged(spark, root))


def opinion_changes_from_tables(spark, root) -> DataFrame:
    return opinion_changes(_merged(spark, root))


REPORT_SCHEMAS = {
    "opinion": T.StructType(
        [T.StructField("opinion", T.IntegerType()), T.StructField("count", T.LongType())]
    ),
    "location": T.StructType(
        [T.StructField("location", T.StringType()), T.StructField("count", T.LongType())]
    ),
}


# ---------------------------------------------------------------------------------
# The same results stated in SQL (DuckDB), used by the tests.
# ---------------------------------------------------------------------------------


def merged_sql(country_sql, tracked_sql: str, full_text_sql: str) -> str:
    ws = "\\t-\\r\\x1c-\\x1f\\x85\\p{Z}"
    clean = (
        f"regexp_replace(regexp_replace(regexp_replace({full_text_sql}, 'http[^{ws}]*', ' ', 'g'), "
        f"'[\\t\\r\\n]', ' ', 'g'), '[^a-zA-Z0-9''{ws}]', '', 'g')"
    )
    return f"""
WITH logged AS (
  SELECT id_str, {clean} AS tweet, "user".location AS loc, created_at, "user".id AS user_id
  FROM posts WHERE {tracked_sql}
  QUALIFY row_number() OVER (PARTITION BY id_str ORDER BY received_at) = 1)
SELECT DISTINCT l.id_str, l.tweet, CAST(r.opinion AS INTEGER) AS opinion,
       {country_sql('l.loc')} AS country, l.created_at, l.user_id
FROM logged l JOIN opinion_results r ON l.tweet = r.tweet
"""


def opinion_by_country_sql(merged: str) -> str:
    return f"SELECT id_str, tweet, opinion, country FROM ({merged})"


def opinion_counts_sql(merged: str) -> str:
    return f"SELECT opinion, count(*) AS count FROM ({merged}) GROUP BY 1"


def location_counts_sql(merged: str) -> str:
    return f"SELECT country AS location, count(*) AS count FROM ({merged}) GROUP BY 1"


def location_opinion_counts_sql(merged: str) -> str:
    return f"SELECT country AS location, opinion, count(*) AS count FROM ({merged}) GROUP BY 1, 2"


def daily_opinion_counts_sql(merged: str) -> str:
    return f"SELECT CAST(created_at AS DATE) AS day, opinion, count(*) AS count FROM ({merged}) GROUP BY 1, 2"


MERGED_SQL = merged_sql(country_sql, TRACKED, FULL_TEXT)
OPINION_BY_COUNTRY_SQL = opinion_by_country_sql(MERGED_SQL)
OPINION_COUNTS_SQL = opinion_counts_sql(MERGED_SQL)
LOCATION_COUNTS_SQL = location_counts_sql(MERGED_SQL)
LOCATION_OPINION_COUNTS_SQL = location_opinion_counts_sql(MERGED_SQL)
DAILY_OPINION_COUNTS_SQL = daily_opinion_counts_sql(MERGED_SQL)
WEEKLY_OPINION_BY_COUNTRY_SQL = f"""
SELECT CAST(date_trunc('week', CAST(created_at AS DATE)) AS DATE) AS week_start, country AS location, opinion, count(*) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY date_trunc('week', CAST(created_at AS DATE)), country) AS share
FROM ({MERGED_SQL}) GROUP BY date_trunc('week', CAST(created_at AS DATE)), country, opinion
"""

OPINION_BY_PEOPLE_SQL = f"""
WITH held AS (SELECT country, user_id, opinion, count(*) AS n FROM ({MERGED_SQL}) WHERE user_id IS NOT NULL GROUP BY ALL),
top AS (SELECT country, user_id, min(opinion) AS opinion, count(*) AS ties
        FROM (SELECT * FROM held QUALIFY rank() OVER (PARTITION BY country, user_id ORDER BY n DESC) = 1) GROUP BY ALL)
SELECT country AS location, count(*) AS authors, count(*) FILTER (WHERE ties = 1 AND opinion = 0) AS denies,
       count(*) FILTER (WHERE ties = 1 AND opinion = 1) AS believes,
       count(*) FILTER (WHERE ties = 1 AND opinion = 2) AS neutral, count(*) FILTER (WHERE ties > 1) AS undecided
FROM top GROUP BY 1
"""

OPINION_CHANGES_SQL = f"""
WITH single AS (SELECT id_str, user_id, created_at, min(opinion) AS opinion FROM ({MERGED_SQL})
                WHERE user_id IS NOT NULL GROUP BY ALL HAVING count(*) = 1),
steps AS (SELECT user_id, opinion AS from_opinion,
                 lead(opinion) OVER (PARTITION BY user_id ORDER BY created_at, id_str) AS to_opinion FROM single)
SELECT from_opinion, to_opinion, count(*) AS steps, count(DISTINCT user_id) AS authors,
       count(*) / sum(count(*)) OVER (PARTITION BY from_opinion) AS share
FROM steps WHERE to_opinion IS NOT NULL GROUP BY 1, 2
"""
