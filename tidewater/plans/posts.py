"""Jobs over archived status objects: flattening, search, tracking, state and ids.

Every job that needs one row per status collapses repeated deliveries with a
``max_by``/``min_by`` aggregate on ``received_at`` (see ``operators.deliveries``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from tidewater.functions.clock import utc_hour
from tidewater.functions.posts import full_text, lat, lon, or_none, tracked
from tidewater.operators.deliveries import earliest_delivery, latest_delivery, latest_delivery_where
from tidewater.operators.ids import with_row_ids
from tidewater.operators.places import with_country
from tidewater.sources.tables import read_table
from tidewater.workspace import run_folder

DEFAULT_HASHTAG = "#ClimateWeek"
DEFAULT_PHRASES = ("global warming",)
DEFAULT_LANGS = ("en",)


# ---------------------------------------------------------------------------------
# Flattening, search and tracking
# ---------------------------------------------------------------------------------


def flatten_posts(posts: DataFrame) -> DataFrame:
    """One row per status from its latest delivery: author, time, full text, place."""
    slim = posts.select(
        "id_str",
        "received_at",
        F.col("user.id").alias("user_id"),
        F.col("user.screen_name").alias("screen_name"),
        "created_at",
        full_text().alias("text"),
        or_none("user.location").alias("location"),
        lon().alias("lon"),
        lat().alias("lat"),
        "lang",
    )
    return latest_delivery(slim).drop("received_at")


def search_posts(posts: DataFrame, hashtag: str = DEFAULT_HASHTAG, k: int = 100) -> DataFrame:
    """The ``k`` newest original English statuses whose full text holds ``hashtag``.

    Values come from each status's latest delivery.  The newest-first limit is a
    partial top-k per task, so only ``k`` rows per task reach the final merge.
    """
    slim = posts.select(
        "id_str",
        "received_at",
        "created_at",
        "lang",
        F.col("retweeted_status").isNotNull().alias("_repost"),
        F.col("in_reply_to_status_id").isNotNull().alias("_reply"),
        F.col("user.screen_name").alias("screen_name"),
        full_text().alias("text"),
    )
    hit = F.lower(F.col("text")).contains(hashtag.lower())
    cond = (F.col("lang") == "en") & ~F.col("_repost") & ~F.col("_reply") & hit
    chosen = latest_delivery_where(slim, cond).select("id_str", "screen_name", "created_at", "text")
    id_num = F.col("id_str").try_cast(T.DecimalType(38, 0))
    return chosen.orderBy(F.col("created_at").desc(), id_num.desc()).limit(k)


def track_posts(posts: DataFrame, phrases=DEFAULT_PHRASES, langs=DEFAULT_LANGS) -> DataFrame:
    """Statuses matching a tracked phrase in a chosen language, one row per status.

    Deliveries are filtered first, as a filtered stream would deliver them; the text
    of the earliest matching delivery is kept.
    """
    hits = posts.filter(tracked(phrases, langs)).select(
        "id_str", "received_at", full_text().alias("text")
    )
    return earliest_delivery(hits).select("id_str", "text")


# ---------------------------------------------------------------------------------
# Status state: an idempotent upsert keyed by id_str
# ---------------------------------------------------------------------------------

STATE_COLUMNS = [
    "id_str",
    "created_at",
    "first_received_at",
    "last_received_at",
    "deliveries",
    "retweet_count",
    "favorite_count",
]


def delivery_state(posts: DataFrame) -> DataFrame:
    """Summarise deliveries per status, in the state table's columns."""
    return posts.select(
        "id_str",
        "created_at",
        F.col("received_at").alias("first_received_at"),
        F.col("received_at").alias("last_received_at"),
        F.lit(1).cast("long").alias("deliveries"),
        "retweet_count",
        "favorite_count",
    )


def merge_state(rows: DataFrame) -> DataFrame:
    """Merge state rows per id_str; the merge is associative and commutative.

    Counts come from the rows with the latest ``last_received_at`` (the largest count
    among ties), so merging batches in any order or grouping gives the same table.
    """
    rt = F.struct("last_received_at", "retweet_count")
    fav = F.struct("last_received_at", "favorite_count")
    merged = rows.groupBy("id_str").agg(
        F.min("created_at").alias("created_at"),
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
        F.sum("deliveries").alias("deliveries"),
        F.max(rt).alias("_r"),
        F.max(fav).alias("_f"),
    )
    return merged.select(
        *STATE_COLUMNS[:5],
        F.col("_r.retweet_count").alias("retweet_count"),
        F.col("_f.favorite_count").alias("favorite_count"),
    )


def _manifest(spark: SparkSession, state_path: str) -> list[tuple[str, str]]:
    """(version folder, batch id) lines of the state table, oldest first."""
    try:
        lines = spark.read.text(f"{state_path}/_manifest").collect()
    except AnalysisException:
        return []
    entries = sorted(tuple(r[0].split("\t", 1)) for r in lines)
    return [(v, b) for v, b in entries]


def upsert_state(spark: SparkSession, state_path: str, batch: DataFrame, batch_id: str) -> str:
    """Insert new statuses and update existing ones from one batch of deliveries.

    Each upsert writes a new version of the state table next to the previous one and
    then records (version, batch id) in the table's manifest; readers use the last
    recorded version, so a run that dies mid-write leaves the table as it was.
    Replaying a batch that is already recorded changes nothing, so a retried run
    cannot count a delivery twice.  Works on any file system Spark can write to.
    """
    entries = _manifest(spark, state_path)
    for version, done in entries:
        if done == batch_id:
            return entries[-1][0]
    incoming = delivery_state(batch)
    if entries:
        current = spark.read.parquet(f"{state_path}/{entries[-1][0]}").select(*STATE_COLUMNS)
        incoming = current.unionByName(incoming)
    version = f"v{len(entries) + 1:06d}"
    # A version folder not yet in the manifest can only hold leftovers of a failed
    # attempt at this same upsert, so it is replaced.
    merge_state(incoming).write.mode("overwrite").parquet(f"{state_path}/{version}")
    spark.createDataFrame([(f"{version}\t{batch_id}",)], "value string").write.mode("append").text(
        f"{state_path}/_manifest"
    )
    return version


def latest_state(spark: SparkSession, state_path: str) -> DataFrame:
    entries = _manifest(spark, state_path)
    if not entries:
        return spark.createDataFrame([], delivery_state_schema())
    return spark.read.parquet(f"{state_path}/{entries[-1][0]}")


def delivery_state_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("id_str", T.StringType()),
            T.StructField("created_at", T.TimestampType()),
            T.StructField("first_received_at", T.TimestampType()),
            T.StructField("last_received_at", T.TimestampType()),
            T.StructField("deliveries", T.LongType()),
            T.StructField("retweet_count", T.LongType()),
            T.StructField("favorite_count", T.LongType()),
        ]
    )


# ---------------------------------------------------------------------------------
# JSON records for the scoring stream
# ---------------------------------------------------------------------------------

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("tweet", T.StringType()),
        T.StructField(
            "coordinates",
            T.StructType(
                [
                    T.StructField("type", T.StringType()),
                    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
                ]
            ),
        ),
        T.StructField("created_at", T.StringType()),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("favorite_count", T.LongType()),
    ]
)

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def utc_iso(ts) -> F.Column:
    """ISO 8601 text in UTC with microseconds, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), ISO_MICROS)


def encode_records(posts: DataFrame) -> DataFrame:
    """One five-field JSON record per status, from its latest delivery."""
    rec = F.struct(
        full_text().alias("tweet"),
        F.col("coordinates"),
        utc_iso("created_at").alias("created_at"),
        F.col("retweet_count"),
        F.col("favorite_count"),
    )
    slim = posts.select("id_str", "received_at", F.to_json(rec, {"ignoreNullFields": "false"}).alias("record"))
    return latest_delivery(slim).select("id_str", "record")


def decode_records(df: DataFrame, column: str = "record") -> DataFrame:
    """Decode records made by :func:`encode_records` with the declared record schema."""
    out = df.withColumn("_r", F.from_json(F.col(column), RECORD_SCHEMA))
    return out.select(
        *[c for c in df.columns if c != column],
        F.col("_r.tweet").alias("tweet"),
        F.col("_r.coordinates").alias("coordinates"),
        F.to_timestamp(F.col("_r.created_at"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias(
            "created_at"
        ),
        F.col("_r.retweet_count").alias("retweet_count"),
        F.col("_r.favorite_count").alias("favorite_count"),
    )


# ---------------------------------------------------------------------------------
# Locations, authors and hourly volume
# ---------------------------------------------------------------------------------


def location_countries(posts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each distinct author location with its country and number of statuses.

    Statuses are counted per location first, so the country lookup runs once per
    distinct location rather than once per delivery.
    """
    per_loc = posts.groupBy(F.col("user.location").alias("location")).agg(
        F.countDistinct("id_str").alias("statuses")
    )
    return with_country(per_loc, aliases, "location", "country").select(
        "location", "country", "statuses"
    )


def tracked_statuses(posts: DataFrame) -> DataFrame:
    """Tracked English statuses (words 'global' and 'warming'), earliest delivery each."""
    return earliest_delivery(posts.filter(tracked(DEFAULT_PHRASES, DEFAULT_LANGS)))


def approx_authors_by_country(posts: DataFrame, aliases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct authors of tracked posts per country (HyperLogLog++).

    A status delivered several times counts where its earliest delivery places it.

    Each task keeps one fixed-size sketch per country, so memory does not grow with
    the number of authors and a country holding most posts is no hotter than others.
    """
    hits = posts.filter(tracked(DEFAULT_PHRASES, DEFAULT_LANGS)).select(
        "id_str", "received_at", F.col("user.id").alias("author"), F.col("user.location").alias("location")
    )
    located = with_country(earliest_delivery(hits), aliases, "location", "country")
    return located.groupBy("country").agg(F.approx_count_distinct("author", rsd).alias("authors"))


def hourly_topic_volume(posts: DataFrame) -> DataFrame:
    """Tracked statuses and deliveries per hour of writing (late rows included)."""
    hits = posts.filter(tracked(DEFAULT_PHRASES, DEFAULT_LANGS))
    return hits.groupBy(utc_hour("created_at").alias("hour_start")).agg(
        F.countDistinct("id_str").alias("statuses"),
        F.count(F.lit(1)).alias("deliveries"),
    )


# ---------------------------------------------------------------------------------
# Queries on a data folder
# ---------------------------------------------------------------------------------


def posts_flatten_from_tables(spark, root) -> DataFrame:
    return flatten_posts(read_table(spark, root, "posts"))


def post_search_from_tables(spark, root, hashtag: str = DEFAULT_HASHTAG, k: int = 100):
    return search_posts(read_table(spark, root, "posts"), hashtag, k)


def post_track_from_tables(spark, root, phrases=DEFAULT_PHRASES, langs=DEFAULT_LANGS):
    return track_posts(read_table(spark, root, "posts"), phrases, langs)


def post_latest_state_from_tables(spark, root, state_path: str | None = None) -> DataFrame:
    """Upsert every delivery into a fresh status table and return its current version."""
    state_path = state_path or run_folder(spark, "post_state")
    posts = read_table(spark, root, "posts")
    upsert_state(spark, state_path, posts, batch_id=f"posts@{root}")
    return latest_state(spark, state_path).select(*STATE_COLUMNS)


def post_log_ids_from_tables(spark, root) -> DataFrame:
    posts = read_table(spark, root, "posts").select("id_str", "received_at")
    return with_row_ids(posts, ["received_at", "id_str"]).select("id", "id_str", "received_at")


def post_record_json_from_tables(spark, root) -> DataFrame:
    return encode_records(read_table(spark, root, "posts"))


def location_countries_from_tables(spark, root) -> DataFrame:
    return location_countries(
        read_table(spark, root, "posts"), read_table(spark, root, "place_aliases")
    )


def approx_authors_by_country_from_tables(spark, root) -> DataFrame:
    return approx_authors_by_country(
        read_table(spark, root, "posts"), read_table(spark, root, "place_aliases")
    )


def hourly_topic_volume_from_tables(spark, root) -> DataFrame:
    return hourly_topic_volume(read_table(spark, root, "posts"))


# ---------------------------------------------------------------------------------
# The same results stated in SQL (DuckDB), used by the tests.
# ---------------------------------------------------------------------------------

LATEST_POSTS = """(SELECT * FROM posts QUALIFY row_number() OVER (
    PARTITION BY id_str ORDER BY received_at DESC) = 1)"""
FULL_TEXT = "coalesce(extended_tweet.full_text, full_text, text)"
WS_CLASS = "[\\t-\\r\\x1c-\\x1f\\x85\\p{Z}]"
WORDS = f"regexp_split_to_array(lower({FULL_TEXT}), '[^\\p{{L}}\\p{{N}}]+')"
TRACKED = f"lang = 'en' AND list_contains({WORDS}, 'global') AND list_contains({WORDS}, 'warming')"

POSTS_FLATTEN_SQL = f"""
SELECT id_str, "user".id AS user_id, "user".screen_name AS screen_name, created_at,
       {FULL_TEXT} AS text, coalesce("user".location, 'None') AS location,
       coordinates.coordinates[1] AS lon, coordinates.coordinates[2] AS lat, lang
FROM {LATEST_POSTS}
"""

POST_SEARCH_SQL = f"""
SELECT id_str, "user".screen_name AS screen_name, created_at, {FULL_TEXT} AS text
FROM {LATEST_POSTS}
WHERE lang = 'en' AND retweeted_status IS NULL AND in_reply_to_status_id IS NULL
  AND contains(lower({FULL_TEXT}), lower('{DEFAULT_HASHTAG}'))
ORDER BY created_at DESC, CAST(id_str AS DECIMAL(38, 0)) DESC
LIMIT 100
"""

POST_TRACK_SQL = f"""
SELECT id_str, arg_min({FULL_TEXT}, received_at) AS text
FROM posts WHERE {TRACKED}
GROUP BY id_str
"""

POST_LATEST_STATE_SQL = """
SELECT id_str, min(created_at) AS created_at, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at, count(*) AS deliveries,
       max(retweet_count) FILTER (WHERE is_last) AS retweet_count,
       max(favorite_count) FILTER (WHERE is_last) AS favorite_count
FROM (SELECT *, received_at = max(received_at) OVER (PARTITION BY id_str) AS is_last FROM posts)
GROUP BY id_str
"""

POST_LOG_IDS_SQL = """
SELECT row_number() OVER (ORDER BY received_at, id_str) AS id, id_str, received_at FROM posts
"""


def country_sql(location: str) -> str:
    """DuckDB expression mapping a location to its country through ``place_aliases``."""
    return f"""CASE WHEN {location} IS NULL THEN 'None' ELSE coalesce((
      SELECT arg_max(a.country, p.pos)
      FROM (SELECT unnest(string_split({location}, ',')) AS piece,
                   unnest(generate_series(1, len(string_split({location}, ',')))) AS pos) p
      JOIN place_aliases a
        ON lower(regexp_replace(p.piece, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')) = lower(a.alias)
    ), 'Other') END"""


LOCATION_COUNTRIES_SQL = f"""
SELECT location, {country_sql('location')} AS country, statuses
FROM (SELECT "user".location AS location, count(DISTINCT id_str) AS statuses
      FROM posts GROUP BY 1)
"""

HOURLY_TOPIC_VOLUME_SQL = f"""
SELECT date_trunc('hour', created_at) AS hour_start, count(DISTINCT id_str) AS statuses,
       count(*) AS deliveries
FROM posts WHERE {TRACKED}
GROUP BY 1
"""
