import json

from pyspark.sql import functions as F

from tests.oracle import assert_same, rows_of
from tidewater.plans import posts as ps
from tidewater.functions.posts import full_text, tracked
from tidewater.operators.places import with_country
from tidewater.sources.tables import read_table

CASES = [
    (ps.posts_flatten_from_tables, ps.POSTS_FLATTEN_SQL),
    (ps.post_search_from_tables, ps.POST_SEARCH_SQL),
    (ps.post_track_from_tables, ps.POST_TRACK_SQL),
    (ps.post_latest_state_from_tables, ps.POST_LATEST_STATE_SQL),
    (ps.post_log_ids_from_tables, ps.POST_LOG_IDS_SQL),
    (ps.location_countries_from_tables, ps.LOCATION_COUNTRIES_SQL),
    (ps.hourly_topic_volume_from_tables, ps.HOURLY_TOPIC_VOLUME_SQL),
]


def test_queries_match_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        for fn, sql in CASES:
            try:
                assert_same(fn(spark, folder), folder, sql)
            except AssertionError as e:
                raise AssertionError(f"{fn.__name__} on {folder}: {e}") from None


def test_state_upsert_is_order_free_and_idempotent(spark, odd, scratch):
    posts = read_table(spark, odd, "posts")
    whole = f"{scratch}/whole"
    ps.upsert_state(spark, whole, posts, "all")
    want = rows_of(ps.latest_state(spark, whole).select(*ps.STATE_COLUMNS))

    parts = posts.randomSplit([0.3, 0.3, 0.4], seed=7)
    split = f"{scratch}/split"
    for i in (2, 0, 1):
        ps.upsert_state(spark, split, parts[i], f"part{i}")
    ps.upsert_state(spark, split, parts[0], "part0")
    assert rows_of(ps.latest_state(spark, split).select(*ps.STATE_COLUMNS)) == want


def test_record_json_decodes_without_loss(spark, odd):
    posts = read_table(spark, odd, "posts")
    rec = ps.encode_records(posts)
    decoded = ps.decode_records(rec).select(
        "id_str", "tweet", F.to_json("coordinates").alias("c"), "created_at", "retweet_count", "favorite_count"
    )
    want = ps.latest_delivery(
        posts.select(
            "id_str", "received_at", full_text().alias("tweet"), F.to_json("coordinates").alias("c"),
            "created_at", "retweet_count", "favorite_count",
        )
    ).drop("received_at")
    assert rows_of(decoded) == rows_of(want.select(*decoded.columns))
    keys = {tuple(sorted(json.loads(r.record).keys())) for r in rec.collect()}
    assert keys == {("coordinates", "created_at", "favorite_count", "retweet_count", "tweet")}


def test_approx_authors_within_five_percent(spark, sf001):
    posts = read_table(spark, sf001, "posts")
    aliases = read_table(spark, sf001, "place_aliases")
    got = {r.country: r.authors for r in ps.approx_authors_by_country(posts, aliases).collect()}
    hits = posts.filter(tracked(ps.DEFAULT_PHRASES, ps.DEFAULT_LANGS)).select(
        F.col("user.id").alias("a"), F.col("user.location").alias("loc")
    )
    exact = with_country(hits, aliases, "loc", "country").groupBy("country").agg(
        F.countDistinct("a").alias("n")
    )
    want = {r.country: r.n for r in exact.collect()}
    assert set(got) == set(want)
    for c, n in want.items():
        assert got[c] >= 1 and abs(got[c] - n) <= 0.05 * n


def test_country_lookup_takes_any_number_of_aliases(spark):
    from tidewater.operators.places import with_country

    names = [("UK", "United Kingdom"), ("uk", "Ukraine"), *[(f"place {i}", f"land {i}") for i in range(10_001)]]
    aliases = spark.createDataFrame(names, "alias string, country string")
    posts = spark.createDataFrame([("x, Uk ",), (None,), ("",), ("Place 10000, nowhere",)], "loc string")
    found = {r["loc"]: r["country"] for r in with_country(posts, aliases, "loc", "country").collect()}
    assert found == {"x, Uk ": "United Kingdom", None: "None", "": "Other", "Place 10000, nowhere": "land 10000"}


def test_authors_count_once_by_their_earliest_delivery(spark, odd):
    from tidewater.plans.posts import approx_authors_by_country

    posts = read_table(spark, odd, "posts").where("lang = 'en'").limit(1)
    one = posts.withColumn("full_text", F.lit("global warming")).withColumn("text", F.lit(None).cast("string"))
    later = one.withColumn("received_at", F.expr("received_at + interval 1 hour"))
    at = lambda df, place: df.withColumn("user", F.col("user").withField("location", F.lit(place)))
    aliases = read_table(spark, odd, "place_aliases")
    both = at(one, "London, United Kingdom").unionByName(at(later, "France"))
    assert [r["country"] for r in approx_authors_by_country(both, aliases).collect()] == ["United Kingdom"]
