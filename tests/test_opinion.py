from pyspark.sql import functions as F

from tests.oracle import assert_same
from tidewater.plans import opinion as op
from tidewater.sources.files import read_report

CASES = [
    (op.opinion_by_country_from_tables, op.OPINION_BY_COUNTRY_SQL),
    (op.opinion_counts_from_tables, op.OPINION_COUNTS_SQL),
    (op.location_counts_from_tables, op.LOCATION_COUNTS_SQL),
    (op.location_opinion_counts_from_tables, op.LOCATION_OPINION_COUNTS_SQL),
    (op.daily_opinion_counts_from_tables, op.DAILY_OPINION_COUNTS_SQL),
    (op.weekly_opinion_by_country_from_tables, op.WEEKLY_OPINION_BY_COUNTRY_SQL),
    (op.opinion_by_people_from_tables, op.OPINION_BY_PEOPLE_SQL),
    (op.opinion_changes_from_tables, op.OPINION_CHANGES_SQL),
]


def test_queries_match_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        for fn, sql in CASES:
            try:
                assert_same(fn(spark, folder), folder, sql)
            except AssertionError as e:
                raise AssertionError(f"{fn.__name__} on {folder}: {e}") from None


def test_reports_are_margins(spark, sf001, scratch):
    from tidewater.sources.tables import read_table

    paths = op.opinion_reports(
        spark,
        read_table(spark, sf001, "posts"),
        read_table(spark, sf001, "opinion_results"),
        read_table(spark, sf001, "place_aliases"),
        scratch,
    )
    by_op = read_report(spark, paths["opinion"], op.REPORT_SCHEMAS["opinion"])
    by_loc = read_report(spark, paths["location"], op.REPORT_SCHEMAS["location"])
    merged = spark.read.parquet(paths["merged_table"]).count()
    assert by_op.agg(F.sum("count")).first()[0] == merged
    assert by_loc.agg(F.sum("count")).first()[0] == merged
    header = open(next(p for p in __import__("glob").glob(paths["location"] + "/part-*"))).readline()
    assert header.strip() == '"location"\t"count"'


def test_distinct_before_join_keeps_many_to_many(spark):
    logged = spark.createDataFrame(
        [("1", "same text", "Halifax, Canada", None), ("2", "same text", "the moon", None)],
        "id_str string, tweet string, user_location string, created_at timestamp",
    )
    results = spark.createDataFrame(
        [("same text", 1.0)] * 4 + [("same text ", 0.0)], "tweet string, opinion float"
    )
    aliases = spark.createDataFrame([("Canada", "Canada")], "alias string, country string")
    got = sorted(tuple(r) for r in op.attach_opinions(logged, results, aliases).select(*op.MERGED_COLUMNS).collect())
    assert got == [("1", "same text", 1, "Canada"), ("2", "same text", 1, "Other")]


def test_people_and_changes_on_few_posts(spark):
    day = "timestamp'2026-03-0{} 12:00:00'"
    held = [
        ("1", 7, 0, "Canada", 1), ("2", 7, 1, "Canada", 2), ("3", 7, 1, "Canada", 3), ("4", 7, 2, "France", 3),
        ("5", 8, 0, "Canada", 1), ("6", 8, 1, "Canada", 1), ("7", 9, 2, "Canada", 1), ("7", 9, 1, "Canada", 1), ("8", None, 1, "Canada", 1),
    ]
    rows = " union all ".join(
        f"select '{i}' id_str, cast({u or 'null'} as bigint) user_id, {o} opinion, '{c}' country, {day.format(d)} created_at" for i, u, o, c, d in held
    )
    merged = spark.sql(rows)
    assert sorted(map(tuple, op.opinion_by_people(merged).collect())) == [("Canada", 3, 0, 1, 0, 2), ("France", 1, 0, 0, 1, 0)]
    assert sorted(map(tuple, op.opinion_changes(merged).collect())) == [(0, 1, 2, 2, 1.0), (1, 1, 1, 1, 0.5), (1, 2, 1, 1, 0.5)]
