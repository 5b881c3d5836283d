import glob

from pyspark.sql import types as T

from tests.oracle import assert_same
from tidewater.plans import delimited
from tidewater.sources import files
from tidewater.sources.schemas import STOPS


def test_csv_concat_matches_sql_and_has_one_header(spark, sf001, scratch):
    out = f"{scratch}/concat"
    df = delimited.csv_concat_from_tables(spark, sf001, out)
    assert_same(df, sf001, delimited.CSV_CONCAT_SQL)
    header, *parts = sorted(glob.glob(f"{out}/part-*"))
    assert open(header).read() == '"tweet","existence","existence_confidence"\n'
    assert parts and not any(open(part).read().startswith('"tweet"') for part in parts)


def test_merged_csv_keeps_awkward_fields(spark, scratch):
    # Made-up fields: a carriage return before the first line break, quotes, null and empty.
    rows = [("a\rb", " x "), ('say "hi", you', None), ("", "two\nlines")]
    first = spark.createDataFrame(rows[:1], "a string, b string").coalesce(1)
    second = spark.createDataFrame(rows[1:], "c string, d string").coalesce(1)
    got = delimited.concat_frames(spark, [first, second], f"{scratch}/merged")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(rows, key=str)


def test_concat_by_position_ignores_second_header(spark):
    a = spark.createDataFrame([("1", "x")], "a string, b string")
    b = spark.createDataFrame([("2", "y"), ("2", "y")], "c string, d string")
    got = files.concat_by_position([a, b])
    assert got.columns == ["a", "b"]
    assert sorted(tuple(r) for r in got.collect()) == [("1", "x"), ("2", "y"), ("2", "y")]


def test_csv_round_trip_keeps_awkward_fields(spark, scratch):
    # A made-up field with a comma, a doubled quote, a newline and edge spaces.
    rows = [(" a, \"q\"\nb ", ""), (None, "\t"), ("é😀", None)]
    df = spark.createDataFrame(rows, "x string, y string")
    files.write_csv(df, f"{scratch}/rt")
    back = files.read_csv(spark, f"{scratch}/rt", df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_bulk_json_round_trip(spark, scratch):
    stops = spark.createDataFrame([("1", "Main St", "1.0", "2.0"), ("2", None, "", "")], STOPS)
    files.write_bulk_json(stops, f"{scratch}/bulk", "stops")
    text = "".join(open(p).read() for p in sorted(glob.glob(f"{scratch}/bulk/part-*")))
    assert text.count('{"index"') == 2
    back = files.read_bulk_json(spark, f"{scratch}/bulk", STOPS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, stops.collect()), key=str)


def test_report_quotes_strings_only(spark, scratch):
    df = spark.createDataFrame([("Canada", 3), ('say "hi"', 1)], "location string, count long")
    files.write_report(df, f"{scratch}/rep")
    text = "".join(open(p).read() for p in sorted(glob.glob(f"{scratch}/rep/part-*")))
    assert text.splitlines()[0] == '"location"\t"count"'
    assert '"Canada"\t3' in text
    schema = T.StructType([T.StructField("location", T.StringType()), T.StructField("count", T.LongType())])
    back = files.read_report(spark, f"{scratch}/rep", schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_unquoted_tsv_keeps_leading_quote(spark, scratch):
    path = f"{scratch}/lang.tsv"
    with open(path, "w") as fh:
        fh.write('"unclosed start\ten\nplain\tfr\n')
    schema = T.StructType([T.StructField("text", T.StringType()), T.StructField("lang", T.StringType())])
    got = files.read_tsv(spark, path, schema, quoted=False).collect()
    assert [tuple(r) for r in got] == [('"unclosed start', "en"), ("plain", "fr")]


def test_archived_status_json_round_trip(spark, sf0001, scratch):
    from tidewater.sources.schemas import POSTS
    from tidewater.sources.tables import read_table

    posts = read_table(spark, sf0001, "posts")
    files.write_posts_json(posts, f"{scratch}/statuses")
    back = files.read_posts_json(spark, f"{scratch}/statuses", POSTS)
    assert back.schema == posts.schema
    assert back.exceptAll(posts).count() == 0 and posts.exceptAll(back).count() == 0
