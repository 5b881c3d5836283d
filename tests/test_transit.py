from pyspark.sql import functions as F

from tests.oracle import assert_same
from tidewater.functions.timetable import seconds_of_day
from tidewater.plans import transit as tr

CASES = [
    (tr.calls_at_stop_from_tables, tr.CALLS_AT_STOP_SQL),
    (tr.buses_at_stop_from_tables, tr.BUSES_AT_STOP_SQL),
    (tr.calls_between_from_tables, tr.CALLS_BETWEEN_SQL),
    (tr.buses_between_from_tables, tr.BUSES_BETWEEN_SQL),
    (tr.route_trips_from_tables, tr.ROUTE_TRIPS_SQL),
    (tr.busiest_stops_from_tables, tr.BUSIEST_STOPS_SQL),
    (tr.stop_call_counts_from_tables, tr.STOP_CALL_COUNTS_SQL),
    (tr.stop_headsigns_from_tables, tr.STOP_HEADSIGNS_SQL),
    (tr.stop_hour_calls_from_tables, tr.STOP_HOUR_CALLS_SQL),
    (tr.headsign_trip_counts_from_tables, tr.HEADSIGN_TRIP_COUNTS_SQL),
    (tr.timetable_load_from_tables, tr.TIMETABLE_LOAD_SQL),
    (tr.stop_service_span_from_tables, tr.STOP_SERVICE_SPAN_SQL),
    (tr.route_stop_counts_from_tables, tr.ROUTE_STOP_COUNTS_SQL),
    (tr.segment_trips_from_tables, tr.SEGMENT_TRIPS_SQL),
]


def test_queries_match_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        for fn, sql in CASES:
            assert_same(fn(spark, folder), folder, sql)


def test_time_parsing(spark):
    df = spark.createDataFrame(
        [("7:05:00",), ("12:00:00",), ("25:10:00",), ("12.15:00",), ("24:60:00",), ("",), (None,)],
        "t string",
    )
    got = [r[0] for r in df.select(seconds_of_day("t")).collect()]
    assert got == [25500, 43200, 90600, None, None, None, None]


def test_range_bounds_inclusive(spark):
    calls = spark.createDataFrame(
        [("a", "12:00:00", "13:00:00", "1", "1"), ("b", "12:59:00", "13:00:01", "1", "2")],
        ",".join(f"{c} string" for c in tr.CALL_COLUMNS),
    )
    assert [r.trip_id for r in tr.calls_between(calls, "12:00:00", "13:00:00").collect()] == ["a"]


def test_shared_name_uses_smallest_stop_and_all_trip_rows(spark):
    stops = spark.createDataFrame([("9", "X", "", ""), ("10", "X", "", "")], "stop_id string, name_stop string, lat string, lon string")
    calls = spark.createDataFrame(
        [("t1", "", "", "9", "1"), ("t2", "", "", "10", "1")],
        ",".join(f"{c} string" for c in tr.CALL_COLUMNS),
    )
    trips = spark.createDataFrame(
        [(None, "1", "A", "s", "x", "t1"), (None, "1", "B", "s", "x", "t2"), (None, "1", "B ", "s", "x", "t2")],
        "block_id string, route_id string, trip_headsign string, service_id string, shape_id string, trip_id string",
    )
    # '10' sorts before '9' as text, so only t2's rows count; both of its headsigns stay.
    got = sorted(r[0] for r in tr.buses_at_stop(stops, calls, trips, "X").collect())
    assert got == ["B", "B "]
    first = tr.trips_for(trips, calls.filter(F.col("trip_id") == "t2"), first=True).collect()
    assert [r.trip_headsign for r in first] == ["B"]


def test_busiest_ties_in_string_order(spark):
    calls = spark.createDataFrame(
        [("t", "", "", s, "1") for s in ["9", "9", "10", "10", "8"]],
        ",".join(f"{c} string" for c in tr.CALL_COLUMNS),
    )
    stops = spark.createDataFrame([("9", "Nine", "", "")], "stop_id string, name_stop string, lat string, lon string")
    got = [tuple(r) for r in tr.busiest_stops(calls, stops).collect()]
    assert got == [(1, "10", 2, None), (2, "9", 2, "Nine"), (3, "8", 1, None)]


def test_timetable_load_quarantine_law(spark, odd, scratch):
    from tidewater.sources.tables import read_table

    st = read_table(spark, odd, "stoptimes")
    paths = tr.load_timetable(read_table(spark, odd, "stops"), read_table(spark, odd, "trips"), st, scratch)
    loaded = tr.loaded_calls(spark, paths["calls"]).count()
    quarantined = tr.quarantined_calls(spark, paths["calls"])
    assert loaded + quarantined.count() == st.count()
    assert quarantined.filter(F.col("reason").isNull()).count() == 0


def test_time_with_a_trailing_line_feed_is_malformed(spark):
    from tidewater.functions.timetable import seconds_of_day

    times = spark.createDataFrame([("12:00:00",), ("12:00:00\n",)], "t string")
    assert [r[0] for r in times.select(seconds_of_day("t")).collect()] == [43200, None]
