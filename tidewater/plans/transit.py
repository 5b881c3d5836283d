"""Bus-timetable queries over the stops, trips and stoptimes tables.

Each query is one lazy plan: filters on the calls table reach the Parquet scan, the
stop-name lookup is a one-row global aggregate shipped to the tasks as a broadcast
semi-join, and trip lookups are semi-joins instead of one request per trip.

Every ``*_from_tables(spark, tables_dir, ...)`` function reads the tables of a data
folder and returns the query's DataFrame; the other functions take DataFrames, so the
same logic serves any source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.timetable import is_blank, parse_hms, seconds_of_day
from tidewater.operators.relational import top_values, value_counts
from tidewater.sources.files import read_bulk_json
from tidewater.sources.schemas import TABLES
from tidewater.sources.tables import read_table
from tidewater.workspace import run_folder

DEFAULT_STOP_NAME = "Central Interchange"
DEFAULT_BEGIN = "12:00:00"
DEFAULT_END = "13:00:00"
DEFAULT_ROUTE = "1"
DEFAULT_HEADSIGN = "Norvenor"

CALL_COLUMNS = ["trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence"]


# ---------------------------------------------------------------------------------
# Building blocks
# ---------------------------------------------------------------------------------


def resolve_stop(stops: DataFrame, name: str) -> DataFrame:
    """One row holding the smallest stop_id (string order) carrying ``name`` exactly.

    A global aggregate yields exactly one row (null stop_id for an unknown name), so
    broadcasting it is always safe.
    """
    return stops.filter(F.col("name_stop") == F.lit(name)).agg(F.min("stop_id").alias("stop_id"))


def calls_at(stops: DataFrame, stoptimes: DataFrame, name: str) -> DataFrame:
    """Every call at the stop ``name`` resolves to, repeated rows kept."""
    stop = F.broadcast(resolve_stop(stops, name))
    return stoptimes.join(stop, on="stop_id", how="left_semi").select(*stoptimes.columns)


def trips_for(trips: DataFrame, calls: DataFrame, first: bool = False) -> DataFrame:
    """Trips rows whose trip_id occurs in ``calls``.

    With ``first=False`` every trips row of a listed trip is returned (a trip id listed
    twice yields both rows).  With ``first=True`` each trip id gives one row holding its
    smallest non-null headsign.
    """
    ids = calls.select("trip_id")
    if first:
        trips = trips.groupBy("trip_id").agg(F.min("trip_headsign").alias("trip_headsign"))
    return trips.join(ids, on="trip_id", how="left_semi")


def calls_between(stoptimes: DataFrame, begin: str, end: str) -> DataFrame:
    """Calls arriving at or after ``begin`` and departing at or before ``end``."""
    b, e = parse_hms(begin), parse_hms(end)
    arr = seconds_of_day("arrival_time")
    dep = seconds_of_day("departure_time")
    return stoptimes.filter((arr >= F.lit(b)) & (dep <= F.lit(e))).select(*CALL_COLUMNS)


# ---------------------------------------------------------------------------------
# Queries on DataFrames
# ---------------------------------------------------------------------------------


def buses_at_stop(
    stops: DataFrame, stoptimes: DataFrame, trips: DataFrame, name: str = DEFAULT_STOP_NAME
) -> DataFrame:
    """Distinct headsigns of every trips row of a trip that calls at the named stop."""
    calls = calls_at(stops, stoptimes.select("trip_id", "stop_id"), name).select("trip_id")
    return trips_for(trips, calls).select("trip_headsign").distinct()


def buses_between(
    stoptimes: DataFrame, trips: DataFrame, begin: str = DEFAULT_BEGIN, end: str = DEFAULT_END
) -> DataFrame:
    """Distinct first headsigns of trips having a call inside the time range."""
    calls = calls_between(stoptimes, begin, end).select("trip_id")
    return trips_for(trips, calls, first=True).select("trip_headsign").distinct()


def route_trips(
    trips: DataFrame, route_id: str = DEFAULT_ROUTE, headsign: str = DEFAULT_HEADSIGN
) -> DataFrame:
    """Distinct trip ids of the rows carrying both the route and the headsign."""
    cond = (F.col("route_id") == F.lit(route_id)) & (F.col("trip_headsign") == F.lit(headsign))
    return trips.filter(cond).select("trip_id").distinct()


def busiest_stops(stoptimes: DataFrame, stops: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` stops with most calls, ties by stop_id, with their names.

    Counting is a partial-then-final aggregate, so a hub holding a large share of all
    calls is summed inside each task before anything is shuffled.  The k winners are
    broadcast to the stops scan.
    """
    top = top_values(stoptimes.select("stop_id"), "stop_id", k, name="calls")
    winners = F.broadcast(top.select("stop_id"))
    names = stops.select("stop_id", "name_stop").join(winners, on="stop_id")
    joined = top.join(names, on="stop_id", how="left")
    return joined.select(
        F.col("rank"), F.col("stop_id"), F.col("calls"), F.col("name_stop")
    ).orderBy("rank")


def stop_call_counts(stoptimes: DataFrame) -> DataFrame:
    """Calls per stop_id, every row counted."""
    return value_counts(stoptimes.select("stop_id"), "stop_id", name="calls")


def stop_headsigns(stoptimes: DataFrame, trips: DataFrame) -> DataFrame:
    """Distinct (stop_id, headsign) pairs over every trips row of each calling trip.

    The calls are joined to trips on trip_id first and only then reduced to distinct
    pairs, so the large calls table is shuffled once (by trip_id) and the partial
    distinct shrinks the result before the final shuffle.
    """
    calls = stoptimes.select("stop_id", "trip_id")
    heads = trips.select("trip_id", "trip_headsign")
    return calls.join(heads, on="trip_id", how="inner").select("stop_id", "trip_headsign").distinct()


def stop_hour_calls(stoptimes: DataFrame) -> DataFrame:
    """Calls per stop and service-day hour of arrival (hours past 23 kept)."""
    secs = seconds_of_day("arrival_time")
    return (
        stoptimes.select("stop_id", F.floor(secs / 3600).cast("int").alias("hour"))
        .filter(F.col("hour").isNotNull())
        .groupBy("stop_id", "hour")
        .agg(F.count(F.lit(1)).alias("calls"))
    )


def headsign_trip_counts(trips: DataFrame) -> DataFrame:
    """Distinct trip ids per (route_id, trip_headsign)."""
    return trips.groupBy("route_id", "trip_headsign").agg(
        F.countDistinct("trip_id").alias("trips")
    )


def stop_service_span(stoptimes: DataFrame, trips: DataFrame) -> DataFrame:
    """First arrival and last departure (seconds after midnight) per stop and service.

    Calls are joined to trips on trip_id (every trips row of a listed trip counts);
    calls without a parsed time are ignored for that bound.  The join shuffles the
    calls once by trip_id and the min/max aggregate is partial per task.
    """
    calls = stoptimes.select(
        "trip_id",
        "stop_id",
        seconds_of_day("arrival_time").alias("arr"),
        seconds_of_day("departure_time").alias("dep"),
    )
    joined = calls.join(trips.select("trip_id", "service_id"), on="trip_id", how="inner")
    return joined.groupBy("stop_id", "service_id").agg(
        F.min("arr").alias("first_arrival_s"),
        F.max("dep").alias("last_departure_s"),
        F.count(F.lit(1)).alias("calls"),
    )


def route_stop_counts(stoptimes: DataFrame, trips: DataFrame) -> DataFrame:
    """Number of distinct stops each route serves, over all its trips."""
    calls = stoptimes.select("trip_id", "stop_id")
    routes = trips.select("trip_id", "route_id")
    return (
        calls.join(routes, on="trip_id", how="inner")
        .groupBy("route_id")
        .agg(F.countDistinct("stop_id").alias("stops"))
    )


def segment_trips(stoptimes: DataFrame) -> DataFrame:
    """Distinct trips running each segment between consecutive stops.

    A segment joins a call to the same trip's call with the next integer
    stop_sequence; calls whose sequence is not an integer are left out.  Pairing is an
    equi-join on (trip_id, sequence), so a very long trip is split by adaptive skew
    handling instead of being gathered into one window.
    """
    seq = F.expr("try_cast(stop_sequence AS INT)")
    calls = stoptimes.select("trip_id", "stop_id", seq.alias("seq")).filter(F.col("seq").isNotNull())
    calls = calls.distinct()
    nxt = calls.select(
        "trip_id", (F.col("seq") - 1).alias("seq"), F.col("stop_id").alias("to_stop")
    )
    pairs = calls.join(nxt, on=["trip_id", "seq"], how="inner").select(
        F.col("stop_id").alias("from_stop"), "to_stop", "trip_id"
    )
    return pairs.groupBy("from_stop", "to_stop").agg(F.countDistinct("trip_id").alias("trips"))


def stage_calls(stoptimes: DataFrame) -> DataFrame:
    """Type every call and tag it ``loaded`` or ``quarantined`` with a reason.

    Blank times (non-timepoints) load as null; a time that is neither blank nor a valid
    ``H:MM:SS`` or a sequence that is not an integer sends the row to quarantine.
    """
    arr, dep = F.col("arrival_time"), F.col("departure_time")
    arr_s, dep_s = seconds_of_day(arr), seconds_of_day(dep)
    seq = F.col("stop_sequence")
    seq_ok = seq.rlike(r"^[+-]?[0-9]+\z") & F.expr("try_cast(stop_sequence AS INT)").isNotNull()
    reason = (
        F.when(~is_blank(arr) & arr_s.isNull(), F.lit("malformed arrival_time"))
        .when(~is_blank(dep) & dep_s.isNull(), F.lit("malformed departure_time"))
        .when(seq.isNull() | ~seq_ok, F.lit("stop_sequence is not an integer"))
    )
    return stoptimes.select(
        *CALL_COLUMNS,
        F.expr("try_cast(stop_sequence AS INT)").alias("stop_sequence_int"),
        arr_s.alias("arrival_s"),
        dep_s.alias("departure_s"),
        reason.alias("reason"),
    ).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("loaded")).otherwise(F.lit("quarantined"))
    )


def typed_calls(staged: DataFrame) -> DataFrame:
    """The loaded calls of a staged table, in the typed call schema."""
    return staged.filter(F.col("outcome") == "loaded").select(
        "trip_id",
        "stop_id",
        F.col("stop_sequence_int").alias("stop_sequence"),
        "arrival_s",
        "departure_s",
    )


def load_timetable(
    stops: DataFrame, trips: DataFrame, stoptimes: DataFrame, out: str
) -> dict[str, str]:
    """Write typed stops, trips and calls under ``out``.

    Calls are staged in one pass over the feed and written once, partitioned by
    outcome, so loaded and quarantined rows come from the same scan; readers prune to
    the partition they need.  Returns the written paths.
    """
    paths = {
        "stops": f"{out}/stops",
        "trips": f"{out}/trips",
        "calls": f"{out}/calls",
    }
    stops.write.parquet(paths["stops"])
    trips.write.parquet(paths["trips"])
    stage_calls(stoptimes).write.partitionBy("outcome").parquet(paths["calls"])
    return paths


def load_timetable_files(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Load the bulk files ``<folder>/stops``, ``trips`` and ``stoptimes`` as :func:`load_timetable` does.

    Each may be one file or a folder of files, in which action lines alternate with JSON records.
    """
    feeds = [read_bulk_json(spark, f"{folder}/{name}", TABLES[name]) for name in ("stops", "trips", "stoptimes")]
    return load_timetable(*feeds, out)


def loaded_calls(spark: SparkSession, calls_path: str) -> DataFrame:
    return typed_calls(spark.read.parquet(calls_path))


def quarantined_calls(spark: SparkSession, calls_path: str) -> DataFrame:
    staged = spark.read.parquet(calls_path)
    return staged.filter(F.col("outcome") == "quarantined").select(*CALL_COLUMNS, "reason")


# ---------------------------------------------------------------------------------
# Queries on a data folder
# ---------------------------------------------------------------------------------


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def calls_at_stop_from_tables(spark, root, name: str = DEFAULT_STOP_NAME) -> DataFrame:
    return calls_at(_t(spark, root, "stops"), _t(spark, root, "stoptimes"), name)


def buses_at_stop_from_tables(spark, root, name: str = DEFAULT_STOP_NAME) -> DataFrame:
    return buses_at_stop(
        _t(spark, root, "stops"), _t(spark, root, "stoptimes"), _t(spark, root, "trips"), name
    )


def buses_between_from_tables(spark, root, begin=DEFAULT_BEGIN, end=DEFAULT_END) -> DataFrame:
    return buses_between(_t(spark, root, "stoptimes"), _t(spark, root, "trips"), begin, end)


def calls_between_from_tables(spark, root, begin=DEFAULT_BEGIN, end=DEFAULT_END) -> DataFrame:
    return calls_between(_t(spark, root, "stoptimes"), begin, end)


def route_trips_from_tables(spark, root, route_id=DEFAULT_ROUTE, headsign=DEFAULT_HEADSIGN):
    return route_trips(_t(spark, root, "trips"), route_id, headsign)


def busiest_stops_from_tables(spark, root, k: int = 3) -> DataFrame:
    return busiest_stops(_t(spark, root, "stoptimes"), _t(spark, root, "stops"), k)


def stop_call_counts_from_tables(spark, root) -> DataFrame:
    return stop_call_counts(_t(spark, root, "stoptimes"))


def stop_headsigns_from_tables(spark, root) -> DataFrame:
    return stop_headsigns(_t(spark, root, "stoptimes"), _t(spark, root, "trips"))


def stop_hour_calls_from_tables(spark, root) -> DataFrame:
    return stop_hour_calls(_t(spark, root, "stoptimes"))


def headsign_trip_counts_from_tables(spark, root) -> DataFrame:
    return headsign_trip_counts(_t(spark, root, "trips"))


def stop_service_span_from_tables(spark, root) -> DataFrame:
    return stop_service_span(_t(spark, root, "stoptimes"), _t(spark, root, "trips"))


def route_stop_counts_from_tables(spark, root) -> DataFrame:
    return route_stop_counts(_t(spark, root, "stoptimes"), _t(spark, root, "trips"))


def segment_trips_from_tables(spark, root) -> DataFrame:
    return segment_trips(_t(spark, root, "stoptimes"))


def timetable_load_from_tables(spark, root, out: str | None = None) -> DataFrame:
    """Load the feed into typed tables under ``out`` and return the loaded calls."""
    out = out or run_folder(spark, "timetable_load")
    paths = load_timetable(
        _t(spark, root, "stops"), _t(spark, root, "trips"), _t(spark, root, "stoptimes"), out
    )
    return loaded_calls(spark, paths["calls"])


# ---------------------------------------------------------------------------------
# The same results stated in SQL (DuckDB), used by the tests.
# ---------------------------------------------------------------------------------

_TIME_SECONDS = (
    "CASE WHEN regexp_full_match({c}, '([0-9]{{1,2}}):([0-5][0-9]):([0-5][0-9])') THEN "
    "CAST(split_part({c}, ':', 1) AS INTEGER) * 3600 + CAST(split_part({c}, ':', 2) AS INTEGER) * 60 "
    "+ CAST(split_part({c}, ':', 3) AS INTEGER) END"
)

CALLS_AT_STOP_SQL = f"""
SELECT s.trip_id, s.arrival_time, s.departure_time, s.stop_id, s.stop_sequence
FROM stoptimes s
WHERE s.stop_id = (SELECT min(stop_id) FROM stops WHERE name_stop = '{DEFAULT_STOP_NAME}')
"""

BUSES_AT_STOP_SQL = f"""
SELECT DISTINCT t.trip_headsign
FROM trips t
WHERE t.trip_id IN (
  SELECT trip_id FROM stoptimes
  WHERE stop_id = (SELECT min(stop_id) FROM stops WHERE name_stop = '{DEFAULT_STOP_NAME}'))
"""

CALLS_BETWEEN_SQL = f"""
SELECT trip_id, arrival_time, departure_time, stop_id, stop_sequence
FROM stoptimes
WHERE {_TIME_SECONDS.format(c='arrival_time')} >= 43200
  AND {_TIME_SECONDS.format(c='departure_time')} <= 46800
"""

BUSES_BETWEEN_SQL = f"""
SELECT DISTINCT h.trip_headsign
FROM (SELECT trip_id, min(trip_headsign) AS trip_headsign FROM trips GROUP BY trip_id) h
WHERE h.trip_id IN (SELECT trip_id FROM ({CALLS_BETWEEN_SQL}) c)
"""

ROUTE_TRIPS_SQL = f"""
SELECT DISTINCT trip_id FROM trips
WHERE route_id = '{DEFAULT_ROUTE}' AND trip_headsign = '{DEFAULT_HEADSIGN}'
"""

BUSIEST_STOPS_SQL = """
WITH c AS (SELECT stop_id, count(*) AS calls FROM stoptimes GROUP BY stop_id),
top AS (SELECT stop_id, calls,
               CAST(row_number() OVER (ORDER BY calls DESC, stop_id) AS INTEGER) AS rank
        FROM c ORDER BY calls DESC, stop_id LIMIT 3)
SELECT top.rank, top.stop_id, top.calls, s.name_stop
FROM top LEFT JOIN stops s ON s.stop_id = top.stop_id
"""

STOP_CALL_COUNTS_SQL = "SELECT stop_id, count(*) AS calls FROM stoptimes GROUP BY stop_id"

STOP_HEADSIGNS_SQL = """
SELECT DISTINCT s.stop_id, t.trip_headsign
FROM stoptimes s JOIN trips t ON s.trip_id = t.trip_id
"""

STOP_HOUR_CALLS_SQL = f"""
SELECT stop_id, CAST(floor(sec / 3600) AS INTEGER) AS hour, count(*) AS calls
FROM (SELECT stop_id, {_TIME_SECONDS.format(c='arrival_time')} AS sec FROM stoptimes)
WHERE sec IS NOT NULL
GROUP BY ALL
"""

HEADSIGN_TRIP_COUNTS_SQL = """
SELECT route_id, trip_headsign, count(DISTINCT trip_id) AS trips
FROM trips GROUP BY route_id, trip_headsign
"""

TIMETABLE_LOAD_SQL = f"""
SELECT trip_id, stop_id, CAST(stop_sequence AS INTEGER) AS stop_sequence,
       {_TIME_SECONDS.format(c='arrival_time')} AS arrival_s,
       {_TIME_SECONDS.format(c='departure_time')} AS departure_s
FROM stoptimes
WHERE (arrival_time IS NULL OR trim(arrival_time) = ''
       OR regexp_full_match(arrival_time, '([0-9]{{1,2}}):([0-5][0-9]):([0-5][0-9])'))
  AND (departure_time IS NULL OR trim(departure_time) = ''
       OR regexp_full_match(departure_time, '([0-9]{{1,2}}):([0-5][0-9]):([0-5][0-9])'))
  AND regexp_full_match(stop_sequence, '[+-]?[0-9]+')
  AND TRY_CAST(stop_sequence AS INTEGER) IS NOT NULL
"""

STOP_SERVICE_SPAN_SQL = f"""
SELECT s.stop_id, t.service_id,
       min({_TIME_SECONDS.format(c='s.arrival_time')}) AS first_arrival_s,
       max({_TIME_SECONDS.format(c='s.departure_time')}) AS last_departure_s,
       count(*) AS calls
FROM stoptimes s JOIN trips t ON s.trip_id = t.trip_id
GROUP BY 1, 2
"""

ROUTE_STOP_COUNTS_SQL = """
SELECT t.route_id, count(DISTINCT s.stop_id) AS stops
FROM stoptimes s JOIN trips t ON s.trip_id = t.trip_id
GROUP BY 1
"""

SEGMENT_TRIPS_SQL = """
WITH c AS (SELECT DISTINCT trip_id, stop_id, TRY_CAST(stop_sequence AS INTEGER) AS seq
           FROM stoptimes WHERE TRY_CAST(stop_sequence AS INTEGER) IS NOT NULL)
SELECT a.stop_id AS from_stop, b.stop_id AS to_stop, count(DISTINCT a.trip_id) AS trips
FROM c a JOIN c b ON a.trip_id = b.trip_id AND b.seq = a.seq + 1
GROUP BY 1, 2
"""
