"""Timetable analysis: journeys, buses needed, waits, and faults to mend before publishing.

All functions take the raw feed (``stoptimes``, ``trips``, ``stops``) and read times and sequence
numbers as ``transit.stage_calls`` does.  Times are seconds after midnight and run past 86400 for
late trips; as hours have two digits, a service has at most 360,000 different seconds, however
many calls there are.  Counting by second first therefore keeps every later window small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.timetable import parse_hms
from tidewater.operators.relational import bounded_broadcast
from tidewater.plans.transit import CALL_COLUMNS, DEFAULT_STOP_NAME, resolve_stop, stage_calls, typed_calls
from tidewater.sources.tables import read_table
from tidewater.workspace import checkpoint_root

DEFAULT_START = "08:00:00"
DEFAULT_SERVICE = "WKDY"
EARTH_RADIUS_M = 6_371_000.0
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _calls(stoptimes: DataFrame) -> DataFrame:
    return typed_calls(stage_calls(stoptimes))


def _hour(second: str) -> Column:
    return F.floor(F.col(second) / 3600).cast("int")


def trip_spans(stoptimes: DataFrame) -> DataFrame:
    """(trip_id, start_s, end_s): first and last time of every trip that has any."""
    spans = _calls(stoptimes).groupBy("trip_id").agg(
        F.min(F.least("arrival_s", "departure_s")).alias("start_s"), F.max(F.greatest("arrival_s", "departure_s")).alias("end_s")
    )
    return spans.where("start_s is not null")


def reachable_stops(
    stops: DataFrame, stoptimes: DataFrame, trips: DataFrame,
    name: str = DEFAULT_STOP_NAME, start: str = DEFAULT_START, service_id: str = DEFAULT_SERVICE,
) -> DataFrame:
    """(stop_id, arrival_s, buses): earliest arrival at every stop reachable from the named one.

    Round k finds the arrivals possible with one bus more than round k - 1, boarding only at the
    stops that the last round improved, until no stop improves.  ``buses`` is thus the fewest
    that allow the earliest arrival.  In each round a trip can be left at a call if some earlier
    call of it was boarded at or before that time.
    """
    checkpoint_root(stops.sparkSession)
    running = trips.where(F.col("service_id") == service_id).select("trip_id")
    calls = (
        _calls(stoptimes).where("arrival_s is not null and departure_s is not null")
        .join(running, "trip_id", "left_semi").distinct().repartition("trip_id").checkpoint()
    )
    begin = F.lit(parse_hms(start)).alias("arrival_s")
    best = resolve_stop(stops, name).where("stop_id is not null").select("stop_id", begin, F.lit(0).alias("buses")).checkpoint()
    improved, buses = best, 0
    before = Window.partitionBy("trip_id").orderBy("stop_sequence").rangeBetween(Window.unboundedPreceding, -1)
    while not improved.isEmpty():
        buses += 1
        riders = bounded_broadcast(improved.select("stop_id", F.col("arrival_s").alias("here_s")))
        boarded = F.when(F.col("departure_s") >= F.col("here_s"), F.col("departure_s"))
        rides = calls.join(riders, "stop_id", "left").withColumn("boarded_s", F.min(boarded).over(before))
        found = rides.where("arrival_s >= boarded_s").groupBy("stop_id").agg(F.min("arrival_s").alias("arrival_s"))
        known = best.select("stop_id", F.col("arrival_s").alias("known_s"))
        improved = found.join(known, "stop_id", "left").where("known_s is null or arrival_s < known_s").select(
            "stop_id", "arrival_s", F.lit(buses).alias("buses")
        ).checkpoint()
        best = best.join(improved, "stop_id", "left_anti").union(improved).checkpoint()
    return best


def fleet_profile(stoptimes: DataFrame, trips: DataFrame) -> DataFrame:
    """(service_id, hour, peak_buses, peak_s): most trips under way at once in each hour.

    Each trip adds one at its first second and takes it away after its last.  The trips under way
    when an hour begins come from the sums of the hours before it.
    """
    runs = trip_spans(stoptimes).join(trips.select("trip_id", "service_id").distinct(), "trip_id")
    changes = runs.select("service_id", F.inline(F.array(
        F.struct(F.col("start_s").alias("second"), F.lit(1).alias("change")),
        F.struct((F.col("end_s") + 1).alias("second"), F.lit(-1).alias("change")),
    )))
    changes = changes.groupBy("service_id", "second").agg(F.sum("change").alias("change"))
    hour = _hour("second")
    # An hour's first second counts even if no trip begins or ends in it.
    hours = changes.groupBy("service_id").agg(F.min(hour).alias("low"), F.max(hour).alias("high")).select(
        "service_id", F.explode(F.expr("sequence(low * 3600, high * 3600, 3600)")).alias("second"), F.lit(0).cast("long").alias("change")
    )
    changes = changes.union(hours).groupBy("service_id", "second").agg(F.sum("change").alias("change")).withColumn("hour", hour)
    earlier = Window.partitionBy("service_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    at_start = changes.groupBy("service_id", "hour").agg(F.sum("change").alias("net")).select(
        "service_id", "hour", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("at_start")
    )
    within = Window.partitionBy("service_id", "hour").orderBy("second")
    under_way = changes.withColumn("so_far", F.sum("change").over(within)).join(at_start, ["service_id", "hour"])
    peak = F.max(F.struct((F.col("at_start") + F.col("so_far")).alias("buses"), (-F.col("second")).alias("less"))).alias("peak")
    return under_way.groupBy("service_id", "hour").agg(peak).where("peak.buses > 0").select(
        "service_id", "hour", F.col("peak.buses").alias("peak_buses"), (-F.col("peak.less")).cast("int").alias("peak_s")
    )


def stop_waits(stoptimes: DataFrame, trips: DataFrame) -> DataFrame:
    """(service_id, route_id, stop_id, departures, longest_wait_s, wait_from_s).

    Departures in the same second are counted together, so that a busy stop has no more rows to
    sort than seconds.
    """
    leaving = _calls(stoptimes).where("departure_s is not null").select("trip_id", "stop_id", "departure_s").distinct()
    group = ["service_id", "route_id", "stop_id"]
    each = leaving.join(trips.select("trip_id", "service_id", "route_id").distinct(), "trip_id").groupBy(*group, "departure_s").agg(
        F.count(F.lit(1)).alias("n")
    )
    last = F.lag("departure_s").over(Window.partitionBy(*group).orderBy("departure_s"))
    wait = F.struct((F.col("departure_s") - F.col("last_s")).alias("wait"), (-F.col("last_s")).alias("less"))
    found = each.withColumn("last_s", last).groupBy(*group).agg(
        F.sum("n").alias("departures"), F.max(F.when(F.col("last_s").isNotNull(), wait)).alias("x"), F.min("departure_s").alias("first_s")
    )
    several = F.col("departures") > 1
    return found.select(
        *group, "departures", F.when(several, F.coalesce("x.wait", F.lit(0))).alias("longest_wait_s"),
        F.when(several, F.coalesce(-F.col("x.less"), "first_s")).alias("wait_from_s"),
    )


def timetable_check(stoptimes: DataFrame, trips: DataFrame, stops: DataFrame) -> DataFrame:
    """(trip_id, problem, calls): calls to mend, by trip and kind of problem.

    Problems are ``unreadable`` times or sequence numbers, an ``unknown_trip`` or ``unknown_stop``,
    ``repeated`` rows, and calls that run ``backward`` in time.  Equal rows are counted first, so
    that a feed loaded many times sorts no more rows per trip than once.
    """
    typed = ["stop_sequence_int", "arrival_s", "departure_s", "outcome"]
    rows = stage_calls(stoptimes).groupBy(*CALL_COLUMNS, *typed).agg(F.count(F.lit(1)).alias("n"))
    loaded = F.col("outcome") == "loaded"
    before = Window.partitionBy("trip_id").orderBy("stop_sequence_int").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("latest_s", F.max(F.when(loaded, F.greatest("arrival_s", "departure_s"))).over(before))
    known_trips = trips.select("trip_id", F.lit(True).alias("known_trip")).distinct()
    known_stops = stops.select("stop_id", F.lit(True).alias("known_stop")).distinct()
    backward = (F.col("departure_s") < F.col("arrival_s")) | (F.col("arrival_s") < F.col("latest_s"))
    n = F.col("n")
    problems = {
        "unreadable": F.when(~loaded, n), "unknown_trip": F.when(F.col("known_trip").isNull(), n),
        "unknown_stop": F.when(F.col("known_stop").isNull(), n), "repeated": n - 1, "backward": F.when(loaded & backward, n),
    }
    each = rows.join(known_trips, "trip_id", "left").join(known_stops, "stop_id", "left").select(
        "trip_id", F.inline(F.array(*[F.struct(F.lit(k).alias("problem"), v.alias("n")) for k, v in problems.items()]))
    )
    return each.where("n > 0").groupBy("trip_id", "problem").agg(F.sum("n").alias("calls"))


def block_overlaps(stoptimes: DataFrame, trips: DataFrame) -> DataFrame:
    """(service_id, block_id, first_trip_id, second_trip_id, overlap_s): one bus in two places.

    Trips of a block meet only in the hours they share, and each pair counts in the hour in which
    the later one starts.
    """
    buses = trips.where("block_id != ''").select("trip_id", "service_id", "block_id").distinct()
    runs = trip_spans(stoptimes).join(buses, "trip_id").withColumn("hour", F.explode(F.sequence(_hour("start_s"), _hour("end_s"))))
    one, two = (runs.select("service_id", "block_id", "hour", *[F.col(c).alias(f"{c}{i}") for c in ("trip_id", "start_s", "end_s")]) for i in (1, 2))
    overlap = F.least("end_s1", "end_s2") - F.col("start_s2")
    first = F.struct("start_s1", "trip_id1") < F.struct("start_s2", "trip_id2")
    both = one.join(two, ["service_id", "block_id", "hour"]).where(first & (F.col("hour") == _hour("start_s2")) & (overlap > 0))
    return both.select(
        "service_id", "block_id", F.col("trip_id1").alias("first_trip_id"), F.col("trip_id2").alias("second_trip_id"), overlap.alias("overlap_s")
    )


def call_time_estimates(stoptimes: DataFrame) -> DataFrame:
    """Every readable call with its times, and ``source``: timetable, estimated or unknown.

    A call without times gets them in proportion to its place between the nearest calls of its
    trip that have some.
    """
    arrival, departure = F.coalesce("arrival_s", "departure_s"), F.coalesce("departure_s", "arrival_s")
    calls = _calls(stoptimes).withColumns({"arrival_s": arrival, "departure_s": departure})
    places = calls.groupBy("trip_id", "stop_sequence").agg(F.max("departure_s").alias("last_s"), F.min("arrival_s").alias("first_s"))
    timed = F.when(F.col("last_s").isNotNull(), F.struct("stop_sequence", "last_s", "first_s"))
    order = Window.partitionBy("trip_id").orderBy("stop_sequence")
    places = places.select(
        "trip_id", "stop_sequence",
        F.last(timed, True).over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("a"),
        F.first(timed, True).over(order.rowsBetween(1, Window.unboundedFollowing)).alias("b"),
    )
    guess = F.expr(
        "cast(a.last_s + (b.first_s - a.last_s) * (cast(stop_sequence as bigint) - a.stop_sequence)"
        " div (cast(b.stop_sequence as bigint) - a.stop_sequence) as int)"
    )
    estimate = F.when(F.col("b.first_s") >= F.col("a.last_s"), guess)
    given = F.col("arrival_s").isNotNull()
    source = F.when(given, "timetable").when(estimate.isNotNull(), "estimated").otherwise("unknown")
    return calls.join(places, ["trip_id", "stop_sequence"]).select(
        "trip_id", "stop_id", "stop_sequence", F.coalesce("arrival_s", estimate).alias("arrival_s"),
        F.coalesce("departure_s", estimate).alias("departure_s"), source.alias("source"),
    )


def _degrees(column: str, most: int) -> Column:
    text = F.regexp_replace(column, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    value = F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
    return F.when(F.abs(value) <= most, F.radians(value))


def walking_transfers(stops: DataFrame, longest_m: float = 500.0) -> DataFrame:
    """(from_stop_id, to_stop_id, distance_m) of stops at most ``longest_m`` apart on foot.

    Stops are points in space, sorted into cubes as wide as the longest walk, so that each one
    meets only those in its own and the neighbouring cubes, at the poles and the date line too.
    """
    lat, lon = _degrees("lat", 90), _degrees("lon", 180)
    around = F.cos("lat") * EARTH_RADIUS_M
    axes = {"x": around * F.cos("lon"), "y": around * F.sin("lon"), "z": F.sin("lat") * EARTH_RADIUS_M}
    placed = stops.select("stop_id", lat.alias("lat"), lon.alias("lon")).where("lat is not null and lon is not null")
    placed = placed.select("stop_id", *[v.alias(k) for k, v in axes.items()]).distinct()
    width = max(longest_m, 1.0)
    cubes = [F.floor(F.col(c) / width).alias(f"cube_{c}") for c in axes]
    here = placed.select("*", *cubes)
    near = here.select(F.col("stop_id").alias("to_stop_id"), *[F.col(c).alias(f"to_{c}") for c in axes], *[f"cube_{c}" for c in axes])
    for c in axes:
        near = near.withColumn(f"cube_{c}", F.explode(F.array(*[F.col(f"cube_{c}") + i for i in (-1, 0, 1)])))
    straight = F.sqrt(sum((F.pow(F.col(c) - F.col(f"to_{c}"), 2) for c in axes), F.lit(0.0)))
    along = 2 * EARTH_RADIUS_M * F.asin(F.least(straight / (2 * EARTH_RADIUS_M), F.lit(1.0)))
    pairs = here.join(near, [f"cube_{c}" for c in axes]).where("stop_id != to_stop_id")
    return pairs.select(F.col("stop_id").alias("from_stop_id"), "to_stop_id", along.alias("distance_m")).where(F.col("distance_m") <= longest_m)


# ---------------------------------------------------------------------------------
# Queries on a data folder
# ---------------------------------------------------------------------------------


def _tables(spark, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in names]


def reachable_stops_from_tables(spark, root, name=DEFAULT_STOP_NAME, start=DEFAULT_START, service_id=DEFAULT_SERVICE) -> DataFrame:
    return reachable_stops(*_tables(spark, root, "stops", "stoptimes", "trips"), name, start, service_id)


def fleet_profile_from_tables(spark, root) -> DataFrame:
    return fleet_profile(*_tables(spark, root, "stoptimes", "trips"))


def stop_waits_from_tables(spark, root) -> DataFrame:
    return stop_waits(*_tables(spark, root, "stoptimes", "trips"))


def timetable_check_from_tables(spark, root) -> DataFrame:
    return timetable_check(*_tables(spark, root, "stoptimes", "trips", "stops"))


def block_overlaps_from_tables(spark, root) -> DataFrame:
    return block_overlaps(*_tables(spark, root, "stoptimes", "trips"))


def call_time_estimates_from_tables(spark, root) -> DataFrame:
    return call_time_estimates(*_tables(spark, root, "stoptimes"))


def walking_transfers_from_tables(spark, root, longest_m: float = 500.0) -> DataFrame:
    return walking_transfers(*_tables(spark, root, "stops"), longest_m)
