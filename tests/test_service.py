"""Timetable analysis against direct searches over the same tables."""

import math
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_root
from tidewater.plans import service
from tidewater.plans.transit import CALL_COLUMNS

FOLDERS = [os.path.join(data_root(), name) for name in ("sf0.001", "odd")]
NONE = object()


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def seconds(text):
    if text is None or not text.strip():
        return None
    found = re.fullmatch("([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])", text)
    return int(found[1]) * 3600 + int(found[2]) * 60 + int(found[3]) if found else NONE


def readable(rows):
    """(trip, stop, sequence, arrival, departure) of every row with valid times and sequence."""
    out = []
    for r in rows:
        arrival, departure = seconds(r["arrival_time"]), seconds(r["departure_time"])
        if arrival is not NONE and departure is not NONE and re.fullmatch("[+-]?[0-9]+", r["stop_sequence"] or ""):
            out.append((r["trip_id"], r["stop_id"], int(r["stop_sequence"]), arrival, departure))
    return out


def spans(calls):
    times = defaultdict(list)
    for trip, _, _, arrival, departure in calls:
        times[trip] += [t for t in (arrival, departure) if t is not None]
    return {trip: (min(held), max(held)) for trip, held in times.items() if held}


def rows_of(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_reachable_stops_against_label_search(spark, folder):
    trips = {t["trip_id"] for t in table(folder, "trips") if t["service_id"] == "WKDY"}
    calls = [c for c in set(readable(table(folder, "stoptimes"))) if c[0] in trips and None not in c[3:]]
    by_trip = defaultdict(list)
    for c in calls:
        by_trip[c[0]].append(c)
    start = min(s["stop_id"] for s in table(folder, "stops") if s["name_stop"] == "Central Interchange")
    rounds = [{start: 28800}]
    while len(rounds) < 2 or rounds[-1] != rounds[-2]:
        here, then = rounds[-1], dict(rounds[-1])
        for held in by_trip.values():
            for _, stop, place, _, leaves in held:
                if leaves >= here.get(stop, math.inf):
                    for _, other, later, arrives, _ in held:
                        if later > place and arrives >= leaves:
                            then[other] = min(then.get(other, math.inf), arrives)
        rounds.append(then)
    want = [(s, at, next(i for i, r in enumerate(rounds) if r.get(s) == at)) for s, at in rounds[-1].items()]
    assert rows_of(service.reachable_stops_from_tables(spark, folder)) == sorted(want, key=repr)
    assert len(want) > 1
    assert service.reachable_stops_from_tables(spark, folder, "no such stop").count() == 0


def test_fewest_buses_may_wait_at_a_later_arrival(spark):
    # Two quick buses reach B before the direct one, but all make the last bus to C.
    rows = [
        ("direct", "08:00:00", "A", 1), ("direct", "08:40:00", "B", 2), ("one", "08:01:00", "A", 1), ("one", "08:10:00", "X", 2),
        ("two", "08:10:00", "X", 1), ("two", "08:20:00", "B", 2), ("last", "09:00:00", "B", 1), ("last", "09:30:00", "C", 2),
        ("back", "09:30:00", "C", 1), ("back", "09:20:00", "D", 2),
    ]
    calls = spark.createDataFrame([(t, at, at, s, str(i)) for t, at, s, i in rows], ",".join(f"{c} string" for c in CALL_COLUMNS))
    trips = spark.createDataFrame([(t, "WKDY") for t in {r[0] for r in rows}], "trip_id string, service_id string")
    stops = spark.createDataFrame([("A", "Here")], "stop_id string, name_stop string")
    found = {r.stop_id: (r.arrival_s, r.buses) for r in service.reachable_stops(stops, calls, trips, "Here").collect()}
    assert found == {"A": (28800, 0), "X": (29400, 1), "B": (30000, 2), "C": (34200, 2)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_fleet_profile_against_every_second(spark, folder):
    services = {(t["trip_id"], t["service_id"]) for t in table(folder, "trips")}
    running = spans(readable(table(folder, "stoptimes")))
    busy = defaultdict(Counter)
    for trip, name in services:
        if trip in running:
            busy[name].update(range(running[trip][0], running[trip][1] + 1))
    best = {}
    for name, held in busy.items():
        for second, buses in sorted(held.items()):
            if buses > best.get((name, second // 3600), (0,))[0]:
                best[name, second // 3600] = buses, second
    want = sorted(((*k, *v) for k, v in best.items()), key=repr)
    assert rows_of(service.fleet_profile_from_tables(spark, folder)) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_stop_waits_against_sorted_departures(spark, folder):
    lines = defaultdict(set)
    for t in table(folder, "trips"):
        lines[t["trip_id"]].add((t["service_id"], t["route_id"]))
    leaving = defaultdict(list)
    for trip, stop, departure in {(c[0], c[1], c[4]) for c in readable(table(folder, "stoptimes")) if c[4] is not None}:
        for line in lines[trip]:
            leaving[*line, stop].append(departure)
    want = []
    for group, held in leaving.items():
        held.sort()
        waits = [(a - b, -b) for a, b in zip(held[1:], held)]
        longest, since = max(waits, default=(None, None))
        want.append((*group, len(held), longest, since and -since))
    assert rows_of(service.stop_waits_from_tables(spark, folder)) == sorted(want, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_timetable_check_against_row_by_row_search(spark, folder):
    raw = table(folder, "stoptimes")
    known = {t["trip_id"] for t in table(folder, "trips")}, {s["stop_id"] for s in table(folder, "stops")}
    want = Counter()
    for r in raw:
        want[r["trip_id"], "unreadable"] += not readable([r])
        want[r["trip_id"], "unknown_trip"] += r["trip_id"] not in known[0]
        want[r["trip_id"], "unknown_stop"] += r["stop_id"] not in known[1]
    for r, n in Counter(tuple(r[c] for c in CALL_COLUMNS) for r in raw).items():
        want[r[0], "repeated"] += n - 1
    by_trip = defaultdict(list)
    for c in readable(raw):
        by_trip[c[0]].append(c)
    for trip, held in by_trip.items():
        for _, _, place, arrival, departure in held:
            earlier = [t for c in held if c[2] < place for t in c[3:] if t is not None]
            late = arrival is not None and (arrival < max(earlier, default=-1) or departure is not None and departure < arrival)
            want[trip, "backward"] += late
    got = {(r.trip_id, r.problem): r.calls for r in service.timetable_check_from_tables(spark, folder).collect()}
    assert got == {k: n for k, n in want.items() if n}


@pytest.mark.parametrize("folder", FOLDERS)
def test_block_overlaps_against_all_pairs(spark, folder):
    running = spans(readable(table(folder, "stoptimes")))
    buses = defaultdict(set)
    for t in table(folder, "trips"):
        if t["block_id"] and t["trip_id"] in running:
            buses[t["service_id"], t["block_id"]].add((running[t["trip_id"]][0], t["trip_id"]))
    want = []
    for bus, held in buses.items():
        for one in held:
            for two in held:
                overlap = min(running[one[1]][1], running[two[1]][1]) - two[0]
                if one < two and overlap > 0:
                    want.append((*bus, one[1], two[1], overlap))
    assert rows_of(service.block_overlaps_from_tables(spark, folder)) == sorted(want, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_call_time_estimates_against_nearest_calls(spark, folder):
    by_trip, want = defaultdict(list), []
    for c in readable(table(folder, "stoptimes")):
        by_trip[c[0]].append(c)
    for held in by_trip.values():
        timed = [(c[2], c[3] if c[3] is not None else c[4], c[4] if c[4] is not None else c[3]) for c in held if c[3:] != (None, None)]
        for trip, stop, place, arrival, departure in held:
            if (arrival, departure) != (None, None):
                both = (arrival if arrival is not None else departure, departure if departure is not None else arrival)
                want.append((trip, stop, place, *both, "timetable"))
                continue
            before, after = [t for t in timed if t[0] < place], [t for t in timed if t[0] > place]
            guess = None
            if before and after:
                a, b = max(t[0] for t in before), min(t[0] for t in after)
                p, n = max(t[2] for t in before if t[0] == a), min(t[1] for t in after if t[0] == b)
                guess = p + (n - p) * (place - a) // (b - a) if n >= p else None
            want.append((trip, stop, place, guess, guess, "unknown" if guess is None else "estimated"))
    assert rows_of(service.call_time_estimates_from_tables(spark, folder)) == sorted(want, key=repr)


def test_walking_transfers_against_all_pairs(spark, sf0001):
    odd = [("a", "90", "0"), ("b", "89.9999", "180"), ("c", "0", " 180.0 "), ("d", "0.001", "-179.999"), ("e", "91", "0")]
    odd += [("f", "", "1"), ("g", "NaN", "1"), ("h", None, "1"), ("i", "1d", "1"), ("j", "0", "180")]
    held = [(s["stop_id"], s["lat"], s["lon"]) for s in table(sf0001, "stops")] + odd
    stops = spark.createDataFrame(held, "stop_id string, lat string, lon string")
    placed = []
    for name, *at in held:
        if all(re.fullmatch(r"\s*-?[0-9.]+\s*", x or "") for x in at) and abs(float(at[0])) <= 90:
            placed.append((name, *(math.radians(float(x)) for x in at)))
    for longest in (500.0, 5000.0):
        want = {}
        for one, lat1, lon1 in placed:
            for two, lat2, lon2 in placed:
                h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
                distance = 2 * 6_371_000 * math.asin(math.sqrt(h))
                if one != two and distance <= longest:
                    want[one, two] = distance
        got = {(r.from_stop_id, r.to_stop_id): r.distance_m for r in service.walking_transfers(stops, longest).collect()}
        assert got.keys() == want.keys() and len(want) > 4
        assert all(abs(got[k] - want[k]) < 1e-3 and got[k] == got[k[::-1]] for k in want)
