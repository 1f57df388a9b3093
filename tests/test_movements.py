"""Movements of aircraft against one pass over their sorted reports. All flights are made up."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import groupby, pairwise
from math import asin, cos, radians, sin, sqrt

import pytest

from aerolake.operators import movements

START = datetime(2024, 5, 1, 20)
TRACK = "hex string, time timestamp, flight string, feed string, alt_baro string, lat decimal(9,3), lon decimal(9,3)"


def made_up_track() -> list[tuple]:
    draw, rows = random.Random(5), []
    for aircraft in range(6):
        time, lat, lon = START, draw.uniform(-80, 80), 179.9
        for _ in range(160):
            time += timedelta(seconds=draw.choice([5, 10, 10, 200, 1800, 1801, 5000]))
            lat, lon = lat + draw.uniform(-0.02, 0.02), (lon + draw.choice([0.01, 0.01, 3]) + 180) % 360 - 180
            place = Decimal(str(round(lat, 3))), draw.choice([Decimal(str(round(lon, 3)))] * 6 + [None, Decimal(200)])
            rows.append((f"a{aircraft}", time, draw.choice(["DLH1", "DLH1", "KLM2", None]), draw.choice("xy"), draw.choice(["ground", "ground", "0", "3000", None]), *place))
    return [*rows, ("alone", START, "DLH1", "x", "ground", Decimal(95), Decimal(0))]


def km(a: tuple, b: tuple) -> float:
    lat_a, lon_a, lat_b, lon_b = (radians(x) for x in (*a[5:7], *b[5:7]))
    return 2 * 6371 * asin(min(1, sqrt(sin((lat_b - lat_a) / 2) ** 2 + cos(lat_a) * cos(lat_b) * sin((lon_b - lon_a) / 2) ** 2)))


def is_point(row: tuple) -> bool:
    return row[6] is not None and abs(row[5]) <= 90 and abs(row[6]) <= 180


def steps(rows: list[tuple]) -> list[tuple]:
    """Each row of an aircraft with the one before it."""
    return [pair for _, own in groupby(sorted(rows, key=lambda r: r[:2]), key=lambda r: r[0]) for pair in pairwise(own)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return made_up_track()


@pytest.fixture(scope="module")
def track(spark, rows):
    return spark.createDataFrame(rows, TRACK)


def test_takeoffs_and_landings(rows, track):
    expected = []
    for before, row in steps([r for r in rows if r[4] is not None]):
        lands = row[4] == "ground"
        if lands != (before[4] == "ground") and row[1] - before[1] <= timedelta(seconds=1800):
            place = row[5:7] if lands else before[5:7]
            expected.append((row[0], row[1], "landing" if lands else "takeoff", row[2], row[3], *place))
    found = sorted(map(tuple, movements.takeoffs_and_landings(track).collect()), key=lambda r: r[:2])
    assert found == expected and {r[2] for r in found} == {"takeoff", "landing"}


def test_implausible_moves(rows, track):
    expected = []
    for before, row in steps([r for r in rows if is_point(r)]):
        speed = km(before, row) / (row[1] - before[1]).total_seconds()
        if speed > 1:
            expected.append((row[0], row[1], row[3], before[1], before[3], km(before, row), speed))
    found = sorted(map(tuple, movements.implausible_moves(track).collect()))
    assert [r[:5] for r in found] == [r[:5] for r in expected] and len(found) > 20
    assert [x for r in found for x in r[5:]] == pytest.approx([x for r in expected for x in r[5:]])


def gaps(sightings: list[tuple]) -> list[tuple]:
    """Gaps of one aircraft and feed from its sorted (time, has_position)."""
    stays: list[list[tuple]] = []
    for sighting in sightings:
        if not stays or sighting[0] - stays[-1][-1][0] > timedelta(seconds=30):
            stays.append([])
        stays[-1].append(sighting)
    found = []
    for stay in stays:
        ends = sorted({0, len(stay) - 1, *(i for i, (_, positioned) in enumerate(stay) if positioned)})
        for a, b in pairwise(ends):
            seconds = (stay[b][0] - stay[a][0]).total_seconds()
            if seconds > 30:
                found.append((stay[a][0], stay[b][0], int(seconds), sum(not positioned for _, positioned in stay[a : b + 1])))
    return found


def test_position_gaps(spark):
    draw, rows, expected = random.Random(8), [], []
    for feed, aircraft, share in [("x", "a1", 0.1), ("x", "a2", 0.5), ("y", "a1", 0.0), ("z", "a9", 1.0)]:
        time, own = START, []
        for _ in range(1500):
            time += timedelta(seconds=draw.choice([10] * 12 + [30, 31]))
            own.append((time, draw.random() < share))
        rows += [(feed, aircraft, *sighting) for sighting in own]
        expected += [(feed, aircraft, *gap) for gap in gaps(own)]
    repeated = [(*row[:3], False) for row in rows[:50]]
    found = movements.position_gaps(spark.createDataFrame(rows + repeated, "feed string, hex string, time timestamp, has_position boolean"))
    assert sorted(map(tuple, found.collect())) == sorted(expected) and len(expected) > 100


def test_flight_log(spark, rows, track):
    trips = []
    for aircraft in ("a0", "a1", "a2"):
        for flight in ("DLH1", "KLM2"):
            times = sorted(r[1] for r in rows if r[0] == aircraft and r[2] == flight)
            trips += [(flight, aircraft, times[0], times[15]), (flight, aircraft, times[16], times[16]), (flight, aircraft, times[18], times[-2])]
    trips.append(("NONE", "a7", START, START + timedelta(hours=30)))
    aircraft = spark.createDataFrame([("a0", "D-A", "Model", None)], "hex string, registration string, model string, operator string")
    log = movements.flight_log(spark.createDataFrame(trips, "flight string, hex string, session_start timestamp, session_end timestamp"), track, aircraft)
    found = {tuple(r)[:4]: r for r in log.collect()}
    assert len(found) == log.count() == len(trips)
    for trip in trips:
        own = sorted((r for r in rows if (r[2], r[0]) == trip[:2] and trip[2] <= r[1] <= trip[3]), key=lambda r: r[1])
        row, heights = found[trip], [int(r[4]) for r in own if r[4] not in (None, "ground")]
        assert (row.day, row.registration) == (trip[2].date(), "D-A" if trip[1] == "a0" else None)
        assert (row.positions, row.max_alt) == (len(own), max(heights, default=None))
        assert row.km == pytest.approx(sum(km(a, b) for a, b in pairwise(filter(is_point, own))))
