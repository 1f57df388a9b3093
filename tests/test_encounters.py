"""Encounters and shared moments against all pairs of reports. All flights are made up."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import combinations, groupby
from math import acos, cos, radians, sin

from aerolake.operators import encounters

SCHEMA = "feed string, time timestamp, hex string, lat decimal(18,9), lon decimal(18,9), alt_baro string"
START = datetime(2024, 5, 1)


def made_up_reports() -> list[tuple]:
    draw, rows = random.Random(11), []
    for lat, lon in [(50, 8), (0, 180), (-16.5, -179.98), (89.97, 10), (-90, 0), (60.2, 0.01)]:
        for aircraft in range(7):
            for step in range(25):
                spread = 0.12 if abs(lat) < 80 else 60  # all meridians meet at the poles
                here = min(90.0, max(-90.0, lat + draw.uniform(-0.1, 0.1))), lon + draw.uniform(-spread, spread)
                here = here[0], (here[1] + 180) % 360 - 180
                height = draw.choice(["3000", "3000", "3999", "4000", "ground", None, "2500.5"])
                time = START + timedelta(seconds=draw.choice([20, 30, 61]) * step)
                rows.append((draw.choice("xyz"), time, f"a{aircraft}", round(here[0], 6), round(here[1], 6), height))
    odd = [("x", START, "a0", 91.0, 0.0, "3000"), ("x", START, "a1", 91.0, 0.0, "3000"), ("x", START, "a2", 50.0, None, "3000"), ("x", START, "a3", 5.0, 200.0, "3000")]
    return rows + rows[:40] + odd


def height(text: str | None) -> float | None:
    return None if text in (None, "ground") else float(text)


def km(a: tuple, b: tuple) -> float:
    place = lambda r: (cos(radians(r[3])) * cos(radians(r[4])), cos(radians(r[3])) * sin(radians(r[4])), sin(radians(r[3])))
    return 6371 * acos(min(1.0, sum(x * y for x, y in zip(place(a), place(b), strict=True))))


def test_encounters_equal_all_pairs(spark):
    rows = made_up_reports()
    usable = [r for r in rows if r[4] is not None and abs(r[3]) <= 90 and abs(r[4]) <= 180 and height(r[5]) is not None]
    close: dict[tuple, float] = {}
    for _, moment in groupby(sorted(usable, key=lambda r: r[1]), key=lambda r: r[1]):
        for a, b in combinations(moment, 2):
            if a[2] != b[2] and abs(height(a[5]) - height(b[5])) < 1000 and km(a, b) < 9.26:
                key = (*sorted((a[2], b[2])), a[1])
                close[key] = min(close.get(key, 99), km(a, b))
    expected: list[list] = []
    for a, b, time in sorted(close):
        last = expected[-1] if expected else None
        if last and last[:2] == [a, b] and time - last[3] <= timedelta(seconds=60):
            last[3:] = [time, last[4] + 1, min(last[5], close[a, b, time])]
        else:
            expected.append([a, b, time, time, 1, close[a, b, time]])
    found = sorted(map(list, encounters.close_encounters(spark.createDataFrame(decimals(rows), SCHEMA)).collect()))
    assert [r[:5] for r in found] == [r[:5] for r in expected]
    assert all(abs(a[5] - b[5]) < 1e-3 for a, b in zip(found, expected, strict=True))
    assert any(r[4] > 2 for r in found) and len(found) > 50


def decimals(rows: list[tuple]) -> list[tuple]:
    return [tuple(Decimal(str(x)) if isinstance(x, float) else x for x in row) for row in rows]


def test_feed_overlap_equals_all_pairs(spark):
    rows = made_up_reports()
    seen = {feed: {(r[2], r[1]) for r in rows if r[0] == feed} for feed in "xyz"}
    seen["lone"] = {("b1", START)}
    rows.append(("lone", START, "b1", 1.0, 1.0, None))
    both = lambda a, b: len(seen[a] & seen[b])
    expected = [(a, b, both(a, b), len(seen[a]), len(seen[b]), both(a, b) / len(seen[a] | seen[b])) for a, b in combinations(sorted(seen), 2) if both(a, b)]
    assert sorted(map(tuple, encounters.feed_overlap(spark.createDataFrame(decimals(rows), SCHEMA)).collect())) == expected
