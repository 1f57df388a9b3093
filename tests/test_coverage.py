"""Sectors and distances of made-up positions around made-up receivers."""

from __future__ import annotations

import pytest

from aerolake.operators.coverage import receiver_coverage

DEGREE_KM = 6371 * 3.141592653589793 / 180


def test_receiver_coverage(spark):
    receivers = [("x", 0.0, 179.5), ("pole", 90.0, 0.0), ("off", 91.0, 0.0), ("lost", None, None), ("idle", 1.0, 1.0)]
    positions = [
        ("x", "a1", 1.0, 179.5), ("x", "a1", 2.0, 179.5), ("x", "a2", 0.0, 179.5),  # north, and at the receiver
        ("x", "a1", 0.0, -179.5), ("x", "a1", 0.0, 178.5), ("x", "a3", -1.0, 179.5),  # east over the date line, west, south
        ("x", "a1", 1.0, None), ("x", "a1", 95.0, 0.0), ("pole", "a1", 80.0, 55.0),
        ("off", "a1", 1.0, 1.0), ("lost", "a1", 1.0, 1.0), ("unknown", "a1", 1.0, 1.0),
    ]
    found = receiver_coverage(
        spark.createDataFrame(positions, "feed string, hex string, lat double, lon double"),
        spark.createDataFrame(receivers, "feed string, lat double, lon double"),
    )
    rows = {(r.feed, r.sector): (r.positions, r.aircraft, round(r.max_km / DEGREE_KM, 6)) for r in found.collect()}
    assert rows == {("x", 0): (3, 2, 2), ("x", 9): (1, 1, 1), ("x", 18): (1, 1, 1), ("x", 27): (1, 1, 1), ("pole", 12): (1, 1, pytest.approx(10))}
