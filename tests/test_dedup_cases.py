"""Dedup and backfill semantics on one aircraft, W = 600 s."""

from __future__ import annotations

import pytest

from aerolake import jobs
from builders import T0, landed_table, track, write_folder

P = (12.345, 77.5, 30000, None)
Q = (12.4, 77.5, 30000, None)
P_FINE = (12.3454, 77.5, 30000, None)
P_NO_LON = (12.345, None, 30000, None)

CASES = {
    "dropped rows do not extend the window": ([(0, "A", P), (300, "A", P), (600, "A", P), (610, "A", P)], [(0, "A"), (610, "A")]),
    "return to an earlier position": ([(0, "A", P), (10, "A", Q), (20, "A", P)], [(0, "A"), (10, "A")]),
    "rounded versus raw": ([(0, "A", P_FINE), (10, "A", P_FINE), (20, "A", P)], [(0, "A"), (10, "A")]),
    "orphans are never dropped": ([(0, None, P), (10, None, P)], [(0, None), (10, None)]),
    "insert comes before fill": ([(0, None, P), (10, "A", P), (20, "A", P)], [(0, "A"), (10, "A")]),
    "a filled orphan suppresses later": ([(0, None, P), (10, "A", None), (20, "A", P)], [(0, "A")]),
    "fill bound is inclusive": ([(0, None, P), (1, None, Q), (601, "A", None)], [(0, None), (1, "A")]),
    "first callsign wins": ([(0, None, P), (10, "A", None), (20, "B", None)], [(0, "A")]),
    "no carry forward": ([(0, "A", P), (10, None, Q)], [(0, "A"), (10, None)]),
    "new callsign, same place": ([(0, "A", P), (10, "B", P)], [(0, "A"), (10, "B")]),
    "no longitude": ([(0, "A", P_NO_LON), (10, "A", P_NO_LON)], [(0, "A"), (10, "A")]),
    "either altitude matches": (
        [(0, "A", (12.345, 77.5, 30000, 30500)), (10, "A", (12.345, 77.5, 31000, 30500)), (20, "A", (12.345, 77.5, 31000, 31500))],
        [(0, "A"), (20, "A")],
    ),
}


@pytest.mark.parametrize("name", list(CASES))
def test_dedup_case(spark, tmp_path, name):
    rows, expected = CASES[name]
    folder = write_folder(tmp_path, landed_table(track(rows)))
    got = sorted(
        (int(r.time.timestamp()) - T0, r.flight) for r in jobs.position_history(spark, folder).collect()
    )
    assert got == sorted(expected)
