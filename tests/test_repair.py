"""Repairing stored tables that repeated loads left behind. All rows are made up."""

from __future__ import annotations

from datetime import datetime

from aerolake import jobs
from aerolake.sources.tables import read_table, table_path

SEEN = "first_seen timestamp, last_seen timestamp"
AIRCRAFT = f"hex string, {SEEN}, registration string, type string, model string, operator string, comments string"


def at(minute: int) -> datetime:
    return datetime(2024, 5, 1, 23, minute)


def store(spark, folder) -> None:
    positions = [
        ("x", at(1), "a1", "DLH1", 100),
        ("x", at(2), "a1", None, 100), ("x", at(2), "a1", "DLH1", 100), ("x", at(2), "a1", "DLH1", 100),
        ("x", at(3), "a1", "DLH1", None), ("x", at(3), "a1", "DLH1", None),
        ("x", at(4), "a1", "DLH1", None), ("x", at(4), "a1", "DLH1", 100),
        ("x", at(5), "a1", "DLH1", 100), ("x", at(5), "a1", "DLH2", 100), ("x", at(5), "a1", None, 100),
        ("y", at(5), "a1", None, 100), ("y", at(5), "a1", None, 100),
        ("x", at(6), "lost", None, 7),
        ("x", at(7), "torn", None, 7), ("x", at(7), "torn", None, 8),
        ("x", at(8), "A1", None, 7),
    ]
    flights = [("DLH1", "a1", at(1), at(2)), ("DLH1", "a1", at(0), at(1)), ("KLM2", "lost", at(9), at(10)), ("KLM3", "flown", at(3), at(4))]
    tables = {
        "stored_positions": (positions, "feed string, time timestamp, hex string, flight string, alt_geom int"),
        "known_flights": (flights, f"flight string, hex string, {SEEN}"),
        "known_aircraft": ([("a1", at(0), at(9), "D-A", None, None, None, None)], AIRCRAFT),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(table_path(folder, name))


def contents(spark, folder) -> dict[str, list]:
    names = ("stored_positions", "known_flights", "known_aircraft")
    return {name: sorted(map(str, read_table(spark, folder, name).collect())) for name in names}


def test_repair(spark, tmp_path):
    folder, once, twice = (str(tmp_path / name) for name in ("stored", "once", "twice"))
    store(spark, folder)
    assert sorted(map(tuple, jobs.repair_stored_tables(spark, folder, once).collect()), key=str) == sorted([
        ("x", at(1), "a1", "DLH1", 1, "single", False),
        ("x", at(2), "a1", "DLH1", 3, "merged", False),
        ("x", at(3), "a1", "DLH1", 2, "merged", False),
        ("x", at(4), "a1", None, 2, "conflict", False),
        ("x", at(5), "a1", None, 3, "conflict", False),
        ("y", at(5), "a1", None, 2, "merged", False),
        ("x", at(6), "lost", None, 1, "single", True),
        ("x", at(7), "torn", None, 2, "conflict", False),
        ("x", at(8), "A1", None, 1, "single", True),
    ], key=str)
    assert read_table(spark, once, "quarantined_positions").count() == 7
    aircraft = {row.hex: (row.first_seen, row.last_seen, row.registration) for row in read_table(spark, once, "known_aircraft").collect()}
    assert aircraft == {"a1": (at(0), at(9), "D-A"), "lost": (at(6), at(10), None), "flown": (at(3), at(4), None), "A1": (at(8), at(8), None)}

    assert jobs.key_violations(spark, folder).count() == 7 and jobs.reference_violations(spark, folder).count() == 5
    assert jobs.key_violations(spark, once).isEmpty() and jobs.reference_violations(spark, once).isEmpty()
    again = jobs.repair_stored_tables(spark, once, twice).collect()
    assert len(again) == 6 and {(row.copies, row.outcome, row.aircraft_added) for row in again} == {(1, "single", False)}
    assert read_table(spark, twice, "quarantined_positions").isEmpty() and contents(spark, once) == contents(spark, twice)
