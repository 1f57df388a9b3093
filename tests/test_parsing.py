"""Validation, time and load-decision rules on hand-built documents (made-up values)."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from aerolake import jobs
from aerolake.functions.fields import _numbers_plainly_fit, element_violations, has_violation
from aerolake.schema import ELEMENT_TEXT_KEYS
from aerolake.sources import landed
from builders import T0, landed_table, snapshot, write_folder


def _ledger(spark, tmp_path, docs):
    folder = write_folder(tmp_path, landed_table(docs))
    return {r.landing_id: (r.status, r.reason) for r in jobs.ingest_snapshot_ledger(spark, folder).select("landing_id", "status", "reason").collect()}


def test_lax_json_forms(spark, tmp_path):
    docs = [
        ("rx1", "{'now': %d, 'aircraft': [{'hex': 'a00001', 'modea': True, 'x': None}]}" % T0),
        ("rx1", '{"now": %d, "aircraft": [{"hex": "a00002"' % (T0 + 1)),
        ("rx1", '[{"now": %d}]' % (T0 + 2)),
        ("rx1", '{"now": %d} trailing' % (T0 + 3)),
        ("rx1", '  {"now": %d, "aircraft": []}  \n' % (T0 + 4)),
        ("rx1", '{"now": "%d"}' % (T0 + 5)),
        ("rx1", '{"messages": 3}'),
        ("rx1", snapshot(T0 + 4, [])),
        ("rx1", '{"now": %d, "note": "True words stay"}' % (T0 + 6)),
        ("rx1", '{"now": NaN}'),
    ]
    got = _ledger(spark, tmp_path, docs)
    assert got == {
        1: ("DONE", None),
        2: ("REJECTED", "invalid"),
        3: ("REJECTED", "invalid"),
        4: ("REJECTED", "invalid"),
        5: ("DONE", None),
        6: ("REJECTED", "no_time"),
        7: ("REJECTED", "no_time"),
        8: ("REJECTED", "duplicate"),
        9: ("DONE", None),
        10: ("REJECTED", "invalid"),
    }


def test_python_escapes_and_repeated_keys(spark, tmp_path):
    aircraft = {"hex": "a00001", "flight": "A\xa0\xad'\"\\x41", "lat": 1.0, "alt_baro": 5}
    docs = [
        ("rx1", repr({"now": T0, "aircraft": [aircraft], "ok": True})),
        ("rx2", '{"now": 5, "now": %d, "aircraft": [{"hex": "~1", "hex": "a00002", "flight": "B"}]}' % T0),
        ("rx3", r'{"now": %d, "note": "\q"}' % T0),
        ("rx4", r"{'now': %d, 'note': '\xg0'}" % T0),
    ]
    folder = write_folder(tmp_path, landed_table(docs))
    assert {r.landing_id: r.valid for r in jobs.validate_json(spark, folder).collect()} == {1: True, 2: True, 3: False, 4: False}
    assert {(r.hex, r.flight) for r in jobs.with_callsign(spark, folder).collect()} == {("a00001", aircraft["flight"]), ("a00002", "B")}
    assert {r.landing_id: int(r.time.timestamp()) for r in jobs.snapshot_time(spark, folder).collect() if r.time} == {1: T0, 2: T0}


def test_snapshot_time_rounds_half_away_from_zero(spark, tmp_path):
    folder = write_folder(tmp_path, landed_table([("rx1", json.dumps({"now": T0 + 0.5})), ("rx2", json.dumps({"now": T0 + 0.49}))]))
    got = {r.landing_id: int(r.time.timestamp()) for r in jobs.snapshot_time(spark, folder).collect()}
    assert got == {1: T0 + 1, 2: T0}


def test_times_far_ahead_are_loaded(spark, tmp_path):
    # Milliseconds sent as seconds: a made-up clock error, not a missing time.
    got = _ledger(spark, tmp_path, [("rx1", snapshot(T0 * 1000, [])), ("rx1", snapshot(10**15, []))])
    assert got == {1: ("DONE", None), 2: ("REJECTED", "no_time")}


def test_text_that_is_no_number(spark, tmp_path):
    values = {"gs": "450f", "track": "NaN", "rc": "1e9", "nic": " 7 "}
    folder = write_folder(tmp_path, landed_table([("rx1", snapshot(T0, [{"hex": "a00001", "lat": 1.0, "alt_baro": 100, **values}]))]))
    got = {r.field: r.reason for r in jobs.value_violations(spark, folder).collect()}
    assert got == {"gs": "not_numeric", "track": "not_numeric", "rc": "out_of_range"}


def test_bad_values_fail_the_whole_snapshot(spark, tmp_path):
    pos = {"lat": 1.0, "alt_baro": 100}
    docs = [
        ("rx1", snapshot(T0, [{"hex": "a00001", **pos, "rc": 10000}])),
        ("rx1", snapshot(T0 + 1, [{"hex": "a00001", **pos, "gs": "fast"}])),
        ("rx1", snapshot(T0 + 2, [{"hex": "a00001"}, {"hex": "a00001"}])),
        ("rx1", snapshot(T0 + 3, [{"hex": "a00001", "flight": "X" * 16}])),
        ("rx1", snapshot(T0 + 4, [{"hex": "a0001"}])),
        ("rx1", snapshot(T0 + 5, [{"hex": "a00001", "gs": "fast"}, {"hex": "~a00002", "rc": 10000, **pos}])),
    ]
    got = _ledger(spark, tmp_path, docs)
    assert [got[i][0] for i in range(1, 7)] == ["FAILED"] * 5 + ["DONE"]


def test_typed_fields(spark, tmp_path):
    e = {"hex": "a00001", "flight": "TST1A   ", "alt_baro": 35000, "alt_geom": 35650, "gs": 451.26, "squawk": "0420",
         "lat": 12.345678, "lon": 77.5, "nav_modes": ["autopilot", "vnav", None, "a", "b", "c", "d"], "modea": False,
         "mlat": [], "rssi": -21.45}
    folder = write_folder(tmp_path, landed_table([("rx1", snapshot(T0, [e]))]))
    r = jobs.project_status(spark, folder).collect()[0]
    assert (r.flight, r.gs, r.squawk, r.lat, r.alt_geom) == ("TST1A", __import__("decimal").Decimal("451.3"), 420, __import__("decimal").Decimal("12.346"), 35650)
    assert (r.nav_modes, r.mode_a, r.mode_c, r.mlat, str(r.rssi)) == ("autopilot vnav  a b c", 1, 0, 0, "-21.5")


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_bodies_are_parsed_once(spark, tmp_path):
    folder = write_folder(tmp_path, landed_table([("rx1", snapshot(T0, [{"hex": "a00001", "flight": "DLH1", "lat": 50, "lon": 8, "alt_baro": 100}]))]))
    for job in (jobs.position_history, jobs.unfilled_orphans, jobs.project_status, jobs.time_slice, jobs.expire_stage, jobs.rebuild_late_positions):
        # The plan reads parsed files, so no branch of it parses bodies again.
        assert "from_json" not in _plan(job(spark, folder)), job.__name__


def test_a_quick_check_agrees_with_the_listed_violations(spark):
    values = ["1", "-1", "99999", "99999.96", "999999", "1e3", "x", "", "1.", ".5", "-0.0", " 7 ", "12345678901234567890", None]
    keys = [*ELEMENT_TEXT_KEYS, "nav_modes"]
    types = ", ".join(f"`{k}`: " + ("array<string>" if k == "nav_modes" else "string") for k in keys)
    rows = [(tuple(v if k == key else None for k in keys),) for key in ELEMENT_TEXT_KEYS for v in values]
    e = F.col("e")
    checked = spark.createDataFrame(rows, f"e struct<{types}>").select(has_violation(e).alias("quick"), (F.size(element_violations(e)) > 0).alias("listed"))
    assert checked.filter(~F.coalesce("quick", F.lit(False)).eqNullSafe(F.col("listed"))).count() == 0
    assert checked.filter("listed").count() > 0


def test_plain_numbers_need_no_exact_check(spark):
    row = {key: None for key in ELEMENT_TEXT_KEYS} | {"squawk": "4360", "track": "228.3", "mach": "0.933", "lat": "47.123456", "gs": "328"}
    cases = [{}, {"squawk": "43600"}, {"track": "999.96"}, {"lat": ""}, {"lat": "1,2"}, {"mach": "9.9996"}]
    schema = ", ".join(f"{key} string" for key in ELEMENT_TEXT_KEYS)
    rows = spark.createDataFrame([tuple((row | case).values()) for case in cases], schema)
    assert [r[0] for r in rows.select(_numbers_plainly_fit(F.struct("*"))).collect()] == [True] + [False] * 5


def test_retention_reads_no_aircraft(spark, tmp_path, monkeypatch):
    folder = write_folder(tmp_path, landed_table([("rx1", snapshot(T0, [{"hex": "a00001"}])), ("rx1", snapshot(T0 - 172_801, []))]))
    monkeypatch.setattr(landed, "aircraft_elements", None)
    assert [r.landing_id for r in jobs.expire_stage(spark, folder).collect()] == [1]


def test_time_slice_reads_aircraft_of_its_window_only(spark, tmp_path, monkeypatch):
    docs = [("rx1", snapshot(T0 - age, [{"hex": f"a{age:05}"}])) for age in (0, 600, 601)]
    folder, read = write_folder(tmp_path, landed_table(docs)), []
    parse = landed.parsed_documents
    monkeypatch.setattr(jobs, "parsed_documents", lambda rows: read.append(rows.count()) or parse(rows))
    assert {r.hex for r in jobs.time_slice(spark, folder).collect()} == {"a00000", "a00600"}
    assert read == [2]
