"""Increments and shared loading steps do no more work than their rows need. All input is made up."""

from __future__ import annotations

from builders import T0, landed_table, snapshot, write_folder
from aerolake.plans.loads import SnapshotLoad
from aerolake.sources.tables import read_table

OBSERVED = "feed string, time timestamp, hex string, flight string"


def test_repeated_files_are_found_once(spark, tmp_path):
    docs = [("rx1", snapshot(T0, [{"hex": "a00001"}])), ("rx1", snapshot(T0, [{"hex": "b00001"}]))]
    folder = write_folder(tmp_path, landed_table(docs))
    seen = SnapshotLoad.parsed_once(read_table(spark, folder, "landed_snapshots")).observations
    assert [row.hex for row in seen.collect()] == ["a00001"]
    assert "Window" not in seen._jdf.queryExecution().toString()
