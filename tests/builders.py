"""Small hand-built tables for edge-case tests. All values are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

T0 = 1772400000  # an epoch second inside the test span


def ts(sec: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=sec)


def landed_table(docs: list[tuple[str, str]], start_id: int = 1) -> pa.Table:
    """docs: (feed, body) in arrival order; received_at one second apart."""
    rows = []
    for i, (feed, body) in enumerate(docs):
        rows.append(
            dict(
                landing_id=start_id + i,
                feed=feed,
                path=f"landing/{feed}/2026-03-02/{start_id + i}.json",
                received_at=ts(T0 + 100000 + i),
                body=body,
            )
        )
    schema = pa.schema(
        [("landing_id", pa.int64()), ("feed", pa.string()), ("path", pa.string()),
         ("received_at", pa.timestamp("us", tz="UTC")), ("body", pa.string())]
    )
    return pa.Table.from_pylist(rows, schema=schema)


def snapshot(now: float, aircraft: list[dict]) -> str:
    return json.dumps({"now": now, "messages": 1, "aircraft": aircraft})


def write_folder(path, landed: pa.Table, stored: list[dict] | None = None) -> str:
    pq.write_table(landed, f"{path}/landed_snapshots.parquet")
    return str(path)


def track(rows: list[tuple]) -> list[tuple[str, str]]:
    """rows: (second, callsign or None, (lat, lon, alt_baro, alt_geom) or None) of aircraft a00001."""
    docs = []
    for sec, cs, pos in rows:
        e = {"hex": "a00001"}
        if cs is not None:
            e["flight"] = cs.ljust(8)
        if pos is not None:
            lat, lon, ab, ag = pos
            if lat is not None:
                e["lat"] = lat
            if lon is not None:
                e["lon"] = lon
            if ab is not None:
                e["alt_baro"] = ab
            if ag is not None:
                e["alt_geom"] = ag
        docs.append(("rx1", snapshot(T0 + sec, [e])))
    return docs
