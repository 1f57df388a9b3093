"""Registry page extraction and the enrichment rules, on made-up pages and aircraft."""

from __future__ import annotations

from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from aerolake import jobs
from aerolake.operators import enrichment
from aerolake.sources.tables import read_table

PROFILE = """<span id="ap_typecode">X100</span><br><span id="ap_manufacturerName">Acme</span>
<span id="ap_model">Liner 100</span><span id="ap_registration"><b>ZZ-AAA</b></span>
<span id="ap_owner">Example Leasing</span><span id="ap_operator">N/A</span>"""

LISTING = """<div class="dt-td dt-td-nowrap">no link here</div>
<div class="dt-td dt-td-nowrap"><a title="View detailed Information about this airframe">ZZ-BBB</a></div>
<div class="dt-td dt-td-min150"><a href="/production-list/acme">Acme Liner</a> 200</div>
<div class="dt-td dt-td-min150"><a href="/airline/sun">Sun &amp; Sea Air</a></div>
<div class="dt-td dt-td-min150"><a href="/airline/old">Earlier Operator</a></div>"""


def _profile(typ, mfr, model, reg, owner, op):
    return (f'<span id="ap_typecode">{typ}</span><span id="ap_manufacturerName">{mfr}</span><span id="ap_model">{model}</span>'
            f'<span id="ap_registration">{reg}</span><span id="ap_owner">{owner}</span><span id="ap_operator">{op}</span>')


def _write(tmp_path, aircraft, pages):
    def t():
        return datetime(2026, 3, 1, tzinfo=timezone.utc)

    ac = pa.Table.from_pylist(
        [dict(hex=h, first_seen=t(), last_seen=t(), registration=r, type=None, model=None, operator=None, comments=c) for h, r, c in aircraft],
        schema=pa.schema([("hex", pa.string()), ("first_seen", pa.timestamp("us", tz="UTC")), ("last_seen", pa.timestamp("us", tz="UTC")),
                          ("registration", pa.string()), ("type", pa.string()), ("model", pa.string()), ("operator", pa.string()), ("comments", pa.string())]),
    )
    pg = pa.Table.from_pylist(
        [dict(page_id=i, source=s, hex=h, url="u", fetched_at=t(), html=html) for i, (s, h, html) in enumerate(pages)],
        schema=pa.schema([("page_id", pa.int64()), ("source", pa.string()), ("hex", pa.string()), ("url", pa.string()),
                          ("fetched_at", pa.timestamp("us", tz="UTC")), ("html", pa.string())]),
    )
    pq.write_table(ac, f"{tmp_path}/known_aircraft.parquet")
    pq.write_table(pg, f"{tmp_path}/registry_pages.parquet")
    return str(tmp_path)


def test_enrichment_rules(spark, tmp_path):
    folder = _write(
        tmp_path,
        [("a00001", None, None), ("a00002", None, "note"), ("a00003", None, None), ("a00004", "ZZ-SET", None), ("a00005", None, None)],
        [
            ("profile", "a00001", _profile("X1", "ACME", "Acme Liner", "ZZ-ONE", "Own", "")),
            ("profile", "a00002", _profile("X2", "Acme", "N/A", "N/A", "Own", "N/A")),
            ("profile", "a00003", '<span id="ap_model">only a model</span>'),
            ("listing", "A00003", "<html>nothing</html>"),
            ("profile", "a00005", _profile("N/A", "N/A", "N/A", "ZZ-FIVE", "Lease Co", "N/A")),
        ],
    )
    got = {r.hex: r for r in jobs.enrich_both_sources(spark, folder).collect()}
    a1 = got["a00001"]
    assert (a1.registration, a1.type, a1.model, a1.operator, a1.comments) == ("ZZ-ONE", "X1", "Acme Liner", None, None)
    a2 = got["a00002"]
    assert (a2.registration, a2.model, a2.operator, a2.comments) == (None, "Acme N/A", "Own", "note; opensky NF")
    a3 = got["a00003"]
    assert (a3.registration, a3.model, a3.comments) == (None, None, "planespotters NF")
    assert got["a00004"].registration == "ZZ-SET" and got["a00004"].comments is None
    a5 = got["a00005"]
    assert (a5.registration, a5.type, a5.model, a5.operator) == ("ZZ-FIVE", None, None, "Lease Co")
    again = {r.hex: tuple(r) for r in jobs.enrich_both_sources(spark, folder).collect()}
    assert again == {h: tuple(r) for h, r in got.items()}
