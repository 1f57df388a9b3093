"""A slow, sequential model of the loader, written straight from the rules.

Used only by the tests as a brute-force reference: it parses every body with
Python's own parsers, decides each snapshot in turn and folds positions row by
row. It shares no code with the library.
"""

from __future__ import annotations

import ast
import json
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

W = timedelta(seconds=600)
NUMERIC = {  # column: (precision, scale)
    "alt_geom": (6, 0), "gs": (5, 1), "ias": (4, 0), "tas": (4, 0), "mach": (4, 3), "track": (4, 1),
    "track_rate": (5, 2), "roll": (4, 1), "mag_heading": (4, 1), "true_heading": (4, 1), "baro_rate": (5, 0),
    "geom_rate": (5, 0), "squawk": (4, 0), "nav_qnh": (5, 1), "nav_altitude_mcp": (6, 0), "nav_altitude_fms": (6, 0),
    "nav_heading": (4, 1), "lat": (9, 3), "lon": (9, 3), "nic": (3, 0), "rc": (4, 0), "version": (3, 0),
    "nic_baro": (3, 0), "nac_p": (3, 0), "nac_v": (3, 0), "sil": (3, 0), "gva": (3, 0), "sda": (3, 0), "rssi": (4, 1),
}
TEXT = {"alt_baro": 6, "category": 2, "sil_type": 10}


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def parse(body):
    try:
        d = json.loads(body)
    except Exception:
        try:
            d = ast.literal_eval(body.strip())
        except Exception:
            return None
    return d if isinstance(d, dict) else None


def text_of(v):
    """A value as the loader reads it as text."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        d = Decimal(repr(v))
        if d == d.to_integral_value():
            return str(int(d))
        return format(d.normalize(), "f")
    return json.dumps(v)


def number(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return Decimal(repr(v)) if isinstance(v, float) else Decimal(v)
    if isinstance(v, str):
        try:
            d = Decimal(v.strip())
        except InvalidOperation:
            return None
        return d if d.is_finite() else None
    return None


def rnd(d, scale):
    return d.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)


def fits(d, p, s):
    return abs(rnd(d, s)) < Decimal(10) ** (p - s)


def trim(s):
    return None if s is None else s.strip(" ")


def callsign(s):
    t = trim(s)
    return t if t else None


def nav_text(modes):
    if not isinstance(modes, list):
        return None
    t = " ".join("" if m is None else text_of(m) for m in modes[:6]).strip(" ")
    return t or None


def is_icao(h):
    return h is not None and h != "" and not h.startswith("~")


def positioned_raw(e):
    return e.get("lat") is not None and (e.get("alt_baro") is not None or e.get("alt_geom") is not None)


def violations(e):
    out = []
    for f, (p, s) in NUMERIC.items():
        v = e.get(f)
        if v is None:
            continue
        d = number(v)
        if d is None:
            out.append((f, "not_numeric"))
        elif not fits(d, p, s):
            out.append((f, "out_of_range"))
    for f, width in TEXT.items():
        t = text_of(e.get(f))
        if t is not None and len(t.encode()) > width:
            out.append((f, "too_long"))
    nt = nav_text(e.get("nav_modes"))
    if nt is not None and len(nt.encode()) > 100:
        out.append(("nav_modes", "too_long"))
    fl = trim(text_of(e.get("flight")))
    if fl is not None and len(fl.encode()) > 15:
        out.append(("flight", "too_long"))
    return out


class Model:
    def __init__(self, folder):
        self.folder = folder
        self.files = []
        for r in table(folder, "landed_snapshots"):
            d = parse(r["body"])
            t = None
            if d is not None:
                now = d.get("now")
                if isinstance(now, (int, float)) and not isinstance(now, bool):
                    secs = rnd(Decimal(repr(now)) if isinstance(now, float) else Decimal(now), 0)
                    t = datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=int(secs))
            ac = d.get("aircraft") if d is not None else None
            els = [x if isinstance(x, dict) else {} for x in ac] if isinstance(ac, list) else []
            self.files.append(dict(r, doc=d, time=t, elements=els))
        self.ledger = {}
        first = {}
        for f in sorted(self.files, key=lambda f: (f["received_at"], f["landing_id"])):
            if f["doc"] is None:
                self.ledger[f["landing_id"]] = ("REJECTED", "invalid")
            elif f["time"] is None:
                self.ledger[f["landing_id"]] = ("REJECTED", "no_time")
            elif (f["feed"], f["time"]) in first:
                self.ledger[f["landing_id"]] = ("REJECTED", "duplicate")
            else:
                first[(f["feed"], f["time"])] = f["landing_id"]
                self.ledger[f["landing_id"]] = ("FAILED", "values") if self.fails(f) else ("DONE", None)
        self.done = [f for f in self.files if self.ledger[f["landing_id"]][0] == "DONE"]

    @staticmethod
    def fails(f):
        cons = [e for e in f["elements"] if is_icao(text_of(e.get("hex")))]
        hexes = [text_of(e.get("hex")) for e in cons]
        if len(set(hexes)) < len(hexes):
            return True
        for e in cons:
            if len(text_of(e["hex"]).encode()) != 6:
                return True
            fl = trim(text_of(e.get("flight")))
            if fl is not None and len(fl.encode()) > 15:
                return True
            if positioned_raw(e) and violations(e):
                return True
        return False

    def observations(self):
        out = []
        for f in self.done:
            for e in f["elements"]:
                h = text_of(e.get("hex"))
                if not is_icao(h):
                    continue
                out.append(dict(feed=f["feed"], time=f["time"], hex=h, flight=callsign(text_of(e.get("flight"))),
                                alt_baro=text_of(e.get("alt_baro")), alt_geom=number(e.get("alt_geom")),
                                lat=number(e.get("lat")), lon=number(e.get("lon")), e=e))
        return out

    def backfill(self, obs):
        by = defaultdict(list)
        for o in obs:
            by[(o["feed"], o["hex"])].append(o)
        for rows in by.values():
            rows.sort(key=lambda o: o["time"])
            nxt = None
            for o in reversed(rows):
                if o["flight"] is not None:
                    nxt = (o["time"], o["flight"])
                o["known_at"] = nxt[0] if nxt else None
                o["final_flight"] = nxt[1] if nxt and nxt[0] <= o["time"] + W else None
        return obs

    @staticmethod
    def suppresses(s, x):
        if x["flight"] is None or s["final_flight"] != x["flight"]:
            return False
        if s["known_at"] is None or not s["known_at"] < x["time"] or not s["time"] >= x["time"] - W:
            return False
        if s["lon"] is None or x["lon"] is None or x["lat"] is None:
            return False
        if rnd(s["lat"], 3) != x["lat"] or rnd(s["lon"], 3) != x["lon"]:
            return False
        ab = s["alt_baro"] is not None and s["alt_baro"] == x["alt_baro"]
        ag = s["alt_geom"] is not None and x["alt_geom"] is not None and rnd(s["alt_geom"], 0) == x["alt_geom"]
        return ab or ag

    def fold(self, rows):
        """rows: candidates of one (feed, hex) with 'stored' flags; returns kept new rows."""
        kept, out = [], []
        for x in sorted(rows, key=lambda r: (r["time"], not r.get("stored", False))):
            if not x.get("stored") and any(self.suppresses(s, x) for s in kept):
                continue
            kept.append(x)
            if not x.get("stored"):
                out.append(x)
        return out

    def position_history(self):
        obs = self.backfill(self.observations())
        cand = [o for o in obs if o["lat"] is not None and (o["alt_baro"] is not None or o["alt_geom"] is not None)]
        by = defaultdict(list)
        for c in cand:
            by[(c["feed"], c["hex"])].append(c)
        kept = []
        for rows in by.values():
            kept += self.fold(rows)
        return kept


def history_tuple(r):
    return (r["feed"], r["time"], r["hex"], r["final_flight"], r["alt_baro"],
            None if r["alt_geom"] is None else int(rnd(r["alt_geom"], 0)), rnd(r["lat"], 3),
            None if r["lon"] is None else rnd(r["lon"], 3))


def stored_rows(folder):
    seen, out = set(), []
    for r in table(folder, "stored_positions"):
        key = (r["feed"], r["time"], r["hex"], r["flight"], r["alt_baro"], r["alt_geom"], r["lat"], r["lon"])
        if key not in seen:
            seen.add(key)
            out.append(dict(zip(("feed", "time", "hex", "flight", "alt_baro", "alt_geom", "lat", "lon"), key)))
    return out


def backfill_orphans(model, stored):
    obs = [o for o in model.observations() if o["flight"] is not None]
    by = defaultdict(list)
    for o in obs:
        by[(o["feed"], o["hex"])].append(o)
    out = {}
    for s in stored:
        if s["flight"] is not None:
            continue
        hits = [o for o in by[(s["feed"], s["hex"])] if s["time"] <= o["time"] <= s["time"] + W]
        if hits:
            first = min(hits, key=lambda o: o["time"])
            out[(s["feed"], s["time"], s["hex"])] = (first["flight"], first["time"])
    return out


def new_positions(model, folder):
    stored = stored_rows(folder)
    fills = backfill_orphans(model, stored)
    obs = model.backfill(model.observations())
    cand = [o for o in obs if o["lat"] is not None and (o["alt_baro"] is not None or o["alt_geom"] is not None)]
    by = defaultdict(list)
    for c in cand:
        by[(c["feed"], c["hex"])].append(c)
    for s in stored:
        fill = fills.get((s["feed"], s["time"], s["hex"]))
        final = s["flight"] if s["flight"] is not None else (fill[0] if fill else None)
        known = s["time"] if s["flight"] is not None else (fill[1] if fill else None)
        by[(s["feed"], s["hex"])].append(dict(s, flight=None, final_flight=final, known_at=known, stored=True,
                                             alt_geom=None if s["alt_geom"] is None else Decimal(s["alt_geom"])))
    kept = []
    for rows in by.values():
        kept += model.fold(rows)
    return kept, fills, stored


def load_counts(model, folder):
    known_ac = {r["hex"] for r in table(folder, "known_aircraft")}
    known_fl = {(r["flight"], r["hex"]) for r in table(folder, "known_flights")}
    obs = model.observations()
    first_ac, first_fl = {}, {}
    for o in obs:
        first_ac[o["hex"]] = min(first_ac.get(o["hex"], o["time"]), o["time"])
        if o["flight"] is not None:
            k = (o["flight"], o["hex"])
            first_fl[k] = min(first_fl.get(k, o["time"]), o["time"])
    kept = model.position_history()
    out = {}
    for f in model.done:
        key = (f["feed"], f["time"])
        fo = [o for o in obs if (o["feed"], o["time"]) == key]
        out[key] = [
            len(f["elements"]),
            sum(1 for o in fo if o["hex"] not in known_ac and first_ac[o["hex"]] == o["time"]),
            len(fo),
            sum(1 for o in fo if o["flight"] is not None and (o["flight"], o["hex"]) not in known_fl and first_fl[(o["flight"], o["hex"])] == o["time"]),
            sum(1 for o in fo if o["flight"] is not None),
            0,
            0,
        ]
    for k in kept:
        out[(k["feed"], k["time"])][5] += 1
        if k["flight"] is None and k["final_flight"] is not None:
            out[(k["feed"], k["known_at"])][6] += 1
    return out
