"""The loader's outputs on the shared tables against the brute-force model."""

from __future__ import annotations

from collections import Counter

import pytest

import model as M
from aerolake import jobs


def _naive(t):
    return t.replace(tzinfo=None)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_dir):
    return str(data_dir / request.param)


@pytest.fixture(scope="module")
def model(folder):
    return M.Model(folder)


def test_ledger_matches_model(spark, folder, model):
    got = {r.landing_id: (r.status, r.reason) for r in jobs.ingest_snapshot_ledger(spark, folder).collect()}
    assert got == model.ledger


def test_position_history_matches_model(spark, folder, model):
    exp = Counter((t[0], _naive(t[1]), *t[2:]) for t in map(M.history_tuple, model.position_history()))
    got = Counter(tuple(r) for r in jobs.position_history(spark, folder).collect())
    assert got == exp


def test_new_positions_and_orphans_match_model(spark, folder, model):
    kept, fills, stored = M.new_positions(model, folder)
    exp = Counter((t[0], _naive(t[1]), *t[2:]) for t in map(M.history_tuple, kept))
    assert Counter(tuple(r) for r in jobs.new_positions(spark, folder).collect()) == exp
    expf = Counter((k[0], _naive(k[1]), k[2], v[0], _naive(v[1])) for k, v in fills.items())
    assert Counter(tuple(r) for r in jobs.backfill_orphans(spark, folder).collect()) == expf


def test_aircraft_and_flight_history_match_model(spark, folder, model):
    obs = model.observations()
    first, last = {}, {}
    for o in obs:
        first[o["hex"]] = min(first.get(o["hex"], o["time"]), o["time"])
        last[o["hex"]] = max(last.get(o["hex"], o["time"]), o["time"])
    exp = {(h, _naive(first[h]), _naive(last[h])) for h in first}
    assert {tuple(r) for r in jobs.aircraft_history(spark, folder).collect()} == exp
    pairs = {}
    for o in obs:
        if o["flight"] is not None:
            k = (o["flight"], o["hex"])
            a, b = pairs.get(k, (o["time"], o["time"]))
            pairs[k] = (min(a, o["time"]), max(b, o["time"]))
    expf = {(f, h, _naive(a), _naive(b)) for (f, h), (a, b) in pairs.items()}
    assert {tuple(r) for r in jobs.flight_history(spark, folder).collect()} == expf


def test_load_counts_match_model(spark, folder, model):
    exp = {(k[0], _naive(k[1])): tuple(v) for k, v in M.load_counts(model, folder).items()}
    got = {(r.feed, r.time): tuple(r)[2:] for r in jobs.load_counts(spark, folder).collect()}
    assert got == exp
