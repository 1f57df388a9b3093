"""Jobs over a warehouse folder: each takes (spark, folder) and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each reads the
stored tables it needs from ``folder`` and composes the operators. Steps that
several others read are computed and stored at once, the rest when the caller
acts on the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.config import DEFAULTS, scratch_path
from aerolake.functions import registry as RF
from aerolake.functions.time import instant
from aerolake.operators import counters as C
from aerolake.operators import coverage as V
from aerolake.operators import encounters as N
from aerolake.operators import enrichment as E
from aerolake.operators import increment as I
from aerolake.operators import movements as M
from aerolake.operators import observations as O
from aerolake.operators import positions as P
from aerolake.operators import quality as Q
from aerolake.operators import reports as R
from aerolake.operators import sightings as S
from aerolake.operators import staging as G
from aerolake.plans import archive as A
from aerolake.plans import registry
from aerolake.plans import repair as repairs
from aerolake.plans.loads import OBSERVED, SnapshotLoad
from aerolake.plans.loads import stored_once as _once
from aerolake.sources.landed import parsed_documents
from aerolake.sources.landed import read_snapshots as _read_snapshots
from aerolake.sources.tables import read_table
from aerolake.sources.versions import SavedTable

W = DEFAULTS.window_seconds


def _load(spark: SparkSession, folder: str) -> SnapshotLoad:
    return SnapshotLoad(read_table(spark, folder, "landed_snapshots"))


def _parsed(spark: SparkSession, folder: str, fields: tuple[str, ...] | None = OBSERVED) -> SnapshotLoad:
    """The load of all snapshots for jobs that read it more than once."""
    return SnapshotLoad.parsed_once(read_table(spark, folder, "landed_snapshots"), fields)


def _staged(load: SnapshotLoad) -> DataFrame:
    """Feed, time and landing_id of every staged snapshot, found once and without reading aircraft."""
    return _once(G.accepted_files(_once(load.keys)).select("feed", "time", "landing_id"))


# ---------------------------------------------------------------- landing and staging


def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return _read_snapshots(read_table(spark, folder, "landed_snapshots"))


def validate_json(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).keys.select("landing_id", "valid")


def snapshot_time(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).keys.select("landing_id", "time")


def duplicate_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).duplicates


def stage_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    landed = read_table(spark, folder, "landed_snapshots")
    stage, _ = G.stage_snapshots(landed)
    return stage


def flatten_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return G.flatten_snapshots(_load(spark, folder).accepted_elements)


def load_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).status


# ---------------------------------------------------------------- observations


def icao_only(spark: SparkSession, folder: str) -> DataFrame:
    flat = G.flatten_snapshots(_load(spark, folder).accepted_elements)
    return O.icao_only(flat).select("feed", "time", "hex")


def with_callsign(spark: SparkSession, folder: str) -> DataFrame:
    flat = G.flatten_snapshots(_load(spark, folder).accepted_elements)
    return O.with_callsign(flat).select("feed", "time", "hex", "flight")


def positioned(spark: SparkSession, folder: str) -> DataFrame:
    flat = G.flatten_snapshots(_load(spark, folder).accepted_elements)
    return O.positioned(flat).select("feed", "time", "hex", "lat", "lon", "alt_baro", "alt_geom")


def _loaded_typed(spark: SparkSession, folder: str) -> DataFrame:
    return O.typed_elements(_load(spark, folder).loaded_elements)


def nav_modes_text(spark: SparkSession, folder: str) -> DataFrame:
    return _loaded_typed(spark, folder).select("feed", "time", "hex", "nav_modes")


def mlat_count(spark: SparkSession, folder: str) -> DataFrame:
    return _loaded_typed(spark, folder).select("feed", "time", "hex", "mlat")


def mode_flags(spark: SparkSession, folder: str) -> DataFrame:
    return _loaded_typed(spark, folder).select("feed", "time", "hex", "mode_a", "mode_c")


# ---------------------------------------------------------------- sightings


def aircraft_history(spark: SparkSession, folder: str) -> DataFrame:
    return S.aircraft_history(_parsed(spark, folder).observations)


def flight_history(spark: SparkSession, folder: str) -> DataFrame:
    return S.flight_history(_parsed(spark, folder).observations)


def aircraft_history_with_prior(spark: SparkSession, folder: str) -> DataFrame:
    hist = S.aircraft_history(_parsed(spark, folder).observations)
    return S.aircraft_history_with_prior(hist, read_table(spark, folder, "known_aircraft"))


def flight_history_with_prior(spark: SparkSession, folder: str) -> DataFrame:
    hist = S.flight_history(_parsed(spark, folder).observations)
    return S.flight_history_with_prior(hist, read_table(spark, folder, "known_flights"))


def new_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    hist = S.aircraft_history(_parsed(spark, folder).observations)
    return S.new_aircraft(hist, read_table(spark, folder, "known_aircraft"))


def touch_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    hist = S.aircraft_history(_parsed(spark, folder).observations)
    return S.touch_aircraft(hist, read_table(spark, folder, "known_aircraft"))


def new_flights(spark: SparkSession, folder: str) -> DataFrame:
    hist = S.flight_history(_parsed(spark, folder).observations)
    return S.new_flights(hist, read_table(spark, folder, "known_flights"))


def touch_flights(spark: SparkSession, folder: str) -> DataFrame:
    hist = S.flight_history(_parsed(spark, folder).observations)
    return S.touch_flights(hist, read_table(spark, folder, "known_flights"))


def callsigns_per_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    return S.callsigns_per_aircraft(S.flight_history(_parsed(spark, folder).observations))


def flight_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return S.flight_sessions(_parsed(spark, folder).observations)


# ---------------------------------------------------------------- positions


def backfill_callsigns(spark: SparkSession, folder: str) -> DataFrame:
    r = P.backfill_callsigns(_parsed(spark, folder).observations, W)
    return r.select("feed", "time", "hex", "flight", "known_at", "final_flight")


def dedup_positions(spark: SparkSession, folder: str) -> DataFrame:
    return P.dedup_positions(_parsed(spark, folder).observations, W)


def position_history(spark: SparkSession, folder: str) -> DataFrame:
    return P.position_history(_parsed(spark, folder).observations, W)


def unfilled_orphans(spark: SparkSession, folder: str) -> DataFrame:
    return P.unfilled_orphans(_parsed(spark, folder).observations, W)


def project_status(spark: SparkSession, folder: str) -> DataFrame:
    load = _parsed(spark, folder, None)
    return O.project_status(P.position_history(load.observations, W), load.loaded_elements)


# ---------------------------------------------------------------- increments against stored tables


def backfill_orphans(spark: SparkSession, folder: str) -> DataFrame:
    obs = _parsed(spark, folder).observations
    stored = I.distinct_stored(I.lookback(read_table(spark, folder, "stored_positions"), obs, W))
    return I.backfill_orphans(obs, stored, W)


def new_positions(spark: SparkSession, folder: str) -> DataFrame:
    obs = _once(_parsed(spark, folder).observations)
    return I.new_positions(obs, read_table(spark, folder, "stored_positions"), W)


def apply_snapshot_increment(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Save the aircraft, flights and positions tables as they are after the load; returns the positions."""
    obs, root = _once(_parsed(spark, folder).observations), target or scratch_path(spark, "increment")
    aircraft = S.aircraft_history_with_prior(S.aircraft_history(obs), read_table(spark, folder, "known_aircraft"))
    flights = S.flight_history_with_prior(S.flight_history(obs), read_table(spark, folder, "known_flights"))
    positions = I.apply_snapshot_increment(obs, read_table(spark, folder, "stored_positions"), W)
    SavedTable(f"{root}/aircraft").save(aircraft)
    SavedTable(f"{root}/flights").save(flights)
    return SavedTable(f"{root}/positions").save(A.by_day(positions), "day").select(positions.columns)


# ---------------------------------------------------------------- quality


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return Q.key_violations(
        {
            "known_aircraft": (read_table(spark, folder, "known_aircraft"), ["hex"]),
            "known_flights": (read_table(spark, folder, "known_flights"), ["flight", "hex"]),
            "stored_positions": (read_table(spark, folder, "stored_positions"), ["feed", "time", "hex"]),
        }
    )


def reference_violations(spark: SparkSession, folder: str) -> DataFrame:
    return Q.reference_violations(
        {
            "known_flights": read_table(spark, folder, "known_flights"),
            "stored_positions": read_table(spark, folder, "stored_positions"),
        },
        read_table(spark, folder, "known_aircraft"),
    )


def value_violations(spark: SparkSession, folder: str) -> DataFrame:
    return Q.value_violations(_load(spark, folder).accepted)


def repair_stored_tables(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the stored tables to a new folder with each key once; returns what became of each position key."""
    return repairs.repair_stored_tables(spark, folder, target or scratch_path(spark, "repaired"))


# ---------------------------------------------------------------- reports


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    load = _parsed(spark, folder)
    obs = _once(load.observations)
    kept = P.kept_positions(P.backfill_callsigns(obs, W), W)
    return C.load_counts(
        load.loaded,
        obs,
        kept,
        read_table(spark, folder, "known_aircraft"),
        read_table(spark, folder, "known_flights"),
    )


def failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return R.failure_streaks(read_table(spark, folder, "load_attempts"), DEFAULTS.failure_limit)


def load_latency(spark: SparkSession, folder: str) -> DataFrame:
    return R.load_latency(read_table(spark, folder, "load_attempts"))


def feed_load_health(spark: SparkSession, folder: str) -> DataFrame:
    return R.feed_load_health(read_table(spark, folder, "load_attempts"), DEFAULTS.failure_limit)


def approx_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_latency_quantiles(read_table(spark, folder, "load_attempts"))


def feed_outages(spark: SparkSession, folder: str) -> DataFrame:
    return R.feed_outages(_load(spark, folder).accepted, 60)


def late_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return R.late_snapshots(_load(spark, folder).accepted)


def daily_position_counts(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_position_counts(position_history(spark, folder))


def top_aircraft_by_positions(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_aircraft_by_positions(position_history(spark, folder), 10)


def approx_top_callsigns(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_top_callsigns(position_history(spark, folder), 20)


def approx_aircraft_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_aircraft_per_hour(_parsed(spark, folder).observations)


def stage_status_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return R.stage_status_by_day(_load(spark, folder).ledger)


def time_slice(spark: SparkSession, folder: str) -> DataFrame:
    """The look-back window ending at the newest accepted snapshot."""
    load = _load(spark, folder)
    staged = _staged(load)
    end = instant(staged.agg(F.max(F.unix_micros("time"))).first()[0])
    recent = load.landed.join(O.time_slice(staged, end, W), "landing_id", "left_semi")
    flat = G.flatten_snapshots(G.element_rows(_once(parsed_documents(recent))))
    return flat.select("feed", "time", "hex", "flight", "alt_baro", "alt_geom", "lat", "lon")


# ---------------------------------------------------------------- registry enrichment


def _aircraft_pages(spark: SparkSession, folder: str):
    return read_table(spark, folder, "known_aircraft"), read_table(spark, folder, "registry_pages")


def pending_lookups(spark: SparkSession, folder: str) -> DataFrame:
    return E.pending_lookups(read_table(spark, folder, "known_aircraft"))


def lookup_urls(spark: SparkSession, folder: str) -> DataFrame:
    return E.lookup_urls(E.pending_lookups(read_table(spark, folder, "known_aircraft")))


def lookup_batch(spark: SparkSession, folder: str) -> DataFrame:
    return E.lookup_batch(E.pending_lookups(read_table(spark, folder, "known_aircraft")), DEFAULTS.lookup_batch_size)


def extract_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return E.extract_profiles(read_table(spark, folder, "registry_pages"))


def extract_listings(spark: SparkSession, folder: str) -> DataFrame:
    return E.extract_listings(read_table(spark, folder, "registry_pages"))


def null_placeholders(spark: SparkSession, folder: str) -> DataFrame:
    return E.null_placeholders(E.extract_profiles(read_table(spark, folder, "registry_pages")))


def full_model(spark: SparkSession, folder: str) -> DataFrame:
    p = E.extract_profiles(read_table(spark, folder, "registry_pages")).filter("complete")
    return p.select("page_id", RF.full_model(F.col("manufacturer"), F.col("model")).alias("model"))


def operator_or_owner(spark: SparkSession, folder: str) -> DataFrame:
    p = E.extract_profiles(read_table(spark, folder, "registry_pages")).filter("complete")
    return p.select("page_id", RF.operator_or_owner(F.col("operator"), F.col("owner")).alias("operator"))


def mark_not_found(spark: SparkSession, folder: str) -> DataFrame:
    return E.mark_not_found_rows(*_aircraft_pages(spark, folder))


def enrich_from_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return E.profile_updates(*_aircraft_pages(spark, folder)).select("hex", "registration", "type", "model", "operator", "comments")


def enrich_from_listings(spark: SparkSession, folder: str) -> DataFrame:
    return E.listing_updates(*_aircraft_pages(spark, folder)).select("hex", "registration", "type", "model", "operator", "comments")


def _enriched(spark: SparkSession, folder: str, target: str | None, *sources: str) -> DataFrame:
    table = SavedTable(target or scratch_path(spark, "aircraft"))
    return registry.enrich_saved(table, *_aircraft_pages(spark, folder), sources)


def enrich_from_profile_pages(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Save the aircraft table with what profile pages tell."""
    return _enriched(spark, folder, target, "profile")


def enrich_from_listing_pages(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Save the aircraft table with what listing pages tell."""
    return _enriched(spark, folder, target, "listing")


def enrich_both_sources(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Save the aircraft table with what profile pages tell, then listing pages."""
    return _enriched(spark, folder, target, "profile", "listing")


def enrich_in_batches(spark: SparkSession, folder: str) -> DataFrame:
    return E.enrich_in_batches(*_aircraft_pages(spark, folder), DEFAULTS.lookup_batch_size)


def registry_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return E.registry_coverage(E.enrich_both_sources(*_aircraft_pages(spark, folder)))


def ingest_snapshot_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every landed file (no tables written): REJECTED with reason, DONE or FAILED."""
    return _load(spark, folder).ledger.select("landing_id", "feed", "time", "status", "reason")


# ---------------------------------------------------------------- warehouse jobs


def ingest_snapshot_archive(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Load every landed file into stage, aircraft, flights and positions tables; returns the ledger."""
    wh = A.Warehouse(warehouse or scratch_path(spark, "warehouse"))
    return A.ingest_archive(
        spark,
        read_table(spark, folder, "landed_snapshots"),
        wh,
        read_table(spark, folder, "known_aircraft"),
        read_table(spark, folder, "known_flights"),
        read_table(spark, folder, "stored_positions"),
        W,
    )


def write_status(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the typed positions table in daily partitions and read it back."""
    path = target or scratch_path(spark, "positions")
    A.write_positions_by_day(project_status(spark, folder), path)
    return spark.read.parquet(path).select("feed", "time", "hex", "flight", "lat", "lon", "day")


def expire_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Staged snapshots that survive retention (as of the newest staged time)."""
    remaining, _ = A.expire_stage(_staged(_load(spark, folder)), None, DEFAULTS.stage_max_age_seconds)
    return remaining


def rebuild_late_positions(spark: SparkSession, folder: str) -> DataFrame:
    return A.rebuild_late_positions(_parsed(spark, folder), W)


def merged_aircraft_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return S.merged_aircraft_tracks(position_history(spark, folder))


# ---------------------------------------------------------------- airspace


def _loaded_positions(spark: SparkSession, folder: str) -> DataFrame:
    return O.positioned(_parsed(spark, folder).observations)


def close_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of aircraft in flight that came closer than five nautical miles and 1,000 feet."""
    return N.close_encounters(_loaded_positions(spark, folder))


def feed_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of what each two receivers report both of them saw."""
    return N.feed_overlap(_loaded_positions(spark, folder))


# ---------------------------------------------------------------- movements


def takeoffs_and_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Every takeoff and landing that the receivers witnessed."""
    return M.takeoffs_and_landings(_once(merged_aircraft_tracks(spark, folder)))


def implausible_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Positions that no aircraft can have reached since its previous one."""
    return M.implausible_moves(_once(merged_aircraft_tracks(spark, folder)))


def position_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Periods over 30 seconds in which a feed saw an aircraft without a position."""
    obs = _parsed(spark, folder).observations
    return M.position_gaps(_once(obs.select("feed", "hex", "time", O.has_position().alias("has_position"))))


def flight_log(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the log of all trips in daily partitions and return it."""
    obs = _once(_parsed(spark, folder).observations)
    track = _once(S.merged_aircraft_tracks(P.position_history(obs, W)))
    log = M.flight_log(S.flight_sessions(obs), track, E.enrich_both_sources(*_aircraft_pages(spark, folder)))
    saved = SavedTable(target or scratch_path(spark, "flight-log")).save(log.repartition("day"), "day")
    return saved.select(log.columns)


def receiver_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How far and how well each receiver hears in every direction."""
    return V.receiver_coverage(position_history(spark, folder), read_table(spark, folder, "receivers"))
