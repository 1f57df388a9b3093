"""The aircraft and flights tables: first and last sightings.

Both are plain aggregations: map-side partial min/max, then one shuffle by key.
Merging with the stored table is a full outer join on the key, keeping the
widest range, so applying the same snapshots twice changes nothing and a late
snapshot never moves ``last_seen`` back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_REGISTRY_COLUMNS = ("registration", "type", "model", "operator", "comments")


def aircraft_history(obs: DataFrame) -> DataFrame:
    """First and last snapshot time per exact hex, over all feeds."""
    return obs.groupBy("hex").agg(F.min("time").alias("first_seen"), F.max("time").alias("last_seen"))


def flight_history(obs: DataFrame) -> DataFrame:
    """First and last time per (callsign, hex) pair, for all time; rows without a callsign are left out."""
    return (
        obs.filter(F.col("flight").isNotNull())
        .groupBy("flight", "hex")
        .agg(F.min("time").alias("first_seen"), F.max("time").alias("last_seen"))
    )


def _widen(keys: list[str], new: DataFrame, prior: DataFrame) -> DataFrame:
    n = new.select(*keys, F.col("first_seen").alias("_nf"), F.col("last_seen").alias("_nl"))
    m = prior.join(n, keys, "full_outer")
    return m.withColumn("first_seen", F.least("first_seen", "_nf")).withColumn("last_seen", F.greatest("last_seen", "_nl")).drop(
        "_nf", "_nl"
    )


def aircraft_history_with_prior(history: DataFrame, known: DataFrame) -> DataFrame:
    """Stored aircraft merged with new sightings; registry columns kept, NULL for new aircraft."""
    prior = known.select("hex", "first_seen", "last_seen", *_REGISTRY_COLUMNS)
    return _widen(["hex"], history, prior).select("hex", "first_seen", "last_seen", *_REGISTRY_COLUMNS)


def flight_history_with_prior(history: DataFrame, known: DataFrame) -> DataFrame:
    """Stored flights merged with new sightings. Repeated stored pairs are copies and merge into one."""
    prior = known.groupBy("flight", "hex").agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    return _widen(["flight", "hex"], history, prior).select("flight", "hex", "first_seen", "last_seen")


def new_aircraft(history: DataFrame, known: DataFrame) -> DataFrame:
    return history.join(known.select("hex"), "hex", "left_anti")


def touch_aircraft(history: DataFrame, known: DataFrame) -> DataFrame:
    h = history.select("hex", F.col("last_seen").alias("_nl"))
    return known.join(h, "hex").select("hex", "first_seen", F.greatest("last_seen", "_nl").alias("last_seen"))


def new_flights(history: DataFrame, known: DataFrame) -> DataFrame:
    return history.join(known.select("flight", "hex"), ["flight", "hex"], "left_anti")


def touch_flights(history: DataFrame, known: DataFrame) -> DataFrame:
    h = history.select("flight", "hex", F.col("last_seen").alias("_nl"))
    k = known.dropDuplicates(["flight", "hex"])
    return k.join(h, ["flight", "hex"]).select("flight", "hex", "first_seen", F.greatest("last_seen", "_nl").alias("last_seen"))


def callsigns_per_aircraft(flights: DataFrame) -> DataFrame:
    """Distinct callsigns per aircraft, listed in byte order, with the earliest sighting."""
    return flights.groupBy("hex").agg(
        F.count("flight").cast("int").alias("callsigns"),
        F.sort_array(F.collect_list("flight")).alias("flights"),
        F.min("first_seen").alias("first_seen"),
    )


def flight_sessions(obs: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Split each (callsign, hex) pair's sightings into trips at gaps longer than ``gap_seconds``.

    Sightings are first reduced to one row per distinct time with a count (a
    map-side partial aggregate), so the session window sorts times, not reports.
    """
    per_time = obs.filter(F.col("flight").isNotNull()).groupBy("flight", "hex", "time").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("flight", "hex").orderBy("time")
    prev = F.lag("time").over(w)
    starts = per_time.withColumn(
        "_new", F.when(prev.isNull() | (F.col("time") > prev + F.make_dt_interval(secs=F.lit(gap_seconds))), 1).otherwise(0)
    )
    sessions = starts.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return sessions.groupBy("flight", "hex", "_sid").agg(
        F.min("time").alias("session_start"),
        F.max("time").alias("session_end"),
        F.sum("n").alias("sightings"),
    ).drop("_sid")


def merged_aircraft_tracks(history: DataFrame) -> DataFrame:
    """One track per aircraft across receivers: one report per (hex, time).

    Several feeds often see the same aircraft at the same second. The merged
    track keeps one report per moment, preferring one with a callsign, then
    one with a longitude, then the feed name in byte order, and records how
    many feeds saw that moment. One shuffle by (hex, time); no key is hot,
    since time spreads every aircraft's reports.
    """
    pick = F.struct(
        F.col("flight").isNull().alias("_no_cs"),
        F.col("lon").isNull().alias("_no_lon"),
        F.col("feed"),
        F.col("flight"),
        F.col("alt_baro"),
        F.col("alt_geom"),
        F.col("lat"),
        F.col("lon"),
    )
    best = history.groupBy("hex", "time").agg(F.min(pick).alias("b"), F.count(F.lit(1)).alias("feeds"))
    return best.select(
        "hex",
        "time",
        F.col("b.flight").alias("flight"),
        F.col("b.alt_baro").alias("alt_baro"),
        F.col("b.alt_geom").alias("alt_geom"),
        F.col("b.lat").alias("lat"),
        F.col("b.lon").alias("lon"),
        F.col("b.feed").alias("feed"),
        F.col("feeds").cast("int").alias("feeds"),
    )
