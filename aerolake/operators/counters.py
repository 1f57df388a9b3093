"""The loader's per-snapshot counters, restated as one aggregation over all loaded snapshots.

For each loaded snapshot: elements received, aircraft seen (and how many of
them for the first time ever), callsign pairs seen (and how many new), new
positions, and stored orphans that this snapshot's callsigns filled.
"Updated" counts include the new ones, as the loader's counters do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY = ["feed", "time"]


def load_counts(
    loaded: DataFrame,
    obs: DataFrame,
    kept: DataFrame,
    known_aircraft: DataFrame,
    known_flights: DataFrame,
) -> DataFrame:
    """``loaded``: files of DONE snapshots; ``obs``: their ICAO observations;
    ``kept``: kept position candidates with own flight, final_flight and known_at."""
    base = loaded.select("feed", "time", F.col("n_elements").alias("messages"), F.col("n_icao").alias("updated_aircraft"))

    first_ac = obs.groupBy("hex").agg(F.min("time").alias("time")).join(known_aircraft.select("hex"), "hex", "left_anti")
    new_ac = obs.join(first_ac, ["hex", "time"], "left_semi").groupBy(*_KEY).agg(F.count(F.lit(1)).alias("new_aircraft"))

    with_cs = obs.filter(F.col("flight").isNotNull())
    upd_fl = with_cs.groupBy(*_KEY).agg(F.count(F.lit(1)).alias("updated_flights"))
    first_fl = (
        with_cs.groupBy("flight", "hex")
        .agg(F.min("time").alias("time"))
        .join(known_flights.select("flight", "hex"), ["flight", "hex"], "left_anti")
    )
    new_fl = with_cs.join(first_fl, ["flight", "hex", "time"], "left_semi").groupBy(*_KEY).agg(F.count(F.lit(1)).alias("new_flights"))

    new_pos = kept.groupBy(*_KEY).agg(F.count(F.lit(1)).alias("new_positions"))
    filled = kept.filter(F.col("flight").isNull() & F.col("final_flight").isNotNull())
    backfilled = filled.groupBy("feed", F.col("known_at").alias("time")).agg(F.count(F.lit(1)).alias("backfilled"))

    out = base
    for part in (new_ac, upd_fl, new_fl, new_pos, backfilled):
        out = out.join(part, _KEY, "left")
    cols = ["messages", "new_aircraft", "updated_aircraft", "new_flights", "updated_flights", "new_positions", "backfilled"]
    return out.select(*_KEY, *(F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in cols))
