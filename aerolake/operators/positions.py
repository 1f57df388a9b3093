"""Position reports: callsign backfill, deduplication and the positions table.

Per feed and aircraft, in time order:

* **Backfill** (forward as-of fill): a report takes the first callsign its
  aircraft shows at or after its own time; the callsign counts when it came
  within the look-back window W. Callsigns are never carried forward.
* **Dedup**: a report is dropped when an earlier *kept* report of the same
  callsign, rounded place and altitude lies within W and its callsign was
  already known. Because only kept reports suppress, this is a fold, not a
  self-join: a self-join drops too much.

Scale notes. The backfill runs in W-long time buckets, so no task ever holds
more than one bucket of one aircraft; a second, 60x smaller pass over bucket
summaries links the buckets. The fold groups rows by (feed, hex, callsign,
rounded lat, rounded lon): only rows of one group can match. Moving aircraft
give one-row groups that pass through at Arrow speed; the fold keeps only the
kept rows of the last W seconds as state, so memory stays bounded however
long a parked aircraft keeps reporting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.config import DEFAULTS

_NEVER = -(2**62)  # stands for NULL: equal to nothing
_NEVER_X = -(2**62) + 1
_NOT_KNOWN = 2**62  # known_at of a callsign never learned: after every report
_MICROS = 1_000_000


# --------------------------------------------------------------------------- backfill


def next_callsign(rows: DataFrame, keys: tuple[str, ...] = ("feed", "hex"), window_seconds: int = DEFAULTS.window_seconds) -> DataFrame:
    """Add ``known_at`` and ``known_flight``: the first callsign of the same keys at or after each row.

    Rows whose ``flight`` is set are the callsign events. The search is
    unbounded forward in time. Computed per W-long time bucket, then across
    buckets from per-bucket summaries, so a long-lived hot key is split.
    """
    bucket = F.floor(F.unix_micros("time") / F.lit(window_seconds * _MICROS)).cast("bigint")
    ev = F.when(F.col("flight").isNotNull(), F.struct(F.col("time").alias("t"), F.col("flight").alias("f")))
    part = [*keys, "_b"]
    w_in = (
        Window.partitionBy(*part)
        .orderBy(F.col("time").desc(), F.col("flight").isNotNull().desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    whole = Window.partitionBy(*part)
    r = (
        rows.withColumn("_b", bucket)
        .withColumn("_ev", ev)
        .withColumn("_in", F.last("_ev", ignorenulls=True).over(w_in))
        .withColumn("_first", F.min("_ev").over(whole))
        .withColumn("_rn", F.row_number().over(w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    )
    # One summary row per bucket, taken from the windowed rows so the bucket exchange is shared.
    summary = r.filter(F.col("_rn") == 1).select(*part, "_first")
    w_after = Window.partitionBy(*keys).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    later = summary.select(*part, F.last("_first", ignorenulls=True).over(w_after).alias("_later"))
    known = F.coalesce(F.col("_in"), F.col("_later"))
    return (
        r.join(later, part, "left")
        .withColumn("known_at", known["t"])
        .withColumn("known_flight", known["f"])
        .drop("_b", "_ev", "_in", "_first", "_rn", "_later")
    )


def backfill_callsigns(obs: DataFrame, window_seconds: int = DEFAULTS.window_seconds) -> DataFrame:
    """Each report with ``known_at`` and ``final_flight`` (the callsign known within W, else NULL)."""
    r = next_callsign(obs, ("feed", "hex"), window_seconds)
    within = F.col("known_at") <= F.col("time") + F.make_dt_interval(secs=F.lit(window_seconds))
    return r.withColumn("final_flight", F.when(within, F.col("known_flight"))).drop("known_flight")


# --------------------------------------------------------------------------- dedup fold

_FOLD_KEYS = ("_kf", "_kh", "_kc", "_klat", "_klon")


def _fold_partition(window_us: int, out_cols: list[str]):
    """Per-partition fold over rows sorted by group key and time; yields kept rows to emit."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cur = None
        kept: list[tuple] = []
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            keys = list(zip(*(pdf[k].to_numpy() for k in _FOLD_KEYS)))
            t = pdf["_t"].to_numpy()
            ka = pdf["_ka"].to_numpy()
            elig = pdf["_elig"].to_numpy()
            ab = pdf["_ab"].to_numpy()
            sg = pdf["_sg"].to_numpy()
            xg = pdf["_xg"].to_numpy()
            keep = np.ones(n, dtype=bool)
            for i in range(n):
                if keys[i] != cur:
                    cur = keys[i]
                    kept = []
                ti = t[i]
                lo = ti - window_us
                if kept and kept[0][0] < lo:
                    kept = [s for s in kept if s[0] >= lo]
                if elig[i]:
                    abi, xgi = ab[i], xg[i]
                    dropped = False
                    for st, ska, sab, ssg in kept:
                        if ska < ti and ((sab is not None and sab == abi) or ssg == xgi):
                            dropped = True
                            break
                    if dropped:
                        keep[i] = False
                        continue
                kept.append((ti, ka[i], ab[i], sg[i]))
            mask = keep & pdf["_emit"].to_numpy()
            if mask.any():
                yield pdf.loc[mask, out_cols]

    return run


def fold_dedup(candidates: DataFrame, payload: list[str], window_seconds: int = DEFAULTS.window_seconds) -> DataFrame:
    """Keep the candidates that no earlier kept candidate suppresses; returns ``payload`` columns.

    ``candidates`` carries: feed, hex, time, flight (own callsign), final_flight,
    known_at, lat, lon (raw or rounded decimals), alt_baro, alt_geom, and
    ``emit`` (False for already stored rows, which suppress but are not
    returned and never dropped) and ``droppable``.
    """
    lat3, lon3 = F.round("lat", 3), F.round("lon", 3)
    foldable = F.col("final_flight").isNotNull() & F.col("lon").isNotNull() & F.col("lat").isNotNull()
    bypass = candidates.filter(~foldable & F.col("emit")).select(*payload)
    geom_r = F.round("alt_geom", 0)
    prepared = candidates.filter(foldable).select(
        F.col("feed").alias("_kf"),
        F.col("hex").alias("_kh"),
        F.col("final_flight").alias("_kc"),
        (lat3 * 1000).cast("bigint").alias("_klat"),
        (lon3 * 1000).cast("bigint").alias("_klon"),
        F.unix_micros("time").alias("_t"),
        F.coalesce(F.unix_micros("known_at"), F.lit(_NOT_KNOWN)).alias("_ka"),
        (
            F.col("droppable")
            & F.col("flight").isNotNull()
            & (F.col("lat") == lat3)
            & (F.col("lon") == lon3)
        ).alias("_elig"),
        F.col("alt_baro").alias("_ab"),
        F.coalesce(geom_r.cast("bigint"), F.lit(_NEVER)).alias("_sg"),
        F.coalesce(F.when(F.col("alt_geom") == geom_r, geom_r.cast("bigint")), F.lit(_NEVER_X)).alias("_xg"),
        F.col("emit").alias("_emit"),
        *payload,
    )
    encoded, decode = _arrow_friendly(prepared, payload)
    out_schema = T.StructType([f for f in encoded.schema.fields if f.name in payload])
    ordered = encoded.repartition(*_FOLD_KEYS).sortWithinPartitions(*_FOLD_KEYS, "_t")
    folded = ordered.mapInPandas(_fold_partition(window_seconds * _MICROS, payload), out_schema)
    return bypass.unionByName(folded.select(*decode))


def _arrow_friendly(df: DataFrame, cols: list[str]) -> tuple[DataFrame, list[Column]]:
    """Encode decimals as unscaled longs and timestamps as epoch micros for the trip through Python.

    Pandas would turn them into per-value Python objects; longs stay numpy
    arrays. Returns the encoded frame and the columns that decode it.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    enc, dec = [], []
    for c in df.columns:
        t = types[c]
        if c in cols and isinstance(t, T.DecimalType) and t.precision <= 18:
            enc.append((F.col(c) * F.lit(10**t.scale)).cast("bigint").alias(c))
            dec.append((F.col(c).cast(f"decimal({t.precision},0)") / F.lit(10**t.scale)).cast(t).alias(c))
        elif c in cols and isinstance(t, T.TimestampType):
            enc.append(F.unix_micros(c).alias(c))
            dec.append(F.timestamp_micros(c).alias(c))
        else:
            enc.append(F.col(c))
            if c in cols:
                dec.append(F.col(c))
    return df.select(*enc), dec


# --------------------------------------------------------------------------- positions table


def _candidates(obs: DataFrame) -> DataFrame:
    """Position reports: a latitude and at least one altitude; longitude not required."""
    return obs.filter(F.col("lat").isNotNull() & (F.col("alt_baro").isNotNull() | F.col("alt_geom").isNotNull()))


def history_row(flight: Column) -> list[Column]:
    """Columns of the positions table's short form from a candidate row."""
    return [
        F.col("feed"),
        F.col("time"),
        F.col("hex"),
        flight.alias("flight"),
        F.col("alt_baro"),
        F.round("alt_geom", 0).cast("int").alias("alt_geom"),
        F.round("lat", 3).cast("decimal(9,3)").alias("lat"),
        F.round("lon", 3).cast("decimal(9,3)").alias("lon"),
    ]


def kept_positions(filled: DataFrame, window_seconds: int = DEFAULTS.window_seconds) -> DataFrame:
    """Candidates kept by the dedup fold, with their backfill columns (feed, time, hex, ...)."""
    cand = _candidates(filled).withColumn("emit", F.lit(True)).withColumn("droppable", F.lit(True))
    payload = ["feed", "time", "hex", "flight", "final_flight", "known_at", "alt_baro", "alt_geom", "lat", "lon"]
    return fold_dedup(cand, payload, window_seconds)


def position_history(obs: DataFrame, window_seconds: int = DEFAULTS.window_seconds) -> DataFrame:
    """The positions table from observations of loaded snapshots (short form)."""
    kept = kept_positions(backfill_callsigns(obs, window_seconds), window_seconds)
    return kept.select(*history_row(F.col("final_flight")))


def dedup_positions(obs: DataFrame, window_seconds: int = DEFAULTS.window_seconds) -> DataFrame:
    """Kept candidates with their own callsign and unrounded coordinates."""
    kept = kept_positions(backfill_callsigns(obs, window_seconds), window_seconds)
    return kept.select("feed", "time", "hex", "flight", "lat", "lon")


def unfilled_orphans(obs: DataFrame, window_seconds: int = DEFAULTS.window_seconds) -> DataFrame:
    """Positions still without a callsign, and when the aircraft's next callsign came, if ever."""
    kept = kept_positions(backfill_callsigns(obs, window_seconds), window_seconds)
    return kept.filter(F.col("final_flight").isNull()).select(
        "feed", "time", "hex", F.col("known_at").alias("next_callsign_at")
    )
