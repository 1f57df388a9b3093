"""Repairing stored tables after repeated or interrupted loads.

A position key that several rows hold keeps one row if they agree. Rows that
contradict each other are set aside, since nothing tells which is right.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ["feed", "time", "hex"]


def position_groups(positions: DataFrame) -> DataFrame:
    """One row per position key: copies, outcome, flight, and the other columns as the struct ``rest``.

    outcome is 'single', 'merged' for rows that agree in every column, or 'conflict'.
    NULL agrees with NULL, and in ``flight`` also with one callsign.
    """
    rest = F.struct(*(c for c in positions.columns if c not in [*KEYS, "flight"]))
    groups = positions.groupBy(*KEYS).agg(
        F.count("*").alias("copies"), F.min(rest).alias("rest"), F.max(rest).alias("_rest"), F.min("flight").alias("flight"), F.max("flight").alias("_flight")
    )
    agree = (F.col("rest") == F.col("_rest")) & F.col("flight").eqNullSafe(F.col("_flight"))
    outcome = F.when(F.col("copies") == 1, "single").when(agree, "merged").otherwise("conflict")
    flight = F.when(F.col("outcome") != "conflict", F.col("flight"))
    return groups.withColumn("outcome", outcome).select(*KEYS, "copies", "outcome", flight.alias("flight"), "rest")


def repaired_positions(groups: DataFrame, columns: list[str]) -> DataFrame:
    """The one row of every key without a conflict."""
    return groups.filter(F.col("outcome") != "conflict").select(*KEYS, "flight", "rest.*").select(*columns)


def conflicting_rows(positions: DataFrame, groups: DataFrame) -> DataFrame:
    """All rows, unchanged, of the keys with a conflict."""
    conflicts = groups.filter(F.col("outcome") == "conflict").select(*(F.col(key).alias(f"_{key}") for key in KEYS))
    return positions.join(conflicts, reduce(and_, (F.col(key).eqNullSafe(F.col(f"_{key}")) for key in KEYS)), "left_semi")


def missing_aircraft(positions: DataFrame, flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """hex, first_seen and last_seen of aircraft that positions or flights name and ``aircraft`` lacks."""
    seen = positions.select("hex", F.col("time").alias("first_seen"), F.col("time").alias("last_seen"))
    seen = seen.unionByName(flights.select("hex", "first_seen", "last_seen")).filter(F.col("hex").isNotNull())
    seen = seen.groupBy("hex").agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    return seen.join(aircraft.select("hex"), "hex", "left_anti")
