"""Writing a repaired copy of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.config import checkpoint_root
from aerolake.operators import repair as R
from aerolake.operators import sightings as S
from aerolake.plans.archive import by_day
from aerolake.sources.tables import read_table, table_path


def repair_stored_tables(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Write the stored tables of ``folder``, repaired, to the new folder ``target``; returns what became of each position key.

    ``target`` gets stored_positions by day, known_flights and known_aircraft, in which
    every key is there once and every aircraft is known, and quarantined_positions with
    the rows that contradict each other. Repairing ``target`` again changes nothing.
    """
    checkpoint_root(spark)
    positions = read_table(spark, folder, "stored_positions").drop("day")
    aircraft = read_table(spark, folder, "known_aircraft")
    flights = read_table(spark, folder, "known_flights")
    groups = R.position_groups(positions).checkpoint()
    repaired = R.repaired_positions(groups, positions.columns)
    added = R.missing_aircraft(repaired, flights, aircraft).checkpoint()

    by_day(repaired).write.partitionBy("day").parquet(table_path(target, "stored_positions"))
    R.conflicting_rows(positions, groups).write.parquet(table_path(target, "quarantined_positions"))
    S.flight_history_with_prior(flights.limit(0), flights).write.parquet(table_path(target, "known_flights"))
    aircraft.unionByName(added, allowMissingColumns=True).write.parquet(table_path(target, "known_aircraft"))

    flags = added.select("hex", F.lit(True).alias("_added"))
    return groups.join(flags, "hex", "left").select(*R.KEYS, "flight", "copies", "outcome", F.coalesce("_added", F.lit(False)).alias("aircraft_added"))
