"""Access to the stored tables of one warehouse folder.

A warehouse folder holds one Parquet dataset per table:
``landed_snapshots``, ``load_attempts``, ``registry_pages``, ``known_aircraft``,
``known_flights``, ``stored_positions`` and ``receivers``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "landed_snapshots",
    "load_attempts",
    "registry_pages",
    "known_aircraft",
    "known_flights",
    "stored_positions",
    "receivers",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table; Parquet column pruning and filter pushdown apply downstream."""
    return spark.read.parquet(table_path(folder, name))
