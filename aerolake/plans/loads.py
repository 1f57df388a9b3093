"""The loader's input stages, shared by every job that reads landed snapshots.

``SnapshotLoad`` wires the stages once per job: parsed files, duplicate check,
accepted and loaded snapshots, and the observations of loaded snapshots.
Everything stays lazy; Catalyst prunes what a job does not use. Lazy stages parse
again for every branch that reads them, so jobs with several branches take
``parsed_once``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.config import scratch_path
from aerolake.operators import staging


def spread_for_parsing(landed: DataFrame) -> DataFrame:
    """Spread landed rows over all cores before parsing when the input has fewer splits than cores.

    Parsing is the CPU-heavy step and runs where rows are. A warehouse of many
    files already has many splits and is left as it is; a few large files
    (one row group each) would otherwise parse in a few tasks.
    """
    parallelism = landed.sparkSession.sparkContext.defaultParallelism
    if landed.rdd.getNumPartitions() >= parallelism:
        return landed
    return landed.repartition(parallelism)


#: Element fields that observations hold.
OBSERVED = ("hex", "flight", "alt_baro", "alt_geom", "lat", "lon")


def stored_once(rows: DataFrame) -> DataFrame:
    """Rows that several steps read, computed a single time and kept in the shared scratch folder."""
    path = scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def with_fields(files: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Parsed files whose elements keep these fields only."""
    return files.withColumn("elements", F.transform("elements", lambda e: F.struct(*(e[f].alias(f) for f in fields))))


class SnapshotLoad:
    """Lazy stages of loading a set of landed snapshot files."""

    def __init__(self, landed: DataFrame, files: DataFrame | None = None):
        """files: the parsed form of ``landed``, where there is one already."""
        if files is None:
            self.landed = spread_for_parsing(landed)
        else:
            self.landed, self.files, self.keys = landed, files, files

    @classmethod
    def parsed_once(cls, landed: DataFrame, fields: tuple[str, ...] | None = OBSERVED) -> SnapshotLoad:
        """A load whose bodies are parsed now, a single time, whatever its stages are used for.

        fields: the element fields that later steps read; None keeps all of them.
        """
        load = cls(landed)
        load.files = load.keys = stored_once(with_fields(load.files, fields) if fields else load.files)
        # Stored, the few repeated files are known to be few: Spark sends them to the parsed files instead of shuffling those.
        load.duplicates = stored_once(load.duplicates)
        return load

    @cached_property
    def files(self) -> DataFrame:
        return staging.snapshot_files(self.landed)

    @cached_property
    def keys(self) -> DataFrame:
        """Narrow per-file validity and time; cheaper than ``files`` (no element extraction)."""
        return staging.snapshot_keys(self.landed)

    @cached_property
    def duplicates(self) -> DataFrame:
        return staging.duplicate_snapshots(self.keys)

    @cached_property
    def ledger(self) -> DataFrame:
        return staging.file_ledger(self.files, self.duplicates)

    @cached_property
    def accepted(self) -> DataFrame:
        return staging.accepted_files(self.files, self.duplicates)

    @cached_property
    def loaded(self) -> DataFrame:
        return self.accepted.filter(~F.col("load_failed"))

    @cached_property
    def accepted_elements(self) -> DataFrame:
        return staging.element_rows(self.accepted)

    @cached_property
    def loaded_elements(self) -> DataFrame:
        return staging.element_rows(self.loaded)

    @cached_property
    def observations(self) -> DataFrame:
        """ICAO observations of loaded snapshots (trimmed callsign, decimal fields)."""
        return staging.observations(self.loaded_elements)

    @cached_property
    def status(self) -> DataFrame:
        return staging.load_snapshots(self.files, self.duplicates)
