"""From landed files to staged snapshots, load decisions and observations.

A landed file is accepted when its body is a lax JSON object with a numeric
``now`` and it is the first arrival of its (feed, time). An accepted snapshot
then loads wholly or fails wholly. All per-document checks are array
expressions on the parsed element list, so they run where the file is read;
only the duplicate check needs a shuffle, and that one carries four narrow
columns, never the body.
"""

from __future__ import annotations

from aerolake.functions.time import utc_date
from aerolake.functions.casts import try_cast as _try_cast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.fields import (
    callsign,
    has_violation,
    icao_address,
    positioned_raw,
    trim_spaces,
)
from aerolake.schema import FLIGHT_WIDTH, HEX_WIDTH
from aerolake.sources.landed import documents, evaluate_once, parsed_documents


def _considered(elements):
    return F.filter(elements, lambda e: icao_address(e["hex"]))


def load_failure(elements) -> F.Column:
    """True when applying the snapshot would break a key or column rule of the stored tables.

    Considered elements are those with an ICAO address. The snapshot fails when
    an address repeats, is not 6 bytes, a trimmed callsign exceeds 15 bytes, or
    a positioned element holds a value its column cannot store.
    """
    c = _considered(elements)
    hexes = F.transform(c, lambda e: e["hex"])
    repeated = F.size(F.array_distinct(hexes)) < F.size(hexes)
    bad = F.exists(
        c,
        lambda e: (F.octet_length(e["hex"]) != HEX_WIDTH)
        | (F.coalesce(F.octet_length(trim_spaces(e["flight"])), F.lit(0)) > FLIGHT_WIDTH)
        | (positioned_raw(e) & has_violation(e)),
    )
    return F.coalesce(repeated | bad, F.lit(False))


def snapshot_files(landed: DataFrame, *keep: str) -> DataFrame:
    """Per landed file: parse results and the all-or-nothing load outcome (row-local), with the columns ``keep`` of ``landed``."""
    docs = parsed_documents(landed, *keep)
    elements = F.coalesce(F.col("elements"), F.array())
    return evaluate_once(
        docs,
        ["landing_id", "feed", "received_at", *keep, "valid", "time", "elements"],
        n_elements=F.size(elements).cast("int"),
        n_icao=F.size(_considered(elements)).cast("int"),
        load_failed=load_failure(elements),
    )


def snapshot_keys(landed: DataFrame) -> DataFrame:
    """Narrow per-file columns (validity and time) without extracting elements."""
    return documents(landed).select("landing_id", "feed", "received_at", "valid", "time")


def validate_json(landed: DataFrame) -> DataFrame:
    return snapshot_keys(landed).select("landing_id", "valid")


def snapshot_times(landed: DataFrame) -> DataFrame:
    return snapshot_keys(landed).select("landing_id", "time")


def duplicate_snapshots(files: DataFrame) -> DataFrame:
    """Files whose (feed, time) an earlier arrival already holds; the first arrival wins.

    Arrival order is received_at, then landing_id. Shuffles only four narrow
    columns by (feed, time); each group holds the copies of one snapshot.
    """
    timed = files.filter(F.col("valid") & F.col("time").isNotNull()).select("landing_id", "feed", "time", "received_at")
    w = Window.partitionBy("feed", "time").orderBy("received_at", "landing_id")
    return (
        timed.withColumn("kept_landing_id", F.first("landing_id").over(w))
        .filter(F.col("landing_id") != F.col("kept_landing_id"))
        .select("landing_id", "feed", "time", "kept_landing_id")
    )


def file_ledger(files: DataFrame, duplicates: DataFrame | None = None) -> DataFrame:
    """Outcome of every landed file: REJECTED with a reason, or the load status.

    Reasons are checked in order: 'invalid', 'no_time', 'duplicate'; an accepted
    file is DONE, or FAILED with reason 'values'.
    """
    if duplicates is None:
        duplicates = duplicate_snapshots(files)
    dup_ids = duplicates.select("landing_id", F.lit(True).alias("is_dup"))
    f = files.select("landing_id", "feed", "time", "received_at", "valid", "load_failed").join(dup_ids, "landing_id", "left")
    reason = (
        F.when(~F.col("valid"), "invalid")
        .when(F.col("time").isNull(), "no_time")
        .when(F.col("is_dup").isNotNull(), "duplicate")
        .when(F.col("load_failed"), "values")
    )
    status = (
        F.when(reason.isin("invalid", "no_time", "duplicate"), "REJECTED")
        .when(F.col("load_failed"), "FAILED")
        .otherwise("DONE")
    )
    return f.select("landing_id", "feed", "time", "received_at", status.alias("status"), reason.alias("reason"))


def accepted_files(files: DataFrame, duplicates: DataFrame | None = None) -> DataFrame:
    """Files that are staged: valid, timed and first of their (feed, time)."""
    if duplicates is None:
        duplicates = duplicate_snapshots(files)
    timed = files.filter(F.col("valid") & F.col("time").isNotNull())
    return timed.join(duplicates.select("landing_id"), "landing_id", "left_anti")


def loaded_files(files: DataFrame, duplicates: DataFrame | None = None) -> DataFrame:
    """Accepted files whose snapshot loads (status DONE)."""
    return accepted_files(files, duplicates).filter(~F.col("load_failed"))


def stage_snapshots(landed: DataFrame, files: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(stage, rejects): accepted raw snapshots with state RECEIVED, and rejected files with reason."""
    files = files if files is not None else snapshot_files(landed)
    dups = duplicate_snapshots(snapshot_keys(landed))
    acc = accepted_files(files, dups).select("landing_id", "feed", "time")
    stage = acc.join(landed.select("landing_id", "body"), "landing_id").select(
        "feed",
        "time",
        "landing_id",
        "body",
        F.lit("RECEIVED").alias("status"),
        utc_date(F.col("time")).alias("day"),
    )
    rejects = (
        file_ledger(files, dups)
        .filter(F.col("status") == "REJECTED")
        .join(landed.select("landing_id", "path", "body"), "landing_id")
        .select("landing_id", "feed", "path", "received_at", "body", "reason")
    )
    return stage, rejects


def load_snapshots(files: DataFrame, duplicates: DataFrame | None = None) -> DataFrame:
    """Per accepted snapshot: DONE or FAILED, with its element counts."""
    return accepted_files(files, duplicates).select(
        "feed",
        "time",
        F.when(F.col("load_failed"), "FAILED").otherwise("DONE").alias("status"),
        F.col("n_elements").alias("elements"),
        F.col("n_icao").alias("icao"),
    )


def element_rows(files: DataFrame) -> DataFrame:
    """One row per aircraft element of each file, with its feed and time (explode, no shuffle)."""
    return files.select("landing_id", "feed", "time", F.explode("elements").alias("e")).select(
        "landing_id", "feed", "time", "e.*"
    )


def flatten_snapshots(elements: DataFrame) -> DataFrame:
    """Observation columns read by the loaders, numbers as decimal(18,9)."""
    def num(c: str) -> F.Column:
        return _try_cast(F.col(c), "decimal(18,9)").alias(c)

    return elements.select(
        "feed",
        "time",
        "hex",
        "flight",
        "alt_baro",
        num("alt_geom"),
        num("gs"),
        num("lat"),
        num("lon"),
        "squawk",
        "category",
        "nav_modes",
        "mlat",
    )


def observations(elements: DataFrame) -> DataFrame:
    """ICAO observations with the trimmed callsign and the decimal position fields."""
    return elements.filter(icao_address(F.col("hex"))).select(
        "feed",
        "time",
        "hex",
        callsign(F.col("flight")).alias("flight"),
        "alt_baro",
        _try_cast(F.col("alt_geom"), "decimal(18,9)").alias("alt_geom"),
        _try_cast(F.col("lat"), "decimal(18,9)").alias("lat"),
        _try_cast(F.col("lon"), "decimal(18,9)").alias("lon"),
    )
