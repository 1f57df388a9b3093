"""Landed snapshot files: one receiver document per file.

In production the collector drops each snapshot as a file under
``landing/FEED/YYYY-MM-DD/N.json`` (N = epoch time in tenths of a second);
re-deliveries append a suffix such as ``.retry``. ``read_landing_files`` turns
such a folder into rows of the landed-snapshot table; the archive jobs read the
table form directly.
"""

from __future__ import annotations

from aerolake.functions.casts import try_cast as _try_cast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.documents import (
    accept_repeated_keys,
    aircraft_elements,
    jackson_array,
    object_text,
    python_escapes_to_json,
    python_words_to_json,
    snapshot_time,
)

_PATH = r"^landing/([^/]+)/(\d{4}-\d{2}-\d{2})/(\d+)\.json((?:\.[^/]*)?)$"


def landing_path_parts(path: Column) -> dict[str, Column]:
    """Feed, event day, tenths of the epoch second and re-delivery flag from a landing path.

    A path not of the landing form gives NULL for all four.
    """
    ok = path.rlike(_PATH)
    day = F.try_to_date(F.regexp_extract(path, _PATH, 2), "yyyy-MM-dd")
    tenths = _try_cast(F.regexp_extract(path, _PATH, 3), "bigint")
    ok = ok & day.isNotNull() & tenths.isNotNull()
    return {
        "path_feed": F.when(ok, F.regexp_extract(path, _PATH, 1)),
        "path_day": F.when(ok, day),
        "path_tenths": F.when(ok, tenths),
        "redelivery": F.when(ok, F.regexp_extract(path, _PATH, 4) != F.lit("")),
    }


def read_snapshots(landed: DataFrame) -> DataFrame:
    """One row per landed file with the parts its landing path carries; the body is unchanged."""
    parts = landing_path_parts(F.col("path"))
    return landed.select(
        "landing_id",
        *(c.alias(n) for n, c in parts.items()),
        "received_at",
        "body",
    )


def evaluate_once(df: DataFrame, keep: list[str], **cols: Column) -> DataFrame:
    """Add columns computed exactly once per row.

    Catalyst may copy a deterministic expression into every filter and
    projection that uses it; for a JSON parse that multiplies the cost. A
    generator output cannot be inlined, so the columns are produced by
    ``inline`` of a one-element array.
    """
    packed = F.array(F.struct(*(c.alias(n) for n, c in cols.items())))
    return df.select(*keep, F.inline(packed))


def documents(landed: DataFrame, *keep: str) -> DataFrame:
    """Parse every landed body once: ``valid``, event ``time`` and the VARIANT ``doc`` (row-local).

    keep: further columns of ``landed`` to carry along.
    """
    base = ["landing_id", "feed", "received_at", *keep]
    lax = evaluate_once(landed, base, body=python_words_to_json(F.col("body")))
    w = evaluate_once(evaluate_once(lax, base, body=python_escapes_to_json(F.col("body"))), base, wrapped=jackson_array(F.col("body")))
    accept_repeated_keys(landed.sparkSession)
    d = evaluate_once(w, base, doc=F.try_parse_json(object_text(F.col("wrapped"))))
    return evaluate_once(d, [*base, "doc"], valid=F.col("doc").isNotNull(), time=snapshot_time(F.col("doc")))


def parsed_documents(landed: DataFrame, *keep: str) -> DataFrame:
    """Documents with their aircraft elements as structs (NULL when there is no list)."""
    docs = documents(landed, *keep)
    return evaluate_once(
        docs, ["landing_id", "feed", "received_at", *keep, "valid", "time"], elements=aircraft_elements(F.col("doc"))
    )


def read_landing_files(spark: SparkSession, folder: str, streaming: bool = False) -> DataFrame:
    """Read a landing folder of raw JSON files as landed-snapshot rows.

    Each file is one document (whole-text mode). The path below the landing
    root and the file's modification time stand in for the ledger's path and
    arrival time; the landing id is a hash of the path.
    """
    reader = spark.readStream if streaming else spark.read
    raw = reader.option("recursiveFileLookup", "true").text(folder, wholetext=True)
    full = F.col("_metadata.file_path")
    rel = F.regexp_extract(full, r"(landing/.*)$", 1)
    return raw.select(
        F.xxhash64(full).alias("landing_id"),
        F.regexp_extract(rel, r"^landing/([^/]+)/", 1).alias("feed"),
        rel.alias("path"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("body"),
    )
