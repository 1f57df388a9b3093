"""Data-quality checks for rules that Parquet does not enforce.

The stored tables come from a database that enforced keys, references and
column types. These checks find what would have been refused; each returns
the offending keys with a reason or a count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.time import utc_text
from aerolake.functions.fields import element_violations, icao_address, positioned_raw


def _key_text(cols: list[str], df: DataFrame) -> F.Column:
    parts = []
    for c in cols:
        dtype = dict(df.dtypes)[c]
        v = utc_text(F.col(c)) if dtype.startswith("timestamp") else F.col(c).cast("string")
        parts.append(F.coalesce(v, F.lit("")))
    return F.concat_ws("|", *parts)


def key_violations(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Key values held by more than one row, per table (identical rows included)."""
    out = None
    for name, (df, keys) in tables.items():
        v = (
            df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1)
            .select(F.lit(name).alias("table_name"), _key_text(keys, df).alias("key_text"), "copies")
        )
        out = v if out is None else out.unionByName(v)
    return out


def reference_violations(children: dict[str, DataFrame], aircraft: DataFrame) -> DataFrame:
    """Per child table, hexes missing from the aircraft table, with their row counts (NULL hex counts)."""
    known = aircraft.select("hex").distinct()
    out = None
    for name, df in children.items():
        counts = df.groupBy("hex").agg(F.count(F.lit(1)).alias("rows"))
        v = counts.join(known, "hex", "left_anti").select(F.lit(name).alias("table_name"), "hex", "rows")
        out = v if out is None else out.unionByName(v)
    return out


def value_violations(files: DataFrame) -> DataFrame:
    """Per positioned ICAO element of accepted snapshots, each field its column cannot hold."""
    els = files.select("feed", "time", F.explode("elements").alias("e"))
    checked = els.filter(icao_address(F.col("e.hex")) & positioned_raw(F.col("e")))
    return (
        checked.select("feed", "time", F.col("e.hex").alias("hex"), F.explode(element_violations(F.col("e"))).alias("v"))
        .select("feed", "time", "hex", "v.field", "v.reason")
        .distinct()
    )


# Reference statements of the key and reference checks in plain SQL (DuckDB dialect).
KEY_VIOLATIONS_SQL = """
SELECT 'known_aircraft' AS table_name, COALESCE(hex, '') AS key_text, COUNT(*) AS copies
FROM known_aircraft GROUP BY hex HAVING COUNT(*) > 1
UNION ALL
SELECT 'known_flights', COALESCE(flight, '') || '|' || COALESCE(hex, ''), COUNT(*)
FROM known_flights GROUP BY flight, hex HAVING COUNT(*) > 1
UNION ALL
SELECT 'stored_positions',
       COALESCE(feed, '') || '|' || COALESCE(strftime(timezone('UTC', time), '%Y-%m-%d %H:%M:%S'), '') || '|' || COALESCE(hex, ''),
       COUNT(*)
FROM stored_positions GROUP BY feed, time, hex HAVING COUNT(*) > 1
"""

REFERENCE_VIOLATIONS_SQL = """
SELECT 'known_flights' AS table_name, hex, COUNT(*) AS rows
FROM known_flights f
WHERE NOT EXISTS (SELECT 1 FROM known_aircraft a WHERE a.hex = f.hex)
GROUP BY hex
UNION ALL
SELECT 'stored_positions', hex, COUNT(*)
FROM stored_positions p
WHERE NOT EXISTS (SELECT 1 FROM known_aircraft a WHERE a.hex = p.hex)
GROUP BY hex
"""
