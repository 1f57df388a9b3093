"""Observation filters and the typed positions row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions.fields import callsign, icao_address, mlat_count, mode_flag, nav_modes_text, to_column_type
from aerolake.schema import NUMERIC_FIELDS, POSITION_COLUMNS, TEXT_FIELDS


def icao_only(flat: DataFrame) -> DataFrame:
    """Rows with a real ICAO address (hex not NULL, not empty, no leading '~'), as written."""
    return flat.filter(icao_address(F.col("hex")))


def with_callsign(flat: DataFrame) -> DataFrame:
    """ICAO rows with a callsign, its space padding removed."""
    return icao_only(flat).withColumn("flight", callsign(F.col("flight"))).filter(F.col("flight").isNotNull())


def has_position() -> Column:
    """Whether a row reports a position: lat and at least one altitude; lon not required."""
    return F.col("lat").isNotNull() & (F.col("alt_baro").isNotNull() | F.col("alt_geom").isNotNull())


def positioned(flat: DataFrame) -> DataFrame:
    """ICAO rows reporting a position."""
    return icao_only(flat).filter(has_position())


def time_slice(flat: DataFrame, end, window_seconds: int) -> DataFrame:
    """Rows with end - W <= time <= end (both bounds inclusive)."""
    start = F.lit(end) - F.make_dt_interval(secs=F.lit(window_seconds))
    return flat.filter((F.col("time") >= start) & (F.col("time") <= F.lit(end)))


def typed_elements(elements: DataFrame) -> DataFrame:
    """Every element field converted to its positions-table type and scale (keyed by feed, time, hex)."""
    by_name = {f.name: f for f in (*NUMERIC_FIELDS, *TEXT_FIELDS)}
    cols = []
    for name, _ in POSITION_COLUMNS:
        if name in ("feed", "time", "hex"):
            cols.append(F.col(name))
        elif name == "flight":
            cols.append(callsign(F.col("flight")).alias("flight"))
        elif name == "nav_modes":
            cols.append(nav_modes_text(F.col("nav_modes")).alias("nav_modes"))
        elif name == "mlat":
            cols.append(mlat_count(F.col("mlat")).alias("mlat"))
        elif name == "mode_a":
            cols.append(mode_flag(F.col("modea")).alias("mode_a"))
        elif name == "mode_c":
            cols.append(mode_flag(F.col("modec")).alias("mode_c"))
        else:
            cols.append(to_column_type(F.col(by_name[name].key), by_name[name]).alias(name))
    return elements.filter(icao_address(F.col("hex"))).select(*cols)


def project_status(history: DataFrame, elements: DataFrame) -> DataFrame:
    """Full typed positions rows for the positions table's rows; flight is the filled callsign."""
    typed = typed_elements(elements).drop("flight")
    keys = history.select("feed", "time", "hex", "flight")
    names = [n for n, _ in POSITION_COLUMNS]
    return keys.join(typed, ["feed", "time", "hex"]).select(*names)
