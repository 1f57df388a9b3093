"""The positions table's field list, which drives parsing, typing and validation.

Each reported field of an aircraft element has a column in the positions table.
Numeric columns are stored as decimals of fixed precision and scale (integers
are decimal(p,0)); text columns have a byte width. The same list builds the
element struct read from the JSON, the typed projection of stored positions
and the per-field value checks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    name: str  # column of the positions table
    key: str  # key in the receiver's aircraft element
    kind: str  # "int", "dec" or "text"
    precision: int = 0
    scale: int = 0
    width: int = 0  # UTF-8 byte width of a text column

    @property
    def spark_type(self) -> T.DataType:
        if self.kind == "int":
            return T.IntegerType()
        if self.kind == "dec":
            return T.DecimalType(self.precision, self.scale)
        return T.StringType()


def _i(name: str, p: int, key: str | None = None) -> Field:
    return Field(name, key or name, "int", p, 0)


def _d(name: str, p: int, s: int) -> Field:
    return Field(name, name, "dec", p, s)


def _t(name: str, width: int) -> Field:
    return Field(name, name, "text", width=width)


# Numeric and text fields read straight from the element, in positions-table order.
# Precision and scale per column, as the positions table declares them.
NUMERIC_FIELDS: tuple[Field, ...] = (
    _i("alt_geom", 6),
    _d("gs", 5, 1),
    _i("ias", 4),
    _i("tas", 4),
    _d("mach", 4, 3),
    _d("track", 4, 1),
    _d("track_rate", 5, 2),
    _d("roll", 4, 1),
    _d("mag_heading", 4, 1),
    _d("true_heading", 4, 1),
    _i("baro_rate", 5),
    _i("geom_rate", 5),
    _i("squawk", 4),
    _d("nav_qnh", 5, 1),
    _i("nav_altitude_mcp", 6),
    _i("nav_altitude_fms", 6),
    _d("nav_heading", 4, 1),
    _d("lat", 9, 3),
    _d("lon", 9, 3),
    _i("nic", 3),
    _i("rc", 4),
    _i("version", 3),
    _i("nic_baro", 3),
    _i("nac_p", 3),
    _i("nac_v", 3),
    _i("sil", 3),
    _i("gva", 3),
    _i("sda", 3),
    _d("rssi", 4, 1),
)

# Text columns and their byte widths: alt_baro holds a number or "ground".
TEXT_FIELDS: tuple[Field, ...] = (
    _t("alt_baro", 6),
    _t("category", 2),
    _t("sil_type", 10),
)

FLIGHT_WIDTH = 15  # trimmed callsign
HEX_WIDTH = 6  # ICAO address
NAV_MODES_WIDTH = 100  # joined autopilot modes
NAV_MODES_SLOTS = 6  # modes kept from the list

# Scalar keys of an element, read as text; lists and presence flags are separate.
ELEMENT_TEXT_KEYS: tuple[str, ...] = (
    "hex",
    "flight",
    *(f.key for f in TEXT_FIELDS),
    *(f.key for f in NUMERIC_FIELDS),
)
ELEMENT_LIST_KEYS: tuple[str, ...] = ("nav_modes", "mlat")
ELEMENT_FLAG_KEYS: tuple[str, ...] = ("modea", "modec")

# The positions table, column order as stored.
POSITION_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("feed", T.StringType()),
    ("time", T.TimestampType()),
    ("hex", T.StringType()),
    ("flight", T.StringType()),
    ("alt_baro", T.StringType()),
    ("alt_geom", T.IntegerType()),
    ("gs", T.DecimalType(5, 1)),
    ("ias", T.IntegerType()),
    ("tas", T.IntegerType()),
    ("mach", T.DecimalType(4, 3)),
    ("track", T.DecimalType(4, 1)),
    ("track_rate", T.DecimalType(5, 2)),
    ("roll", T.DecimalType(4, 1)),
    ("mag_heading", T.DecimalType(4, 1)),
    ("true_heading", T.DecimalType(4, 1)),
    ("baro_rate", T.IntegerType()),
    ("geom_rate", T.IntegerType()),
    ("squawk", T.IntegerType()),
    ("category", T.StringType()),
    ("nav_qnh", T.DecimalType(5, 1)),
    ("nav_altitude_mcp", T.IntegerType()),
    ("nav_altitude_fms", T.IntegerType()),
    ("nav_heading", T.DecimalType(4, 1)),
    ("nav_modes", T.StringType()),
    ("lat", T.DecimalType(9, 3)),
    ("lon", T.DecimalType(9, 3)),
    ("nic", T.IntegerType()),
    ("rc", T.IntegerType()),
    ("version", T.IntegerType()),
    ("nic_baro", T.IntegerType()),
    ("nac_p", T.IntegerType()),
    ("nac_v", T.IntegerType()),
    ("sil", T.IntegerType()),
    ("sil_type", T.StringType()),
    ("gva", T.IntegerType()),
    ("sda", T.IntegerType()),
    ("mlat", T.IntegerType()),
    ("mode_a", T.IntegerType()),
    ("mode_c", T.IntegerType()),
    ("rssi", T.DecimalType(4, 1)),
)

# Short form of the positions table used by history and increment jobs.
HISTORY_COLUMNS: tuple[str, ...] = ("feed", "time", "hex", "flight", "alt_baro", "alt_geom", "lat", "lon")

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("landing_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)
