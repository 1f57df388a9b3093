"""UTC calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000


def instant(micros: int | None) -> Column:
    """A time from microseconds since 1970.

    Jobs bring times to the driver in this form only: a wrong clock can lie beyond
    the year 9999, where Python's own times end.
    """
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_US)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_HOUR_US)) * F.lit(_HOUR_US))


def utc_text(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' of an instant in UTC."""
    secs = F.unix_seconds(ts)
    day = utc_date(ts)
    sod = secs - F.unix_date(day).cast("bigint") * F.lit(86_400)
    return F.format_string(
        "%s %02d:%02d:%02d", day.cast("string"), (sod / 3600).cast("int"), ((sod % 3600) / 60).cast("int"), (sod % 60).cast("int")
    )
