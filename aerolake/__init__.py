"""aerolake: aircraft surveillance (ADS-B) snapshot ingestion and analytics on Spark.

Receivers write JSON snapshots of the aircraft in range. aerolake validates and
flattens them, keeps the aircraft and callsign sighting tables up to date,
stores deduplicated position reports with late callsigns filled in, enriches
aircraft from saved registry pages, and reports on load health. Every job is a
DataFrame transformation; batch and streaming share the same operators.
"""

from aerolake.config import DEFAULTS, LoaderConfig

__all__ = ["DEFAULTS", "LoaderConfig"]
