"""How far each receiver hears in every direction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.operators.encounters import distance_km

SECTOR_DEGREES = 10


def bearing(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Direction in which the great circle from a to b sets out: degrees clockwise from north, 0 to below 360."""
    lat_a, lat_b, turn = F.radians(lat_a), F.radians(lat_b), F.radians(lon_b - lon_a)
    north = F.cos(lat_a) * F.sin(lat_b) - F.sin(lat_a) * F.cos(lat_b) * F.cos(turn)
    return F.pmod(F.degrees(F.atan2(F.sin(turn) * F.cos(lat_b), north)), F.lit(360.0))


def receiver_coverage(positions: DataFrame, receivers: DataFrame) -> DataFrame:
    """Positions, aircraft and greatest distance by feed and sector of ten degrees; sector 0 starts at north.

    Places off the globe do not count, and receivers without a place give no rows. A
    position exactly at its receiver is in sector 0.
    """
    on_globe = (F.abs("lat") <= 90) & (F.abs("lon") <= 180)
    places = receivers.filter(on_globe).select("feed", F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))
    heard = positions.filter(on_globe).join(places, "feed")
    ends = [F.col("_lat"), F.col("_lon"), F.col("lat").cast("double"), F.col("lon").cast("double")]
    heard = heard.withColumn("km", distance_km(*ends)).withColumn("sector", F.floor(bearing(*ends) / SECTOR_DEGREES))
    last = 360 // SECTOR_DEGREES - 1  # a bearing a hair west of north can round up to 360
    heard = heard.withColumn("sector", F.when(F.col("km") == 0, 0).otherwise(F.least("sector", F.lit(last))).cast("int"))
    by_aircraft = heard.groupBy("feed", "sector", "hex").agg(F.count("*").alias("positions"), F.max("km").alias("km"))
    return by_aircraft.groupBy("feed", "sector").agg(
        F.sum("positions").alias("positions"), F.count("hex").alias("aircraft"), F.max("km").alias("max_km")
    )
