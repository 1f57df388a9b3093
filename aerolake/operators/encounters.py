"""Aircraft in flight that came closer to each other than separation rules allow.

Reports of the same moment are joined over cells of space. The cells divide the
three axes through the middle of the earth, so they are as wide near the poles and
at the date line as anywhere, and a report needs only the cells within reach of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions.casts import try_cast

EARTH_KM = 6371.0
#: Five nautical miles, and feet of height.
SEPARATION_KM = 9.26
SEPARATION_FEET = 1000
#: Close moments further apart belong to different encounters.
GAP_SECONDS = 60
#: Width of a cell in separations. Wider cells hold more reports, narrower ones copy more of them.
CELL = 4


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance on a sphere, exact for small distances too."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))
    chord = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def places_in_flight(reports: DataFrame) -> DataFrame:
    """time, hex, lat, lon and alt of reports with a whole place and a height; reports that several feeds share once."""
    places = reports.select(
        "time", "hex", F.col("lat").cast("double").alias("lat"), F.col("lon").cast("double").alias("lon"), try_cast(F.col("alt_baro"), "double").alias("alt")
    )
    return places.filter((F.abs("lat") <= 90) & (F.abs("lon") <= 180) & F.col("alt").isNotNull() & ~F.isnan("alt")).distinct()


def axes(lat: Column, lon: Column) -> dict[str, Column]:
    """The place in km along three axes through the middle of the earth."""
    lat, lon = F.radians(lat), F.radians(lon)
    return {"x": EARTH_KM * F.cos(lat) * F.cos(lon), "y": EARTH_KM * F.cos(lat) * F.sin(lon), "z": EARTH_KM * F.sin(lat)}


def close_encounters(
    reports: DataFrame, separation_km: float = SEPARATION_KM, separation_feet: float = SEPARATION_FEET, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Every series of moments at which two aircraft were too close, at most gap_seconds apart.

    reports: time, hex, lat, lon and alt_baro of any feeds. Any two reports of the
    same time count. Reports without a place or a numeric height, as on the ground,
    do not.
    """
    places, width = places_in_flight(reports), CELL * separation_km
    own = places.select(
        "time", *(F.floor(place / width).alias(f"cell_{axis}") for axis, place in axes(F.col("lat"), F.col("lon")).items()),
        F.col("hex").alias("hex_a"), F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"), F.col("alt").alias("alt_a"),
    )
    reach = places
    for axis, place in axes(F.col("lat"), F.col("lon")).items():
        within = F.sequence(F.floor((place - separation_km) / width), F.floor((place + separation_km) / width))
        reach = reach.withColumn(f"cell_{axis}", F.explode(within))
    km = distance_km(F.col("lat_a"), F.col("lon_a"), F.col("lat"), F.col("lon"))
    close = (
        own.join(reach, ["time", "cell_x", "cell_y", "cell_z"])
        .filter((F.col("hex_a") < F.col("hex")) & (F.abs(F.col("alt_a") - F.col("alt")) < separation_feet))
        .withColumn("km", km)
        .filter(F.col("km") < separation_km)
    )
    moments = close.groupBy("hex_a", F.col("hex").alias("hex_b"), "time").agg(F.min("km").alias("km"))
    # A session ends with its gap, so a moment exactly gap_seconds later needs one microsecond more.
    session = F.session_window("time", f"{gap_seconds} seconds 1 microsecond")
    return (
        moments.groupBy("hex_a", "hex_b", session)
        .agg(F.min("time").alias("start_time"), F.max("time").alias("end_time"), F.count("*").alias("moments"), F.min("km").alias("min_km"))
        .select("hex_a", "hex_b", "start_time", "end_time", "moments", "min_km")
    )


def feed_overlap(reports: DataFrame) -> DataFrame:
    """How many moments (an aircraft at a time) each two feeds both saw, and their share of all that either saw.

    reports: feed, hex and time, in any number of rows. A moment is seen by the few
    feeds within radio range, so pairs are formed from those alone.
    """
    seen = reports.select("hex", "time", "feed").distinct()
    totals = seen.groupBy("feed").agg(F.count("*").alias("moments"))
    feeds = seen.groupBy("hex", "time").agg(F.sort_array(F.collect_list("feed")).alias("feeds")).filter(F.size("feeds") > 1)
    first = feeds.select("feeds", F.posexplode("feeds").alias("at", "feed_a"))
    pairs = first.select("feed_a", F.explode(F.slice("feeds", F.col("at") + 2, F.size("feeds"))).alias("feed_b"))
    shared = pairs.groupBy("feed_a", "feed_b").agg(F.count("*").alias("shared"))
    for side in "ab":
        shared = shared.join(totals.select(F.col("feed").alias(f"feed_{side}"), F.col("moments").alias(f"moments_{side}")), f"feed_{side}")
    share = F.col("shared") / (F.col("moments_a") + F.col("moments_b") - F.col("shared"))
    return shared.select("feed_a", "feed_b", "shared", "moments_a", "moments_b", share.alias("share"))
