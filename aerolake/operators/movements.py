"""What aircraft did, read from successive reports: takeoffs, impossible jumps, gaps and trips.

``track`` is the merged track of every aircraft: one row per hex and time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions.casts import try_cast
from aerolake.functions.time import utc_date
from aerolake.operators.encounters import distance_km
from aerolake.operators.neighbours import BUCKET_SECONDS, with_neighbour, with_running_count

#: A longer silence between ground and air hides what happened.
SILENCE_SECONDS = 1800
#: Faster than any aircraft.
LIMIT_KM_PER_SECOND = 1.0
#: Three polls of a receiver.
GAP_SECONDS = 30


def _seconds(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000)


def _number(alt_baro: Column) -> Column:
    """The height as a number; NULL for 'ground' and other texts."""
    height = try_cast(alt_baro, "double")
    return F.when(~F.isnan(height), height)


def takeoffs_and_landings(track: DataFrame, silence_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """Every change between ground and air, placed where the aircraft was on the ground.

    Reports without ``alt_baro`` are passed over. An aircraft first seen in the air
    gives no takeoff, and one last seen there no landing.
    """
    grounded = F.when(F.col("alt_baro") == "ground", True).when(_number(F.col("alt_baro")).isNotNull(), False)
    rows = track.filter(F.col("alt_baro").isNotNull()).select("hex", "time", "flight", "feed", "lat", "lon", grounded.alias("grounded"))
    steps = with_neighbour(rows, ["hex"], ["grounded", "lat", "lon"])
    near = _seconds(F.col("previous.time"), F.col("time")) <= silence_seconds
    place = lambda axis: F.when(F.col("grounded"), F.col(axis)).otherwise(F.col(f"previous.{axis}")).alias(axis)
    return steps.filter(near & (F.col("grounded") != F.col("previous.grounded"))).select(
        "hex", "time", F.when(F.col("grounded"), "landing").otherwise("takeoff").alias("movement"), "flight", "feed", place("lat"), place("lon")
    )


def points(track: DataFrame) -> DataFrame:
    """The reports that name a place on earth."""
    return track.filter((F.abs("lat") <= 90) & (F.abs("lon") <= 180))


def _km_from_previous() -> Column:
    """Length of the step from the previous point; NULL for the first."""
    place = (F.col(c).cast("double") for c in ("previous.lat", "previous.lon", "lat", "lon"))
    return F.when(F.col("previous").isNotNull(), distance_km(*place))


def implausible_moves(track: DataFrame, limit: float = LIMIT_KM_PER_SECOND) -> DataFrame:
    """Points that their aircraft cannot have reached from the point before: shared or forged addresses, or a bad receiver.

    A stray point gives two rows, the jump away and the jump back.
    """
    steps = with_neighbour(points(track).select("hex", "time", "feed", "lat", "lon"), ["hex"], ["feed", "lat", "lon"])
    moves = steps.withColumn("km", _km_from_previous()).withColumn("km_per_s", F.col("km") / _seconds(F.col("previous.time"), F.col("time")))
    return moves.filter(F.col("km_per_s") > limit).select(
        "hex", "time", "feed", F.col("previous.time").alias("prev_time"), F.col("previous.feed").alias("prev_feed"), "km", "km_per_s"
    )


def position_gaps(sightings: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Periods over ``gap_seconds`` in which a feed saw an aircraft but got no position.

    sightings: feed, hex, time and the boolean ``has_position``, in any number of rows.
    Sightings further apart than the gap belong to different stays, and the time
    between stays is never part of a gap. Inside a stay, periods end at reports with
    a position and at the first and last sighting.
    """
    keys = ["feed", "hex"]
    seen = sightings.groupBy(*keys, "time").agg((~F.max("has_position")).alias("bare"))
    seen = with_running_count(seen, keys, "bare", "bare_so_far")
    seen = with_neighbour(with_neighbour(seen, keys, []), keys, [], "next", later=True)
    apart = lambda start, end: F.coalesce(_seconds(F.col(start), F.col(end)) > gap_seconds, F.lit(True))
    seen = seen.withColumn("arrives", apart("previous.time", "time")).withColumn("leaves", apart("time", "next.time"))
    ends = seen.filter(~F.col("bare") | F.col("arrives") | F.col("leaves")).select(*keys, "time", "bare", "bare_so_far", "arrives")
    periods = with_neighbour(ends, keys, ["bare", "bare_so_far"]).filter(~F.col("arrives"))
    bare = F.col("bare_so_far") - F.col("previous.bare_so_far") + F.col("previous.bare").cast("bigint")
    seconds = _seconds(F.col("previous.time"), F.col("time"))
    return periods.filter(seconds > gap_seconds).select(
        *keys, F.col("previous.time").alias("gap_start"), F.col("time").alias("gap_end"), seconds.cast("bigint").alias("seconds"), bare.alias("sightings")
    )


def flight_log(trips: DataFrame, track: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Every trip with its aircraft, and the number, length and greatest height of its reports.

    trips: flight, hex, session_start and session_end; the trips of a pair do not
    overlap. aircraft: hex, registration, model and operator, one row per hex. Trips
    without reports or registry entry stay, with 0 positions and km. A report meets
    the trips of its own hour only, so long trips are spread over tasks.
    """
    trip = ["flight", "hex", "session_start"]
    hour = lambda column: F.floor(F.unix_micros(column) / F.lit(BUCKET_SECONDS * 1_000_000))
    hours = trips.select(*trip, "session_end", F.explode(F.sequence(hour("session_start"), hour("session_end"))).alias("hour"))
    reports = track.select("flight", "hex", "time", "lat", "lon", "alt_baro", hour("time").alias("hour")).join(hours, ["flight", "hex", "hour"])
    reports = reports.filter(F.col("time").between(F.col("session_start"), F.col("session_end"))).drop("hour", "session_end")
    heights = reports.groupBy(*trip).agg(F.count("*").alias("positions"), F.max(_number(F.col("alt_baro"))).cast("int").alias("max_alt"))
    legs = with_neighbour(points(reports).select(*trip, "time", "lat", "lon"), trip, ["lat", "lon"])
    lengths = legs.groupBy(*trip).agg(F.sum(_km_from_previous()).alias("km"))
    log = trips.join(heights, trip, "left").join(lengths, trip, "left").join(aircraft.select("hex", "registration", "model", "operator"), "hex", "left")
    return log.select(
        "flight", "hex", "session_start", "session_end", utc_date(F.col("session_start")).alias("day"), "registration", "model", "operator",
        F.coalesce("positions", F.lit(0)).alias("positions"), "max_alt", F.coalesce("km", F.lit(0.0)).alias("km"),
    )
