"""Rows seen next to each other in time, for keys of any size.

A window over a whole key would put all rows of a transmitter that never stops
into one task. Here a task holds one key for one bucket of time. What lies beyond
a bucket comes from a summary of one row a bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 3600


def _in_buckets(rows: DataFrame, bucket_seconds: int) -> DataFrame:
    return rows.withColumn("_bucket", F.floor(F.unix_micros("time") / F.lit(bucket_seconds * 1_000_000)))


def with_neighbour(
    rows: DataFrame, keys: list[str], values: list[str], name: str = "previous", later: bool = False, bucket_seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """Add a struct ``name`` with the time and ``values`` of the row just before (or after) in time, NULL at the end.

    Keys are set in every row, and no two rows of a key share a time.
    """
    row, part = F.struct("time", *values), [*keys, "_bucket"]
    order = lambda column: F.col(column).desc() if later else F.col(column).asc()
    own = _in_buckets(rows, bucket_seconds)
    edge = F.min_by(row, "time") if later else F.max_by(row, "time")
    beyond = F.lag("_edge").over(Window.partitionBy(*keys).orderBy(order("_bucket")))
    edges = own.groupBy(*part).agg(edge.alias("_edge")).select(*part, beyond.alias("_beyond"))
    inside = F.lag(row).over(Window.partitionBy(*part).orderBy(order("time")))
    return own.withColumn("_inside", inside).join(edges, part).withColumn(name, F.coalesce("_inside", "_beyond")).drop("_bucket", "_inside", "_beyond")


def with_running_count(rows: DataFrame, keys: list[str], condition: str, name: str, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add ``name``: how many rows of the key up to this one, itself included, have the boolean column ``condition`` true.

    Keys are set in every row, and no two rows of a key share a time.
    """
    counted, part = F.col(condition).cast("bigint"), [*keys, "_bucket"]
    own = _in_buckets(rows, bucket_seconds)
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = own.groupBy(*part).agg(F.sum(counted).alias("_total"))
    totals = totals.select(*part, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    inside = F.sum(counted).over(Window.partitionBy(*part).orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return own.withColumn("_inside", inside).join(totals, part).withColumn(name, F.col("_before") + F.col("_inside")).drop("_bucket", "_inside", "_before")
