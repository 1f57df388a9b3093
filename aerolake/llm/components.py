"""Connected components of a table of links, without bringing links or groups to one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, folder: str) -> DataFrame:
    """id and component (its smallest id) of every id in links (a, b).

    Alternates two steps until nothing changes: each id links its larger
    neighbours to its smallest one, then each id links its smaller neighbours to
    the smallest of them. Every group ends as a star around its smallest id. Each
    round is written under folder, which also cuts the lineage.
    """
    spark = links.sparkSession
    stars = links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("component")).filter("id <> component")
    before, number = None, 0
    while True:
        path = f"{folder}/round-{number}"
        stars.distinct().write.parquet(path)
        stars = spark.read.schema("id long, component long").parquet(path)
        state = tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("id", "component"))).first())
        if state in (before, (0, None)):
            return stars.unionByName(stars.select(F.col("component").alias("id"), "component").distinct())
        before, number = state, number + 1

        both = stars.unionByName(stars.select(F.col("component").alias("id"), F.col("id").alias("component")))
        least = both.groupBy("id").agg(F.least("id", F.min("component")).alias("least"))
        larger = both.join(least, "id").filter("component > id").select(F.col("component").alias("id"), F.col("least").alias("component"))
        least = larger.groupBy("id").agg(F.min("component").alias("least"))
        smaller = larger.join(least, "id").filter("component <> least").select(F.col("component").alias("id"), F.col("least").alias("component"))
        stars = smaller.unionByName(least.select("id", F.col("least").alias("component")))
