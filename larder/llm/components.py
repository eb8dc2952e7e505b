"""Connected components of a distributed edge list, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.runtime import shared_dir


CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder, so that later steps neither repeat nor lose it.

    The shuffle files behind it are of no use any more, and go at once instead of filling the executors' disks.
    """
    conf = df.sparkSession.conf
    shared_dir(df.sparkSession)
    before = conf.get(CLEAN_UP, "false")
    conf.set(CLEAN_UP, "true")
    try:
        return df.select("*").checkpoint()  # a frame takes this setting when it is made
    finally:
        conf.set(CLEAN_UP, before)


def component_roots(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node of its component, ``root``, for every node of ``edges`` (a, b) but the roots.

    Each step hangs a node's neighbours on the smallest of them, which shortens paths like pointer jumping does; a node
    with many neighbours is only ever summed up by its minimum, never gathered.
    """
    stars = stored(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node != root").distinct())
    state = None
    while True:
        both = stars.unionAll(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least"))
        large = both.join(low, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).unionAll(
            least.select("node", F.col("least").alias("root")))
        stars = stored(small.where("node != root").distinct())
        now = stars.agg(F.count("*"), F.countDistinct("node"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return stars
        state = now
