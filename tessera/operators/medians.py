"""Exact medians of many groups, whatever the size of one group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.scratch import shared_root


def group_medians(rows: DataFrame, keys: list[str], value: str, slots: int = 1024) -> DataFrame:
    """The keys, n (values in the group) and median (a double), one row for each group.

    ``value`` is an integer column; NULL values are left out, and a group that has no others
    has no row. NULL is a key like any other. With an even n, the median is the mean of the
    two middle values. The values of one group may lie up to 2^63 - 1 apart.

    Equal values are counted first. The middle ones are then looked for in ever narrower
    ranges: each pass divides a range into ``slots`` parts, counts the values in each, and
    goes on with the part that holds the middle. So one task never sorts more than ``slots``
    counts of a group, and a group that holds most rows is counted by many tasks."""
    shared_root(rows.sparkSession)
    counts = rows.where(F.col(value).isNotNull()).groupBy(F.struct(*keys).alias("group"), F.col(value).cast("long").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.checkpoint()
    groups = counts.groupBy("group").agg(F.sum("n").alias("total"), F.min("value").alias("low"), F.max("value").alias("high"))
    middle = F.array_distinct(F.array(F.expr("(total + 1) div 2"), F.expr("total div 2 + 1")))
    # The value looked for is the rank-th, from 1, of those between low and low + above.
    sought = groups.select("group", "total", "low", (F.col("high") - F.col("low")).alias("above"), F.posexplode(middle).alias("which", "rank"))
    reach = 1 + (groups.agg(F.max(F.col("high") - F.col("low"))).first()[0] or 0)
    order = Window.partitionBy("group", "which").orderBy("slot")
    while reach > 1:
        inside = (F.col("value") >= F.col("low")) & (F.col("value") - F.col("low") <= F.col("above"))
        size = F.expr(f"above div {slots} + 1")
        parts = counts.join(sought, "group").where(inside).withColumn("size", size).withColumn("slot", F.expr("(value - low) div size"))
        parts = parts.groupBy("group", "which", "total", "low", "size", "rank", "slot").agg(F.sum("n").alias("n"))
        parts = parts.withColumn("upto", F.sum("n").over(order)).where((F.col("upto") >= F.col("rank")) & (F.col("upto") - F.col("n") < F.col("rank")))
        sought = parts.select("group", "total", (F.col("low") + F.col("slot") * F.col("size")).alias("low"), (F.col("size") - 1).alias("above"), "which", (F.col("rank") - F.col("upto") + F.col("n")).alias("rank"))
        reach = (reach - 1) // slots + 1
    found = sought.groupBy("group").agg(F.first("total").alias("n"), F.avg("low").alias("median"))
    return found.select("group.*", "n", "median")
