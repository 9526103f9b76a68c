"""Totals of a versioned table's groups, kept up to date from its changes.

The store at ``totals_path`` is Parquet: for each version, the groups whose totals it changed,
with their new totals. A group's totals at a version are therefore its last row up to there.
An update reads the changes of new versions only and the totals of the groups they touch.
One writer at a time is assumed, as for the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources import versioned
from tessera.sources.scratch import path_exists

TOTALS = ["copies", "valued", "total"]


def update_totals(spark: SparkSession, path: str, totals_path: str, key: str, value: str, upto: int | None = None) -> None:
    """Bring the totals up to the table's latest version, or to version ``upto``.

    ``copies`` counts a group's rows, ``valued`` those with a ``value``, and ``total`` adds up
    the values, whole numbers (0 without any). NULL is a key like any other. Without new
    versions nothing is written, so an update may be repeated."""
    known = spark.read.parquet(totals_path) if path_exists(spark, totals_path) else None
    done = None if known is None else known.agg(F.max("version")).first()[0]
    changes = versioned.changes(spark, path, upto)
    if done is not None:
        changes = changes.where(F.col(versioned.VERSION) > done)
    sign = F.when(F.col(versioned.OP) == versioned.INSERT, 1).otherwise(-1).cast("long")
    steps = changes.groupBy(F.struct(key).alias("group"), F.col(versioned.VERSION).alias("version")).agg(
        F.sum(sign).alias("copies"),
        F.coalesce(F.sum(F.when(F.col(value).isNotNull(), sign)), F.lit(0)).alias("valued"),
        F.coalesce(F.sum(sign * F.col(value)), F.lit(0)).cast("long").alias("total"),
    ).where("copies <> 0 OR valued <> 0 OR total <> 0").withColumn("new", F.lit(True))
    if done is not None:
        touched = known.select(F.struct(key).alias("group"), "version", *TOTALS).join(steps.select("group"), "group", "left_semi")
        last = touched.groupBy("group").agg(F.max_by(F.struct("version", *TOTALS), "version").alias("last")).select("group", "last.*")
        steps = steps.unionByName(last.withColumn("new", F.lit(False)))
    running = Window.partitionBy("group").orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    found = steps.select("group", "version", *[F.sum(name).over(running).alias(name) for name in TOTALS], "new").where("new")
    found = found.select("version", "group.*", *TOTALS)
    if done is None or not found.isEmpty():
        found.write.mode("append").parquet(totals_path)


def totals_at(spark: SparkSession, totals_path: str, key: str, version: int) -> DataFrame:
    """The groups that have rows at ``version``, with their totals, from the store alone."""
    rows = spark.read.parquet(totals_path).where(F.col("version") <= version)
    last = rows.groupBy(key).agg(F.max_by(F.struct(*TOTALS), "version").alias("last"))
    return last.select(key, "last.*").where("copies > 0")
