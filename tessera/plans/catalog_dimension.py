"""A history dimension of the versioned catalog: which row held from which version to which.

The stored table has a row whenever the number of copies of a catalog row changes: the row,
its copies from then on, and the version. It is only ever added to, from the changes of new
versions and the last known copies of the rows that they touch. A run lasts until the next
stored change, so reading it needs no more than a look at the following one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.catalog import _LIVES_SQL, CATALOG_COLUMNS, build_catalog
from tessera.sources import versioned
from tessera.sources.scratch import new_folder, path_exists
from tessera.sources.tables import read_table

STORED = "product_id long, product_name string, price int, copies long, version long, upto long"


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED).parquet(path)


def extend(spark: SparkSession, catalog: str, dimension: str, upto: int | None = None) -> int | None:
    """Take the catalog's new versions (up to ``upto``) into the dimension, which is made if
    need be. Returns the version it now covers, or None if there was nothing new."""
    latest = versioned.version_range(spark, catalog)[1]
    latest, known = min(latest, latest if upto is None else upto), None
    if path_exists(spark, dimension):
        known = _stored(spark, dimension).agg(F.max("upto")).first()[0]
    if known is not None and known >= latest:
        return None
    changes = versioned.changes(spark, catalog, latest).where(F.col(versioned.VERSION) > (-1 if known is None else known))
    sign = F.when(F.col(versioned.OP) == versioned.INSERT, 1).otherwise(-1)
    net = changes.groupBy(*CATALOG_COLUMNS, F.col(versioned.VERSION).alias("version")).agg(F.sum(sign).alias("change")).where("change <> 0")
    if known is not None:
        # A touched row's last copies count as a change of an earlier version.
        touched = net.select(F.struct(*CATALOG_COLUMNS).alias("__row")).distinct()
        last = _stored(spark, dimension).where("version IS NOT NULL").groupBy(*CATALOG_COLUMNS).agg(F.max("version").alias("version"), F.max_by("copies", "version").alias("change"))
        same = F.struct(*[last[name] for name in CATALOG_COLUMNS]).eqNullSafe(F.col("__row"))
        net = net.unionByName(last.join(touched, same, "left_semi"))
    row = Window.partitionBy(*CATALOG_COLUMNS).orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    copies = net.withColumn("copies", F.sum("change").over(row)).where(F.col("version") > (-1 if known is None else known))
    # One row without a version says how far the table goes, also if nothing has changed.
    mark = spark.range(1).select(*[F.lit(None).alias(name) for name in [*CATALOG_COLUMNS, "copies", "version"]])
    copies.select(*CATALOG_COLUMNS, "copies", "version").union(mark).write.mode("overwrite").parquet(f"{dimension}/upto={latest}")
    return latest


def read_dimension(spark: SparkSession, dimension: str) -> DataFrame:
    """Every run of versions with the same number of copies of a row; the latest has no end."""
    following = F.lead("version").over(Window.partitionBy(*CATALOG_COLUMNS).orderBy("version"))
    runs = _stored(spark, dimension).where("version IS NOT NULL").withColumn("last_version", following - 1)
    return runs.where("copies > 0").select(*CATALOG_COLUMNS, "copies", F.col("version").alias("first_version"), "last_version")


def run_catalog_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the dimension from the catalog's first half of versions, then bring it up to date."""
    catalog = build_catalog(spark, read_table(spark, tables_dir, "catalog_updates"), new_folder(spark, "catalog"))
    dimension = new_folder(spark, "catalog-dimension")
    extend(spark, catalog, dimension, versioned.version_range(spark, catalog)[1] // 2)
    extend(spark, catalog, dimension)
    return read_dimension(spark, dimension)


# ------------------------------------------------------------- the same in plain SQL

CATALOG_DIMENSION_JOB_SQL = f"""
WITH {_LIVES_SQL},
counts AS (SELECT version, product_id, product_name, price, COUNT(*)::BIGINT AS copies FROM snap GROUP BY ALL),
runs AS (
  SELECT *, version - ROW_NUMBER() OVER (PARTITION BY product_id, product_name, price, copies ORDER BY version) AS run FROM counts)
SELECT product_id, product_name, price, copies, MIN(version)::BIGINT AS first_version,
       NULLIF(MAX(version), (SELECT MAX(version) FROM ver))::BIGINT AS last_version
FROM runs GROUP BY product_id, product_name, price, copies, run
"""
