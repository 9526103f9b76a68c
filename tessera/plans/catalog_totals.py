"""Copies and prices of every catalog product, version by version, without recounting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.catalog import _LIVES_SQL, _built
from tessera.sources import versioned
from tessera.sources.scratch import new_folder
from tessera.sources.totals import update_totals


def run_catalog_product_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each version, the products whose totals it changed, with the new totals: copies,
    priced_copies and price_total. The store is brought up to date twice: halfway through
    the catalog's versions, and at the last."""
    path, totals = _built(spark, tables_dir), new_folder(spark, "catalog-totals")
    first, last = versioned.version_range(spark, path)
    for upto in ((first + last) // 2, last):
        update_totals(spark, path, totals, "product_id", "price", upto)
    return spark.read.parquet(totals).select("version", "product_id", "copies", F.col("valued").alias("priced_copies"), F.col("total").alias("price_total"))


CATALOG_PRODUCT_TOTALS_SQL = f"""
WITH {_LIVES_SQL},
t AS (SELECT version, product_id, COUNT(*) AS copies, COUNT(price) AS priced_copies, COALESCE(SUM(price), 0)::BIGINT AS price_total
      FROM snap GROUP BY version, product_id),
sides AS (
  SELECT version, product_id, copies, priced_copies, price_total, 1 AS now FROM t
  UNION ALL SELECT version + 1, product_id, copies, priced_copies, price_total, 0 FROM t),
steps AS (
  SELECT version, product_id,
         COALESCE(SUM(copies) FILTER (now = 1), 0)::BIGINT AS copies, COALESCE(SUM(copies) FILTER (now = 0), 0)::BIGINT AS copies_before,
         COALESCE(SUM(priced_copies) FILTER (now = 1), 0)::BIGINT AS priced_copies, COALESCE(SUM(priced_copies) FILTER (now = 0), 0)::BIGINT AS priced_before,
         COALESCE(SUM(price_total) FILTER (now = 1), 0)::BIGINT AS price_total, COALESCE(SUM(price_total) FILTER (now = 0), 0)::BIGINT AS total_before
  FROM sides GROUP BY version, product_id)
SELECT version, product_id, copies, priced_copies, price_total FROM steps
WHERE version <= (SELECT MAX(version) FROM ver)
  AND (copies <> copies_before OR priced_copies <> priced_before OR price_total <> total_before)
"""
