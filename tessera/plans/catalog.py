"""The versioned product catalog and the bronze-layer program.

``catalog_updates`` holds ordered change batches: batch 0 loads the catalog, later
batches delete product ids or append rows. Applying a batch removes every existing
row whose product_id is named by one of the batch's delete rows, then adds the
batch's load and append rows unchanged. The first batch makes version 0; each later
batch that changes anything makes the next version.

``build_catalog`` computes all versions in one declarative job instead of looping
over batches: an inserted row dies at the first later delete batch naming its
product, so the change rows of every batch come from one join of the inserted
(product, batch) pairs with the delete (product, batch) pairs, and the version
numbers from a dense ranking of the few effective batches. The work is one pass
over the updates whatever the number of batches.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources import versioned
from tessera.sources.scratch import new_folder, shared_root
from tessera.sources.tables import read_table

log = logging.getLogger(__name__)

CATALOG_COLUMNS = ["product_id", "product_name", "price"]
ROW_ACTIONS = ["load", "append"]
DELETE_ACTION = "delete"


def catalog_changes(updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(change rows, history rows) of the versioned catalog built from ``updates``.

    Plan: one aggregate gives each deleted product its sorted delete batches (at
    most one entry per batch); joined to the inserted rows, it gives each row the
    batch that removes it. One more aggregate over the tagged change events gives
    the few per-batch totals, numbered into versions on that small table and
    saved as a checkpoint, so the change rows and the history both reuse it.
    """
    relevant = updates.where(F.col("action").isin(*ROW_ACTIONS, DELETE_ACTION))
    inserts = relevant.where(F.col("action").isin(*ROW_ACTIONS)).select(*CATALOG_COLUMNS, "batch")
    delete_batches = relevant.where(F.col("action") == DELETE_ACTION).groupBy("product_id").agg(
        F.sort_array(F.collect_set("batch")).alias("__deletes")
    )
    lives = inserts.join(delete_batches, "product_id", "left").withColumn(
        "death", F.array_min(F.filter(F.col("__deletes"), lambda b: b > F.col("batch")))
    ).drop("__deletes")
    change_rows = lives.select(
        *CATALOG_COLUMNS, F.lit(versioned.INSERT).alias("_op"), F.col("batch").alias("_batch")
    ).unionByName(
        lives.where(F.col("death").isNotNull()).select(
            *CATALOG_COLUMNS, F.lit(versioned.DELETE).alias("_op"), F.col("death").alias("_batch")
        )
    )

    # Per batch: rows added and removed, and the actions its rows carry.
    events = change_rows.select("_batch", "_op", F.lit(None).cast("string").alias("__action")).unionByName(
        relevant.select(F.col("batch").alias("_batch"), F.lit("A").alias("_op"),
                        F.col("action").alias("__action"))
    )
    per_batch = events.groupBy("_batch").agg(
        F.count_if(F.col("_op") == versioned.INSERT).alias("rows_added"),
        F.count_if(F.col("_op") == versioned.DELETE).alias("rows_removed"),
        F.collect_set("__action").alias("__actions"),
    )
    # Effective batches: the first batch, and every batch with a change row.
    first = F.min("_batch").over(Window.partitionBy(F.lit(0)))
    effective = per_batch.withColumn("__first", first).where(
        (F.col("_batch") == F.col("__first")) | (F.col("rows_added") + F.col("rows_removed") > 0)
    )
    numbered = effective.select(
        F.col("_batch").alias("batch"),
        (F.row_number().over(Window.orderBy("_batch")) - 1).cast("bigint").alias("version"),
        F.when(F.size("__actions") == 1, F.element_at("__actions", 1)).otherwise(F.lit("mixed"))
        .alias("operation"),
        F.col("rows_added").cast("bigint").alias("rows_added"),
        F.col("rows_removed").cast("bigint").alias("rows_removed"),
    )
    shared_root(updates.sparkSession)
    numbered = numbered.checkpoint(eager=True)
    versions = numbered.select(F.col("batch").alias("_batch"), F.col("version").alias(versioned.VERSION))
    stamped = change_rows.join(versions, "_batch", "inner").select(
        *CATALOG_COLUMNS, versioned.OP, versioned.VERSION
    )
    return stamped, numbered


def build_catalog(spark: SparkSession, updates: DataFrame, path: str) -> str:
    """Create the versioned catalog at ``path`` (refusing an existing one) with one
    version per effective batch and its history."""
    change_rows, history_rows = catalog_changes(updates)
    versioned.write_versions(spark, path, change_rows, history_rows)
    return path


def _built(spark: SparkSession, tables_dir: str) -> str:
    updates = read_table(spark, tables_dir, "catalog_updates")
    return build_catalog(spark, updates, new_folder(spark, "catalog"))


def run_catalog_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versioned.snapshot(spark, _built(spark, tables_dir))


def run_catalog_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = _built(spark, tables_dir)
    return versioned.snapshot(spark, path, None)


def run_catalog_as_of(spark: SparkSession, tables_dir: str, version: int = 3) -> DataFrame:
    return versioned.snapshot(spark, _built(spark, tables_dir), version)


def run_catalog_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versioned.history(spark, _built(spark, tables_dir)).select(
        "version", "batch", "operation", "rows_changed"
    )


def run_catalog_version_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versioned.version_stats(spark, _built(spark, tables_dir), "price")


def _tagged(df: DataFrame) -> DataFrame:
    return df.select("version", *CATALOG_COLUMNS)


def run_catalog_expire(spark: SparkSession, tables_dir: str, keep: int = 5) -> DataFrame:
    path = _built(spark, tables_dir)
    retained = new_folder(spark, "catalog-retained")
    versioned.expire(spark, path, retained, keep)
    return _tagged(versioned.all_snapshots(spark, retained))


def run_catalog_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = _built(spark, tables_dir)
    compacted = new_folder(spark, "catalog-compacted")
    versioned.compact(spark, path, compacted)
    log.info("compaction: %d -> %d data files", versioned.data_file_count(spark, path),
             versioned.data_file_count(spark, compacted))
    return _tagged(versioned.all_snapshots(spark, compacted))


def changes_between(spark: SparkSession, path: str, from_version: int, to_version: int | None = None) -> DataFrame:
    """Distinct rows whose number of copies differs between two versions.

    Both snapshots feed one aggregate (tagged by side), so no join is needed.
    """
    before = versioned.snapshot(spark, path, from_version).withColumn("__side", F.lit(0))
    after = versioned.snapshot(spark, path, to_version).withColumn("__side", F.lit(1))
    counts = before.unionByName(after).groupBy(*CATALOG_COLUMNS).agg(
        F.count_if(F.col("__side") == 0).alias("copies_before"),
        F.count_if(F.col("__side") == 1).alias("copies_after"),
    )
    return counts.where(F.col("copies_before") != F.col("copies_after"))


def run_catalog_changes_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes_between(spark, _built(spark, tables_dir), 0, None)


def product_changes(spark: SparkSession, path: str) -> DataFrame:
    """Per version and product: rows added and rows removed by that version.

    Read straight from the change rows, whose delete rows are copies of the rows
    removed, so no snapshot is built and no group is collected.
    """
    rows = versioned.changes(spark, path)
    return rows.groupBy(F.col(versioned.VERSION).alias("version"), "product_id").agg(
        F.count_if(F.col(versioned.OP) == versioned.INSERT).alias("rows_added"),
        F.count_if(F.col(versioned.OP) == versioned.DELETE).alias("rows_removed"),
    )


def price_changes(spark: SparkSession, path: str) -> DataFrame:
    """Per version after the oldest retained one, each (product, price) whose number
    of copies changed: copies_before (previous version) and copies_after.

    Net changes per (version, product, price) come from the change rows; a running
    sum over the versions of each (product, price), a handful of rows each, gives
    the copies after every change.
    """
    lo, _ = versioned.version_range(spark, path)
    rows = versioned.changes(spark, path)
    sign = F.when(F.col(versioned.OP) == versioned.INSERT, F.lit(1)).otherwise(F.lit(-1))
    net = rows.groupBy(F.col(versioned.VERSION).alias("version"), "product_id", "price").agg(
        F.sum(sign).alias("__net")
    ).where(F.col("__net") != 0)
    running = Window.partitionBy("product_id", "price").orderBy("version").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    copies = net.withColumn("copies_after", F.sum("__net").over(running))
    return copies.where(F.col("version") > lo).select(
        "version", "product_id", "price",
        (F.col("copies_after") - F.col("__net")).cast("bigint").alias("copies_before"),
        F.col("copies_after").cast("bigint").alias("copies_after"),
    )


def run_catalog_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_changes(spark, _built(spark, tables_dir))


def name_changes(spark: SparkSession, path: str, from_version: int = 0, to_version: int | None = None) -> DataFrame:
    """Products present in both versions whose names differ: one row per (product,
    name) found in only one of the two, with in_before and in_after. NULL names
    compare equal. Both snapshots feed one aggregate per (product, name), tagged
    by side, so no join of the snapshots is needed."""
    before = versioned.snapshot(spark, path, from_version).select("product_id", "product_name").withColumn(
        "__side", F.lit(0)
    )
    after = versioned.snapshot(spark, path, to_version).select("product_id", "product_name").withColumn(
        "__side", F.lit(1)
    )
    both = before.unionByName(after)
    names = both.groupBy("product_id", "product_name").agg(
        F.max(F.col("__side") == 0).alias("in_before"), F.max(F.col("__side") == 1).alias("in_after")
    )
    kept = both.groupBy("product_id").agg(F.count_distinct("__side").alias("__sides")).where(
        F.col("__sides") == 2
    ).select("product_id")
    return names.where(F.col("in_before") != F.col("in_after")).join(kept, "product_id", "left_semi")


def run_catalog_name_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return name_changes(spark, _built(spark, tables_dir))


def run_catalog_product_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_changes(spark, _built(spark, tables_dir))


def merge_products(spark: SparkSession, path: str, products: DataFrame) -> int | None:
    """Bring the catalog up to date with the product table, as one new version."""
    return versioned.merge(spark, path, products.select(*CATALOG_COLUMNS), "product_id")


def run_catalog_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog after it has taken over the names and prices of the product table."""
    path = _built(spark, tables_dir)
    merge_products(spark, path, read_table(spark, tables_dir, "products"))
    return versioned.snapshot(spark, path)


# ------------------------------------------------------------ the bronze program

# The row the bronze program appends, as (product_id, product_name, price).
BRONZE_APPENDED_ROW = (14, "product_14", 105)
BRONZE_DELETED_PRODUCT = 5


def bronze_job(spark: SparkSession, products: DataFrame, path: str) -> DataFrame:
    """Load products as version 0, delete one product, append one literal row, and
    report each version's operation, row count and price sum.

    Version 0 is read back after the later writes; it still holds the deleted
    product and not the appended row.
    """
    versioned.create(spark, products.select(*CATALOG_COLUMNS), path)
    versioned.delete(spark, path, F.col("product_id") == F.lit(BRONZE_DELETED_PRODUCT))
    row = spark.createDataFrame([BRONZE_APPENDED_ROW], products.select(*CATALOG_COLUMNS).schema)
    versioned.append(spark, path, row)
    original = versioned.snapshot(spark, path, 0)
    log.info("version 0 rows after later writes: %d", original.count())
    sizes = versioned.version_stats(spark, path, "price")
    ops = versioned.history(spark, path).select("version", "operation")
    return sizes.join(ops, "version").select("version", "operation", "row_count", "price_sum")


def run_products_bronze_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    products = read_table(spark, tables_dir, "products")
    return bronze_job(spark, products, new_folder(spark, "products-bronze"))


# ------------------------------------------------------------- the same in plain SQL

_LIVES_SQL = """
ins AS (SELECT product_id, product_name, price, batch FROM catalog_updates
        WHERE action IN ('load', 'append')),
del AS (SELECT DISTINCT product_id, batch FROM catalog_updates WHERE action = 'delete'),
life AS (
  SELECT i.*, (SELECT MIN(d.batch) FROM del d
               WHERE d.product_id = i.product_id AND d.batch > i.batch) AS death
  FROM ins i),
eff AS (
  SELECT batch FROM ins
  UNION SELECT death FROM life WHERE death IS NOT NULL
  UNION SELECT MIN(batch) FROM catalog_updates WHERE action IN ('load', 'append', 'delete')),
ver AS (SELECT batch, (ROW_NUMBER() OVER (ORDER BY batch) - 1)::BIGINT AS version FROM eff),
snap AS (
  SELECT v.version, l.product_id, l.product_name, l.price
  FROM ver v JOIN life l ON l.batch <= v.batch AND (l.death IS NULL OR l.death > v.batch))
"""

CATALOG_CURRENT_SQL = f"""
WITH {_LIVES_SQL}
SELECT product_id, product_name, price FROM snap WHERE version = (SELECT MAX(version) FROM ver)
"""

CATALOG_BUILD_SQL = CATALOG_CURRENT_SQL

CATALOG_MERGE_SQL = f"""
WITH {_LIVES_SQL},
latest AS (SELECT product_id, product_name, price FROM snap WHERE version = (SELECT MAX(version) FROM ver))
SELECT l.product_id, CASE WHEN p.product_id IS NULL THEN l.product_name ELSE p.product_name END AS product_name,
       CASE WHEN p.product_id IS NULL THEN l.price ELSE p.price END AS price
FROM latest l LEFT JOIN products p USING (product_id)
UNION ALL
SELECT product_id, product_name, price FROM products WHERE product_id NOT IN (SELECT product_id FROM latest)
"""

CATALOG_AS_OF_SQL = f"""
WITH {_LIVES_SQL}
SELECT product_id, product_name, price FROM snap WHERE version = 3
"""

CATALOG_HISTORY_SQL = f"""
WITH {_LIVES_SQL},
acts AS (SELECT batch, COUNT(DISTINCT action) AS n, MIN(action) AS a FROM catalog_updates
         WHERE action IN ('load', 'append', 'delete') GROUP BY batch),
added AS (SELECT batch, COUNT(*) AS n FROM ins GROUP BY batch),
removed AS (SELECT death AS batch, COUNT(*) AS n FROM life WHERE death IS NOT NULL GROUP BY death)
SELECT v.version, v.batch, CASE WHEN acts.n = 1 THEN acts.a ELSE 'mixed' END AS operation,
       (COALESCE(added.n, 0) + COALESCE(removed.n, 0))::BIGINT AS rows_changed
FROM ver v JOIN acts USING (batch) LEFT JOIN added USING (batch) LEFT JOIN removed USING (batch)
"""

CATALOG_VERSION_SIZES_SQL = f"""
WITH {_LIVES_SQL}
SELECT v.version, COUNT(s.version)::BIGINT AS row_count, SUM(s.price)::BIGINT AS price_sum
FROM ver v LEFT JOIN snap s USING (version) GROUP BY v.version
"""

CATALOG_EXPIRE_SQL = f"""
WITH {_LIVES_SQL}
SELECT version, product_id, product_name, price FROM snap
WHERE version > (SELECT MAX(version) FROM ver) - 5
"""

CATALOG_COMPACT_SQL = f"""
WITH {_LIVES_SQL}
SELECT version, product_id, product_name, price FROM snap
"""

CATALOG_CHANGES_BETWEEN_SQL = f"""
WITH {_LIVES_SQL},
b AS (SELECT product_id, product_name, price, COUNT(*) AS n FROM snap WHERE version = 0 GROUP BY ALL),
a AS (SELECT product_id, product_name, price, COUNT(*) AS n FROM snap
      WHERE version = (SELECT MAX(version) FROM ver) GROUP BY ALL)
SELECT COALESCE(a.product_id, b.product_id) AS product_id,
       COALESCE(a.product_name, b.product_name) AS product_name,
       COALESCE(a.price, b.price) AS price,
       COALESCE(b.n, 0)::BIGINT AS copies_before, COALESCE(a.n, 0)::BIGINT AS copies_after
FROM b FULL OUTER JOIN a
  ON a.product_id IS NOT DISTINCT FROM b.product_id
 AND a.product_name IS NOT DISTINCT FROM b.product_name
 AND a.price IS NOT DISTINCT FROM b.price
WHERE COALESCE(b.n, 0) <> COALESCE(a.n, 0)
"""

PRODUCTS_BRONZE_JOB_SQL = """
WITH n5 AS (SELECT COUNT(*) AS c FROM products WHERE product_id = 5),
v AS (
  SELECT 0 AS version, 'load' AS operation, COUNT(*) AS row_count, SUM(price) AS price_sum FROM products
  UNION ALL
  SELECT 1, 'delete', COUNT(*), SUM(price) FROM products
  WHERE product_id <> 5 HAVING (SELECT c FROM n5) > 0
  UNION ALL
  SELECT CASE WHEN (SELECT c FROM n5) > 0 THEN 2 ELSE 1 END, 'append', COUNT(*), SUM(price)
  FROM (SELECT price FROM products WHERE product_id <> 5 UNION ALL SELECT 105) t)
SELECT version::BIGINT AS version, operation, row_count::BIGINT AS row_count,
       price_sum::BIGINT AS price_sum
FROM v
"""

CATALOG_PRODUCT_CHANGES_SQL = f"""
WITH {_LIVES_SQL},
ev AS (
  SELECT batch, product_id, 1 AS added, 0 AS removed FROM life
  UNION ALL SELECT death, product_id, 0, 1 FROM life WHERE death IS NOT NULL)
SELECT v.version, ev.product_id, SUM(added)::BIGINT AS rows_added, SUM(removed)::BIGINT AS rows_removed
FROM ev JOIN ver v USING (batch) GROUP BY v.version, ev.product_id
"""

CATALOG_PRICE_CHANGES_SQL = f"""
WITH {_LIVES_SQL},
c AS (SELECT version, product_id, price, COUNT(*) AS n FROM snap GROUP BY ALL),
prev AS (SELECT version + 1 AS version, product_id, price, n FROM c)
SELECT COALESCE(c.version, prev.version) AS version,
       COALESCE(c.product_id, prev.product_id) AS product_id,
       COALESCE(c.price, prev.price) AS price,
       COALESCE(prev.n, 0)::BIGINT AS copies_before, COALESCE(c.n, 0)::BIGINT AS copies_after
FROM c FULL OUTER JOIN prev
  ON c.version = prev.version AND c.product_id IS NOT DISTINCT FROM prev.product_id
 AND c.price IS NOT DISTINCT FROM prev.price
WHERE COALESCE(c.version, prev.version) BETWEEN 1 AND (SELECT MAX(version) FROM ver)
  AND COALESCE(prev.n, 0) <> COALESCE(c.n, 0)
"""

CATALOG_NAME_CHANGES_SQL = f"""
WITH {_LIVES_SQL},
b AS (SELECT DISTINCT product_id, product_name FROM snap WHERE version = 0),
a AS (SELECT DISTINCT product_id, product_name FROM snap WHERE version = (SELECT MAX(version) FROM ver)),
d AS (
  SELECT COALESCE(b.product_id, a.product_id) AS product_id,
         COALESCE(b.product_name, a.product_name) AS product_name,
         b.product_id IS NOT NULL AS in_before, a.product_id IS NOT NULL AS in_after
  FROM b FULL OUTER JOIN a
    ON b.product_id = a.product_id AND b.product_name IS NOT DISTINCT FROM a.product_name)
SELECT * FROM d
WHERE in_before <> in_after
  AND product_id IN (SELECT product_id FROM b) AND product_id IN (SELECT product_id FROM a)
"""
