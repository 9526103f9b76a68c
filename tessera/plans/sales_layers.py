"""The sales fact in layers: silver (cleaned once for all reports) and gold (reports).

Silver holds each sale once, if it can be used; sales that can't are set aside in a
quarantine table, so that every raw row is accounted for. Both are written in one pass over
the raw rows, as two folders below the same path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.scratch import new_folder
from tessera.sources.tables import SCHEMAS, read_table

SILVER, QUARANTINE = "silver", "quarantine"


def clean_sales(sales: DataFrame, products: DataFrame, sellers: DataFrame, path: str) -> None:
    """Write the silver and the quarantine table to ``path``, which must not exist.

    Rows that are equal in all columns are one sale that was delivered repeatedly, and one of
    them is kept. A kept row is usable if its product and seller are known and its date and
    pieces are not NULL. The dimensions' ids are looked up after repeats are gone; a product
    with very many sales is split by adaptive joins."""
    kept = sales.dropDuplicates()
    for dimension, key in ((products, "product_id"), (sellers, "seller_id")):
        known = dimension.select(key).where(F.col(key).isNotNull()).distinct().withColumn(f"__known_{key}", F.lit(True))
        kept = kept.join(known, key, "left")
    usable = F.col("__known_product_id") & F.col("__known_seller_id") & F.col("date").isNotNull() & F.col("num_pieces_sold").isNotNull()
    layer = F.when(usable, F.lit(SILVER)).otherwise(F.lit(QUARANTINE))
    kept.select(*sales.columns, layer.alias("layer")).write.partitionBy("layer").parquet(path)


def read_layer(spark: SparkSession, path: str, layer: str) -> DataFrame:
    """The silver or the quarantine table of ``clean_sales``; either may be empty."""
    rows = spark.read.schema(SCHEMAS["piece_sales"].simpleString()[7:-1].replace(":", " ") + ", layer string").parquet(path)
    return rows.where(F.col("layer") == layer).drop("layer")


def account(spark: SparkSession, path: str, sales: DataFrame) -> DataFrame:
    """What became of the raw rows: one row with silver, quarantined and repeated, which add up to all."""
    layers = spark.read.schema("layer string").parquet(path).agg(
        F.count_if(F.col("layer") == SILVER).alias("silver"), F.count_if(F.col("layer") == QUARANTINE).alias("quarantined")
    )
    return layers.withColumn("repeated", F.lit(sales.count()) - F.col("silver") - F.col("quarantined"))


#: Groups by product, by seller and overall, each by month and for all months.
GOLD_SQL = """
SELECT CASE WHEN grouping(product_id) = 0 THEN 'product' WHEN grouping(seller_id) = 0 THEN 'seller' ELSE 'all' END AS level,
       CASE WHEN grouping(product_id) = 0 THEN product_id WHEN grouping(seller_id) = 0 THEN seller_id END AS id,
       month_start, COUNT(DISTINCT order_id) AS orders, SUM(pieces) AS pieces, SUM(pieces * price) AS revenue
FROM {sales}
GROUP BY GROUPING SETS ((product_id, month_start), (product_id), (seller_id, month_start), (seller_id), (month_start), ())
"""


def summarise(silver: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, pieces and revenue of silver sales: level (product, seller or all), id, month_start
    (NULL for all months). Rows of products without a price have no part in revenue.

    Sales are added up by order first, so that the groupings repeat fewer rows."""
    lines = silver.groupBy("order_id", "product_id", "seller_id", F.trunc("date", "month").alias("month_start")).agg(F.sum(F.col("num_pieces_sold").cast("long")).alias("pieces"))
    priced = lines.join(products.select("product_id", F.col("price").cast("long").alias("price")), "product_id", "left")
    return silver.sparkSession.sql(GOLD_SQL, sales=priced)


def usual_and_spikes(silver: DataFrame, factor: float = 10) -> DataFrame:
    """Days on which a product sold far more than it usually does.

    A product's usual pieces are the median of its days with sales, and its usual deviation
    the median distance from that. Days further above than ``factor`` deviations are returned.
    The medians are exact: a product has a value per day, however many sales it has."""
    days = silver.groupBy("product_id", "date").agg(F.sum(F.col("num_pieces_sold").cast("long")).alias("pieces"))
    usual = days.groupBy("product_id").agg(F.median("pieces").alias("usual_pieces"))
    known = days.join(usual, "product_id")
    spread = known.groupBy("product_id").agg(F.median(F.abs(F.col("pieces") - F.col("usual_pieces"))).alias("usual_deviation"))
    return known.join(spread, "product_id").where(
        F.col("pieces") > F.col("usual_pieces") + factor * F.col("usual_deviation")
    ).select("product_id", "date", "pieces", "usual_pieces", "usual_deviation")


# ------------------------------------------------------------------- table bindings


def _silver(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    sales, products, sellers = (read_table(spark, tables_dir, name) for name in ("piece_sales", "products", "sellers"))
    path = new_folder(spark, "sales-layers")
    clean_sales(sales, products, sellers, path)
    return read_layer(spark, path, SILVER), products


def run_sales_silver_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _silver(spark, tables_dir)[0]


def run_sales_gold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw sales, write the reporting table and read it back."""
    gold = summarise(*_silver(spark, tables_dir))
    path = new_folder(spark, "sales-gold")
    gold.write.parquet(path)
    return spark.read.schema(gold.schema).parquet(path)


def run_product_demand_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usual_and_spikes(_silver(spark, tables_dir)[0])


# ------------------------------------------------------------- the same in plain SQL

_SILVER_SQL = """
silver AS (
  SELECT DISTINCT * FROM piece_sales
  WHERE product_id IN (SELECT product_id FROM products) AND seller_id IN (SELECT seller_id FROM sellers)
    AND date IS NOT NULL AND num_pieces_sold IS NOT NULL)
"""

SALES_SILVER_JOB_SQL = f"WITH {_SILVER_SQL} SELECT * FROM silver"

SALES_GOLD_JOB_SQL = f"""
WITH {_SILVER_SQL},
s AS (SELECT silver.*, date_trunc('month', date)::DATE AS m, price FROM silver JOIN products USING (product_id)),
g AS (SELECT 'product' AS level, product_id AS id, * FROM s
      UNION ALL SELECT 'seller', seller_id, * FROM s UNION ALL SELECT 'all', NULL, * FROM s),
t AS (SELECT level, id, m AS month_start, order_id, num_pieces_sold AS n, price FROM g
      UNION ALL SELECT level, id, NULL, order_id, num_pieces_sold, price FROM g)
SELECT level, id, month_start, COUNT(DISTINCT order_id)::BIGINT AS orders, SUM(n)::BIGINT AS pieces,
       SUM(n::BIGINT * price)::BIGINT AS revenue
FROM t GROUP BY ALL
"""

PRODUCT_DEMAND_SPIKES_SQL = f"""
WITH {_SILVER_SQL},
d AS (SELECT product_id, date, SUM(num_pieces_sold)::BIGINT AS pieces FROM silver GROUP BY ALL),
u AS (SELECT *, MEDIAN(pieces) OVER (PARTITION BY product_id) AS usual_pieces FROM d),
v AS (SELECT *, MEDIAN(ABS(pieces - usual_pieces)) OVER (PARTITION BY product_id) AS usual_deviation FROM u)
SELECT * FROM v WHERE pieces > usual_pieces + 10 * usual_deviation
"""
