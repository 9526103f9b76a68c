"""Sales analytics over the star schema piece_sales -> products, sellers.

Inputs:
  sales    (order_id, product_id, seller_id, date, num_pieces_sold, bill_raw_text)
  products (product_id, product_name, price)
  sellers  (seller_id, seller_name, daily_target)

Nothing is assumed clean: ids may dangle or be NULL, rows may repeat, counts may
be NULL. Repeated rows always count each time; a NULL product_id is one product.

Scale notes. The fact table is the only large input. Wherever a measure only needs
per-key sums, the fact rows are aggregated (partially, before the shuffle) down to
one row per key before any join with a dimension, so the join moves per-key
totals instead of fact rows and a hot product or seller cannot overload a task.
Dimension joins are left to adaptive execution, which broadcasts a side only after
measuring it. Integer sums and products are widened to 38-digit decimals so they
are exact.

Each ``run_*`` function binds an analysis to a folder of raw tables. The
``*_SQL`` constants state the same results in plain SQL over tables registered
under their names; the test suite compares the two.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import month_index, month_start
from tessera.functions.numeric import EXACT, exact, exact_sum, mean_half_up, ratio
from tessera.operators.cumulative import running_total_by_value
from tessera.operators.labels import explode_labels
from tessera.operators.ranking import dense_ranks, dense_top_n, magnitude_buckets
from tessera.operators.skew import hot_keys as find_hot_keys
from tessera.operators.skew import salted_join as salted_equi_join
from tessera.sources.csv import round_trip_csv
from tessera.sources.scratch import new_folder
from tessera.sources.tables import SCHEMAS, read_table

log = logging.getLogger(__name__)

# Seller standing labels, exact text.
ONLY_OR_TIED = "Only seller or multiple sellers with the same results"
SECOND_TOP = "Second top seller"
LEAST = "Least seller"

SALES_COLUMNS = ["order_id", "product_id", "seller_id", "date", "num_pieces_sold", "bill_raw_text"]


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


# --------------------------------------------------------------------------- counts


def table_counts(sales: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Row counts of the three tables, every row counted (one aggregate per scan, unioned)."""
    def count_of(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )

    return count_of(sales, "piece_sales").unionByName(count_of(products, "products")).unionByName(
        count_of(sellers, "sellers")
    )


TABLE_COUNTS_SQL = """
SELECT 'piece_sales' AS table_name, COUNT(*)::BIGINT AS row_count FROM piece_sales
UNION ALL SELECT 'products', COUNT(*)::BIGINT FROM products
UNION ALL SELECT 'sellers', COUNT(*)::BIGINT FROM sellers
"""


def run_table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_counts(*_tables(spark, tables_dir, "piece_sales", "products", "sellers"))


# ------------------------------------------------------------------- product counts


def products_sold(sales: DataFrame, min_orders: int = 1) -> DataFrame:
    """Distinct product ids on at least ``min_orders`` sales rows (NULL is one product)."""
    return (
        sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= min_orders).select("product_id")
    )


PRODUCTS_SOLD_SQL = """
SELECT product_id FROM piece_sales GROUP BY product_id HAVING COUNT(*) >= 1
"""


def run_products_sold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products_sold(read_table(spark, tables_dir, "piece_sales"))


def products_sold_count(sales: DataFrame) -> DataFrame:
    """Number of distinct non-NULL product ids sold; one row, 0 on empty input."""
    return sales.agg(F.count_distinct("product_id").alias("products"))


PRODUCTS_SOLD_COUNT_SQL = """
SELECT COUNT(DISTINCT product_id)::BIGINT AS products FROM piece_sales
"""


def run_products_sold_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products_sold_count(read_table(spark, tables_dir, "piece_sales"))


def top_product(sales: DataFrame) -> DataFrame:
    """The product on the most sales rows; the smallest id wins ties; NULL ids ignored.

    Planned as a distributed take-ordered: every task keeps its best row, and
    only those reach the final merge.
    """
    return (
        sales.where(F.col("product_id").isNotNull())
        .groupBy("product_id").agg(F.count(F.lit(1)).alias("sales_count"))
        .orderBy(F.col("sales_count").desc(), F.col("product_id").asc()).limit(1)
    )


TOP_PRODUCT_SQL = """
SELECT product_id, COUNT(*)::BIGINT AS sales_count FROM piece_sales
WHERE product_id IS NOT NULL GROUP BY product_id ORDER BY sales_count DESC, product_id ASC LIMIT 1
"""


def run_top_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_product(read_table(spark, tables_dir, "piece_sales"))


def daily_distinct_products(sales: DataFrame) -> DataFrame:
    """Distinct non-NULL products per date (NULL date is one day)."""
    return sales.groupBy("date").agg(F.count_distinct("product_id").alias("no_of_products"))


DAILY_DISTINCT_PRODUCTS_SQL = """
SELECT date, COUNT(DISTINCT product_id)::BIGINT AS no_of_products FROM piece_sales GROUP BY date
"""


def run_daily_distinct_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_distinct_products(read_table(spark, tables_dir, "piece_sales"))


def approx_daily_distinct_products(sales: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct products per date, for very large tables.

    Each task keeps one fixed-size sketch per date, so memory does not grow with
    the number of distinct products.
    """
    return sales.groupBy("date").agg(
        F.approx_count_distinct("product_id", relative_error).alias("products_estimate")
    )


def run_approx_daily_distinct_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_distinct_products(read_table(spark, tables_dir, "piece_sales"))


def products_never_sold(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Products whose id is on no sales row. The sold ids are made distinct first."""
    sold = sales.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return products.join(sold, on="product_id", how="left_anti")


PRODUCTS_NEVER_SOLD_SQL = """
SELECT p.product_id, p.product_name, p.price FROM products p
WHERE NOT EXISTS (SELECT 1 FROM piece_sales s WHERE s.product_id = p.product_id)
"""


def run_products_never_sold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products_never_sold(*_tables(spark, tables_dir, "products", "piece_sales"))


def orphan_sales(sales: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Sales rows whose product or seller is NULL or missing from its dimension."""
    known_products = products.select("product_id").distinct().withColumn("__p", F.lit(True))
    known_sellers = sellers.select("seller_id").distinct().withColumn("__s", F.lit(True))
    flagged = (
        sales.select("order_id", "product_id", "seller_id", "date", "num_pieces_sold")
        .join(known_products, on="product_id", how="left")
        .join(known_sellers, on="seller_id", how="left")
        .withColumn("missing_product", F.col("__p").isNull())
        .withColumn("missing_seller", F.col("__s").isNull())
    )
    return flagged.where(F.col("missing_product") | F.col("missing_seller")).select(
        "order_id", "product_id", "seller_id", "date", "num_pieces_sold",
        "missing_product", "missing_seller",
    )


ORPHAN_SALES_SQL = """
SELECT * FROM (
  SELECT s.order_id, s.product_id, s.seller_id, s.date, s.num_pieces_sold,
         NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = s.product_id) AS missing_product,
         NOT EXISTS (SELECT 1 FROM sellers k WHERE k.seller_id = s.seller_id) AS missing_seller
  FROM piece_sales s) t
WHERE missing_product OR missing_seller
"""


def run_orphan_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_sales(*_tables(spark, tables_dir, "piece_sales", "products", "sellers"))


# --------------------------------------------------------------------------- revenue


def _product_totals(sales: DataFrame, keys: list[str]) -> DataFrame:
    """Per key (always including product_id): exact sum of pieces and count of non-NULL pieces."""
    return sales.groupBy(*keys).agg(
        exact_sum(F.col("num_pieces_sold")).alias("__pieces"),
        F.count("num_pieces_sold").alias("__pieces_n"),
    )


def average_order_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Mean of pieces x price per paired sales row, rounded half up to 3 places.

    Price is constant per product, so the sum of pieces x price equals, per
    product, price x (sum of pieces); the fact table is reduced to one row per
    product before the join, and the mean is formed exactly from integer totals.
    """
    per_product = _product_totals(sales.where(F.col("product_id").isNotNull()), ["product_id"])
    paired = per_product.join(products.select("product_id", "price"), on="product_id", how="inner")
    priced = paired.where(F.col("price").isNotNull())
    totals = priced.agg(
        F.sum(F.col("__pieces") * exact(F.col("price"))).cast(EXACT).alias("__revenue"),
        F.sum("__pieces_n").alias("__n"),
    )
    return totals.select(mean_half_up(F.col("__revenue"), F.col("__n"), 3).alias("average_orders_revenue"))


AVERAGE_ORDER_REVENUE_SQL = """
WITH r AS (
  SELECT CAST(s.num_pieces_sold AS HUGEINT) * p.price AS revenue
  FROM piece_sales s JOIN products p ON s.product_id = p.product_id),
t AS (SELECT SUM(revenue) AS total, COUNT(revenue) AS n FROM r)
SELECT CASE WHEN n = 0 THEN NULL
       ELSE sign(total) * ((2 * abs(total) * 1000 + n) // (2 * n)) / 1000.0 END::DOUBLE
       AS average_orders_revenue
FROM t
"""


def run_average_order_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return average_order_revenue(*_tables(spark, tables_dir, "piece_sales", "products"))


def product_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Pieces and revenue per known product, from per-product totals joined to products."""
    per_product = _product_totals(sales.where(F.col("product_id").isNotNull()), ["product_id"])
    paired = per_product.join(products, on="product_id", how="inner")
    return paired.select(
        "product_id",
        "product_name",
        F.col("__pieces").cast("bigint").alias("total_pieces"),
        (F.col("__pieces") * exact(F.col("price"))).cast("bigint").alias("revenue"),
    )


PRODUCT_REVENUE_SQL = """
SELECT p.product_id, p.product_name, SUM(s.num_pieces_sold)::BIGINT AS total_pieces,
       SUM(CAST(s.num_pieces_sold AS HUGEINT) * p.price)::BIGINT AS revenue
FROM piece_sales s JOIN products p ON s.product_id = p.product_id
GROUP BY p.product_id, p.product_name
"""


def run_product_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_revenue(*_tables(spark, tables_dir, "piece_sales", "products"))


def product_abc_classes(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each sold product's class by its place in total revenue: A below the first 80%, B up to 95%, C after.

    ``share_above`` is what products of strictly greater revenue earn, as a fraction of all
    positive revenue; it is 1 for a revenue that is NULL, zero or negative. Running sums are
    taken over distinct revenues within buckets of similar size, and across the buckets,
    of which there are a few thousand at most, so no task sees all products.
    """
    revenues = product_revenue(sales, products).select("product_id", "revenue")
    bucket = F.struct(*[part.alias(f"b{i}") for i, part in enumerate(magnitude_buckets(F.col("revenue")))]).alias("bucket")
    sums = revenues.where("revenue > 0").groupBy("revenue").agg(exact_sum(F.col("revenue")).alias("earned")).select("*", bucket)
    before = lambda window: F.coalesce(F.sum("earned").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0).cast(EXACT))
    per_bucket = sums.groupBy("bucket").agg(F.sum("earned").cast(EXACT).alias("earned"))
    per_bucket = per_bucket.select("bucket", before(Window.orderBy(F.desc("bucket"))).alias("in_greater"), F.sum("earned").over(Window.partitionBy()).alias("total"))
    placed = sums.withColumn("in_same", before(Window.partitionBy("bucket").orderBy(F.desc("revenue")))).join(per_bucket, "bucket")
    above = placed.select("revenue", (F.col("in_greater") + F.col("in_same")).alias("above"), "total")
    within = lambda percent: F.col("above") * 100 < F.col("total") * percent
    return revenues.join(above, "revenue", "left").select(
        "product_id",
        "revenue",
        F.coalesce(ratio(F.col("above"), F.col("total")), F.lit(1.0)).alias("share_above"),
        F.when(within(80), "A").when(within(95), "B").otherwise("C").alias("abc_class"),
    )


PRODUCT_ABC_CLASSES_SQL = f"""
WITH r AS ({PRODUCT_REVENUE_SQL}),
a AS (
  SELECT product_id,
         SUM(revenue) OVER (ORDER BY revenue DESC) - revenue::HUGEINT * COUNT(*) OVER (PARTITION BY revenue) AS above,
         SUM(revenue) OVER () AS total
  FROM r WHERE revenue > 0)
SELECT r.product_id, r.revenue, COALESCE(above::DOUBLE / total::DOUBLE, 1.0) AS share_above,
       CASE WHEN above * 100 < total * 80 THEN 'A' WHEN above * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM r LEFT JOIN a ON r.product_id = a.product_id
"""


def run_product_abc_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_abc_classes(*_tables(spark, tables_dir, "piece_sales", "products"))


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Pairs of products on the same orders: on how many, and how much more often than by chance.

    An order's basket is its set of known products, so repeated rows count once; rows
    without an order or a product are ignored. ``lift`` is the count over what independent
    products would give. Baskets are made distinct before they are paired, pairs are counted
    before rows are exchanged, and adaptive joins split an order of very many products.
    """
    baskets = sales.select("order_id", "product_id").where("order_id IS NOT NULL AND product_id IS NOT NULL").distinct()
    second = baskets.select("order_id", F.col("product_id").alias("product_b"))
    pairs = baskets.withColumnRenamed("product_id", "product_a").join(second, "order_id").where("product_a < product_b")
    together = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    holding = baskets.groupBy("product_id").agg(F.count("*").alias("n"))
    for side in ("product_a", "product_b"):
        together = together.join(holding.select(F.col("product_id").alias(side), F.col("n").alias(f"with_{side}")), side)
    orders = baskets.agg(F.count_distinct("order_id")).scalar()
    by_chance = F.col("with_product_a").cast("double") * F.col("with_product_b")
    return together.select("product_a", "product_b", "orders_together", ratio(F.col("orders_together").cast("double") * orders, by_chance).alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM piece_sales WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
h AS (SELECT product_id, COUNT(*) AS n FROM b GROUP BY product_id),
t AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders_together
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
  GROUP BY x.product_id, y.product_id)
SELECT product_a, product_b, orders_together,
       orders_together::DOUBLE * (SELECT COUNT(DISTINCT order_id) FROM b) / (ha.n::DOUBLE * hb.n) AS lift
FROM t JOIN h ha ON ha.product_id = product_a JOIN h hb ON hb.product_id = product_b
"""


def run_products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products_bought_together(*_tables(spark, tables_dir, "piece_sales"))


def seller_monthly_revenue(sales: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Pieces and revenue per seller and calendar month over known products and sellers.

    Fact rows are first reduced to (seller, month, product) totals; those are
    joined to product prices and summed per (seller, month).
    """
    dated = sales.where(F.col("date").isNotNull()).withColumn("month_start", month_start(F.col("date")))
    per_product = _product_totals(dated, ["seller_id", "month_start", "product_id"])
    per_product = per_product.join(sellers.select("seller_id"), on="seller_id", how="left_semi")
    paired = per_product.join(products.select("product_id", "price"), on="product_id", how="inner")
    return paired.groupBy("seller_id", "month_start").agg(
        F.sum("__pieces").cast("bigint").alias("pieces"),
        F.sum(F.col("__pieces") * exact(F.col("price"))).cast("bigint").alias("revenue"),
    )


SELLER_MONTHLY_REVENUE_SQL = """
SELECT s.seller_id, CAST(date_trunc('month', s.date) AS DATE) AS month_start,
       SUM(s.num_pieces_sold)::BIGINT AS pieces,
       SUM(CAST(s.num_pieces_sold AS HUGEINT) * p.price)::BIGINT AS revenue
FROM piece_sales s JOIN products p ON s.product_id = p.product_id
WHERE s.date IS NOT NULL AND s.seller_id IN (SELECT seller_id FROM sellers)
GROUP BY 1, 2
"""


def run_seller_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seller_monthly_revenue(*_tables(spark, tables_dir, "piece_sales", "products", "sellers"))


# ----------------------------------------------------------------------- seller quota


def quota_contribution(sales: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller, the mean of pieces / daily_target over its paired sales rows.

    The target is constant per seller, so the mean of the shares is
    (sum of pieces / count of pieces) / target, computed from exact per-seller
    totals; NULL when the seller has no non-NULL piece count or a NULL or zero target.
    """
    per_seller = sales.where(F.col("seller_id").isNotNull()).groupBy("seller_id").agg(
        exact_sum(F.col("num_pieces_sold")).alias("__pieces"),
        F.count("num_pieces_sold").alias("__n"),
    )
    paired = per_seller.join(sellers.select("seller_id", "daily_target"), on="seller_id", how="inner")
    mean_pieces = F.try_divide(F.col("__pieces").cast("double"), F.col("__n").cast("double"))
    return paired.select(
        "seller_id", ratio(mean_pieces, F.col("daily_target")).alias("avg_contribution")
    )


QUOTA_CONTRIBUTION_SQL = """
SELECT s.seller_id,
       AVG(s.num_pieces_sold / NULLIF(CAST(k.daily_target AS DOUBLE), 0)) AS avg_contribution
FROM piece_sales s JOIN sellers k ON s.seller_id = k.seller_id
GROUP BY s.seller_id
"""


def run_quota_contribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quota_contribution(*_tables(spark, tables_dir, "piece_sales", "sellers"))


def seller_daily_attainment(sales: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller and day, pieces sold against the daily target."""
    per_day = sales.where(F.col("date").isNotNull() & F.col("seller_id").isNotNull()).groupBy(
        "seller_id", "date"
    ).agg(F.sum("num_pieces_sold").alias("pieces"))
    paired = per_day.join(sellers.select("seller_id", "daily_target"), on="seller_id", how="inner")
    return paired.select(
        "seller_id", "date", "pieces", "daily_target",
        ratio(F.col("pieces"), F.col("daily_target")).alias("attainment"),
    )


SELLER_DAILY_ATTAINMENT_SQL = """
SELECT s.seller_id, s.date, SUM(s.num_pieces_sold)::BIGINT AS pieces, k.daily_target,
       SUM(s.num_pieces_sold) / NULLIF(CAST(k.daily_target AS DOUBLE), 0) AS attainment
FROM piece_sales s JOIN sellers k ON s.seller_id = k.seller_id
WHERE s.date IS NOT NULL
GROUP BY s.seller_id, s.date, k.daily_target
"""


def run_seller_daily_attainment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seller_daily_attainment(*_tables(spark, tables_dir, "piece_sales", "sellers"))


# -------------------------------------------------------------------- seller standings


def seller_standings(sales: DataFrame, sellers: DataFrame, periods: tuple = ()) -> DataFrame:
    """Label each product's sellers by their total pieces.

    Sales of unknown sellers are dropped; totals per (product, seller) are
    dense-ranked within the product from the top (d) and from the bottom (a),
    NULL totals lowest. One row per label that holds:
    d = a -> ONLY_OR_TIED; d = 2 -> SECOND_TOP; a = 1 and d > 2 -> LEAST, and for
    the NULL product, a = 1 -> LEAST. The middle of three totals gets two labels.
    ``periods`` are (name, Column) pairs that split the standings further, e.g. by
    year and quarter; they lead the output columns.

    Plan: partial+final aggregate to per-pair totals, semi join of those to sellers, dense
    ranks of each product's distinct totals computed per value bucket (so a product
    sold by a large share of sellers is ranked in parallel), and a generator.
    """
    period_names = [name for name, _ in periods]
    for name, expr in periods:
        sales = sales.withColumn(name, expr)
    keys = [*period_names, "product_id"]
    totals = sales.groupBy(*keys, "seller_id").agg(F.sum("num_pieces_sold").alias("__total"))
    totals = totals.join(sellers.select("seller_id"), on="seller_id", how="left_semi")
    ranked = dense_ranks(
        totals, keys, "__total", ascending="__a", descending="__d",
        buckets=magnitude_buckets(F.col("__total")),
    )
    d, a = F.col("__d"), F.col("__a")
    rules = [
        (d == a, ONLY_OR_TIED),
        (d == 2, SECOND_TOP),
        ((a == 1) & ((d > 2) | F.col("product_id").isNull()), LEAST),
    ]
    return explode_labels(ranked, rules, "type").select(*keys, "seller_id", "type")


SELLER_STANDINGS_SQL = """
WITH kept AS (SELECT * FROM piece_sales WHERE seller_id IN (SELECT seller_id FROM sellers)),
totals AS (SELECT product_id, seller_id, SUM(num_pieces_sold) AS total FROM kept GROUP BY 1, 2),
ranked AS (
  SELECT *, DENSE_RANK() OVER (PARTITION BY product_id ORDER BY total DESC NULLS LAST) AS d,
            DENSE_RANK() OVER (PARTITION BY product_id ORDER BY total ASC NULLS FIRST) AS a
  FROM totals)
SELECT product_id, seller_id, 'Only seller or multiple sellers with the same results' AS type
FROM ranked WHERE d = a
UNION ALL SELECT product_id, seller_id, 'Second top seller' FROM ranked WHERE d = 2
UNION ALL SELECT product_id, seller_id, 'Least seller' FROM ranked
WHERE a = 1 AND (d > 2 OR product_id IS NULL)
"""


def run_seller_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seller_standings(*_tables(spark, tables_dir, "piece_sales", "sellers"))


def seller_standings_for_product(sales: DataFrame, sellers: DataFrame, product: int = 0) -> DataFrame:
    """Standings of one product. A product's standings depend only on its own sales
    rows, so the sales are filtered first and the filter reaches every Parquet scan
    of the plan; NULL product ids never qualify."""
    return seller_standings(sales.where(F.col("product_id") == F.lit(product)), sellers)


SELLER_STANDINGS_FOR_PRODUCT_SQL = f"""
SELECT * FROM ({SELLER_STANDINGS_SQL}) t WHERE product_id = 0
"""


def run_seller_standings_for_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seller_standings_for_product(*_tables(spark, tables_dir, "piece_sales", "sellers"), product=0)


def seller_standings_sorted(sales: DataFrame, sellers: DataFrame) -> DataFrame:
    """Standings in one global order: product_id (NULL first), then seller_id."""
    return seller_standings(sales, sellers).orderBy(
        F.col("product_id").asc_nulls_first(), F.col("seller_id").asc_nulls_first()
    )


SELLER_STANDINGS_SORTED_SQL = f"""
SELECT * FROM ({SELLER_STANDINGS_SQL}) t ORDER BY product_id NULLS FIRST, seller_id NULLS FIRST
"""


def run_seller_standings_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seller_standings_sorted(*_tables(spark, tables_dir, "piece_sales", "sellers"))


def seller_standings_by_quarter(sales: DataFrame, sellers: DataFrame) -> DataFrame:
    """Seller standings per calendar quarter (NULL dates form one period)."""
    return seller_standings(
        sales, sellers, periods=(("year", F.year("date")), ("quarter", F.quarter("date")))
    )


SELLER_STANDINGS_BY_QUARTER_SQL = """
WITH kept AS (
  SELECT *, CAST(year(date) AS INTEGER) AS yr, CAST(quarter(date) AS INTEGER) AS qr FROM piece_sales
  WHERE seller_id IN (SELECT seller_id FROM sellers)),
totals AS (SELECT yr, qr, product_id, seller_id, SUM(num_pieces_sold) AS total FROM kept GROUP BY 1, 2, 3, 4),
ranked AS (
  SELECT *, DENSE_RANK() OVER (PARTITION BY yr, qr, product_id ORDER BY total DESC NULLS LAST) AS d,
            DENSE_RANK() OVER (PARTITION BY yr, qr, product_id ORDER BY total ASC NULLS FIRST) AS a
  FROM totals)
SELECT yr AS year, qr AS quarter, product_id, seller_id,
       'Only seller or multiple sellers with the same results' AS type FROM ranked WHERE d = a
UNION ALL SELECT yr, qr, product_id, seller_id, 'Second top seller' FROM ranked WHERE d = 2
UNION ALL SELECT yr, qr, product_id, seller_id, 'Least seller' FROM ranked
WHERE a = 1 AND (d > 2 OR product_id IS NULL)
"""


def run_seller_standings_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seller_standings_by_quarter(*_tables(spark, tables_dir, "piece_sales", "sellers"))


class SalesReport(NamedTuple):
    counts: DataFrame
    standings: DataFrame


def sales_report(
    sales: DataFrame, products: DataFrame, sellers: DataFrame, product: int = 0
) -> SalesReport:
    """The sales application: table row counts and the standings of one product."""
    return SalesReport(
        counts=table_counts(sales, products, sellers),
        standings=seller_standings_for_product(sales, sellers, product),
    )


def run_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the three raw tables, log their row counts, return product 0's standings."""
    sales, products, sellers = _tables(spark, tables_dir, "piece_sales", "products", "sellers")
    report = sales_report(sales, products, sellers, product=0)
    counts = {row["table_name"]: row["row_count"] for row in report.counts.collect()}
    log.info("sales report row counts: %s", counts)
    return report.standings


SALES_REPORT_SQL = SELLER_STANDINGS_FOR_PRODUCT_SQL


# ------------------------------------------------------------------ monthly and yearly


def monthly_moving_average(sales: DataFrame) -> DataFrame:
    """Pieces per product and month number (years merged; NULL month first), with the
    mean of this and up to two preceding month rows of the product."""
    monthly = sales.groupBy("product_id", F.month("date").alias("month")).agg(
        F.sum("num_pieces_sold").alias("total_pieces_sold")
    )
    frame = (
        Window.partitionBy("product_id").orderBy(F.col("month").asc_nulls_first())
        .rowsBetween(-2, Window.currentRow)
    )
    return monthly.withColumn("running_avg_3_months", F.avg("total_pieces_sold").over(frame))


MONTHLY_MOVING_AVERAGE_SQL = """
WITH m AS (
  SELECT product_id, CAST(month(date) AS INTEGER) AS month,
         SUM(num_pieces_sold)::BIGINT AS total_pieces_sold
  FROM piece_sales GROUP BY 1, 2)
SELECT *, AVG(total_pieces_sold) OVER (
  PARTITION BY product_id ORDER BY month NULLS FIRST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
  AS running_avg_3_months
FROM m
"""


def run_monthly_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_moving_average(read_table(spark, tables_dir, "piece_sales"))


def monthly_moving_average_calendar(sales: DataFrame) -> DataFrame:
    """Pieces per product and calendar month, with the mean over the current and two
    preceding calendar months (a RANGE frame on consecutive month numbers)."""
    monthly = (
        sales.where(F.col("date").isNotNull())
        .groupBy("product_id", month_start(F.col("date")).alias("month_start"))
        .agg(F.sum("num_pieces_sold").alias("total_pieces_sold"))
        .withColumn("__month_no", month_index(F.col("month_start")))
    )
    frame = Window.partitionBy("product_id").orderBy("__month_no").rangeBetween(-2, Window.currentRow)
    return monthly.withColumn("moving_avg_3_months", F.avg("total_pieces_sold").over(frame)).drop(
        "__month_no"
    )


MONTHLY_MOVING_AVERAGE_CALENDAR_SQL = """
WITH m AS (
  SELECT product_id, CAST(date_trunc('month', date) AS DATE) AS month_start,
         SUM(num_pieces_sold)::BIGINT AS total_pieces_sold
  FROM piece_sales WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT *, AVG(total_pieces_sold) OVER (
  PARTITION BY product_id ORDER BY year(month_start) * 12 + month(month_start)
  RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg_3_months
FROM m
"""


def run_monthly_moving_average_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_moving_average_calendar(read_table(spark, tables_dir, "piece_sales"))


QUARTERS = [1, 2, 3, 4]
QUARTER_COLUMNS = ["q1_sales", "q2_sales", "q3_sales", "q4_sales"]


def _quarter_pivot(sales: DataFrame, keys: list[str]) -> DataFrame:
    """Sum of pieces per key and year, pivoted on the four calendar quarters.

    The pivot values are given, so no job runs to discover them and all four
    columns exist whatever quarters occur; an empty quarter is NULL. Spark plans
    a pivot as two aggregates (by quarter, then pivoted), so it suits few keys,
    such as years.
    """
    dated = sales.where(F.col("date").isNotNull()).withColumn("year", F.year("date")).withColumn(
        "__quarter", F.quarter("date")
    )
    pivoted = dated.groupBy(*keys, "year").pivot("__quarter", QUARTERS).agg(F.sum("num_pieces_sold"))
    return pivoted.select(
        *keys, "year", *[F.col(str(q)).alias(name) for q, name in zip(QUARTERS, QUARTER_COLUMNS)]
    )


def quarterly_sales(sales: DataFrame) -> DataFrame:
    """Pieces per year, one column per quarter, NULL for a quarter without sales."""
    return _quarter_pivot(sales, [])


QUARTERLY_SALES_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year,
       SUM(num_pieces_sold) FILTER (WHERE quarter(date) = 1)::BIGINT AS q1_sales,
       SUM(num_pieces_sold) FILTER (WHERE quarter(date) = 2)::BIGINT AS q2_sales,
       SUM(num_pieces_sold) FILTER (WHERE quarter(date) = 3)::BIGINT AS q3_sales,
       SUM(num_pieces_sold) FILTER (WHERE quarter(date) = 4)::BIGINT AS q4_sales
FROM piece_sales WHERE date IS NOT NULL GROUP BY 1
"""


def run_quarterly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarterly_sales(read_table(spark, tables_dir, "piece_sales"))


def _quarter_sums(sales: DataFrame, keys: list[str], fill: bool) -> DataFrame:
    """Sum of pieces per key and year with one conditional sum per quarter: a single
    partial+final aggregate (one shuffle). With ``fill``, an empty quarter is 0."""
    dated = sales.where(F.col("date").isNotNull())
    quarter = F.quarter("date")
    sums = []
    for q, name in zip(QUARTERS, QUARTER_COLUMNS):
        if fill:
            total = F.coalesce(
                F.sum(F.when(quarter == q, F.col("num_pieces_sold")).otherwise(F.lit(0))), F.lit(0)
            )
        else:
            total = F.sum(F.when(quarter == q, F.col("num_pieces_sold")))
        sums.append(total.cast("bigint").alias(name))
    return dated.groupBy(*keys, F.year("date").alias("year")).agg(*sums)


def quarterly_sales_filled(sales: DataFrame) -> DataFrame:
    """Pieces per year, one column per quarter, 0 for a quarter without sales
    (conditional sums with a 0 default, coalesced for quarters of only NULL counts)."""
    return _quarter_sums(sales, [], fill=True)


QUARTERLY_SALES_FILLED_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year,
       COALESCE(SUM(num_pieces_sold) FILTER (WHERE quarter(date) = 1), 0)::BIGINT AS q1_sales,
       COALESCE(SUM(num_pieces_sold) FILTER (WHERE quarter(date) = 2), 0)::BIGINT AS q2_sales,
       COALESCE(SUM(num_pieces_sold) FILTER (WHERE quarter(date) = 3), 0)::BIGINT AS q3_sales,
       COALESCE(SUM(num_pieces_sold) FILTER (WHERE quarter(date) = 4), 0)::BIGINT AS q4_sales
FROM piece_sales WHERE date IS NOT NULL GROUP BY 1
"""


def run_quarterly_sales_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarterly_sales_filled(read_table(spark, tables_dir, "piece_sales"))


def quarterly_sales_by_product(sales: DataFrame) -> DataFrame:
    """Pieces per product and year, one column per quarter (NULL when empty).

    Conditional sums rather than a pivot: one aggregate and one shuffle, where the
    pivot first groups by quarter too and then shuffles again by product and year.
    """
    return _quarter_sums(sales, ["product_id"], fill=False)


QUARTERLY_SALES_BY_PRODUCT_SQL = """
SELECT product_id, CAST(year(date) AS INTEGER) AS year,
       SUM(num_pieces_sold) FILTER (WHERE quarter(date) = 1)::BIGINT AS q1_sales,
       SUM(num_pieces_sold) FILTER (WHERE quarter(date) = 2)::BIGINT AS q2_sales,
       SUM(num_pieces_sold) FILTER (WHERE quarter(date) = 3)::BIGINT AS q3_sales,
       SUM(num_pieces_sold) FILTER (WHERE quarter(date) = 4)::BIGINT AS q4_sales
FROM piece_sales WHERE date IS NOT NULL GROUP BY 1, 2
"""


def run_quarterly_sales_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarterly_sales_by_product(read_table(spark, tables_dir, "piece_sales"))


def cumulative_sales(sales: DataFrame) -> DataFrame:
    """Each sales row plus its product's pieces through its month number (years merged,
    NULL date as month 0). Rows of one product and month share one value."""
    keyed = sales.withColumn("__month", F.coalesce(F.month("date"), F.lit(0)))
    out = running_total_by_value(keyed, ["product_id"], "__month", "num_pieces_sold", "cumulative_sum")
    return out.select(*SALES_COLUMNS, "cumulative_sum")


CUMULATIVE_SALES_SQL = """
SELECT *, SUM(num_pieces_sold) OVER (
  PARTITION BY product_id ORDER BY COALESCE(month(date), 0)
  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cumulative_sum
FROM piece_sales
"""


def run_cumulative_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cumulative_sales(read_table(spark, tables_dir, "piece_sales"))


def top_products_per_seller(sales: DataFrame, n: int = 3) -> DataFrame:
    """Per seller, the products on its ``n`` highest distinct piece totals, ties included."""
    totals = (
        sales.where(F.col("seller_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("seller_id", "product_id").agg(F.sum("num_pieces_sold").alias("total_pieces"))
        .where(F.col("total_pieces").isNotNull())
    )
    return dense_top_n(totals, ["seller_id"], [F.col("total_pieces").desc()], n, "pieces_rank")


TOP_PRODUCTS_PER_SELLER_SQL = """
WITH t AS (
  SELECT seller_id, product_id, SUM(num_pieces_sold)::BIGINT AS total_pieces FROM piece_sales
  WHERE seller_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2
  HAVING SUM(num_pieces_sold) IS NOT NULL),
r AS (SELECT *, DENSE_RANK() OVER (PARTITION BY seller_id ORDER BY total_pieces DESC)::INTEGER
             AS pieces_rank FROM t)
SELECT * FROM r WHERE pieces_rank <= 3
"""


def run_top_products_per_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_products_per_seller(read_table(spark, tables_dir, "piece_sales"))


def seller_target_streaks(sales: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller: days on which pieces sold met the daily target, and the longest
    run of consecutive such calendar days (the earliest when runs tie).

    A day meets the target when its summed pieces and the target are both non-NULL
    and pieces >= target; a day without sales does not. Sellers with kept sales but
    no met day have a streak of 0. Runs are found as islands: on met days, the day
    number minus the day's rank within the seller is constant along a run. Windows
    run over the per-seller daily totals, at most one row per seller and day.
    """
    daily = seller_daily_attainment(sales, sellers)
    met = daily.where(F.col("pieces") >= F.col("daily_target")).select("seller_id", "date")
    order = Window.partitionBy("seller_id").orderBy("date")
    islands = met.withColumn(
        "__island", F.datediff("date", F.lit("1970-01-01")) - F.row_number().over(order)
    )
    runs = islands.groupBy("seller_id", "__island").agg(
        F.count(F.lit(1)).alias("streak"), F.min("date").alias("streak_start"),
        F.max("date").alias("streak_end"),
    )
    best = runs.withColumn(
        "__rank", F.row_number().over(
            Window.partitionBy("seller_id").orderBy(F.col("streak").desc(), F.col("streak_start").asc())
        )
    ).where(F.col("__rank") == 1)
    per_seller = daily.groupBy("seller_id").agg(
        F.count_if(F.col("pieces") >= F.col("daily_target")).alias("met_days")
    )
    return per_seller.join(best, "seller_id", "left").select(
        "seller_id", "met_days", F.coalesce(F.col("streak"), F.lit(0)).alias("longest_streak"),
        "streak_start", "streak_end",
    )


SELLER_TARGET_STREAKS_SQL = """
WITH daily AS (
  SELECT s.seller_id, s.date, SUM(s.num_pieces_sold) AS pieces, k.daily_target
  FROM piece_sales s JOIN sellers k ON s.seller_id = k.seller_id
  WHERE s.date IS NOT NULL GROUP BY s.seller_id, s.date, k.daily_target),
met AS (SELECT seller_id, date FROM daily WHERE pieces >= daily_target),
isl AS (SELECT seller_id, date,
               date_diff('day', DATE '1970-01-01', date)
                 - ROW_NUMBER() OVER (PARTITION BY seller_id ORDER BY date) AS island FROM met),
runs AS (SELECT seller_id, COUNT(*) AS streak, MIN(date) AS streak_start, MAX(date) AS streak_end
         FROM isl GROUP BY seller_id, island),
best AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY seller_id ORDER BY streak DESC, streak_start) AS rk
         FROM runs),
per AS (SELECT seller_id, COUNT(*) FILTER (WHERE pieces >= daily_target)::BIGINT AS met_days
        FROM daily GROUP BY seller_id)
SELECT per.seller_id, per.met_days, COALESCE(best.streak, 0)::BIGINT AS longest_streak,
       best.streak_start, best.streak_end
FROM per LEFT JOIN best ON per.seller_id = best.seller_id AND best.rk = 1
"""


def run_seller_target_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seller_target_streaks(*_tables(spark, tables_dir, "piece_sales", "sellers"))


# ---------------------------------------------------------------------------- skew

SALTED_JOIN_COLUMNS = [
    "order_id", "product_id", "seller_id", "date", "num_pieces_sold", "product_name", "price",
]


def salted_sales_products(
    sales: DataFrame, products: DataFrame, hot_keys=(0,), buckets: int = 10,
    hot_share: float = 0.05,
) -> DataFrame:
    """Sales rows joined to products on product_id with the hot products salted.

    ``hot_keys=None`` finds them: products on at least ``hot_share`` of the sales
    rows (a list of at most ``1 / hot_share`` ids). The salt is a hash of the row's
    identifying columns, so a retried task assigns the same salts.
    """
    if hot_keys is None:
        hot_keys = find_hot_keys(sales, "product_id", hot_share)
    joined = salted_equi_join(
        sales.drop("bill_raw_text"), products, on="product_id", hot_keys=list(hot_keys),
        buckets=buckets, salt_by=["order_id", "seller_id", "date", "num_pieces_sold"],
    )
    return joined.select(*SALTED_JOIN_COLUMNS)


SALTED_JOIN_SQL = """
SELECT s.order_id, s.product_id, s.seller_id, s.date, s.num_pieces_sold, p.product_name, p.price
FROM piece_sales s JOIN products p ON s.product_id = p.product_id
"""


def run_salted_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salted_sales_products(*_tables(spark, tables_dir, "piece_sales", "products"))


def join_cardinality(sales: DataFrame, products: DataFrame, hot_keys=(0,), buckets: int = 10) -> DataFrame:
    """Row counts of the plain and the salted join of the same inputs, in one row.

    Both joins feed one aggregate through a tagged union, so the two counts come
    from a single job and no cross join is needed.
    """
    plain = sales.select("product_id").join(products.select("product_id"), on="product_id", how="inner")
    salted = salted_sales_products(sales, products, hot_keys, buckets)
    tagged = plain.select(F.lit(True).alias("__plain")).unionByName(
        salted.select(F.lit(False).alias("__plain"))
    )
    return tagged.agg(
        F.count_if(F.col("__plain")).alias("plain_rows"),
        F.count_if(~F.col("__plain")).alias("salted_rows"),
    )


JOIN_CARDINALITY_SQL = """
SELECT COUNT(*)::BIGINT AS plain_rows, COUNT(*)::BIGINT AS salted_rows
FROM piece_sales s JOIN products p ON s.product_id = p.product_id
"""


def run_join_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return join_cardinality(*_tables(spark, tables_dir, "piece_sales", "products"))


# ----------------------------------------------------------------------------- CSV


def run_sales_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land piece_sales as header CSV in a fresh shared folder and read it back typed."""
    sales = read_table(spark, tables_dir, "piece_sales")
    return round_trip_csv(sales, new_folder(spark, "sales-csv"), SCHEMAS["piece_sales"])


SALES_CSV_ROUND_TRIP_SQL = """
SELECT * FROM piece_sales
"""
