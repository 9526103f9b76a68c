"""What a product sells on a usual day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.medians import group_medians
from tessera.sources.tables import read_table


def daily_medians(sales: DataFrame) -> DataFrame:
    """Per product, the days on which it sold (days) and the median of its pieces a day.

    Sales without a day or a number of pieces are left out. Unlike a mean, the median does not
    move with a few days of very large orders."""
    dated = sales.where("date IS NOT NULL AND num_pieces_sold IS NOT NULL")
    days = dated.groupBy("product_id", "date").agg(F.sum("num_pieces_sold").alias("pieces"))
    return group_medians(days, ["product_id"], "pieces").select("product_id", F.col("n").alias("days"), F.col("median").alias("median_pieces"))


def run_product_daily_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_medians(read_table(spark, tables_dir, "piece_sales"))


PRODUCT_DAILY_MEDIAN_SQL = """
WITH d AS (
  SELECT product_id, date, SUM(num_pieces_sold)::BIGINT AS pieces FROM piece_sales
  WHERE date IS NOT NULL AND num_pieces_sold IS NOT NULL GROUP BY ALL)
SELECT product_id, COUNT(*) AS days, MEDIAN(pieces)::DOUBLE AS median_pieces FROM d GROUP BY product_id
"""
