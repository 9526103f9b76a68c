"""Monthly demand forecasts with a backtest.

A product's next month is forecast from its own past: its mean monthly pieces of the last
three months, of the last year and of all months so far. How far each is to be trusted is
fitted by least squares over all products, anew for each forecast month and from earlier
months only. The fit needs only sums of products per month, so it is one aggregate over all
products, and thirteen equations of four unknowns are solved from it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.tables import read_table

MONTHS_TESTED = 12
#: Lengths of the periods whose means are used; 0 is all months so far.
PERIODS = [3, 12, 0]
INPUTS = ["one", *[f"mean_{n}" for n in PERIODS]]
#: Added to the diagonal: weights that the data say nothing about stay small.
RIDGE = 1e-3


def _month(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def monthly_history(sales: DataFrame) -> tuple[DataFrame, int] | None:
    """Every product's pieces in every month from the first sale of all to the month after
    the last one, with what was known before: the means of PERIODS, and ``started`` (whether
    the product had been sold). Also the last month's number. None without a dated sale."""
    dated = sales.where(F.col("product_id").isNotNull() & F.col("date").isNotNull())
    totals = dated.groupBy("product_id", _month(F.col("date")).alias("month")).agg(F.sum(F.col("num_pieces_sold").cast("double")).alias("pieces"), F.lit(True).alias("sold"))
    first, last = dated.agg(F.min(_month(F.col("date"))), F.max(_month(F.col("date")))).first()
    if last is None:
        return None
    # The backtest may begin before the first sale.
    months = F.explode(F.sequence(F.lit(min(first, last - MONTHS_TESTED + 1)), F.lit(last + 1))).alias("month")
    grid = totals.select("product_id").distinct().select("product_id", months).join(totals, ["product_id", "month"], "left")
    grid = grid.withColumn("pieces", F.coalesce("pieces", F.lit(0.0)))
    past = Window.partitionBy("product_id").orderBy("month")
    before = past.rowsBetween(Window.unboundedPreceding, -1)
    known = F.greatest(F.col("month") - first, F.lit(1))

    def mean(n: int) -> Column:
        total = F.sum("pieces").over(past.rowsBetween(-n, -1) if n else before)
        return F.coalesce(total, F.lit(0.0)) / (F.least(known, F.lit(n)) if n else known)

    return grid.select("product_id", "month", "pieces", F.lit(1.0).alias("one"), *[mean(n).alias(f"mean_{n}") for n in PERIODS], F.coalesce(F.max("sold").over(before), F.lit(False)).alias("started")), last


def fitted_weights(history: DataFrame, first_month: int, last_month: int) -> list[tuple]:
    """For each month, the weights of INPUTS that would have served best in all months before."""
    size = len(INPUTS)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    products = [F.sum(F.col(INPUTS[i]) * F.col(INPUTS[j])) for i, j in pairs] + [F.sum(F.col(name) * F.col("pieces")) for name in INPUTS]
    sums = {row["month"]: np.array(row["sums"]) for row in history.where("started").groupBy("month").agg(F.array(*products).alias("sums")).collect()}
    found = []
    for month in range(first_month, last_month + 1):
        total = sum((value for at, value in sums.items() if at < month), np.zeros(len(products)))
        squares = np.zeros((size, size))
        for (i, j), value in zip(pairs, total):
            squares[i, j] = squares[j, i] = value
        # With nothing to learn from, the mean of all months is the forecast.
        weights = np.linalg.solve(squares + RIDGE * np.eye(size), total[len(pairs) :]) if total[0] else np.eye(size)[-1]
        found.append((month, weights.tolist()))
    return found


def forecast_demand(sales: DataFrame) -> DataFrame:
    """Pieces expected per product_id and month_start: for the last twelve months with sales,
    each from the sales before it, and for the month after.

    Sales without a product or date are left out, repeated ones count each time, and NULL
    pieces count as none. A product has a row in every month, also before its first sale."""
    spark, found = sales.sparkSession, monthly_history(sales)
    if found is None:
        return sales.select("product_id", F.col("date").alias("month_start"), F.lit(0.0).alias("forecast")).limit(0)
    history, last = found
    schema = T.StructType().add("month", T.IntegerType()).add("weights", T.ArrayType(T.DoubleType()))
    weights = spark.createDataFrame(fitted_weights(history, last - MONTHS_TESTED + 1, last + 1), schema)
    expected = sum((F.col(name) * F.col("weights")[i] for i, name in enumerate(INPUTS)), F.lit(0.0))
    day = F.make_date((F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    return history.join(F.broadcast(weights), "month").select("product_id", day.alias("month_start"), F.greatest(expected, F.lit(0.0)).alias("forecast"))


def run_product_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_demand(read_table(spark, tables_dir, "piece_sales").select("product_id", "date", "num_pieces_sold"))
