"""Analytic patterns: rises over a series, totals and running totals per category,
threshold groups, rolling averages and top earners per department.

Column names, frame sizes and thresholds are parameters; the defaults are those of
the tables these jobs read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import iso_date
from tessera.operators.cumulative import running_total_by_value
from tessera.operators.lag import lag_across_buckets
from tessera.operators.keys import null_safe_join
from tessera.operators.moving import moving_mean
from tessera.operators.ranking import dense_top_n
from tessera.sources.tables import read_table

# Width of the id ranges that split one day of readings into parallel buckets.
READING_ID_RANGE = 1 << 16


def _reading_buckets(date_col: str, id_col: str, id_range: int) -> list[Column]:
    """Buckets monotone in the order (date text, id): the day, then an id range."""
    return [F.col(date_col), F.floor(F.col(id_col) / F.lit(id_range))]


def _with_previous(readings: DataFrame, date_col: str, id_col: str, value_col: str, id_range: int) -> DataFrame:
    return lag_across_buckets(
        readings, value_col, order_by=[date_col, id_col],
        buckets=_reading_buckets(date_col, id_col, id_range),
        previous="__previous", has_previous="__has_previous", last_by=id_col,
    )


def rises(
    readings: DataFrame, default: int | None = 0, date_col: str = "record_date",
    id_col: str = "id", value_col: str = "temperature", id_range: int = READING_ID_RANGE,
) -> DataFrame:
    """Readings whose value is above the previous reading's.

    The series is ordered by the date as text (code-point order, NULL first), then
    by id. The first reading is compared with ``default``; with ``default=None`` it
    has no predecessor and is never kept. A comparison with NULL fails.

    The previous reading comes from a range-bucketed lag, so the series is
    processed in parallel rather than in one task.
    """
    out = _with_previous(readings, date_col, id_col, value_col, id_range)
    if default is None:
        compared_with = F.when(F.col("__has_previous"), F.col("__previous"))
    else:
        compared_with = F.when(F.col("__has_previous"), F.col("__previous")).otherwise(F.lit(default))
    return out.where(F.col(value_col) > compared_with).select(*readings.columns)


RISES_SQL = """
WITH o AS (
  SELECT *, LAG(temperature, 1, 0) OVER (ORDER BY record_date NULLS FIRST, id) AS prev FROM readings)
SELECT id, record_date, temperature FROM o WHERE temperature > prev
"""

RISES_WITHOUT_DEFAULT_SQL = """
WITH o AS (
  SELECT *, LAG(temperature) OVER (ORDER BY record_date NULLS FIRST, id) AS prev,
            ROW_NUMBER() OVER (ORDER BY record_date NULLS FIRST, id) AS rn
  FROM readings)
SELECT id, record_date, temperature FROM o WHERE rn > 1 AND temperature > prev
"""


def run_rises(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rises(read_table(spark, tables_dir, "readings"), default=0)


def run_rises_without_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rises(read_table(spark, tables_dir, "readings"), default=None)


def category_totals(purchases: DataFrame) -> DataFrame:
    """Sum of purchases per category, compared as exact text (NULL is one category)."""
    return purchases.groupBy("category").agg(F.sum("purchases").alias("total_purchases"))


CATEGORY_TOTALS_SQL = """
SELECT category, SUM(purchases)::BIGINT AS total_purchases FROM purchases GROUP BY category
"""


def run_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_totals(read_table(spark, tables_dir, "purchases"))


def running_total(purchases: DataFrame) -> DataFrame:
    """Each purchase row with its category's total over rows whose count is at most
    its own; equal counts share a total, NULL counts come first and add nothing."""
    out = running_total_by_value(purchases, ["category"], "purchases", "purchases", "total_purchases")
    return out.select("item", "purchases", "category", "total_purchases")


RUNNING_TOTAL_SQL = """
SELECT item, purchases, category, SUM(purchases) OVER (
  PARTITION BY category ORDER BY purchases NULLS FIRST
  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS total_purchases
FROM purchases
"""


def run_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_total(read_table(spark, tables_dir, "purchases"))


def groups_with_any_below(df: DataFrame, key: str, value: str, threshold: int) -> DataFrame:
    """Distinct keys with at least one value strictly below the threshold."""
    return df.where(F.col(value) < F.lit(threshold)).select(key).distinct()


def groups_with_all_above(df: DataFrame, key: str, value: str, threshold: int) -> DataFrame:
    """Keys whose lowest non-NULL value is strictly above the threshold."""
    return (
        df.groupBy(key).agg(F.min(value).alias("__lowest"))
        .where(F.col("__lowest") > F.lit(threshold)).select(key)
    )


def any_below(marks: DataFrame, threshold: int = 50) -> DataFrame:
    return groups_with_any_below(marks, "stud_id", "marks", threshold)


def all_above(marks: DataFrame, threshold: int = 50) -> DataFrame:
    return groups_with_all_above(marks, "stud_id", "marks", threshold)


ANY_BELOW_SQL = """
SELECT DISTINCT stud_id FROM marks WHERE marks < 50
"""

ALL_ABOVE_SQL = """
SELECT stud_id FROM marks GROUP BY stud_id HAVING MIN(marks) > 50
"""


def run_any_below(spark: SparkSession, tables_dir: str) -> DataFrame:
    return any_below(read_table(spark, tables_dir, "marks"), 50)


def run_all_above(spark: SparkSession, tables_dir: str) -> DataFrame:
    return all_above(read_table(spark, tables_dir, "marks"), 50)


def rolling_average(regional_sales: DataFrame, rows: int = 3) -> DataFrame:
    """Each entry with the mean amount of itself and the ``rows - 1`` entries before it
    in its (region, product), ordered by the date read as yyyy-MM-dd (other forms
    read as NULL and sort first), then by entry id. Entries, not days.

    Regions are skewed, so the window runs per day in parallel and
    each day's first rows take their predecessors from a carry table of a few rows per
    day (``operators.moving``), instead of one task per (region, product).
    """
    day = iso_date(F.col("date"))
    return moving_mean(
        regional_sales, "sales_amount", ["region", "product"],
        order_by=[day, F.col("entry_id")],
        buckets=[day],
        preceding=rows - 1, out="rolling_average_3_days",
    )


def rolling_average_single_window(regional_sales: DataFrame, rows: int = 3) -> DataFrame:
    """The same result with one window per (region, product); for small inputs and checks."""
    order = [iso_date(F.col("date")).asc_nulls_first(), F.col("entry_id").asc()]
    frame = Window.partitionBy("region", "product").orderBy(*order).rowsBetween(-(rows - 1), 0)
    return regional_sales.withColumn("rolling_average_3_days", F.avg("sales_amount").over(frame))


ROLLING_AVERAGE_SQL = """
SELECT *, AVG(sales_amount) OVER (
  PARTITION BY region, product
  ORDER BY (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN try_strptime(date, '%Y-%m-%d') END) NULLS FIRST, entry_id
  ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_average_3_days
FROM regional_sales
"""


def run_rolling_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_average(read_table(spark, tables_dir, "regional_sales"))


def rolling_average_calendar_days(regional_sales: DataFrame, days: int = 3) -> DataFrame:
    """Each entry with the mean amount over its (region, product)'s entries dated
    within the ``days`` calendar days ending on its own date (a RANGE frame on the
    day; entries whose date does not read as yyyy-MM-dd average over each other).

    Per-day sums and counts are aggregated first (partial aggregation before the
    shuffle), the window runs over those few rows per group, and the result joins
    back to the entries; the raw entries are never shuffled by group.
    """
    dated = regional_sales.withColumn("__day", F.datediff(iso_date(F.col("date")), F.lit("1970-01-01")))
    per_day = dated.groupBy("region", "product", "__day").agg(
        F.sum("sales_amount").alias("__s"), F.count("sales_amount").alias("__n")
    )
    frame = Window.partitionBy("region", "product").orderBy("__day").rangeBetween(-(days - 1), 0)
    means = per_day.select(
        "region", "product", "__day",
        F.try_divide(F.sum("__s").over(frame).cast("double"), F.sum("__n").over(frame).cast("double"))
        .alias("calendar_average_3_days"),
    )
    joined = null_safe_join(dated, means, ["region", "product", "__day"], "inner")
    return joined.select(*regional_sales.columns, "calendar_average_3_days")


ROLLING_AVERAGE_CALENDAR_DAYS_SQL = """
WITH d AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day
  FROM regional_sales)
SELECT entry_id, date, region, product, sales_amount,
       AVG(sales_amount) OVER (PARTITION BY region, product ORDER BY day
                               RANGE BETWEEN INTERVAL 2 DAYS PRECEDING AND CURRENT ROW)
       AS calendar_average_3_days
FROM d
"""


def run_rolling_average_calendar_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_average_calendar_days(read_table(spark, tables_dir, "regional_sales"))


def top_earners(employees: DataFrame, departments: DataFrame, n: int = 3) -> DataFrame:
    """Employees on one of their department's ``n`` highest distinct salaries (NULL
    salaries rank last), with the department's name.

    Only the distinct salaries of each department are ranked; the few top ones are then
    joined to the employees, so many employees on one salary never meet in one task.
    """
    known = employees.where(F.col("department_id").isNotNull())
    salaries = known.select(F.col("department_id").alias("__department"), F.col("salary").alias("__salary")).distinct()
    tops = dense_top_n(salaries, ["__department"], [F.col("__salary").desc_nulls_last()], n, "ranked_salary")
    same = (F.col("department_id") == F.col("__department")) & F.col("salary").eqNullSafe(F.col("__salary"))
    ranked = known.join(tops, same)
    named = ranked.join(
        departments.select(F.col("id").alias("department_id"), F.col("name").alias("department")),
        on="department_id", how="inner",
    )
    return named.select(
        "department", F.col("id").alias("employee_id"), F.col("name").alias("employee"),
        "salary", "ranked_salary",
    )


TOP_EARNERS_SQL = """
WITH j AS (
  SELECT d.id AS dept_id, d.name AS department, e.id AS employee_id, e.name AS employee, e.salary
  FROM employees e JOIN departments d ON e.department_id = d.id),
r AS (SELECT *, DENSE_RANK() OVER (PARTITION BY dept_id ORDER BY salary DESC NULLS LAST)::INTEGER
             AS ranked_salary FROM j)
SELECT department, employee_id, employee, salary, ranked_salary FROM r WHERE ranked_salary <= 3
"""


def run_top_earners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_earners(read_table(spark, tables_dir, "employees"), read_table(spark, tables_dir, "departments"))
