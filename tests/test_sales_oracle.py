"""Sales analytics over the sf0.01 tables, compared with the same result in SQL."""

import pytest

from tessera.plans import sales
from tests.conftest import assert_matches_sql

CASES = [
    ("table_counts", sales.run_table_counts, sales.TABLE_COUNTS_SQL),
    ("products_sold", sales.run_products_sold, sales.PRODUCTS_SOLD_SQL),
    ("products_sold_count", sales.run_products_sold_count, sales.PRODUCTS_SOLD_COUNT_SQL),
    ("top_product", sales.run_top_product, sales.TOP_PRODUCT_SQL),
    ("daily_distinct_products", sales.run_daily_distinct_products, sales.DAILY_DISTINCT_PRODUCTS_SQL),
    ("products_never_sold", sales.run_products_never_sold, sales.PRODUCTS_NEVER_SOLD_SQL),
    ("orphan_sales", sales.run_orphan_sales, sales.ORPHAN_SALES_SQL),
    ("average_order_revenue", sales.run_average_order_revenue, sales.AVERAGE_ORDER_REVENUE_SQL),
    ("product_revenue", sales.run_product_revenue, sales.PRODUCT_REVENUE_SQL),
    ("product_abc_classes", sales.run_product_abc_classes, sales.PRODUCT_ABC_CLASSES_SQL),
    ("products_bought_together", sales.run_products_bought_together, sales.PRODUCTS_BOUGHT_TOGETHER_SQL),
    ("seller_monthly_revenue", sales.run_seller_monthly_revenue, sales.SELLER_MONTHLY_REVENUE_SQL),
    ("quota_contribution", sales.run_quota_contribution, sales.QUOTA_CONTRIBUTION_SQL),
    ("seller_daily_attainment", sales.run_seller_daily_attainment, sales.SELLER_DAILY_ATTAINMENT_SQL),
    ("seller_standings", sales.run_seller_standings, sales.SELLER_STANDINGS_SQL),
    ("seller_standings_for_product", sales.run_seller_standings_for_product,
     sales.SELLER_STANDINGS_FOR_PRODUCT_SQL),
    ("seller_standings_sorted", sales.run_seller_standings_sorted, sales.SELLER_STANDINGS_SORTED_SQL),
    ("sales_report", sales.run_sales_report, sales.SALES_REPORT_SQL),
    ("seller_standings_by_quarter", sales.run_seller_standings_by_quarter,
     sales.SELLER_STANDINGS_BY_QUARTER_SQL),
    ("seller_target_streaks", sales.run_seller_target_streaks, sales.SELLER_TARGET_STREAKS_SQL),
    ("monthly_moving_average", sales.run_monthly_moving_average, sales.MONTHLY_MOVING_AVERAGE_SQL),
    ("monthly_moving_average_calendar", sales.run_monthly_moving_average_calendar,
     sales.MONTHLY_MOVING_AVERAGE_CALENDAR_SQL),
    ("quarterly_sales", sales.run_quarterly_sales, sales.QUARTERLY_SALES_SQL),
    ("quarterly_sales_filled", sales.run_quarterly_sales_filled, sales.QUARTERLY_SALES_FILLED_SQL),
    ("quarterly_sales_by_product", sales.run_quarterly_sales_by_product,
     sales.QUARTERLY_SALES_BY_PRODUCT_SQL),
    ("cumulative_sales", sales.run_cumulative_sales, sales.CUMULATIVE_SALES_SQL),
    ("top_products_per_seller", sales.run_top_products_per_seller, sales.TOP_PRODUCTS_PER_SELLER_SQL),
    ("salted_join", sales.run_salted_join, sales.SALTED_JOIN_SQL),
    ("join_cardinality", sales.run_join_cardinality, sales.JOIN_CARDINALITY_SQL),
    ("sales_csv_round_trip", sales.run_sales_csv_round_trip, sales.SALES_CSV_ROUND_TRIP_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck, tables_dir, name, run, sql):
    assert_matches_sql(run(spark, tables_dir), duck, sql)


def test_sorted_standings_order(spark, tables_dir):
    rows = sales.run_seller_standings_sorted(spark, tables_dir).collect()
    keys = [(r.product_id is not None, r.product_id or 0, r.seller_id) for r in rows]
    assert keys == sorted(keys)


def test_approx_daily_distinct_products_within_error(spark, tables_dir):
    exact = {r.date: r.no_of_products for r in sales.run_daily_distinct_products(spark, tables_dir).collect()}
    approx = {r.date: r.products_estimate
              for r in sales.run_approx_daily_distinct_products(spark, tables_dir).collect()}
    assert set(exact) == set(approx)
    for day, n in exact.items():
        limit = 1 if n < 20 else 0.05 * n
        assert abs(approx[day] - n) <= limit, (day, n, approx[day])
