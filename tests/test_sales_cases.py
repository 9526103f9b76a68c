"""Sales analytics on small hand-built tables with hand-derived results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators.skew import salted_join
from tessera.plans import sales
from tests.conftest import assert_rows_match

SALES = "order_id long, product_id long, seller_id long, date date, num_pieces_sold int, bill_raw_text string"
SELLERS = "seller_id long, seller_name string, daily_target int"
PRODUCTS = "product_id long, product_name string, price int"


def _sales(spark, rows):
    """rows: (product_id, seller_id, 'yyyy-mm-dd' or None, pieces)."""
    data = [(1, p, s, dt.date.fromisoformat(d) if d else None, n, "bill") for p, s, d, n in rows]
    return spark.createDataFrame(data, SALES)


def _sellers(spark, targets):
    return spark.createDataFrame([(i, f"seller_{i}", t) for i, t in targets.items()], SELLERS)


def _key(t):
    return (t[0] is not None, t[0] or 0, t[1], t[2])


def _standings(df):
    return sorted(((r.product_id, r.seller_id, r.type) for r in df.collect()), key=_key)


def test_seller_standings_asserted_case(spark):
    rows = [(1, 1, "2020-07-07", 100), (1, 1, "2020-07-07", 50), (1, 2, "2020-07-07", 25),
            (2, 1, "2020-07-07", 27), (3, 1, "2020-07-07", 27), (3, 2, "2020-07-07", 29),
            (3, 3, "2020-07-07", 11)]
    got = _standings(sales.seller_standings(_sales(spark, rows), _sellers(spark, {1: 100, 2: 200, 3: 300})))
    assert got == sorted([
        (1, 2, sales.SECOND_TOP), (2, 1, sales.ONLY_OR_TIED), (3, 1, sales.ONLY_OR_TIED),
        (3, 1, sales.SECOND_TOP), (3, 3, sales.LEAST),
    ])


def test_seller_standings_four_five_totals_null_product_unknown_seller(spark):
    rows = [(7, s, "2020-01-01", n) for s, n in [(1, 10), (2, 20), (3, 30), (4, 40)]]
    rows += [(8, s, "2020-01-01", n) for s, n in [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5)]]
    rows += [(None, 1, "2020-01-01", 5), (None, 2, "2020-01-01", 9), (9, 99, "2020-01-01", 1)]
    got = _standings(sales.seller_standings(_sales(spark, rows), _sellers(spark, {i: 1 for i in range(1, 6)})))
    # Four totals: second top and least. Five: the middle is "only"; second top; least.
    # NULL product: a = 1 is always least; unknown seller 99 is dropped.
    assert got == sorted([
        (7, 3, sales.SECOND_TOP), (7, 1, sales.LEAST),
        (8, 3, sales.ONLY_OR_TIED), (8, 4, sales.SECOND_TOP), (8, 1, sales.LEAST),
        (None, 1, sales.SECOND_TOP), (None, 1, sales.LEAST),
    ], key=_key)


def test_monthly_moving_average_and_cumulative(spark):
    df = _sales(spark, [(4, 1, "2022-02-03", 10), (4, 2, "2022-02-28", 6), (4, 1, "2022-03-01", 8), (4, 3, "2022-06-15", 30),
                        (4, 1, "2022-07-31", 4), (5, 2, "2022-11-11", 9), (6, 1, "2021-01-05", 5), (6, 1, "2022-01-06", 7),
                        (6, 3, "2022-12-24", 20)])
    got = {(r.product_id, r.month): (r.total_pieces_sold, r.running_avg_3_months)
           for r in sales.monthly_moving_average(df).collect()}
    # Months without sales don't count, so July's mean is over March, June and July.
    assert got == {(4, 2): (16, 16), (4, 3): (8, 12), (4, 6): (30, 18), (4, 7): (4, 14), (5, 11): (9, 9),
                   (6, 1): (12, 12), (6, 12): (20, 16)}
    cumulative = {(r.product_id, r.date.month): r.cumulative_sum for r in sales.cumulative_sales(df).collect()}
    assert cumulative == {(4, 2): 16, (4, 3): 24, (4, 6): 54, (4, 7): 58, (5, 11): 9, (6, 1): 12, (6, 12): 32}


def test_calendar_moving_average_keeps_years_apart(spark):
    df = _sales(spark, [(1, 1, "2020-12-05", 10), (1, 1, "2021-01-05", 20), (1, 1, "2021-03-05", 40),
                        (1, 1, "2021-12-05", 5), (1, 1, None, 99)])
    got = {r.month_start: r.moving_avg_3_months for r in sales.monthly_moving_average_calendar(df).collect()}
    assert got == {dt.date(2020, 12, 1): 10, dt.date(2021, 1, 1): 15, dt.date(2021, 3, 1): 30,
                   dt.date(2021, 12, 1): 5}


def test_quarterly_totals(spark):
    df = _sales(spark, [(1, 1, "2022-01-01", 3), (2, 1, "2022-03-31", 4), (1, 2, "2022-04-01", 5), (1, 1, "2022-12-31", 6),
                        (3, 1, "2023-06-30", 8), (3, 2, "2023-10-01", 1), (1, 2, "2023-11-02", 2)])
    plain = sorted(tuple(r) for r in sales.quarterly_sales(df).collect())
    assert plain == [(2022, 7, 5, None, 6), (2023, None, 8, None, 3)]
    filled = sorted(tuple(r) for r in sales.quarterly_sales_filled(df).collect())
    assert filled == [(2022, 7, 5, 0, 6), (2023, 0, 8, 0, 3)]
    single = sales.quarterly_sales(_sales(spark, [(1, 1, "2020-07-01", 3), (1, 1, "2020-08-01", None)]))
    assert [tuple(r) for r in single.collect()] == [(2020, None, None, 3, None)]


@pytest.fixture()
def shop(spark):
    """Three sellers and four products, one of them never sold."""
    s = _sales(spark, [(10, 1, "2022-03-01", 10), (10, 1, "2022-03-01", 20), (10, 2, "2022-03-01", 4), (10, 3, "2022-03-02", 9),
                       (11, 2, "2022-03-02", 6), (12, 3, "2022-03-02", 2), (12, 2, "2022-03-03", 2)])
    p = spark.createDataFrame([(10, "tea", 5), (11, "pot", 20), (12, "cup", 7), (13, "tray", 100)], PRODUCTS)
    return s, p, _sellers(spark, {1: 50, 2: 10, 3: 8})


def test_shop_results(shop):
    s, p, k = shop
    assert sorted(tuple(r) for r in sales.table_counts(s, p, k).collect()) == [
        ("piece_sales", 7), ("products", 4), ("sellers", 3)]
    assert sorted(r.product_id for r in sales.products_sold(s).collect()) == [10, 11, 12]
    assert [tuple(r) for r in sales.top_product(s).collect()] == [(10, 4)]
    assert {r.date.day: r.no_of_products for r in sales.daily_distinct_products(s).collect()} == {1: 1, 2: 3, 3: 1}
    assert sales.average_order_revenue(s, p).first().average_orders_revenue == 51.857  # 363 over 7 sales
    share = {r.seller_id: r.avg_contribution for r in sales.quota_contribution(s, k).collect()}
    assert share == pytest.approx({1: 0.3, 2: 0.4, 3: 0.6875})
    tea = [(10, 2, sales.LEAST), (10, 3, sales.ONLY_OR_TIED), (10, 3, sales.SECOND_TOP)]
    others = [(11, 2, sales.ONLY_OR_TIED), (12, 2, sales.ONLY_OR_TIED), (12, 3, sales.ONLY_OR_TIED)]
    assert _standings(sales.seller_standings(s, k)) == sorted(tea + others, key=_key)
    assert _standings(sales.seller_standings_for_product(s, k, 10)) == sorted(tea, key=_key)


def test_zero_target_and_empty_input(spark):
    s = _sales(spark, [(1, 1, "2020-01-01", 5), (1, 2, "2020-01-01", 5)])
    k = _sellers(spark, {1: 0, 2: -5})
    got = {r.seller_id: r.avg_contribution for r in sales.quota_contribution(s, k).collect()}
    assert got == {1: None, 2: -1.0}
    empty = spark.createDataFrame([], SALES)
    assert sales.products_sold_count(empty).first().products == 0
    assert sales.average_order_revenue(empty, spark.createDataFrame([], PRODUCTS)).first()[0] is None
    assert sales.top_product(empty).count() == 0


def test_half_up_rounding_is_exact(spark):
    p = spark.createDataFrame([(1, "x", 1)], PRODUCTS)
    s = _sales(spark, [(1, 1, "2020-01-01", 1), (1, 1, "2020-01-01", 2), (1, 1, "2020-01-01", 2)])
    assert sales.average_order_revenue(s, p).first()[0] == 1.667
    # Mean 2001 / 2000 = 1.0005 exactly, a tie: half up gives 1.001 (a binary double is just below).
    s = _sales(spark, [(1, 1, "2020-01-01", 1)] * 1999 + [(1, 1, "2020-01-01", 2)])
    assert sales.average_order_revenue(s, p).first()[0] == 1.001


def _ids(spark, pairs):
    return spark.createDataFrame([(k, i) for i, k in enumerate(pairs)], "id long, row long")


@pytest.mark.parametrize("hot,buckets", [([1], 10), ([1], 1), ([], 5), ([1, 3], 4), ([1, 42], 7)])
def test_salted_join_equals_plain_join(spark, hot, buckets):
    left = _ids(spark, [1] * 1000 + [2, 3, 4, 5] * 5 + [None] * 3 + [42] * 4)
    right = spark.createDataFrame([(k, j) for k in [1, 2, 3, 4, 5, None] for j in range(5)], "id long, copy long")
    plain = left.join(right, "id").select("id", "row", "copy")
    salted = salted_join(left, right, "id", hot, buckets, salt_by=["row"]).select("id", "row", "copy")
    assert salted.count() == 1020 * 5
    assert_rows_match([tuple(r) for r in salted.collect()], [tuple(r) for r in plain.collect()])
    random_salt = salted_join(left, right, "id", hot, buckets).select("id", "row", "copy")
    assert random_salt.count() == plain.count()


def test_skew_demo_small_size(spark):
    left = _ids(spark, [1] * 10000 + [2, 3, 4, 5] * 5)
    right = spark.createDataFrame([(k, j) for k in range(1, 6) for j in range(5)], "id long, copy long")
    salted = salted_join(left, right, "id", [1], 10)
    assert salted.agg(F.count(F.lit(1))).first()[0] == 50100 == left.join(right, "id").count()


def test_top_product_tie_goes_to_smallest_id(spark):
    s = _sales(spark, [(5, 1, "2020-01-01", 1), (5, 1, "2020-01-01", 1), (3, 1, "2020-01-01", 1),
                       (3, 2, "2020-01-01", 1), (None, 1, "2020-01-01", 1), (None, 1, "2020-01-01", 1),
                       (None, 1, "2020-01-01", 1)])
    assert [tuple(r) for r in sales.top_product(s).collect()] == [(3, 2)]


def test_month_number_merges_years(spark):
    s = _sales(spark, [(1, 1, "2020-07-01", 3), (1, 1, "2021-07-09", 4), (1, 1, None, 5), (1, 1, "2021-01-02", None)])
    got = sorted(((r.month is not None, r.month or 0), r.total_pieces_sold, r.running_avg_3_months)
                 for r in sales.monthly_moving_average(s).collect())
    assert got == [((False, 0), 5, 5.0), ((True, 1), None, 5.0), ((True, 7), 7, 6.0)]


def test_seller_target_streaks(spark):
    rows = [(1, 1, f"2020-01-0{d}", n) for d, n in [(1, 5), (2, 6), (3, 1), (4, 7), (5, 9), (7, 8), (8, 5)]]
    rows += [(2, 1, "2020-01-03", 9)]  # a second product lifts day 3 over the target
    rows += [(1, 2, "2020-01-01", 1), (1, 3, "2020-01-01", None), (1, 4, "2020-01-01", 3)]
    s = _sales(spark, rows)
    k = _sellers(spark, {1: 5, 2: 10, 3: 1, 4: None})
    got = {r.seller_id: tuple(r)[1:] for r in sales.seller_target_streaks(s, k).collect()}
    d = dt.date
    assert got == {1: (7, 5, d(2020, 1, 1), d(2020, 1, 5)), 2: (0, 0, None, None),
                   3: (0, 0, None, None), 4: (0, 0, None, None)}


def test_hot_keys_found_and_bounded(spark, tables_dir):
    from tessera.operators.skew import hot_keys
    from tessera.sources.tables import read_table

    keys = [1] * 500 + [2] * 120 + list(range(100, 480)) + [None] * 300
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    assert hot_keys(df, "k", 0.1) == [1]
    assert hot_keys(df, "k", 0.09) == [1, 2]
    assert hot_keys(spark.createDataFrame([], "k long"), "k", 0.5) == []
    assert len(hot_keys(spark.range(93), "id", 1 / 93)) == 93
    sales_rows = read_table(spark, tables_dir, "piece_sales")
    assert 0 in hot_keys(sales_rows, "product_id", 0.05)


def test_salted_join_with_detected_hot_keys(spark, tables_dir):
    from tessera.sources.tables import read_table

    s, p = read_table(spark, tables_dir, "piece_sales"), read_table(spark, tables_dir, "products")
    detected = sales.salted_sales_products(s, p, hot_keys=None)
    plain = s.join(p, "product_id").select(*sales.SALTED_JOIN_COLUMNS)
    assert_rows_match([tuple(r) for r in detected.collect()], [tuple(r) for r in plain.collect()])
