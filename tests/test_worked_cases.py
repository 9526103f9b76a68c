"""Results worked out by hand for NULL and unknown keys, repeated rows and ties."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.plans import catalog, logs, sales
from tessera.sources import versioned
from tests.conftest import assert_rows_match

JAN_31, FEB_1, DEC_31, NEW_YEAR = (dt.date(*day) for day in [(2020, 1, 31), (2020, 2, 1), (2020, 12, 31), (2021, 1, 1)])


def _check(found, *expected):
    assert_rows_match([tuple(row) for row in found.collect()], expected)


@pytest.fixture(scope="module")
def sold(spark):
    rows = [
        (1, 1, 1, JAN_31, 5), (1, 1, 1, JAN_31, 5),  # a repeated row
        (2, 1, 1, FEB_1, None), (3, 2, 1, FEB_1, 4), (4, None, 1, FEB_1, 7),
        (5, 9, 2, DEC_31, 3), (6, 1, 8, DEC_31, 2), (7, 1, None, DEC_31, 1),  # unknown keys
        (8, 1, 2, None, 6), (9, 3, 2, NEW_YEAR, None),
    ]
    return spark.createDataFrame(rows, "order_id long, product_id long, seller_id long, date date, num_pieces_sold int")


@pytest.fixture(scope="module")
def products(spark):
    rows = [(1, " pen ", 10), (2, None, None), (3, "cup", 0), (4, "hat", 5)]
    return spark.createDataFrame(rows, "product_id long, product_name string, price int")


@pytest.fixture(scope="module")
def sellers(spark):
    return spark.createDataFrame([(1, "ann", 5), (2, "bob", 0), (3, "cy", None)], "seller_id long, seller_name string, daily_target int")


def test_products_never_sold(sold, products):
    _check(sales.products_never_sold(products, sold), (4, "hat", 5))


def test_orphan_sales(sold, products, sellers):
    _check(
        sales.orphan_sales(sold, products, sellers),
        (4, None, 1, FEB_1, 7, True, False), (5, 9, 2, DEC_31, 3, True, False),
        (6, 1, 8, DEC_31, 2, False, True), (7, 1, None, DEC_31, 1, False, True),
    )


def test_product_abc_classes(spark):
    # Revenues 60, 20, 20, 0 and -5, and one unknown; the two of 20 share their place.
    rows = [(1, 6), (2, 2), (3, 2), (4, 1), (5, 1), (6, None), (99, 3)]
    sold = spark.createDataFrame([(1, p, 1, FEB_1, n) for p, n in rows], "order_id long, product_id long, seller_id long, date date, num_pieces_sold int")
    priced = spark.createDataFrame([(1, "a", 10), (2, "b", 10), (3, "c", 10), (4, "d", 0), (5, "e", -5), (6, "f", 10), (7, "g", 10)], "product_id long, product_name string, price int")
    _check(
        sales.product_abc_classes(sold, priced),
        (1, 60, 0.0, "A"), (2, 20, 0.6, "A"), (3, 20, 0.6, "A"), (4, 0, 1.0, "C"), (5, -5, 1.0, "C"), (6, None, 1.0, "C"),
    )
    # Exactly 80% above is B, exactly 95% is C.
    sold = spark.createDataFrame([(1, p, 1, FEB_1, n) for p, n in [(1, 80), (2, 15), (3, 5)]], sold.schema)
    _check(sales.product_abc_classes(sold, priced.withColumn("price", F.lit(1))), (1, 80, 0.0, "A"), (2, 15, 0.8, "B"), (3, 5, 0.95, "C"))


def test_products_bought_together(spark):
    # Baskets {1, 2}, {1, 2, 3}, {3} and {1}; order 5 has no known product.
    rows = [(1, 1), (1, 2), (1, 2), (2, 3), (2, 2), (2, 1), (3, 3), (3, None), (4, 1), (5, None)]
    sold = spark.createDataFrame(rows, "order_id long, product_id long")
    _check(sales.products_bought_together(sold), (1, 2, 2, 4 / 3), (1, 3, 1, 2 / 3), (2, 3, 1, 1.0))
    _check(sales.products_bought_together(sold.limit(0)))


def test_product_revenue(sold, products):
    _check(sales.product_revenue(sold, products), (1, " pen ", 19, 190), (2, None, 4, None), (3, "cup", None, None))


def test_seller_monthly_revenue(sold, products, sellers):
    _check(
        sales.seller_monthly_revenue(sold, products, sellers),
        (1, dt.date(2020, 1, 1), 10, 100), (1, FEB_1, 4, None), (2, NEW_YEAR, None, None),
    )


def test_seller_daily_attainment(sold, sellers):
    _check(
        sales.seller_daily_attainment(sold, sellers),
        (1, JAN_31, 10, 5, 2.0), (1, FEB_1, 11, 5, 2.2), (2, DEC_31, 3, 0, None), (2, NEW_YEAR, None, 0, None),
    )


def test_quarterly_sales_by_product(sold):
    _check(
        sales.quarterly_sales_by_product(sold),
        (1, 2020, 10, None, None, 3), (2, 2020, 4, None, None, None), (None, 2020, 7, None, None, None),
        (9, 2020, None, None, None, 3), (3, 2021, None, None, None, None),
    )


def test_top_products_per_seller_keeps_ties(spark):
    rows = [(1, 1, 10), (1, 2, 10), (1, 3, 5), (1, 3, 3), (1, 4, 2), (1, 5, 1), (1, 6, None), (None, 1, 99), (2, None, 99), (2, 1, 0)]
    found = sales.top_products_per_seller(spark.createDataFrame(rows, "seller_id long, product_id long, num_pieces_sold int"))
    _check(found, (1, 1, 10, 1), (1, 2, 10, 1), (1, 3, 8, 2), (1, 4, 2, 3), (2, 1, 0, 1))


EARLY, LATER, NEXT_DAY = "2020-03-01T09:00:00.000Z", "2020-03-01T10:00:00.000Z", "2020-03-02T00:00:00.000Z"


@pytest.fixture(scope="module")
def errors(spark):
    # Made-up reports; device ids differ in letter case.
    rows = [
        (LATER, "A", "boot", 0.5), (LATER, "A", "boot", 0.5), (None, "A", "play", 1.0),
        (EARLY, "a", "boot", 0.5), (None, "B", "play", None), (NEXT_DAY, "A", "play", None),
    ]
    return spark.createDataFrame(rows, "timestamp string, cpe_id string, action string, error_code float")


def test_device_error_summary(errors):
    _check(logs.device_error_summary(errors), ("A", 4, 2, LATER, NEXT_DAY), ("a", 1, 1, EARLY, EARLY), ("B", 1, 1, None, None))


def test_daily_error_counts(errors):
    _check(logs.daily_error_counts(errors), (dt.date(2020, 3, 1), "boot", 3, 2), (dt.date(2020, 3, 2), "play", 1, 1), (None, "play", 2, 2))


def test_error_code_counts(errors):
    _check(logs.error_code_counts(errors), ("boot", 0.5, 3, 2), ("play", 1.0, 1, 1), ("play", None, 2, 2))


def test_top_error_devices_keeps_ties(errors):
    _check(logs.top_error_devices(errors, 1), ("A", 4, 1))
    _check(logs.top_error_devices(errors, 2), ("A", 4, 1), ("a", 1, 2), ("B", 1, 2))


def test_late_arrivals_start_after_a_whole_day(spark):
    line = "edge 2020-03-01 10:00:00"
    rows = [("2020-03-02T10:00:00Z", line), ("2020-03-02T10:00:01Z", line), ("2020-03-02T12:00:00Z", None), ("2020-03-03T00:00:00Z", "edge 2020-03-03 00:00:00")]
    lines = spark.createDataFrame(rows, "arrived_at string, message string").withColumn("arrived_at", F.col("arrived_at").cast("timestamp"))
    _check(logs.late_arrivals(lines), (dt.date(2020, 3, 2), 2, 1, 86401.0), (dt.date(2020, 3, 3), 1, 0, 0.0))


@pytest.fixture(scope="module")
def feed_lines(spark):
    # Made-up accounts and amounts.
    files = {
        "a": ["HEADER|20200101", "1|n|10.00|EUR|ok", "2|n|-0.50|EUR|ok", "3|n|1,5|USD|ok", "FOOTER|3"],
        "b": ["HEADER|20200101", "4|n|1.50|EUR|ok", "4|n|1.50|EUR|ok", "FOOTER|2"],
        "wrong count": ["HEADER|20200101", "5|n|7.00|EUR|ok", "FOOTER|9"],
        "next day": ["HEADER|20200102", "1|n|0.1|EUR|ok", "FOOTER|1"],
    }
    return spark.createDataFrame([(name, line) for name, lines in files.items() for line in lines], "file_name string, value string")


def test_changes_between_counts_copies(spark, workdir):
    path = f"{workdir}/catalog"
    rows = lambda *rows: spark.createDataFrame(rows, "product_id long, product_name string, price int")
    versioned.create(spark, rows((1, "a", 10), (1, "a", 10), (2, None, None), (3, "c", 30)), path)
    versioned.delete(spark, path, F.col("product_id") == 3)
    versioned.append(spark, path, rows((1, "a", 10), (4, "d", None)))
    _check(catalog.changes_between(spark, path, 0), (1, "a", 10, 2, 3), (3, "c", 30, 1, 0), (4, "d", None, 0, 1))


def test_seller_standings_by_quarter_rank_each_quarter_alone(spark, sellers):
    rows = [
        (1, 1, JAN_31, 5), (1, 1, FEB_1, 5), (1, 2, JAN_31, 4), (1, 3, FEB_1, 2), (1, 8, FEB_1, 99),  # seller 8 is unknown
        (1, 3, DEC_31, 1), (1, 2, None, 6),
    ]
    sold = spark.createDataFrame(rows, "product_id long, seller_id long, date date, num_pieces_sold int")
    _check(
        sales.seller_standings_by_quarter(sold, sellers).select("year", "quarter", "product_id", "seller_id", "type"),
        (2020, 1, 1, 2, sales.ONLY_OR_TIED), (2020, 1, 1, 2, sales.SECOND_TOP), (2020, 1, 1, 3, sales.LEAST),
        (2020, 4, 1, 3, sales.ONLY_OR_TIED), (None, None, 1, 2, sales.ONLY_OR_TIED),
    )
