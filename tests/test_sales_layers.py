"""The silver and quarantine tables account for every row; forecasts look at the past only."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from tessera.plans import forecast, sales_layers
from tessera.sources.tables import SCHEMAS

DAY = dt.date(2021, 1, 5)
#: Made-up sales: repeats, NULLs, unknown products and sellers.
SALES = [
    (1, 1, 1, DAY, 3, "bill"), (1, 1, 1, DAY, 3, "bill"), (1, 1, 1, DAY, 3, "Bill"), (1, 2, 1, DAY, 0, None), (1, 2, 1, DAY, 0, None),
    (2, 9, 1, DAY, 1, "x"), (2, 9, 1, DAY, 1, "x"), (3, 1, 9, DAY, 1, "x"), (4, None, 1, DAY, 1, "x"), (5, 1, None, DAY, 1, "x"), (6, 1, 1, None, 1, "x"), (7, 1, 1, DAY, None, "x"),
]


def layers(spark, rows, path):
    sales = spark.createDataFrame(rows, SCHEMAS["piece_sales"])
    products = spark.createDataFrame([(1, "a", 5), (2, "b", None)], SCHEMAS["products"])
    sellers = spark.createDataFrame([(1, "s", 10)], SCHEMAS["sellers"])
    sales_layers.clean_sales(sales, products, sellers, path)
    return sales, [sales_layers.read_layer(spark, path, layer) for layer in (sales_layers.SILVER, sales_layers.QUARANTINE)]


def test_every_row_is_silver_quarantined_or_repeated(spark, workdir):
    sales, (silver, quarantine) = layers(spark, SALES, f"{workdir}/layers")
    assert silver.schema == SCHEMAS["piece_sales"]
    assert Counter(map(tuple, silver.collect())) == Counter(set(SALES[:5]))
    assert Counter(map(tuple, silver.union(quarantine).collect())) == Counter(set(SALES))
    assert tuple(sales_layers.account(spark, f"{workdir}/layers", sales).first()) == (3, 6, 3)
    again, (same, nothing) = layers(spark, silver.collect(), f"{workdir}/again")
    assert Counter(map(tuple, same.collect())) == Counter(map(tuple, silver.collect())) and nothing.count() == 0


def test_no_sales_make_empty_layers(spark, workdir):
    _, (silver, quarantine) = layers(spark, [], f"{workdir}/layers")
    assert silver.count() == quarantine.count() == 0
    assert sales_layers.summarise(silver, spark.createDataFrame([], SCHEMAS["products"])).count() == 0


def made_up_months(seed=1):
    """Sales of 30 products over three years, by product and month."""
    dice, rows = random.Random(seed), []
    for product in range(30):
        level = dice.randrange(20, 200)
        for month in range(36):
            rows += [(product, dt.date(2019 + month // 12, month % 12 + 1, 3), max(0, round(dice.gauss(level, level / 3)))) for _ in range(2)]
    return rows


def predicted(spark, rows):
    sales = spark.createDataFrame(rows, "product_id long, date date, num_pieces_sold int")
    return {(row.product_id, row.month_start): row.forecast for row in forecast.forecast_demand(sales).collect()}


def test_forecasts_beat_recent_means_and_ignore_the_future(spark):
    rows = made_up_months()
    got, sold = predicted(spark, [*rows, (None, DAY, 5), (1, None, 5)]), defaultdict(int)
    for product, day, pieces in rows:
        sold[product, day.year * 12 + day.month - 1] += pieces
    assert len(got) == 30 * 13 and min(got.values()) >= 0
    error = mean_error = 0
    for (product, start), value in got.items():
        month = start.year * 12 + start.month - 1
        if start.year == 2021:
            error += (value - sold[product, month]) ** 2
            mean_error += (sum(sold[product, month - i] for i in (1, 2, 3)) / 3 - sold[product, month]) ** 2
    assert error <= 0.9 * mean_error
    # Other sales from July on, new products included, leave the forecasts up to July alone.
    other = [(p, d, n if d < dt.date(2021, 7, 1) else 7 * n + p) for p, d, n in rows] + [(99, dt.date(2021, 8, 1), 1000)]
    changed = predicted(spark, other)
    for (product, start), value in got.items():
        if start <= dt.date(2021, 7, 1):
            assert changed[product, start] == pytest.approx(value)


def test_forecast_of_few_and_no_sales(spark):
    assert predicted(spark, []) == {}
    assert len(predicted(spark, [(1, DAY, None)])) == 13
