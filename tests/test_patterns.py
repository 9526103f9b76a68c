"""Analytic patterns: SQL comparison on the tables, hand-worked cases, and the
bucketed lag against a global lag."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.lag import lag_across_buckets
from tessera.plans import patterns
from tests.conftest import assert_matches_sql, assert_rows_match

CASES = [
    ("rises", patterns.run_rises, patterns.RISES_SQL),
    ("rises_without_default", patterns.run_rises_without_default, patterns.RISES_WITHOUT_DEFAULT_SQL),
    ("category_totals", patterns.run_category_totals, patterns.CATEGORY_TOTALS_SQL),
    ("running_total", patterns.run_running_total, patterns.RUNNING_TOTAL_SQL),
    ("any_below", patterns.run_any_below, patterns.ANY_BELOW_SQL),
    ("all_above", patterns.run_all_above, patterns.ALL_ABOVE_SQL),
    ("rolling_average", patterns.run_rolling_average, patterns.ROLLING_AVERAGE_SQL),
    ("top_earners", patterns.run_top_earners, patterns.TOP_EARNERS_SQL),
    ("rolling_average_calendar_days", patterns.run_rolling_average_calendar_days,
     patterns.ROLLING_AVERAGE_CALENDAR_DAYS_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck, tables_dir, name, run, sql):
    assert_matches_sql(run(spark, tables_dir), duck, sql)


def _readings(spark, rows):
    return spark.createDataFrame(rows, "id long, record_date string, temperature int")


def test_rises_first_reading_against_zero(spark):
    # Dates with en dashes order as text like any others; the third equals the second.
    rows = [(31, "2021–06–07", 4), (32, "2021–06–08", 4), (33, "2021–06–09", -6), (34, "2021–06–10", -5)]
    got = patterns.rises(_readings(spark, rows)).select("id").collect()
    assert sorted(r.id for r in got) == [31, 34]
    got = patterns.rises(_readings(spark, rows), default=None).select("id").collect()
    assert sorted(r.id for r in got) == [34]


def test_rises_null_and_negative_first(spark):
    rows = [(1, None, -3), (2, "2020-01-01", None), (3, "2020-01-01", 5), (4, "2020-01-02", 6),
            (5, "2020-01-02", 2)]
    # -3 > 0 fails; NULL row and the row after it fail; 6 > 5 holds.
    got = patterns.rises(_readings(spark, rows)).select("id").collect()
    assert sorted(r.id for r in got) == [4]


def test_bucketed_lag_equals_global_lag(spark):
    rows = []
    for i in range(300):
        day = None if i % 37 == 0 else f"2020-0{1 + i % 3}-{10 + i % 7}"
        if i % 11 == 0 and day:
            day = day.replace("-", "–")
        temp = None if i % 13 == 0 else (i * 7919) % 61 - 30
        rows.append((i * 3, day, temp))
    df = _readings(spark, rows)
    for width in (1, 4, 1000):
        got = lag_across_buckets(
            df, "temperature", ["record_date", "id"],
            [F.col("record_date"), F.floor(F.col("id") / width)], "prev", "has_prev",
        ).select("id", "prev", "has_prev")
        w = Window.orderBy(F.col("record_date").asc_nulls_first(), "id")
        want = df.select(
            "id", F.lag("temperature").over(w).alias("prev"),
            (F.row_number().over(w) > 1).alias("has_prev"),
        )
        assert_rows_match([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_running_total_ties_share_total(spark):
    df = spark.createDataFrame(
        [("bolt", 3, "metal"), ("nut", 3, "metal"), ("wire", 1, "metal"), ("sheet", None, "metal"),
         ("plank", 7, "wood"), ("peg", 0, "wood"), ("glue", 5, None), ("tape", 5, None)],
        "item string, purchases int, category string",
    )
    got = [tuple(r) for r in patterns.running_total(df).collect()]
    assert_rows_match(got, [
        ("wire", 1, "metal", 1), ("bolt", 3, "metal", 7), ("nut", 3, "metal", 7), ("sheet", None, "metal", None),
        ("peg", 0, "wood", 0), ("plank", 7, "wood", 7), ("glue", 5, None, 10), ("tape", 5, None, 10),
    ])
    totals = [tuple(r) for r in patterns.category_totals(df).collect()]
    assert_rows_match(totals, [("metal", 7), ("wood", 7), (None, 10)])


def test_marks_threshold_groups_are_not_complements(spark):
    # 50 itself is neither below nor above; NULL marks count for neither.
    df = spark.createDataFrame(
        [(11, "s4", 49), (11, "s5", 100), (12, "s4", 50), (13, "s4", 51), (13, "s9", None), (14, "s2", None), (15, "s1", 0)],
        "stud_id long, sub_id string, marks int",
    )
    assert sorted(r.stud_id for r in patterns.any_below(df).collect()) == [11, 15]
    assert sorted(r.stud_id for r in patterns.all_above(df).collect()) == [13]


def test_rolling_average_by_entries(spark):
    rows = [
        (5, "2020-02-01", "north", "AAA", 30), (9, "2020-02-01", "north", "AAA", 60), (2, "2020-05-20", "north", "AAA", 90),
        (7, "2020-06-01", "north", "AAA", None), (1, "01/01/2020", "north", "AAA", 12), (4, "2020-02-01", "north", "BBB", 8),
    ]
    df = spark.createDataFrame(rows, "entry_id long, date string, region string, product string, sales_amount int")
    got = {r.entry_id: r.rolling_average_3_days for r in patterns.rolling_average(df).collect()}
    # The unreadable date comes first, then 5, 9, 2, 7.
    assert got == {1: 12, 5: 21, 9: 34, 2: 60, 7: 75, 4: 8}


def test_top_earners_keeps_ties(spark):
    # Made-up employees and salaries, for the test only.
    emp = spark.createDataFrame(
        [(21, "p", 9000, 5), (22, "q", 9000, 5), (23, "r", 8000, 5), (24, "s", 7000, 5), (25, "t", 6000, 5),
         (26, "u", 4000, 6), (27, "v", None, 6), (28, "w", None, 6), (29, "x", 5000, 77), (30, "y", 5000, None)],
        "id long, name string, salary int, department_id long",
    )
    dept = spark.createDataFrame([(5, "Tools"), (6, "Yard"), (8, "Empty")], "id long, name string")
    got = {r.employee: r.ranked_salary for r in patterns.top_earners(emp, dept).collect()}
    assert got == {"p": 1, "q": 1, "r": 2, "s": 3, "u": 1, "v": 2, "w": 2}


def test_split_moving_mean_equals_single_window(spark):
    rows = []
    for i in range(400):
        region = ["hot", "hot", "hot", "b", "c"][i % 5]
        day = None if i % 29 == 0 else f"2020-0{1 + i % 4}-1{i % 9}"
        if i % 31 == 0 and day:
            day = day.replace("-", "/")
        amount = None if i % 7 == 0 else (i * 37) % 101
        rows.append((i * 5 + (i % 3), day, region, "ABC" if i % 2 else "XYZ", amount))
    df = spark.createDataFrame(rows, "entry_id long, date string, region string, product string, sales_amount int")
    want = [tuple(r) for r in patterns.rolling_average_single_window(df).collect()]
    for n in (2, 3, 5):
        got = [tuple(r) for r in patterns.rolling_average(df, rows=n).collect()]
        expect = want if n == 3 else [tuple(r) for r in patterns.rolling_average_single_window(df, rows=n).collect()]
        assert_rows_match(got, expect)


def test_calendar_day_average_skips_gaps(spark):
    rows = [(1, "2020-03-01", "west", "AAA", 10), (2, "2020-03-02", "west", "AAA", 20), (3, "2020-03-02", "west", "AAA", 60),
            (4, "2020-03-04", "west", "AAA", 40), (5, "2020-03-09", "west", "AAA", None), (6, "soon", "west", "AAA", 1), (7, None, "west", "AAA", 2)]
    df = spark.createDataFrame(rows, "entry_id long, date string, region string, product string, sales_amount int")
    got = {r.entry_id: r.calendar_average_3_days for r in patterns.rolling_average_calendar_days(df).collect()}
    assert got == {1: 10, 2: 30, 3: 30, 4: 40, 5: None, 6: 1.5, 7: 1.5}
