"""Medians against sorting, and kept totals against recounting."""

import random
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from tessera.operators.medians import group_medians
from tessera.plans import catalog_totals, daily_demand
from tessera.sources import versioned
from tessera.sources.totals import totals_at, update_totals
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("slots", [50, 1024])
def test_medians_equal_sorting(spark, slots):
    dice = random.Random(5)
    rows = [(dice.choice([None, "a", "b"]), dice.choice([None, dice.randint(-9, 9), dice.randint(-(10**6), 10**6)])) for _ in range(400)]
    rows += [("one", 7), ("two", -3), ("two", 4), ("ties", 2), ("ties", 2), ("none", None), ("far", -(2**61)), ("far", 0), ("far", 2**61)]
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None:
            groups[key].append(value)
    table = spark.createDataFrame(rows, "key string, value long")
    got = {row.key: (row.n, row.median) for row in group_medians(table, ["key"], "value", slots).collect()}
    assert got == {key: (len(values), float(median(values))) for key, values in groups.items()}
    assert group_medians(table.limit(0), ["key"], "value", slots).collect() == []


def test_no_task_sorts_a_group(spark):
    """The only ordered window runs over counts of ranges, not over values."""
    table = spark.range(5000).select(F.lit(1).alias("key"), "id")
    found = group_medians(table, ["key"], "id", slots=16)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("slot#" in line for line in windows)
    assert [tuple(row) for row in found.collect()] == [(1, 5000, 2499.5)]


@pytest.mark.parametrize("run,sql", [
    (daily_demand.run_product_daily_median, daily_demand.PRODUCT_DAILY_MEDIAN_SQL),
    (catalog_totals.run_catalog_product_totals, catalog_totals.CATALOG_PRODUCT_TOTALS_SQL),
], ids=["daily medians", "catalog totals"])
def test_matches_sql(spark, duck, tables_dir, run, sql):
    assert_matches_sql(run(spark, tables_dir), duck, sql)


def test_totals_equal_a_recount_at_every_version(spark, workdir):
    path, totals = f"{workdir}/table", f"{workdir}/totals"
    table = lambda *rows: spark.createDataFrame(rows, "id long, price int")
    recount = lambda version: versioned.snapshot(spark, path, version).groupBy("id").agg(
        F.count("*").alias("copies"), F.count("price").alias("valued"), F.coalesce(F.sum("price"), F.lit(0)).alias("total"))
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)

    versioned.create(spark, table((1, 5), (1, 5), (2, None), (None, 4)), path)
    update_totals(spark, path, totals, "id", "price")
    versioned.append(spark, path, table((1, None), (3, -2)))
    versioned.delete(spark, path, F.col("id") == 1)
    update_totals(spark, path, totals, "id", "price")
    versioned.append(spark, path, table((1, 8), (None, None)))
    update_totals(spark, path, totals, "id", "price")
    stored = rows(spark.read.parquet(totals))
    update_totals(spark, path, totals, "id", "price")  # nothing new
    assert rows(spark.read.parquet(totals)) == stored
    for version in range(4):
        assert rows(totals_at(spark, totals, "id", version)) == rows(recount(version))


def test_updates_read_new_versions_only(spark, workdir, monkeypatch):
    """Changes of versions that the store has are filtered out at the scan."""
    path, totals = f"{workdir}/table", f"{workdir}/totals"
    table = lambda *rows: spark.createDataFrame(rows, "id long, price int")
    versioned.create(spark, table((1, 5)), path)
    update_totals(spark, path, totals, "id", "price")
    versioned.append(spark, path, table((1, 6)))
    read = versioned.changes
    # Were version 0 read again, its row would now count a hundred times.
    spoiled = lambda *args, **kw: read(*args, **kw).withColumn("price", F.when(F.col("_version") == 0, 500).otherwise(F.col("price")))
    monkeypatch.setattr(versioned, "changes", spoiled)
    update_totals(spark, path, totals, "id", "price")
    assert [tuple(row) for row in totals_at(spark, totals, "id", 1).collect()] == [(1, 2, 2, 11)]
