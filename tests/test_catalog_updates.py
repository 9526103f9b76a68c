"""Merging into a versioned table, and its history dimension, on made-up rows."""

from collections import Counter

import pytest

from tessera.plans import catalog_dimension
from tessera.plans.catalog import merge_products
from tessera.sources import versioned
from tessera.sources.tables import SCHEMAS


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def test_merge_is_one_version_and_idempotent(spark, workdir):
    table = f"{workdir}/catalog"
    make = lambda rows: spark.createDataFrame(rows, SCHEMAS["products"])
    before = [(1, "a", 1), (1, "a", 1), (1, "other", 2), (2, "b", None), (3, None, 3), (4, "d", 4)]
    versioned.create(spark, make(before), table)
    products = make([(1, "a", 1), (2, None, 5), (3, None, 3), (5, "new", None)])
    assert merge_products(spark, table, products) == 1
    after = [(1, "a", 1)] * 3 + [(2, None, 5), (3, None, 3), (4, "d", 4), (5, "new", None)]
    assert rows_of(versioned.snapshot(spark, table)) == Counter(after)
    assert rows_of(versioned.snapshot(spark, table, 0)) == Counter(before)
    assert merge_products(spark, table, products) is None
    history = versioned.history(spark, table).orderBy("version").collect()
    assert [(row.version, row.operation, row.rows_added, row.rows_removed) for row in history] == [(0, "load", 6, 0), (1, "merge", 3, 2)]
    with pytest.raises(ValueError, match="repeat"):
        merge_products(spark, table, make([(1, "x", 1), (1, "y", 1)]))


def test_dimension_extends_like_a_full_build(spark, workdir):
    table, stepwise = f"{workdir}/catalog", f"{workdir}/stepwise"
    make = lambda *rows: spark.createDataFrame(rows, SCHEMAS["products"])
    steps = [
        lambda: versioned.create(spark, make((1, "a", 1), (1, "a", 1), (2, None, None), (3, "c", 3)), table),
        lambda: versioned.delete(spark, table, versioned.F.col("product_id") == 3),
        lambda: versioned.append(spark, table, make((3, "c", 3), (1, "a", 1))),
        lambda: versioned.append(spark, table, make((4, "d", 4))),
        lambda: versioned.commit(spark, table, inserts=make((2, None, None)), delete_where=versioned.F.col("product_id") == 2),
    ]
    for version, step in enumerate(steps):
        step()
        assert catalog_dimension.extend(spark, table, stepwise) == version
    assert catalog_dimension.extend(spark, table, stepwise) is None
    catalog_dimension.extend(spark, table, f"{workdir}/once")
    got = rows_of(catalog_dimension.read_dimension(spark, stepwise))
    assert got == rows_of(catalog_dimension.read_dimension(spark, f"{workdir}/once"))
    assert got == Counter([(1, "a", 1, 2, 0, 1), (1, "a", 1, 3, 2, None), (2, None, None, 1, 0, None), (3, "c", 3, 1, 0, 0), (3, "c", 3, 1, 2, None), (4, "d", 4, 1, 3, None)])
    for version in range(5):
        held = Counter({row[:3]: row[3] for row in got if row[4] <= version and (row[5] is None or version <= row[5])})
        assert held == rows_of(versioned.snapshot(spark, table, version))
