"""Versioned tables: the catalog built from change batches against SQL, and the
table operations on small hand-built rows."""

import pytest
from pyspark.sql import functions as F

from tessera.plans import catalog
from tessera.sources import versioned
from tests.conftest import assert_matches_sql, assert_rows_match

CASES = [
    ("catalog_build", catalog.run_catalog_build, catalog.CATALOG_BUILD_SQL),
    ("catalog_current", catalog.run_catalog_current, catalog.CATALOG_CURRENT_SQL),
    ("catalog_as_of", catalog.run_catalog_as_of, catalog.CATALOG_AS_OF_SQL),
    ("catalog_history", catalog.run_catalog_history, catalog.CATALOG_HISTORY_SQL),
    ("catalog_version_sizes", catalog.run_catalog_version_sizes, catalog.CATALOG_VERSION_SIZES_SQL),
    ("catalog_expire", catalog.run_catalog_expire, catalog.CATALOG_EXPIRE_SQL),
    ("catalog_compact", catalog.run_catalog_compact, catalog.CATALOG_COMPACT_SQL),
    ("catalog_changes_between", catalog.run_catalog_changes_between, catalog.CATALOG_CHANGES_BETWEEN_SQL),
    ("products_bronze_job", catalog.run_products_bronze_job, catalog.PRODUCTS_BRONZE_JOB_SQL),
    ("catalog_product_changes", catalog.run_catalog_product_changes, catalog.CATALOG_PRODUCT_CHANGES_SQL),
    ("catalog_price_changes", catalog.run_catalog_price_changes, catalog.CATALOG_PRICE_CHANGES_SQL),
    ("catalog_name_changes", catalog.run_catalog_name_changes, catalog.CATALOG_NAME_CHANGES_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck, tables_dir, name, run, sql):
    assert_matches_sql(run(spark, tables_dir), duck, sql)


SCHEMA = "product_id long, product_name string, price int"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _snap(spark, path, version=None):
    return [tuple(r) for r in versioned.snapshot(spark, path, version).collect()]


def test_duplicates_nulls_and_reinsert(spark, workdir):
    path = f"{workdir}/t"
    base = [(1, "a", 10), (1, "a", 10), (2, None, None), (3, "c", 30)]
    versioned.create(spark, _rows(spark, base), path)
    assert versioned.delete(spark, path, F.col("product_id") == 1) == 1
    assert versioned.delete(spark, path, F.col("product_id") == 99) is None
    assert versioned.append(spark, path, _rows(spark, [(1, "a", 10), (2, None, None)])) == 2
    assert versioned.delete(spark, path, F.col("product_id") == 2) == 3
    assert_rows_match(_snap(spark, path, 0), base)
    assert_rows_match(_snap(spark, path, 1), [(2, None, None), (3, "c", 30)])
    assert_rows_match(_snap(spark, path, 2), [(2, None, None), (2, None, None), (3, "c", 30), (1, "a", 10)])
    assert_rows_match(_snap(spark, path), [(3, "c", 30), (1, "a", 10)])
    hist = {r.version: (r.operation, r.rows_added, r.rows_removed) for r in versioned.history(spark, path).collect()}
    assert hist == {0: ("load", 4, 0), 1: ("delete", 0, 2), 2: ("append", 2, 0), 3: ("delete", 0, 2)}
    sizes = {r.version: (r.row_count, r.price_sum) for r in versioned.version_stats(spark, path, "price").collect()}
    assert sizes == {0: (4, 50), 1: (2, 30), 2: (4, 40), 3: (2, 40)}
    with pytest.raises(versioned.VersionError):
        versioned.snapshot(spark, path, 4)
    with pytest.raises(ValueError):
        versioned.append(spark, path, spark.createDataFrame([(1, "x")], "product_id long, product_name string"))
    with pytest.raises(FileExistsError):
        versioned.create(spark, _rows(spark, base), path)


def test_expire_and_compact_keep_retained_snapshots(spark, workdir):
    path = f"{workdir}/t"
    versioned.create(spark, _rows(spark, [(i, f"p{i}", i) for i in range(20)]).repartition(4), path)
    for k in range(6):
        if k % 2:
            versioned.delete(spark, path, F.col("product_id") % 5 == k)
        else:
            versioned.append(spark, path, _rows(spark, [(100 + k, "n", k), (k, f"p{k}", k)]).repartition(2))
    lo, hi = versioned.version_range(spark, path)
    assert (lo, hi) == (0, 5)  # the last delete matches nothing and makes no version
    before = {v: sorted(_snap(spark, path, v)) for v in range(hi + 1)}

    compacted = f"{workdir}/c"
    versioned.compact(spark, path, compacted)
    assert versioned.data_file_count(spark, compacted) < versioned.data_file_count(spark, path)
    for v in range(hi + 1):
        assert sorted(_snap(spark, compacted, v)) == before[v]
    assert versioned.history(spark, compacted).count() == hi + 1

    retained = f"{workdir}/r"
    assert versioned.expire(spark, path, retained, keep=3) == hi - 2
    for v in range(hi - 2, hi + 1):
        assert sorted(_snap(spark, retained, v)) == before[v]
    with pytest.raises(versioned.VersionError):
        versioned.snapshot(spark, retained, hi - 3)
    tagged = versioned.all_snapshots(spark, retained).collect()
    assert {r.version for r in tagged} == {hi - 2, hi - 1, hi}
    assert sorted(tuple(r)[1:] for r in tagged if r.version == hi - 1) == before[hi - 1]
    assert sorted(_snap(spark, path, 0)) == before[0]


def test_bronze_program_on_sample(spark, workdir):
    prices = [22, 85, 109, 100, 49, 102, 101, 147, 85, 106, 147, 141, 66, 102]
    products = _rows(spark, [(i, f"product_{i}", p) for i, p in enumerate(prices)])
    got = [tuple(r) for r in catalog.bronze_job(spark, products, f"{workdir}/b").collect()]
    assert_rows_match(got, [(0, "load", 14, 1362), (1, "delete", 13, 1260), (2, "append", 14, 1365)])
    v0 = versioned.snapshot(spark, f"{workdir}/b", 0)
    assert v0.where("product_id = 5").count() == 1 and v0.where("product_id = 14").count() == 0


def test_batches_with_noop_delete_and_mixed(spark, workdir):
    updates = spark.createDataFrame(
        [(0, 0, "load", 1, "a", 1), (1, 0, "load", 1, "a", 1), (2, 0, "load", 2, "b", 2),
         (3, 1, "delete", 9, None, None), (4, 2, "delete", 1, None, None), (5, 2, "append", 1, "a2", 5),
         (6, 3, "append", 2, "b", 2), (7, 4, "delete", 2, None, None), (8, 5, "noise", 3, "x", 3)],
        "update_id long, batch long, action string, product_id long, product_name string, price int",
    )
    path = catalog.build_catalog(spark, updates, f"{workdir}/cat")
    hist = {r.version: (r.batch, r.operation, r.rows_changed) for r in versioned.history(spark, path).collect()}
    assert hist == {0: (0, "load", 3), 1: (2, "mixed", 3), 2: (3, "append", 1), 3: (4, "delete", 2)}
    assert_rows_match(_snap(spark, path, 1), [(2, "b", 2), (1, "a2", 5)])
    assert_rows_match(_snap(spark, path), [(1, "a2", 5)])
    changes = [tuple(r) for r in catalog.price_changes(spark, path).collect()]
    assert_rows_match(changes, [(1, 1, 1, 2, 0), (1, 1, 5, 0, 1), (2, 2, 2, 1, 2), (3, 2, 2, 2, 0)])
    renamed = sorted(tuple(r) for r in catalog.name_changes(spark, path).collect())
    assert renamed == [(1, "a", True, False), (1, "a2", False, True)]
    per_product = [tuple(r) for r in catalog.product_changes(spark, path).collect()]
    assert_rows_match(per_product, [(0, 1, 2, 0), (0, 2, 1, 0), (1, 1, 1, 2), (2, 2, 1, 0), (3, 2, 0, 2)])


def test_compaction_splits_a_version_with_most_rows(spark, workdir):
    path, compacted = f"{workdir}/t", f"{workdir}/c"
    versioned.create(spark, _rows(spark, [(i, f"p{i}", i) for i in range(2000)]).repartition(16), path)
    versioned.append(spark, path, _rows(spark, [(5000, "n", 1)]))
    versioned.compact(spark, path, compacted)
    assert 2 <= versioned.data_file_count(spark, compacted) < versioned.data_file_count(spark, path)
    for version in (0, 1):
        assert sorted(_snap(spark, compacted, version)) == sorted(_snap(spark, path, version))
