"""Plan shape: filters reach the scan, fact rows are reduced before joins, top-N
limits run before the shuffle, and no ordered window gathers a table in one task."""

import re

from tessera.plans import patterns, sales


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def test_product_filter_reaches_scan(spark, tables_dir):
    plan = _plan(sales.run_seller_standings_for_product(spark, tables_dir))
    scans = [line for line in plan.splitlines() if "piece_sales" in line and "FileScan" in line]
    assert scans and all(re.search(r"PushedFilters: \[[^\]]*EqualTo\(product_id,0\)", s) for s in scans)
    assert "bill_raw_text" not in plan


def test_fact_reduced_before_dimension_join(spark, tables_dir):
    plan = _plan(sales.run_average_order_revenue(spark, tables_dir))
    join_at = plan.index("Join")
    assert "HashAggregate(keys=[product_id" in plan[join_at:]


def test_top_n_limits_before_shuffle(spark, tables_dir):
    plan = _plan(patterns.run_top_earners(spark, tables_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_no_single_partition_window_over_rows(spark, tables_dir):
    for run in (patterns.run_rises, patterns.run_rolling_average, sales.run_cumulative_sales,
                patterns.run_running_total):
        plan = _plan(run(spark, tables_dir))
        for match in re.finditer(r"Exchange SinglePartition", plan):
            below = plan[match.end():].split("Exchange", 1)[0]
            # A single-partition exchange may only gather per-bucket aggregates.
            assert "Aggregate" in below, (run.__name__, below[:300])


def test_salted_join_shuffles_on_key_and_salt(spark, tables_dir):
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(sales.run_salted_join(spark, tables_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)
    assert re.search(r"SortMergeJoin \[product_id#\d+L, __salt#\d+\]", plan), plan[:2000]
    assert re.search(r"Exchange hashpartitioning\(product_id#\d+L, __salt#\d+", plan)
