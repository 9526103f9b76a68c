"""Running totals over a RANGE frame without sending a hot group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.keys import null_safe_join


def running_total_by_value(
    df: DataFrame, partition_by: Sequence[str], order_col: str, value: str, out: str
) -> DataFrame:
    """Each row plus the sum of ``value`` over its group's rows whose ``order_col`` is
    at most its own (a RANGE frame: peers share one total; NULL order values come
    first and form one peer group).

    Computed as: sum per (group, order value) with partial aggregation, a running
    sum over those few rows per group, then a join back to the rows. The raw rows
    are never shuffled by group, so a group holding a third of the table does not
    land in one task; when the per-value sums are small, adaptive execution
    broadcasts them and the rows are not shuffled at all.
    """
    keys = [*partition_by, order_col]
    step = "__step_sum"
    sums = df.groupBy(*keys).agg(F.sum(value).alias(step))
    frame = (
        Window.partitionBy(*partition_by)
        .orderBy(F.col(order_col).asc_nulls_first())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = sums.withColumn(out, F.sum(step).over(frame)).drop(step)
    return null_safe_join(df, totals, keys, "inner")
