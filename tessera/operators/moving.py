"""Moving mean over a ROWS frame, split so a hot group is processed in parallel.

``avg(v) OVER (PARTITION BY p ORDER BY o ROWS BETWEEN k PRECEDING AND CURRENT ROW)``
sends each group to one task. Here each group's ordered rows are cut into buckets
that are monotone in the order (every row of an earlier bucket precedes every row
of a later one), and:

1. Within each bucket, a window gives each row its position and the sum and count
   of the non-NULL values among itself and up to ``k`` earlier rows of the bucket.
2. The last ``k`` rows of each bucket are picked from the input with a
   ``row_number() <= k`` filter, which Spark plans as a map-side WindowGroupLimit,
   so only ``k`` rows per bucket and task are shuffled. Ordered per group, a
   sliding ``collect_list`` over them gives, at each bucket's end, the last ``k``
   values of the group so far, and a lag hands that list to the next bucket.
3. A join brings the list to the bucket's rows; a row at position ``p <= k`` takes
   its missing ``k - p + 1`` values from the end of the list.

The result equals the single window exactly, also when buckets hold fewer than
``k`` rows or values are NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.keys import encode_keys


def moving_mean(
    df: DataFrame,
    value: str,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    buckets: Sequence[Column],
    preceding: int,
    out: str,
) -> DataFrame:
    """Add ``out``: the mean of the non-NULL ``value``s of this row and the
    ``preceding`` rows before it within ``partition_by``, in ascending ``order_by``
    (NULLs first; must be a total order). ``buckets`` are expressions monotone in
    that order. NULL when all values in the frame are NULL."""
    if preceding < 1:
        raise ValueError("preceding must be at least 1")
    order_cols = [f"__o{i}" for i in range(len(order_by))]
    staged = df
    for name, expr in zip(order_cols, order_by):
        staged = staged.withColumn(name, expr)
    # Group keys (series and bucket) as non-NULL (flag, value) pairs, so the join
    # back below reuses the window's partitioning of the rows.
    keyed = [(f"__p{i}", F.col(c)) for i, c in enumerate(partition_by)]
    keyed += [(f"__b{i}", expr) for i, expr in enumerate(buckets)]
    staged, group, key_order = encode_keys(staged, keyed)
    series = group[: 2 * len(partition_by)]
    bucket_order = key_order[len(series):]
    ordered = [F.col(c).asc_nulls_first() for c in order_cols]
    in_bucket = Window.partitionBy(*group).orderBy(*ordered)
    frame = in_bucket.rowsBetween(-preceding, Window.currentRow)
    v = F.col(value)
    rows = (
        staged.withColumn("__pos", F.row_number().over(in_bucket))
        .withColumn("__own_sum", F.sum(v).over(frame))
        .withColumn("__own_n", F.count(v).over(frame))
    )

    from_end = Window.partitionBy(*group).orderBy(*[F.col(c).desc_nulls_last() for c in order_cols])
    tails = (
        staged.select(*group, *order_cols, F.struct(v.alias("v")).alias("__cell"))
        .withColumn("__from_end", F.row_number().over(from_end))
        .where(F.col("__from_end") <= preceding)
    )
    across = Window.partitionBy(*series).orderBy(*bucket_order, *ordered)
    sliding = tails.withColumn(
        "__last_values", F.collect_list("__cell").over(across.rowsBetween(-(preceding - 1), 0))
    )
    ends = sliding.where(F.col("__from_end") == 1).select(*group, "__last_values")
    by_bucket = Window.partitionBy(*series).orderBy(*bucket_order)
    carry = ends.withColumn("__carry", F.lag("__last_values", 1).over(by_bucket)).drop("__last_values")

    joined = rows.join(carry, on=group, how="inner")
    missing = F.greatest(F.lit(0), F.lit(preceding + 1) - F.col("__pos"))
    taken = F.when(
        (missing > 0) & F.col("__carry").isNotNull(),
        F.slice(F.col("__carry"), -F.least(missing, F.size("__carry")), F.least(missing, F.size("__carry"))),
    )
    present = F.filter(taken, lambda c: c["v"].isNotNull())
    carry_sum = F.aggregate(present, F.lit(0.0), lambda acc, c: acc + c["v"].cast("double"))
    carry_n = F.size(present)
    total_n = F.col("__own_n") + F.coalesce(carry_n, F.lit(0))
    total = F.coalesce(F.col("__own_sum").cast("double"), F.lit(0.0)) + F.coalesce(carry_sum, F.lit(0.0))
    mean = F.when(total_n > 0, total / total_n.cast("double"))
    return joined.withColumn(out, mean).drop(
        "__pos", "__own_sum", "__own_n", "__carry", *order_cols, *group
    )
