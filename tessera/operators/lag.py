"""Previous-row values over one ordered series, computed in parallel.

``lag`` over a window with no partition key sends the whole table to one task.
Here the ordered series is cut into ranges (buckets), which must be monotone in
the order: every row of an earlier bucket precedes every row of a later one.

1. Within each bucket, an ordinary window gives each row its position and the
   previous row's value; buckets are processed in parallel.
2. A partial aggregate takes each bucket's last value (``max_by`` on the order).
3. A window over that one-row-per-bucket table finds, for each bucket, the last
   value of the bucket before it.
4. A join brings that value to the bucket's first row.

The result equals the global lag, including NULL values: a NULL on the previous
row is carried as NULL, distinct from "no previous row".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.keys import encode_keys


def lag_across_buckets(
    df: DataFrame,
    value: str,
    order_by: Sequence[str],
    buckets: Sequence[Column],
    previous: str,
    has_previous: str,
    partition_by: Sequence[str] = (),
    last_by: str | None = None,
) -> DataFrame:
    """Add ``previous`` (the value on the row before, in ascending ``order_by`` with
    NULLs first, within ``partition_by``) and ``has_previous`` (false on each
    series' first row).

    ``order_by`` must be a total order (end it with a unique column). ``buckets``
    are expressions monotone in that order, compared ascending with NULLs first.
    ``last_by``, when given, is one non-NULL column that alone orders the rows
    within a bucket (e.g. the id when the bucket fixes the date); the per-bucket
    last value is then a hash aggregate instead of a sort aggregate.
    """
    # Group keys (series and bucket) as non-NULL (flag, value) pairs: the window,
    # the carry aggregate and the join back all use the same plain keys, so the
    # join can reuse the window's partitioning of the rows.
    keyed = [(f"__p{i}", F.col(c)) for i, c in enumerate(partition_by)]
    keyed += [(f"__b{i}", expr) for i, expr in enumerate(buckets)]
    staged, group, key_order = encode_keys(df, keyed)
    series = group[: 2 * len(partition_by)]
    bucket_order = key_order[len(series):]
    order = [F.col(c).asc_nulls_first() for c in order_by]

    in_bucket = Window.partitionBy(*group).orderBy(*order)
    rows = (
        staged.withColumn("__pos", F.row_number().over(in_bucket))
        .withColumn("__prev_in", F.lag(F.col(value), 1).over(in_bucket))
    )

    if last_by:
        last = F.struct(F.max_by(F.col(value), F.col(last_by)).alias("v"))
    else:
        last = F.max_by(F.struct(F.col(value).alias("v")), F.struct(*[F.col(c) for c in order_by]))
    tails = staged.groupBy(*group).agg(last.alias("__last"))
    across = Window.partitionBy(*series).orderBy(*bucket_order)
    carry = (
        tails.withColumn("__carry", F.lag(F.col("__last.v"), 1).over(across))
        .withColumn("__has_carry", F.lag(F.lit(True), 1).over(across).isNotNull())
        .drop("__last")
    )

    joined = rows.join(carry, on=group, how="inner")
    first = F.col("__pos") == 1
    return (
        joined.withColumn(previous, F.when(first, F.col("__carry")).otherwise(F.col("__prev_in")))
        .withColumn(has_previous, ~first | F.col("__has_carry"))
        .drop("__pos", "__prev_in", "__carry", "__has_carry", *group)
    )
