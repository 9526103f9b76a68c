"""Top-N with ties, per group and over a whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.keys import encode_keys


def dense_top_n(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Rows whose dense rank within their group is at most ``n``, ties included.

    The rank filter sits right above the window, so Spark plans a WindowGroupLimit
    before the shuffle as well as after it: each map task forwards only its own
    top-``n`` distinct values per group, which bounds what a hot group sends.
    """
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.dense_rank().over(window)).where(F.col(rank_col) <= n)


def top_n_values(df: DataFrame, value: str, n: int, rank_col: str) -> DataFrame:
    """Rows carrying one of the ``n`` highest distinct non-NULL values of ``value``.

    The distinct values are reduced to the top ``n`` with a distributed
    take-ordered (each task keeps its own top ``n``), ranked on those ``n`` rows,
    and broadcast back, so no step gathers the whole table into one task.
    """
    tops = (
        df.select(value).where(F.col(value).isNotNull()).distinct()
        .orderBy(F.col(value).desc()).limit(n)
    )
    ranked = tops.withColumn(
        rank_col, F.row_number().over(Window.orderBy(F.col(value).desc()))
    )
    return df.join(F.broadcast(ranked), on=value, how="inner")


def magnitude_buckets(value: Column) -> list[Column]:
    """Buckets monotone in an integer value: (sign, octave, slice of 1/64 octave),
    each negated for negative values so that ascending order of the triple is
    ascending order of the value. NULL values give NULL buckets. A group's distinct
    values spread over at most a few thousand buckets however many there are."""
    sign = F.signum(value).cast("int")
    size = F.abs(value.cast("double"))
    octave = F.floor(F.log2(size + 1)).cast("int")
    width = F.pow(F.lit(2.0), F.greatest(octave - 6, F.lit(0)))
    piece = F.floor(size / width).cast("long")
    return [sign, sign * octave, sign * piece]


def dense_ranks(
    df: DataFrame, partition_by: Sequence[str], value: str, ascending: str, descending: str,
    buckets: Sequence[Column] | None = None,
) -> DataFrame:
    """Add the dense rank of ``value`` within ``partition_by`` counted from the lowest
    (``ascending``) and from the highest (``descending``); NULL is the lowest value.

    With ``buckets`` (expressions monotone in the value, e.g. ``magnitude_buckets``),
    rows are ranked within their (group, bucket) in parallel, and each bucket's rank
    is offset by the number of distinct values in the group's earlier buckets (a
    running sum over the small per-bucket table, joined back on the bucket keys), so
    a group holding a large share of the rows is never ranked by one task.
    """
    order = F.col(value).asc_nulls_first()
    if not buckets:
        group = Window.partitionBy(*partition_by)
        return df.withColumn(ascending, F.dense_rank().over(group.orderBy(order))).withColumn(
            descending, F.dense_rank().over(group.orderBy(F.col(value).desc_nulls_last()))
        )
    keyed = [(f"__vp{i}", F.col(c)) for i, c in enumerate(partition_by)]
    keyed += [(f"__vb{i}", expr) for i, expr in enumerate(buckets)]
    staged, group, key_order = encode_keys(df, keyed)
    series = group[: 2 * len(partition_by)]
    bucket_order = key_order[len(series):]
    in_bucket = Window.partitionBy(*group)
    ranked = staged.withColumn("__in_bucket", F.dense_rank().over(in_bucket.orderBy(order)))
    # The bucket's distinct count is its highest rank; computed on the same
    # partitioning, then reduced to one row per bucket without another shuffle.
    sizes = ranked.select(*group, F.max("__in_bucket").over(in_bucket).alias("__n")).distinct()
    earlier = Window.partitionBy(*series).orderBy(*bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *group,
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"),
        F.sum("__n").over(Window.partitionBy(*series)).alias("__k"),
    )
    joined = ranked.join(offsets, on=group, how="inner")
    asc = F.col("__offset") + F.col("__in_bucket")
    return (
        joined.withColumn(ascending, asc.cast("int"))
        .withColumn(descending, (F.col("__k") - asc + 1).cast("int"))
        .drop("__in_bucket", "__offset", "__k", *group)
    )
