"""Joining on keys where NULL equals NULL."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join on equal keys with NULL matching NULL; the result keeps the left key columns.

    The right side's key columns are renamed before the join and dropped after it,
    so the output has each key once. Catalyst plans ``<=>`` keys as ordinary
    equi-join keys (hash or sort-merge, or broadcast when adaptive execution finds
    a side small enough at run time).
    """
    renamed = right
    for key in keys:
        renamed = renamed.withColumnRenamed(key, f"__r_{key}")
    cond: Column = reduce(
        lambda acc, c: acc & c, [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    )
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def _placeholder(dtype: T.DataType) -> Column:
    """Some non-NULL value of ``dtype``, standing in for NULL next to an is-NULL flag."""
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, T.DateType):
        return F.make_date(F.lit(1970), F.lit(1), F.lit(1))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.lit(0).cast("timestamp").cast(dtype)
    return F.lit(0).cast(dtype)


def encode_keys(df: DataFrame, keys: list[tuple[str, Column]]) -> tuple[DataFrame, list[str], list[Column]]:
    """Add each key as two non-NULL columns, ``<name>_null`` (is it NULL) and
    ``<name>_value`` (the value, or a placeholder when NULL).

    Grouping, partitioning or joining on the pairs treats NULL as one value, like
    ``<=>``, but with plain equality: a join on the pairs can reuse a partitioning
    (and sort) on the same pairs made earlier in the plan, where a NULL-safe join
    on the raw columns would shuffle again. Returns the frame, the new column
    names, and ascending NULLs-first sort expressions for the keys.
    """
    names: list[str] = []
    order: list[Column] = []
    for name, expr in keys:
        dtype = df.select(expr.alias("k")).schema["k"].dataType
        flag, value = f"{name}_null", f"{name}_value"
        df = df.withColumn(flag, expr.isNull()).withColumn(value, F.coalesce(expr, _placeholder(dtype)))
        names += [flag, value]
        order += [F.col(flag).desc(), F.col(value).asc()]
    return df, names, order
