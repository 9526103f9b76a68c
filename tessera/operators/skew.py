"""Salted equi-join for keys that hold a large share of the rows.

A plain shuffle join sends every row of one key to one task. Salting spreads the
rows of the hot keys over ``buckets`` tasks: each hot-key row on the left gets a
salt in ``[0, buckets)``, and each hot-key row on the right is copied once per salt.
Other keys get salt 0 and are joined exactly as before, so the result is the same
multiset of rows as the plain join for any hot keys and bucket count. Only the
right side's hot-key rows are multiplied, by ``buckets``.

The salt of a left row is a hash of ``salt_by`` columns when given, which is stable
under task retry; otherwise a seeded random number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "__salt"


def _is_hot(key: Column, hot_keys: Sequence) -> Column:
    if not hot_keys:
        return F.lit(False)
    return key.isin(list(hot_keys))


def salt_left(
    df: DataFrame, key: str, hot_keys: Sequence, buckets: int,
    salt_by: Sequence[str] | None = None, seed: int = 17,
) -> DataFrame:
    """Add the salt column to the probe (large) side."""
    if salt_by:
        spread = F.pmod(F.xxhash64(*[F.col(c) for c in salt_by]), F.lit(buckets))
    else:
        spread = F.floor(F.rand(seed) * buckets)
    salt = F.when(_is_hot(F.col(key), hot_keys), spread.cast("int")).otherwise(F.lit(0))
    return df.withColumn(SALT, salt)


def replicate_right(df: DataFrame, key: str, hot_keys: Sequence, buckets: int) -> DataFrame:
    """Copy each hot-key row of the build side once per salt value."""
    salts = F.when(
        _is_hot(F.col(key), hot_keys), F.sequence(F.lit(0), F.lit(buckets - 1))
    ).otherwise(F.array(F.lit(0)))
    return df.withColumn(SALT, F.explode(salts))


def salted_join(
    left: DataFrame, right: DataFrame, on: str, hot_keys: Sequence, buckets: int,
    salt_by: Sequence[str] | None = None, seed: int = 17,
) -> DataFrame:
    """Inner equi-join of ``left`` and ``right`` on column ``on``, salting the hot keys.

    NULL keys never match. The output has the key column once, then the other
    columns of left and right.
    """
    if buckets < 1:
        raise ValueError("buckets must be at least 1")
    salted = salt_left(left, on, hot_keys, buckets, salt_by, seed)
    copied = replicate_right(right, on, hot_keys, buckets)
    return salted.join(copied, on=[on, SALT], how="inner").drop(SALT)


def hot_keys(df: DataFrame, key: str, min_share: float = 0.01) -> list:
    """Non-NULL keys holding at least ``min_share`` of all rows, most frequent first.

    One count of the rows, then one partial aggregate per key filtered by the
    threshold. At most ``1 / min_share`` keys can each hold that share, so the
    list brought to the driver is bounded by the parameter, not by the data.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be in (0, 1]")
    overall = df.agg(F.count(F.lit(1))).first()[0]
    if not overall:
        return []
    rows = (
        df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") >= F.lit(min_share * overall))
        .orderBy(F.col("__n").desc(), F.col(key).asc())
        .collect()
    )
    return [r[key] for r in rows]
