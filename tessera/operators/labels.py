"""One output row per rule that holds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_labels(df: DataFrame, rules: Sequence[tuple[Column, str]], out: str) -> DataFrame:
    """Emit a copy of each row for every (condition, label) rule whose condition is true.

    A row can get several labels or none. This is a single projection and
    generator over one pass of the input, instead of one filter per label and a union.
    """
    labels = F.array(*[F.when(cond, F.lit(label)) for cond, label in rules])
    return df.withColumn(out, F.explode(F.filter(labels, lambda x: x.isNotNull())))
