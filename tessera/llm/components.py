"""Connected components of links that do not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) of every node in ``links`` (a, b), root being the least node that it
    reaches.

    Every round points each node's larger neighbours, then its smaller ones, at the least
    node among them, so paths shrink to stars in a logarithmic number of rounds. Minima
    are taken before rows are exchanged, and a node with very many links is split by
    adaptive joins."""
    links = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        both = links.union(links.select("b", "a"))
        # Minima are written before they are joined: only then can a hot node's rows be split.
        least = stored(both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least")), "least-neighbours")
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = stored(larger.groupBy("a").agg(F.min("b").alias("least")), "least-neighbours")
        smaller = larger.join(least, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(smaller.union(least).distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).union(links.select("b", "b").distinct())
        seen = state
