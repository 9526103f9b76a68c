"""Matching the records of a corrected delivery to the records they replace.

A correction changes one character of one field, so equal fields can't tell which record it
replaces. Records that are equal in both deliveries are settled first, by counting. Of the
few that are left, each is looked up under all forms it has with one character taken out:
two texts that are one character apart share such a form. So no record is compared with
all others of its day, and however often a record is repeated it is compared once.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.scratch import shared_root


def _near_forms(record: str, within: str, fields: list[str], edited: list[str]) -> Column:
    """Keys under which records that differ by one character in an ``edited`` field meet."""
    value = lambda name: F.coalesce(F.col(record)[name], F.lit(""))

    def keys(name: str) -> Column:
        text, same = value(name), [value(other) for other in fields if other != name]
        places = F.sequence(F.lit(0), F.length(text))  # place 0 takes nothing out
        key = lambda at: F.xxhash64(F.lit(name), F.col(record)[within], *same, F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text))))
        return F.transform(places, key)

    return F.array_distinct(F.concat(*map(keys, edited)))


def _distance(fields: list[str]) -> Column:
    value = lambda record, name: F.coalesce(F.col(record)[name], F.lit(""))
    return reduce(add, [F.levenshtein(value("new", name), value("old", name)) for name in fields])


def _assigned(pairs: DataFrame) -> DataFrame:
    """(new, old, n): how many copies of ``new`` replace ``old``, from possible ``pairs``
    (new, old, wanted, spare) with the copies that each side has.

    In every round each record turns to its partners in order, those with the fewest other
    partners first, and what both sides agree on is settled. The first pair of all always
    is, so the rounds end."""
    done = []
    by_new, by_old = Window.partitionBy("new"), Window.partitionBy("old")
    order = ["partners", F.xxhash64("new", "old"), "new", "old"]
    most = F.least("wanted", "spare")
    before = lambda side: F.coalesce(F.sum(most).over(side.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    while True:
        ranked = pairs.withColumn("partners", F.count("*").over(by_new)).withColumn("partners", F.col("partners") + F.count("*").over(by_old))
        offered = ranked.withColumn("offered", F.col("spare") - before(by_old)).withColumn("asked", F.col("wanted") - before(by_new))
        agreed = offered.withColumn("n", F.greatest(F.lit(0), F.least(most, "offered", "asked")))
        agreed = agreed.withColumn("wanted", F.col("wanted") - F.sum("n").over(by_new)).withColumn("spare", F.col("spare") - F.sum("n").over(by_old))
        agreed = agreed.checkpoint()
        done.append(agreed.filter("n > 0").select("new", "old", "n"))
        pairs = agreed.filter("wanted > 0 AND spare > 0").select("new", "old", "wanted", "spare")
        if pairs.isEmpty():
            return reduce(DataFrame.union, done)


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` (id, record) with ``copy``, counting the equal records from 0. Copies are
    counted in parts, so that one very frequent record is not sorted in one task."""
    rows = rows.withColumn("part", F.shiftright("id", 33))  # the part of the table that it was written in
    sizes = rows.groupBy("record", "part").count()
    earlier = F.sum("count").over(Window.partitionBy("record").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("record", "part", F.coalesce(earlier, F.lit(0)).alias("earlier")).checkpoint()
    place = F.row_number().over(Window.partitionBy("record", "part").orderBy("id")) - 1
    return rows.withColumn("place", place).join(sizes, ["record", "part"]).withColumn("copy", F.col("place") + F.col("earlier")).drop("part", "place", "earlier")


def match_corrections(first: DataFrame, second: DataFrame, fields: list[str], edited: list[str], within: str = "date") -> DataFrame:
    """Find for each row of ``second`` the row of ``first`` that it repeats or corrects.

    Both have the columns ``fields`` and ``within``. A row is matched to one with the same
    ``within`` and equal fields, or else to one that differs by one character, added,
    removed or replaced, in one of the ``edited`` fields. Each row of ``first`` is used at
    most once; repeated rows are separate rows. Where several fit, those with no other
    partner come first.

    Returns the rows of ``second`` with all their columns in the struct ``row``, and
    ``replaces``: the struct of ``within`` and ``fields`` that was matched, or NULL. A NULL
    field equals NULL, and is one character away from a text of one character. Fields are
    taken to be short, as every one of their characters is left out in turn."""
    shared_root(second.sparkSession)  # sets the checkpoint folder where the session has none
    record = F.struct(within, *fields)
    # Written once, as each row's id must stay the same.
    rows = second.select(F.monotonically_increasing_id().alias("id"), record.alias("record"), F.struct(*second.columns).alias("row")).checkpoint()
    both = first.select(record.alias("record"), F.lit(1).alias("old"), F.lit(0).alias("new")).union(rows.select("record", F.lit(0), F.lit(1)))
    counts = both.groupBy("record").agg(F.sum("old").alias("old"), F.sum("new").alias("new")).checkpoint()

    forms = lambda side: F.explode(_near_forms(side, within, fields, edited)).alias("form")
    wanted = counts.filter("new > old").select(F.col("record").alias("new"), (F.col("new") - F.col("old")).alias("wanted"))
    spare = counts.filter("old > new").select(F.col("record").alias("old"), (F.col("old") - F.col("new")).alias("spare"))
    met = wanted.select("*", forms("new")).join(spare.select("*", forms("old")), "form").drop("form")
    near = met.filter(F.col("new")[within].eqNullSafe(F.col("old")[within]) & (_distance(fields) <= 1)).distinct()

    equal = counts.filter("old > 0 AND new > 0").select("record", F.lit(0).alias("kind"), F.col("record").alias("replaces"), F.least("old", "new").alias("n"))
    matches = equal.union(_assigned(near).select("new", F.lit(1), "old", "n"))
    # Each match takes the next n copies of its record.
    upto = F.sum("n").over(Window.partitionBy("record").orderBy("kind", "replaces"))
    taken = matches.withColumn("upto", upto).groupBy("record").agg(F.array_sort(F.collect_list(F.struct("upto", "replaces"))).alias("taken"))
    taken = taken.checkpoint()  # joins split a hot key only between plain exchanges
    found = F.get(F.filter("taken", lambda match: match["upto"] > F.col("copy")), F.lit(0))["replaces"]
    return _numbered(rows).join(taken, "record", "left").select("row", found.alias("replaces"))
