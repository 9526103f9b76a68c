"""Exact duplicates by deterministic block naming.

A text is cut into blocks of a fixed size. The distinct blocks are sorted, and each gets an
integer name by its place. Then neighbouring names are paired, the distinct pairs are
sorted and named in the same way, and so on until every text has one name left. Two texts
have the same last name exactly when they are equal, however long.

Blocks are sorted and compared by their SHA-256, so the texts themselves never move.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read_documents, row_id, stored

#: Characters that don't count: space, tab, line feed, vertical tab, form feed, carriage return.
IGNORED = " \t\n\x0b\f\r"
BLOCK = 1024


def normalised(text: Column) -> Column:
    return reduce(lambda text, char: F.replace(text, F.lit(char), F.lit("")), IGNORED, F.coalesce(text, F.lit("")))


def _digests(text: Column, block: int) -> Column:
    """The SHA-256 of each block; an empty text is one empty block."""
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block}}}"), F.lit(0))
    blocks = F.when(text == "", F.array(F.lit(""))).otherwise(blocks)
    return F.transform(blocks, lambda part: F.unhex(F.sha2(part.cast("binary"), 256)))


def _named(rows: DataFrame, content: list[str]) -> DataFrame:
    """``rows`` with a name in the stead of their content: a number that grows with the
    content's place among all distinct ones, sorted.

    Names are written before they are joined, so they stay the same if a task is run
    again, and the rows of a very frequent content can be split."""
    ordered = rows.select(*content).distinct().orderBy(*content)
    names = stored(ordered.withColumn("name", F.monotonically_increasing_id()), "names")
    return rows.join(names, content).drop(*content)


def identities(texts: DataFrame) -> DataFrame:
    """(row, identity) for ``texts`` (row, blocks), identities being equal where the lists
    of blocks are."""
    blocks = texts.select("row", F.size("blocks").alias("left"), F.posexplode("blocks").alias("at", "block"))
    names, done, level = stored(_named(blocks, ["block"]), "named-blocks"), [], 0
    while True:
        done.append(names.filter("left = 1").select("row", F.struct(F.lit(level).alias("level"), "name").alias("identity")))
        names = names.filter("left > 1")
        if names.isEmpty():
            return reduce(DataFrame.union, done).dropDuplicates(["row"])
        side = lambda odd: F.coalesce(F.max(F.when(F.col("at") % 2 == odd, F.col("name"))), F.lit(-1))
        pairs = names.groupBy("row", "left", F.floor(F.col("at") / 2).cast("int").alias("half")).agg(side(0).alias("a"), side(1).alias("b"))
        pairs = stored(pairs.select("row", F.ceil(F.col("left") / 2).cast("int").alias("left"), F.col("half").alias("at"), "a", "b"), "pairs")
        names, level = stored(_named(pairs, ["a", "b"]), "named-pairs"), level + 1


def exact_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", block: int = BLOCK) -> DataFrame:
    """Group texts that are equal once white space is deleted.

    Returns one row per input row: id, keep_id, group_size, kept and text_sha256, the hash
    of the text without white space. Of a group, the row with the most characters stays,
    then the one with the least id, NULL last. NULL counts as an empty text. Repeated rows
    count each and stay or go together. Other columns are ignored. ``block`` is the number
    of characters in a block and changes no result."""
    text = documents[text_column]
    rows = documents.select(row_id(documents, id_column, text_column).alias("row"), F.coalesce(F.length(text), F.lit(0)).alias("size"), normalised(text).alias("text"))
    facts = rows.select("row", "size", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"), _digests(F.col("text"), block).alias("blocks"))
    facts = stored(facts, "text-facts")
    facts = stored(facts.drop("blocks").join(identities(facts), "row"), "identities")
    best = F.struct((-F.col("size")).alias("size"), F.col("row.id").isNull().alias("no_id"), F.col("row.id").alias("id"))
    # Written first: joins split a hot key only between plain exchanges.
    groups = stored(facts.groupBy("identity").agg(F.count("*").alias("group_size"), F.min(best)["id"].alias("keep_id")), "groups")
    return facts.join(groups, "identity").select(
        F.col("row.id").alias("id"), "keep_id", "group_size", F.col("row.id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def run_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of equal texts and whether it is the one that stays."""
    return exact_duplicates(read_documents(spark, tables_dir)).withColumnRenamed("id", "doc_id")
