"""Removing runs of lines that an earlier text already has.

Every text is a sequence of line ids, and each of its suffixes begins at one line. Suffixes
are told apart by prefix doubling: from the names of the first 1 line, then 2, 4 and so on, each
made of two names of the round before. Suffixes with a common prefix get the same name, so
they are one interval of the suffix array; which copy stays depends on the interval alone,
and the order of the intervals is never needed.

A common prefix is long enough if its characters are, so the doubling of a suffix stops at
the shortest prefix that is. Inside a repeated run that is long enough, every line lies in
such a shortest run: one that would be too short without its last line, or, for the suffixes
of the reversed text, without its first. Of every interval the first copy stays, and together
the other copies make up exactly the maximal repeated runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import apart, read_documents, row_id, stored, together


def _name(seed: int, *columns: Column) -> Column:
    return F.xxhash64(F.lit(seed), *columns)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is made once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _doubled(lines: Column, least: int) -> Column:
    """For each of ``lines``, none of them empty, the shortest run of ``least`` characters
    from it on: at, a, b and run (its size and number of lines). At the end of a text
    the run may be too short."""
    most = max(least, 1)  # so many lines are always enough

    def measured(line: Column, i: Column) -> Column:
        alone = F.struct(line["size"].alias("size"), F.lit(1).alias("lines"))
        longer = lambda run, new: F.struct((run["size"] + new["size"]).alias("size"), (run["lines"] + 1).alias("lines"))
        run = F.aggregate(F.slice(lines, i + 2, F.lit(most)), alone, lambda run, new: F.when(run["size"] >= least, run).otherwise(longer(run, new)))
        return F.struct(line["at"].alias("at"), line["a"].alias("a"), line["b"].alias("b"), F.when(line["size"] >= least, alone).otherwise(run).alias("run"))

    def twice(suffixes: Column, length: Column) -> Column:
        """Names of ``length`` lines become names of twice as many, or of the whole run if it is shorter."""

        def joined(first: Column, i: Column) -> Column:
            second = F.get(suffixes, i + F.least(length, first["run"]["lines"] - length))
            names = [_name(seed, first[x], second[x], second["at"] - first["at"]).alias(x) for seed, x in ((3, "a"), (4, "b"))]
            return F.when(first["run"]["lines"] > length, F.struct(first["at"].alias("at"), *names, first["run"].alias("run"))).otherwise(first)

        return F.transform(suffixes, joined)

    lengths = F.array(*[F.lit(1 << k) for k in range(most.bit_length())])
    longest = lambda suffixes: F.array_max(F.transform(suffixes, lambda suffix: suffix["run"]["lines"]))
    rounds = lambda suffixes: F.filter(lengths, lambda length: length < longest(suffixes))
    return _bound(F.transform(lines, measured), lambda suffixes: F.aggregate(rounds(suffixes), suffixes, twice))


def _shortest_runs(text: Column, least: int) -> Column:
    """An array of the shortest runs with ``least`` characters: at, end, a, b and blanks.

    a and b name the content. The run may also begin up to -blanks lines earlier, or end up
    to blanks lines later, as there are only empty lines."""
    lines = F.transform(F.split(text, "\n"), lambda line, at: F.struct(at.alias("at"), F.length(line).alias("size"), _name(1, line).alias("a"), _name(2, line).alias("b")))

    def runs(full: Column, n_lines: Column) -> Column:
        """Those of the lines that are not empty."""
        line_at = lambda i: F.get(full, i)["at"]
        place = lambda run, at, end, blanks: F.struct(run["run"]["size"].alias("size"), at.alias("at"), (end + 1).alias("end"), run["a"].alias("a"), run["b"].alias("b"), blanks.alias("blanks"))

        def onward(run: Column, i: Column) -> Column:
            before = run["at"] - F.coalesce(F.when(i > 0, line_at(i - 1)), F.lit(-1)) - 1
            return place(run, run["at"], line_at(i + run["run"]["lines"] - 1), -before)

        def back(run: Column, i: Column) -> Column:
            here = F.size(full) - 1 - i
            after = F.coalesce(line_at(here + 1), n_lines) - run["at"] - 1
            return place(run, line_at(here - run["run"]["lines"] + 1), run["at"], after)

        # A line that is long enough alone is its own shortest run in both directions.
        again = lambda run: (run["at"] + 1 == run["end"]) & (run["blanks"] == 0)
        down = F.transform(_doubled(full, least), onward)
        up = F.filter(F.transform(_bound(F.reverse(full), lambda lines: _doubled(lines, least)), back), lambda run: ~again(run))
        return F.filter(F.concat(down, up), lambda run: run["size"] >= least)

    full = lambda lines: F.filter(lines, lambda line: line["size"] >= min(least, 1))
    return _bound(lines, lambda lines: _bound(full(lines), lambda full: runs(full, F.size(lines))))


def repeated_runs(texts: DataFrame, least: int) -> DataFrame:
    """(row, start, end): the maximal runs of lines to remove from ``texts`` (row, text)."""
    runs = texts.filter("text IS NOT NULL").select("row", F.inline(_shortest_runs(F.col("text"), least)))
    runs = runs.select("row", "at", "end", "a", "b", F.explode(F.sequence(F.lit(0), "blanks")).alias("more"))
    runs = runs.select("row", (F.col("at") + F.least("more", F.lit(0))).alias("at"), (F.col("end") + F.greatest("more", F.lit(0))).alias("end"), "a", "b", "more")
    runs, names, place = stored(runs, "line-runs"), ["a", "b", "more"], F.struct("row", "at")
    groups = runs.groupBy(*names).agg(F.count("*").alias("copies"), F.min(place).alias("first")).filter("copies > 1")
    groups = stored(groups, "line-groups")  # joins split a hot key only between plain exchanges
    spans = runs.join(groups, names).filter(place != F.col("first")).groupBy("row", "at").agg(F.max("end").alias("end"))
    order = Window.partitionBy("row").orderBy("at")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("new", F.coalesce((F.col("at") > reach).cast("int"), F.lit(1)))
    spans = spans.withColumn("run", F.sum("new").over(order))
    return spans.groupBy("row", "run").agg(F.min("at").alias("start"), F.max("end").alias("end")).drop("run")


def _cleaned(documents: DataFrame, least: int, id_column: str, text_column: str) -> DataFrame:
    """(doc, text, n_lines, n_removed): every input row with its new text."""
    keyed = documents.select(row_id(documents, id_column, text_column).alias("row"), apart(documents, text_column).alias("doc"), documents[text_column].alias("text"))
    text = F.col("text")
    gaps = repeated_runs(keyed.select("row", "text"), least).groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("runs"))
    joined = keyed.join(gaps, "row", "left").withColumn("lines", F.split(text, "\n"))
    # What stays lies between one run's end and the next one's start.
    starts = F.concat(F.array(F.lit(0)), F.col("runs.end"))
    ends = F.concat(F.col("runs.start"), F.array(F.size("lines")))
    kept = F.flatten(F.zip_with(starts, ends, lambda start, end: F.slice(F.col("lines"), start + 1, end - start)))
    removed = F.aggregate("runs", F.lit(0), lambda total, run: total + run["end"] - run["start"])
    return joined.select(
        "doc",
        F.when(F.col("runs").isNull(), text).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines")).cast("long").alias("n_lines"),
        F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed"),
    )


def remove_repeated_lines(documents: DataFrame, least: int = 40, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove lines that repeat an earlier run of lines.

    A line goes if it lies in a run of lines, of ``least`` characters or more together,
    that also begins earlier: in a text with a lesser id, or further up in the same one. So the first copy of every line stays, and short lines that recur by
    chance stay too. Returns one row per input row: id, n_lines, n_removed and text. A NULL
    text stays NULL and has no lines. Repeated rows are one text that is given several
    times, and keep the same lines. Other columns are ignored."""
    found = _cleaned(documents.select(id_column, text_column), least, id_column, text_column)
    return found.select(F.col("doc")[id_column].alias("id"), "n_lines", "n_removed", "text")


def run_remove_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    return remove_repeated_lines(read_documents(spark, tables_dir)).withColumnRenamed("id", "doc_id")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without repeated lines; those that had nothing else go."""
    found = _cleaned(docs, 40, "doc_id", "text").filter("n_removed = 0 OR trim(text) <> ''")
    return together(docs, found)
