"""Quality rules: fixed limits, then texts that are unlike the rest of their group.

Each text is reduced to a few statistics. Within a language and source, the minimum
covariance determinant gives a mean and covariance that outliers can't pull away: distances
are taken from the present estimate, the half of the texts that are nearest make the next
one, and so on; at last all texts that aren't outlying do. Texts at too great a Mahalanobis
distance are rejected. A group of few texts has no covariance to speak of, so its texts are
compared with their language, or with the whole table. Every step is an aggregate over all
texts of the group, of which only sums are exchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read_documents, stored
from tessera.llm.text import Words, blocks, hashes_of_ranges, hashes_of_runs

#: The statistics compared, each with the spread below which differences don't count.
FEATURES = {"word_size": 0.08, "symbols": 0.03, "repeated_lines": 0.06, "repeated_words": 0.08, "capitals": 0.05}
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
CAPITALS = np.isin(np.arange(256), np.arange(65, 91))
#: Estimates start from just over half of the texts, so that any lesser part may be junk.
NEAREST = 0.51
#: Of normally distributed texts, 97.5% are at a squared distance of up to 12.8 (chi-squared,
#: five degrees of freedom). The nearest half spread 1.89 times less than all.
ORDINARY = 12.83 * 1.89
#: A group of fewer texts (ten for each statistic) has no estimate of its own.
LEAST_TEXTS = 10 * len(FEATURES)
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]


def _repeats(keys: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more in their group, and which are not the first such."""
    order = np.lexsort((np.arange(len(keys)), keys, groups))
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = (keys[order][1:] == keys[order][:-1]) & (groups[order][1:] == groups[order][:-1])
    often, again = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    often[order], again[order] = same[:-1] | same[1:], same[:-1]
    return often, again


def text_counts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """COUNTS of each text, in the order of that list."""
    words, n = Words(data, offsets), len(offsets) - 1
    per_text = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])
    characters = (data & 0xC0) != 0x80
    inside = np.zeros(len(data) + 1, np.int64)
    np.add.at(inside, words.starts, 1)
    np.add.at(inside, words.ends, -1)
    inside = np.cumsum(inside)[:-1] > 0
    # Words in three-word windows that the text has twice or more.
    texts, starts = words.texts(), np.flatnonzero(words.room() >= 3)
    often, _ = _repeats(hashes_of_runs(words.hashes(), 3)[starts], texts[starts])
    covered = np.zeros(len(words.starts) + 3, bool)
    for i in range(3):
        covered[starts[often] + i] = True
    # Lines with a word.
    breaks = np.flatnonzero(data == 10)
    line_starts = np.sort(np.concatenate((offsets[:-1], breaks + 1)))
    line_texts = np.searchsorted(offsets, line_starts, "right") - 1
    # An empty text begins where the next one does, and a text's last line may be empty.
    ends = np.sort(np.concatenate((offsets[1:], breaks)))
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, line_starts)
    line_starts, ends, line_texts = line_starts[full], ends[full], line_texts[full]
    _, again = _repeats(hashes_of_ranges(data, line_starts, ends), line_texts)
    total = lambda index, flags: np.bincount(index[flags], minlength=n)
    return [np.diff(words.first), per_text(inside & characters), per_text(SYMBOLS[data]), total(line_texts, again), total(texts, covered[: len(texts)]), np.bincount(line_texts, minlength=n), per_text(CAPITALS[data])]


def counted(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents' other columns and COUNTS of their texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [name for name in batch.schema.names if name != text_column]
            for row, end, data, offsets in blocks(batch.column(text_column)):
                found = [pa.array(x.astype(np.int64)) for x in text_counts(data, offsets)]
                yield pa.RecordBatch.from_arrays([*(batch.column(name).slice(row, end - row) for name in names), *found], [*names, *COUNTS])

    schema = ", ".join([*(f"`{name}` {kind}" for name, kind in documents.dtypes if name != text_column), *(f"{name} long" for name in COUNTS)])
    return documents.withColumn(text_column, F.col(text_column).cast("string")).mapInArrow(run, schema)


def _features() -> dict[str, Column]:
    share = lambda part, whole: F.sqrt(F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    return {
        "word_size": F.log1p(F.col("word_chars") / F.greatest("n_words", F.lit(1))),
        "symbols": share("n_symbols", "word_chars"),
        # Without the root, mostly repeated lines are far from the few that short texts often have.
        "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeated_words": share("n_repeat_words", "n_words"),
        "capitals": share("n_capitals", "word_chars"),
    }


def _distance() -> Column:
    """The squared Mahalanobis distance from a group's ``mean`` by its ``inverse``."""
    names, size = list(FEATURES), len(FEATURES)
    away = [F.col(name) - F.col("mean")[i] for i, name in enumerate(names)]
    terms = [away[i] * away[j] * F.col("inverse")[i * size + j] * (1 if i == j else 2) for i in range(size) for j in range(i, size)]
    return sum(terms[1:], terms[0])


def _estimates(rows: DataFrame) -> DataFrame:
    """Each group's mean, and the inverse of its covariance with the least spreads added."""
    names, size = list(FEATURES), len(FEATURES)
    products = [F.avg(F.col(a) * F.col(b)) for i, a in enumerate(names) for b in names[i:]]
    sums = rows.groupBy("group").agg(F.array(*map(F.avg, names)).alias("mean"), F.array(*products).alias("products"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        upper = np.triu_indices(size)
        for batch in batches:
            if batch.num_rows:
                mean = np.array(batch.column(1).to_pylist())
                both = np.zeros((len(mean), size, size))
                both[:, upper[0], upper[1]] = both[:, upper[1], upper[0]] = np.array(batch.column(2).to_pylist())
                covariance = both - mean[:, :, None] * mean[:, None] + np.diag(np.square(list(FEATURES.values())))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.linalg.inv(covariance).reshape(len(mean), -1).tolist(), pa.list_(pa.float64()))], ["group", "mean", "inverse"])

    return sums.mapInArrow(run, f"group {sums.schema['group'].dataType.simpleString()}, mean array<double>, inverse array<double>")


def _name(columns: list[Column], level: int) -> Column:
    """The group that the first ``level`` columns make; none make that of all texts."""
    parts = [column if i < level else F.lit(None) for i, column in enumerate(columns)]
    return F.struct(F.lit(level).alias("level"), *[part.cast("string").alias(f"g{i}") for i, part in enumerate(parts)])


def _references(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(group, reference): the smallest group around each that has LEAST_TEXTS, or else all
    texts; and (group, around): the references that each group's texts are part of."""
    depth = len(rows.schema["group"].dataType.names) - 1
    columns = [F.col(f"group.g{i}") for i in range(depth)]
    sizes = stored(rows.groupBy("group").count(), "group-sizes")
    within = sizes.select("group", "count", F.explode(F.array(*[_name(columns, level) for level in range(depth + 1)])).alias("around"))
    large = within.groupBy("around").agg(F.sum("count").alias("texts")).filter((F.col("texts") >= LEAST_TEXTS) | (F.col("around.level") == 0))
    references = stored(within.join(stored(large, "large-groups"), "around").groupBy("group").agg(F.max("around").alias("reference")), "group-references")
    used = references.select(F.col("reference").alias("around")).distinct()
    return references, stored(within.join(used, "around").select("group", "around"), "group-members")


def outlier_distances(rows: DataFrame, steps: int = 4) -> DataFrame:
    """``rows`` (group, as made by _name, and FEATURES) with ``distance``, squared, from the
    ordinary texts of their group or, if that is small, of the one around it."""
    references, members = _references(rows)
    members = rows.join(members, "group").select(F.col("around").alias("group"), *FEATURES)
    middle = members.groupBy("group").agg(F.array(*[F.percentile_approx(name, 0.5, 1000) for name in FEATURES]).alias("mean"))
    floors = [0.0 if i != j else 1 / spread**2 for i, spread in enumerate(FEATURES.values()) for j in range(len(FEATURES))]
    estimates = stored(middle.withColumn("inverse", F.array(*map(F.lit, floors))), "group-estimates")
    for _ in range(steps):
        measured = members.join(estimates, "group").withColumn("distance", _distance())
        limits = stored(measured.groupBy("group").agg(F.percentile_approx("distance", NEAREST, 1000).alias("limit")), "group-limits")
        estimates = stored(_estimates(measured.join(limits, "group").filter("distance <= limit")), "group-estimates")
    ordinary = members.join(estimates, "group").filter(_distance() <= ORDINARY)
    estimates = stored(_estimates(ordinary), "group-estimates").withColumnRenamed("group", "reference")
    judged = rows.join(references, "group").join(estimates, "reference")
    return judged.withColumn("distance", _distance()).drop("reference", "mean", "inverse")


def apply_rules(documents: DataFrame, cutoff: float = 60.0, least_words: int = 50, most_repeated: int = 50, id_column: str = "doc_id", text_column: str = "text", group_columns: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Judge every text by fixed limits and by its distance from its group.

    ``base_failed``: under ``least_words`` words, or over ``most_repeated`` percent of them
    in repeated three-word windows. Of the rest, those whose squared distance is over
    ``cutoff`` are not ``kept`` either (60 is some seven standard deviations). The
    ``group_columns`` go from wide to narrow: a group of fewer than LEAST_TEXTS such texts
    is judged by the one that the columns before the last make, and so on up to the whole
    table. What over half of a larger group's texts are like is ordinary there, even if it
    is junk. Returns one row per input row: id, the counts, base_failed, distance and kept.
    A NULL text has no words and fails. NULL is a group value like any other. Repeated rows
    count each. Other columns are ignored."""
    group = _name([F.col(name) for name in group_columns], len(group_columns))
    counts = stored(counted(documents.select(F.col(id_column).alias("id"), group.alias("group"), F.col(text_column).alias("text")), "text"), "text-counts")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    rows = counts.withColumns(_features()).withColumn("base_failed", failed)
    judged = outlier_distances(rows.filter("NOT base_failed"))
    wanted = ["id", *COUNTS, "base_failed"]
    failing = rows.filter("base_failed").select(*wanted, F.lit(None).cast("double").alias("distance"))
    return judged.select(*wanted, "distance").union(failing).withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= cutoff))


def run_apply_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts and verdict."""
    found = apply_rules(read_documents(spark, tables_dir)).withColumnRenamed("id", "doc_id")
    return found.withColumn("kept", F.coalesce("kept", F.lit(False))).select("doc_id", *COUNTS[:5], "base_failed", "kept", "distance")
