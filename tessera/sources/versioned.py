"""Versioned tables on plain Parquet: load, delete, append, snapshots, history,
retention and compaction.

Layout of a table at ``path``::

    path/changes/   Parquet: the data columns, ``_op`` ('I' insert or 'D' delete) and
                    ``_version``; every write appends new files.
    path/history/   Parquet: one row per committed version - version, batch,
                    operation, rows_added, rows_removed.

A delete is recorded as 'D' copies of the rows it removes, so no key is needed:
duplicate rows, NULL values and re-inserting a deleted row all read back
correctly. A row inserted at version ``i`` is in the snapshot of version ``v`` when
``i <= v`` and no identical 'D' row (all data columns equal, NULL equal to NULL) has
a version in ``(i, v]``. Snapshots are therefore an anti join of the inserts
against the latest delete of each distinct deleted row, which Spark runs as a
shuffle (or broadcast) join on the data columns; copies of a hot row are split by
adaptive skew handling rather than gathered.

Commits: a version's change files are written first and its history row last;
readers only see versions listed in the history, so a write that failed before
its history row is invisible. One writer at a time is assumed (there is no lock),
and a writer refuses to commit over change rows that no history row accounts for.

Retention and compaction never modify a table; they write a new one elsewhere.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.scratch import path_exists

OP, VERSION = "_op", "_version"
INSERT, DELETE = "I", "D"

HISTORY_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("batch", T.LongType()),
    T.StructField("operation", T.StringType()),
    T.StructField("rows_added", T.LongType()),
    T.StructField("rows_removed", T.LongType()),
])


class VersionError(LookupError):
    """A version that does not exist or is no longer retained."""


def _changes_path(path: str) -> str:
    return f"{path.rstrip('/')}/changes"


def _history_path(path: str) -> str:
    return f"{path.rstrip('/')}/history"


# ----------------------------------------------------------------------- reading


def history(spark: SparkSession, path: str) -> DataFrame:
    """Committed versions: version, batch, operation, rows_added, rows_removed, rows_changed."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(_history_path(path)).withColumn(
        "rows_changed", F.col("rows_added") + F.col("rows_removed")
    )


def version_range(spark: SparkSession, path: str) -> tuple[int, int]:
    """(oldest retained, latest) committed version."""
    row = history(spark, path).agg(F.min("version").alias("lo"), F.max("version").alias("hi")).first()
    if row is None or row.hi is None:
        raise VersionError(f"no committed version in {path}")
    return int(row.lo), int(row.hi)


def _check_version(path: str, version: int | None, bounds: tuple[int, int]) -> int:
    lo, hi = bounds
    if version is None:
        return hi
    if version < lo or version > hi:
        raise VersionError(f"version {version} is not readable in {path}; retained versions are {lo}..{hi}")
    return version


def changes(
    spark: SparkSession, path: str, upto: int | None = None, bounds: tuple[int, int] | None = None
) -> DataFrame:
    """All committed change rows, optionally only up to a version (pushed to the scan)."""
    lo, hi = bounds or version_range(spark, path)
    rows = spark.read.parquet(_changes_path(path))
    limit = hi if upto is None else min(upto, hi)
    return rows.where(F.col(VERSION) <= F.lit(limit))


def data_columns(spark: SparkSession, path: str) -> list[str]:
    return _data_columns_of(spark.read.parquet(_changes_path(path)))


def _data_columns_of(rows: DataFrame) -> list[str]:
    return [c for c in rows.columns if c not in (OP, VERSION)]


def _same_row(left: DataFrame, right: DataFrame, columns: list[str], prefix: str) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[f"{prefix}{c}"]) for c in columns])


def _live_inserts(rows: DataFrame, columns: list[str], as_of: int) -> DataFrame:
    """Insert rows (with their version) alive in the snapshot of ``as_of``."""
    inserts = rows.where((F.col(OP) == INSERT) & (F.col(VERSION) <= as_of))
    last_delete = (
        rows.where((F.col(OP) == DELETE) & (F.col(VERSION) <= as_of))
        .groupBy(*columns).agg(F.max(VERSION).alias("__last_delete"))
    )
    renamed = last_delete.select(
        *[F.col(c).alias(f"__d_{c}") for c in columns], "__last_delete"
    )
    cond = _same_row(inserts, renamed, columns, "__d_") & (renamed["__last_delete"] > inserts[VERSION])
    return inserts.join(renamed, cond, "left_anti")


def snapshot(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """Rows of the table as of ``version`` (latest when None). Raises ``VersionError``
    for a version that does not exist or was removed by retention."""
    bounds = version_range(spark, path)
    as_of = _check_version(path, version, bounds)
    rows = changes(spark, path, as_of, bounds)
    columns = _data_columns_of(rows)
    return _live_inserts(rows, columns, as_of).select(*columns)


def lifetimes(spark: SparkSession, path: str, bounds: tuple[int, int] | None = None) -> DataFrame:
    """Every insert row with ``_from`` (its version) and ``_until`` (the version of the
    first identical delete after it, or NULL): the row is in versions [_from, _until)."""
    rows = changes(spark, path, bounds=bounds)
    columns = _data_columns_of(rows)
    deletes = rows.where(F.col(OP) == DELETE).groupBy(*columns).agg(
        F.sort_array(F.collect_set(VERSION)).alias("__deletes")
    )
    renamed = deletes.select(*[F.col(c).alias(f"__d_{c}") for c in columns], "__deletes")
    inserts = rows.where(F.col(OP) == INSERT)
    joined = inserts.join(renamed, _same_row(inserts, renamed, columns, "__d_"), "left")
    until = F.array_min(F.filter(F.col("__deletes"), lambda v: v > F.col(VERSION)))
    return joined.select(*columns, F.col(VERSION).alias("_from"), until.alias("_until"))


def all_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """(version, data columns...): the snapshot rows of every retained version."""
    lo, hi = version_range(spark, path)
    spans = lifetimes(spark, path, (lo, hi))
    columns = [c for c in spans.columns if c not in ("_from", "_until")]
    last = F.coalesce(F.col("_until") - 1, F.lit(hi))
    first = F.greatest(F.col("_from"), F.lit(lo))
    return spans.where(last >= first).select(
        F.explode(F.sequence(first, last)).alias("version"), *columns
    )


def version_stats(spark: SparkSession, path: str, sum_column: str | None = None) -> DataFrame:
    """Per retained version: row_count of its snapshot and, optionally, the sum of a
    numeric column (NULL when no value is non-NULL).

    Each change row contributes +1 (insert) or -1 (delete) to the version that made
    it; a running sum over the few per-version totals gives every snapshot's size
    without building any snapshot.
    """
    lo, hi = version_range(spark, path)
    rows = changes(spark, path, bounds=(lo, hi))
    sign = F.when(F.col(OP) == INSERT, F.lit(1)).otherwise(F.lit(-1))
    aggs = [F.sum(sign).alias("__d_rows")]
    if sum_column:
        value = F.col(sum_column).cast("decimal(38,0)")
        aggs += [
            F.sum(F.when(value.isNotNull(), sign * value)).alias("__d_sum"),
            F.sum(F.when(value.isNotNull(), sign)).alias("__d_n"),
        ]
    deltas = rows.groupBy(F.col(VERSION).alias("version")).agg(*aggs)
    versions = history(spark, path).select("version")
    per_version = versions.join(deltas, "version", "left").na.fill(0)
    running = Window.orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    out = per_version.select(
        "version", F.sum("__d_rows").over(running).cast("bigint").alias("row_count"),
        *([F.sum("__d_sum").over(running).alias("__sum"), F.sum("__d_n").over(running).alias("__n")]
          if sum_column else []),
    )
    if sum_column:
        out = out.withColumn(f"{sum_column}_sum", F.when(F.col("__n") > 0, F.col("__sum").cast("bigint"))).drop(
            "__sum", "__n"
        )
    return out.where(F.col("version") >= lo)


# ----------------------------------------------------------------------- writing


def _stamp(df: DataFrame, op: str, version: Column | int) -> DataFrame:
    return df.withColumn(OP, F.lit(op)).withColumn(
        VERSION, version if isinstance(version, Column) else F.lit(version).cast("bigint")
    )


def _write_history(spark: SparkSession, path: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, HISTORY_SCHEMA).coalesce(1).write.mode("append").parquet(_history_path(path))


def _observed_write(df: DataFrame, path: str, mode: str) -> tuple[int, int]:
    """Append change rows and return (inserted, deleted) counted in the same pass."""
    observation = Observation("change-counts")
    observed = df.observe(
        observation,
        F.count_if(F.col(OP) == INSERT).alias("added"),
        F.count_if(F.col(OP) == DELETE).alias("removed"),
    )
    observed.write.mode(mode).parquet(_changes_path(path))
    metrics = observation.get
    return int(metrics.get("added", 0) or 0), int(metrics.get("removed", 0) or 0)


def _guard_uncommitted(spark: SparkSession, path: str, latest: int) -> None:
    stray = spark.read.parquet(_changes_path(path)).where(F.col(VERSION) > latest).limit(1).count()
    if stray:
        raise RuntimeError(
            f"{path} holds change rows beyond its last committed version {latest}; "
            "a write failed part way and must be cleaned up before new versions are added"
        )


def create(spark: SparkSession, df: DataFrame, path: str, batch: int | None = None) -> int:
    """Create the table from ``df`` as version 0; refuses an existing path."""
    if path_exists(spark, path):
        raise FileExistsError(f"table already exists: {path}")
    added, _ = _observed_write(_stamp(df, INSERT, 0), path, "errorifexists")
    _write_history(spark, path, [(0, batch, "load", added, 0)])
    return 0


def _check_schema(spark: SparkSession, path: str, df: DataFrame) -> None:
    stored = spark.read.parquet(_changes_path(path)).drop(OP, VERSION).schema
    given = df.schema
    if [(f.name, f.dataType) for f in stored] != [(f.name, f.dataType) for f in given]:
        raise ValueError(f"rows do not match the table schema: {given.simpleString()} != {stored.simpleString()}")


def commit(
    spark: SparkSession, path: str, inserts: DataFrame | None = None, delete_where: Column | None = None,
    batch: int | None = None, operation: str | None = None,
) -> int | None:
    """Apply one batch as the next version: first remove every current row matching
    ``delete_where`` (a deterministic condition), then add ``inserts`` unchanged.
    A batch that changes nothing makes no version; returns the new version or None."""
    bounds = version_range(spark, path)
    latest = bounds[1]
    _guard_uncommitted(spark, path, latest)
    version = latest + 1
    parts = []
    if delete_where is not None:
        rows = changes(spark, path, latest, bounds)
        columns = _data_columns_of(rows)
        current = _live_inserts(rows, columns, latest).select(*columns)
        parts.append(_stamp(current.where(delete_where), DELETE, version))
    if inserts is not None:
        _check_schema(spark, path, inserts)
        parts.append(_stamp(inserts, INSERT, version))
    if not parts:
        return None
    batch_rows = reduce(lambda a, b: a.unionByName(b), parts)
    added, removed = _observed_write(batch_rows, path, "append")
    if added + removed == 0:
        return None
    if operation is None:
        operation = "mixed" if added and removed else ("append" if added else "delete")
    _write_history(spark, path, [(version, batch, operation, added, removed)])
    return version


def delete(spark: SparkSession, path: str, condition: Column, batch: int | None = None) -> int | None:
    """Remove the current rows where ``condition`` holds, as a new version (None if none match)."""
    return commit(spark, path, delete_where=condition, batch=batch, operation="delete")


def append(spark: SparkSession, path: str, rows: DataFrame, batch: int | None = None) -> int | None:
    """Add rows as a new version, with no deduplication; rows must match the table schema."""
    return commit(spark, path, inserts=rows, batch=batch, operation="append")


def merge(spark: SparkSession, path: str, source: DataFrame, key: str, batch: int | None = None) -> int | None:
    """Update and insert by ``key`` as one new version (None if no row changes).

    Every current row whose key is in ``source`` takes the source row's values, NULLs
    included; several rows of one key all do. Source rows with a new key are added once,
    and other rows stay. NULL is a key like any other. ``source`` must match the table's
    schema and have each key once; a repeated key is a ``ValueError``, as it would be
    unclear which of its rows holds."""
    bounds = version_range(spark, path)
    latest = bounds[1]
    _guard_uncommitted(spark, path, latest)
    _check_schema(spark, path, source)
    if source.groupBy(key).count().where("count > 1").limit(1).count():
        raise ValueError(f"the merged rows repeat a value of {key}")
    rows = changes(spark, path, latest, bounds)
    columns = _data_columns_of(rows)
    old = _live_inserts(rows, columns, latest).select(F.struct(*columns).alias("__old"))
    new = source.select(F.struct(*columns).alias("__new"))
    both = old.join(new, F.col(f"__old.{key}").eqNullSafe(F.col(f"__new.{key}")), "right")
    changed = both.where(~F.col("__old").eqNullSafe(F.col("__new")))
    # A delete removes the rows that are like it from earlier versions, never its own version's.
    removed = F.struct(F.lit(DELETE).alias(OP), F.col("__old").alias("row"))
    added = F.struct(F.lit(INSERT).alias(OP), F.col("__new").alias("row"))
    steps = changed.select(F.explode(F.when(F.col("__old").isNull(), F.array(added)).otherwise(F.array(removed, added))).alias("__step"))
    batch_rows = steps.select(*[F.col(f"__step.row.{c}").alias(c) for c in columns], F.col(f"__step.{OP}").alias(OP))
    version = latest + 1
    inserted, deleted = _observed_write(batch_rows.withColumn(VERSION, F.lit(version).cast("bigint")), path, "append")
    if inserted + deleted == 0:
        return None
    _write_history(spark, path, [(version, batch, "merge", inserted, deleted)])
    return version


def write_versions(
    spark: SparkSession, path: str, change_rows: DataFrame, history_rows: DataFrame
) -> None:
    """Create a table from precomputed change rows (data columns, _op, _version) and
    their history rows, in one write; refuses an existing path."""
    if path_exists(spark, path):
        raise FileExistsError(f"table already exists: {path}")
    # Sorted by version, so an as-of read skips the row groups of later ones.
    change_rows.sortWithinPartitions(VERSION).write.mode("errorifexists").parquet(_changes_path(path))
    history_rows.select(*HISTORY_SCHEMA.fieldNames()).coalesce(1).write.mode("errorifexists").parquet(
        _history_path(path)
    )


def expire(spark: SparkSession, path: str, new_path: str, keep: int) -> int:
    """Write a new table holding only the ``keep`` newest versions.

    The oldest retained version's snapshot becomes its insert rows; later change
    rows are copied unchanged, so every retained snapshot reads back the same and
    older versions raise ``VersionError``. Returns the oldest retained version.
    """
    if keep < 1:
        raise ValueError("keep must be at least 1")
    lo, hi = version_range(spark, path)
    cutoff = max(lo, hi - keep + 1)
    rows = changes(spark, path, cutoff, (lo, hi))
    columns = _data_columns_of(rows)
    base = _stamp(_live_inserts(rows, columns, cutoff).select(*columns), INSERT, cutoff)
    later = changes(spark, path, bounds=(lo, hi)).where(F.col(VERSION) > cutoff)
    kept_history = history(spark, path).where(F.col("version") >= cutoff).drop("rows_changed")
    write_versions(spark, new_path, base.unionByName(later), kept_history)
    return cutoff


def compact(spark: SparkSession, path: str, new_path: str, files_per_file: int = 4) -> None:
    """Rewrite the table to ``new_path`` in fewer, larger files, ordered by version.

    About ``files_per_file`` of the table's data files become one. Files are ranges of
    the version and then the data, so an as-of read skips files of later versions, and
    a version that holds most rows is split over several. A table of one file stays one.
    """
    if files_per_file < 2:
        raise ValueError("files_per_file must be at least 2")
    rows, had = changes(spark, path), data_file_count(spark, path)
    order = [VERSION, *_data_columns_of(rows)]
    ordered = rows.repartitionByRange(max(1, had // files_per_file), *order).sortWithinPartitions(VERSION)
    write_versions(spark, new_path, ordered, history(spark, path).drop("rows_changed"))
    if had > 1 and data_file_count(spark, new_path) >= had:
        raise RuntimeError(f"compaction left {had} data files or more at {new_path}")


def data_file_count(spark: SparkSession, path: str) -> int:
    """Number of data files under the table's change folder."""
    return len(spark.read.parquet(_changes_path(path)).inputFiles())
