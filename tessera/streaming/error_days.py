"""Error reports counted per day and action as log files land, late ones apart.

A landing file's watermark is the latest report time of all files before it, minus the time
that reports may take. A report from before its file's watermark is late. Late reports are
counted like any other, only in a column of their own, so none is lost.

Each micro-batch writes its counts and the latest report time so far into folders of its own,
named by the batch, and reads the latest time that the batches before it have left. A batch
that is repeated after a failure writes the same folders again. So the counts depend neither
on how files are dealt into batches nor on stops and restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.dates import iso_date
from tessera.plans.logs import error_records, report_hundredths
from tessera.sources.scratch import path_exists

#: Lines of landing files: the file's name, when the line arrived, and the line or NULL.
LANDING_SCHEMA = T.StructType().add("file_name", T.StringType()).add("arrived_micros", T.LongType()).add("message", T.StringType())
LATE_AFTER_DAYS = 1


def count_files(lines: DataFrame, latest_before: int | None, late_after_days: int = LATE_AFTER_DAYS) -> tuple[DataFrame, DataFrame]:
    """(counts, latest) of some landing files' ``lines`` (LANDING_SCHEMA).

    counts has day, action, on_time_reports and late_reports; latest one row with the latest
    report time so far. ``latest_before`` is that of all earlier files. Files are ordered by
    their first line's arrival, then by name; one row per file is all that is put in order."""
    reports = error_records(lines, keep=("file_name",)).select("file_name", "timestamp", "action", report_hundredths(F.col("timestamp")).alias("at"))
    latest = reports.groupBy("file_name").agg(F.max("at").alias("latest"))
    files = lines.groupBy("file_name").agg(F.min("arrived_micros").alias("arrived")).join(latest, "file_name", "left")
    earlier = Window.orderBy("arrived", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    before = F.lit(latest_before).cast("long")
    files = files.select("file_name", "latest", F.greatest(F.max("latest").over(earlier), before).alias("seen"))
    late = F.coalesce(F.col("at") < F.col("seen") - late_after_days * 8_640_000, F.lit(False))
    counts = reports.join(files.select("file_name", "seen"), "file_name").groupBy(iso_date(F.substring("timestamp", 1, 10)).alias("day"), "action").agg(
        F.count_if(~late).alias("on_time_reports"), F.count_if(late).alias("late_reports")
    )
    return counts, latest.agg(F.greatest(F.max("latest"), before).alias("latest"))


def _counter(store: str, late_after_days: int) -> Callable[[DataFrame, int], None]:
    def count(lines: DataFrame, batch: int) -> None:
        spark, known = lines.sparkSession, f"{store}/latest"
        latest = None
        if path_exists(spark, known):
            earlier = spark.read.schema("latest long, batch long").parquet(known).where(F.col("batch") < batch)
            latest = earlier.agg(F.max("latest")).first()[0]
        counts, latest_now = count_files(lines, latest, late_after_days)
        counts.write.mode("overwrite").parquet(f"{store}/counts/batch={batch}")
        latest_now.coalesce(1).write.mode("overwrite").parquet(f"{known}/batch={batch}")

    return count


def start_daily_counts(lines: DataFrame, store: str, checkpoint: str, late_after_days: int = LATE_AFTER_DAYS, processing_time: str | None = None) -> StreamingQuery:
    """Count a stream of landing ``lines`` (LANDING_SCHEMA) into the folder ``store``.

    The source must hand over files in the order of their arrival; within a batch they may
    be in any order. Without ``processing_time`` the query ends when it has caught up."""
    writer = lines.writeStream.foreachBatch(_counter(store, late_after_days)).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of JSON files below ``landing_dir``, oldest files first."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.json(landing_dir)


def read_daily_counts(spark: SparkSession, store: str) -> DataFrame:
    """day, action, on_time_reports and late_reports over all batches so far."""
    counts = spark.read.schema("day date, action string, on_time_reports long, late_reports long").parquet(f"{store}/counts/*")
    return counts.groupBy("day", "action").agg(F.sum("on_time_reports").alias("on_time_reports"), F.sum("late_reports").alias("late_reports"))
