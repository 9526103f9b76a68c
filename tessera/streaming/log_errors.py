"""Continuous log job: landing JSON-lines files in, error records out as JSON lines.

Each landing file holds one JSON record per line with a string field ``message``;
an unreadable record gives a NULL message. Every micro-batch applies the same
``select_requests`` and ``parse_errors`` projections as the batch job, so batches
need no shuffle and no state: late lines are appended like any other, with no
watermark.

Exactly-once output comes from Spark's file source and file sink: the checkpoint
records which landing files each batch read, and the sink's metadata log records
which output files each batch committed. A restart from the same checkpoint resumes
after the last committed batch, a rerun on finished input adds nothing, and a new
landing file adds exactly its own rows. Read the output with
``read_error_output``, which goes through the sink's log and so never sees files of
an uncommitted batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.plans.logs import error_records, read_error_json

LANDING_SCHEMA = T.StructType([T.StructField("message", T.StringType())])

# Landing files per micro-batch, so a backlog after downtime runs as several
# bounded batches instead of one very large one.
MAX_FILES_PER_TRIGGER = 1000


def error_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
    on_error: str = "drop",
) -> DataFrame:
    """A streaming DataFrame of error records parsed from files landing in ``landing_dir``
    (and its ``key=value`` subfolders), oldest files first."""
    reader = spark.readStream.schema(LANDING_SCHEMA).option("mode", "PERMISSIVE")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return error_records(reader.json(landing_dir), on_error)


def start_error_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
    on_error: str = "drop",
) -> StreamingQuery:
    """Start the job. With ``processing_time`` (e.g. ``'1 minute'``) it runs until
    stopped; without, it processes every file present and stops (available-now)."""
    writer = (
        error_stream(spark, landing_dir, max_files_per_trigger, on_error)
        .writeStream.outputMode("append").format("json")
        .option("ignoreNullFields", "false")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", output_dir)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_until_caught_up(
    spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER, on_error: str = "drop",
) -> StreamingQuery:
    """Process every landing file not yet committed, then stop; raises if the query failed."""
    query = start_error_stream(
        spark, landing_dir, output_dir, checkpoint_dir,
        max_files_per_trigger=max_files_per_trigger, on_error=on_error,
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"log error stream failed: {error}")
    return query


def read_error_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """The committed output of the job, with the declared error-record schema."""
    return read_error_json(spark, output_dir)
