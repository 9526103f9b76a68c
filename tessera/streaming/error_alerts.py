"""One alert for each hour in which a device sends many error reports.

The stream keeps a small state per device and hour: hashes of the different reports so far,
fewer than the threshold, or that the alert is out. So reports that are delivered twice count
once, in whichever files they come, and an alert is written once, with the batch that reaches
the threshold. Reports count however late they arrive, so states are kept for good.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tessera.plans.logs import ERROR_COLUMNS

THRESHOLD = 5


def alerts(errors: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """(cpe_id, hour) of streamed error records, once ``threshold`` different ones have come.

    ``hour`` is the start of the report's timestamp, such as 2019-08-27T10. Reports without a
    timestamp are left out; records equal in all columns are one report."""

    def watch(key: tuple[str, str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen, raised = (set(state.get[0]), state.get[1]) if state.exists else (set(), False)
        for batch in batches:
            if not raised:
                seen.update(batch["report"])
                if len(seen) >= threshold:
                    seen, raised = set(), True
                    yield pd.DataFrame({"cpe_id": [key[0]], "hour": [key[1]]})
        state.update((sorted(seen), raised))

    # Each column with its length, so that no two records read the same.
    texts = [F.coalesce(F.concat(F.length(F.col(name).cast("string")).cast("string"), F.lit(":"), F.col(name).cast("string")), F.lit("-")) for name in ERROR_COLUMNS]
    reports = errors.where(F.col("timestamp").isNotNull()).select("cpe_id", F.substring("timestamp", 1, 13).alias("hour"), F.sha2(F.concat(*texts), 256).alias("report"))
    return reports.groupBy("cpe_id", "hour").applyInPandasWithState(
        watch, "cpe_id string, hour string", "seen array<string>, raised boolean", "append", GroupStateTimeout.NoTimeout
    )


def start_alerts(errors: DataFrame, output_dir: str, checkpoint: str, threshold: int = THRESHOLD, processing_time: str | None = None) -> StreamingQuery:
    """Append the alerts of streamed error records to Parquet files in ``output_dir``.
    Without ``processing_time`` the query ends when it has caught up."""
    writer = alerts(errors, threshold).writeStream.outputMode("append").format("parquet").option("path", output_dir).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def read_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema("cpe_id string, hour string").parquet(output_dir)
