"""Session settings the jobs are tuned for.

The jobs never change session options themselves; callers build the session. The
settings below are the ones the jobs are tuned for: adaptive execution (runtime
broadcast choice, partition coalescing and skew-join splitting), no web UI, and a
UTC session time zone. Results do not depend on the session time zone (log times
are handled as zone-less date-times and epoch arithmetic); UTC only keeps shown
instants such as arrival times unshifted.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


# Settings for large inputs (tens of terabytes and up). Shuffles start with many
# partitions and adaptive execution coalesces them to ~256 MB each at run time, so
# no partition outgrows a task's memory; scans split files into 512 MB pieces;
# a shuffle partition counts as skewed above 5x the median and 512 MB and is split.
CLUSTER_CONF = {
    **RECOMMENDED_CONF,
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
}


def build_session(
    master: str | None = None,
    app_name: str = "tessera",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``master`` is left to the cluster's defaults when None. ``shuffle_partitions``
    should be sized so one shuffle partition fits comfortably in a task's memory:
    on a large cluster that is total shuffle bytes / ~128 MB; locally, the core
    count.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
