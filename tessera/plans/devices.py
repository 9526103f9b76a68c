"""How many devices report errors, when most are in error at once, and whose rates changed.

All three work on error records (``tessera.plans.logs``); reports without a readable time are left out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import iso_date
from tessera.plans.logs import device_error_sessions, error_records, report_hundredths
from tessera.sources.scratch import new_folder
from tessera.sources.tables import read_table

#: log2 of a sketch's registers: counts are within 2.5% in 99 of 100 cases.
SKETCH_SIZE = 13
IN_ERROR_SECONDS = 3600


def _dated(errors: DataFrame) -> DataFrame:
    return errors.where(F.col("timestamp").isNotNull()).withColumn("day", iso_date(F.substring("timestamp", 1, 10)))


# ------------------------------------------------------------------- stored activity


def add_activity(errors: DataFrame, path: str) -> None:
    """Add error records to the store: a sketch of each day's devices, of a few kilobytes.

    Sketches of one day are merged when they are read, so new records need no old ones, and
    records that were added before change nothing."""
    _dated(errors).groupBy("day").agg(F.hll_sketch_agg("cpe_id", SKETCH_SIZE).alias("devices")).write.mode("append").parquet(path)


def devices_in_period(spark: SparkSession, path: str, first: str, last: str) -> int:
    """About how many different devices reported from day ``first`` to day ``last``."""
    sketches = spark.read.parquet(path).where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return int(sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("devices"))).first()[0] or 0)


def recent_devices(spark: SparkSession, path: str, periods: tuple[int, ...] = (7, 30)) -> DataFrame:
    """For every day in the store, about how many different devices reported in the
    ``periods`` (numbers of days) that end with it. Only the sketches are read."""
    days = spark.read.parquet(path).groupBy("day").agg(F.hll_union_agg("devices").alias("devices"))
    reach = days.select(F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))).alias("ago"), "day", "devices")
    known = days.select("day")
    reach = reach.select(F.date_add("day", F.col("ago")).alias("day"), "ago", "devices").join(known, "day", "left_semi")
    within = lambda n: F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < n, F.col("devices"))))
    return reach.groupBy("day").agg(*[within(n).alias(f"devices_{n}_days") for n in periods])


# -------------------------------------------------------------------- devices at once


def error_peaks(lines: DataFrame, seconds: int = IN_ERROR_SECONDS) -> DataFrame:
    """Per day, the most devices that were in error at the same moment, and the first such moment.

    A device is in error for ``seconds`` after each of its reports. Its reports are first put
    into sessions, so each adds one at its start and takes one away at its end, and the number
    in error is a running sum of these steps: within each day, on top of the days before."""
    hour = seconds * 100
    sessions = device_error_sessions(lines, seconds).select(report_hundredths(F.col("session_start")).alias("start"), (report_hundredths(F.col("session_end")) + hour).alias("end"))
    day = lambda moment: F.floor(moment / 8_640_000).cast("long")
    steps = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))
    midnights = sessions.select(F.explode(F.sequence(day(F.col("start")), day(F.col("end")))).alias("day")).distinct().select((F.col("day") * 8_640_000).alias("at"), F.lit(0).alias("step"))
    moments = sessions.select(F.explode(steps).alias("s")).select("s.at", "s.step").union(midnights).groupBy("at").agg(F.sum("step").alias("step")).withColumn("day", day(F.col("at")))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = moments.groupBy("day").agg(F.sum("step").alias("step")).select("day", F.coalesce(F.sum("step").over(before), F.lit(0)).alias("carried"))
    within = Window.partitionBy("day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    counts = moments.withColumn("devices", F.sum("step").over(within)).join(carried, "day")
    peaks = counts.groupBy("day").agg(F.max(F.struct((F.col("devices") + F.col("carried")).alias("devices"), (-F.col("at")).alias("at"))).alias("top")).where("top.devices > 0")
    date, rest = F.date_from_unix_date(F.col("day").cast("int")), -F.col("top.at") - F.col("day") * 8_640_000
    two = lambda number: F.lpad(F.floor(number).cast("string"), 2, "0")
    text = F.concat(date.cast("string"), F.lit("T"), two(rest / 360_000), F.lit(":"), two(rest / 6000 % 60), F.lit(":"), two(rest / 100 % 60), F.lit("."), two(rest % 100), F.lit("Z"))
    return peaks.select(date.alias("day"), F.col("top.devices").cast("long").alias("peak_devices"), text.alias("peak_at"))


# ------------------------------------------------------------------------ rate changes


def _cost(k: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What it costs to describe k of m reports by one share."""
    with np.errstate(divide="ignore", invalid="ignore"):
        own = np.where(k > 0, k * np.log(k / m), 0.0)
        others = np.where(m > k, (m - k) * np.log((m - k) / m), 0.0)
    return -own - others


def best_runs(own: np.ndarray, everyone: np.ndarray) -> list[int]:
    """Where to divide the days into runs of constant share: the first day of each run.

    Each further run must pay for itself by the logarithm of the number of days. Within days
    on which the device is silent a border only moves cost from one run to the other, so
    borders next to days with reports are enough."""
    n, days = len(own), np.flatnonzero(own)
    borders = np.unique(np.concatenate(([0], days, days + 1, [n])))
    k, m = (np.concatenate(([0], np.cumsum(x)))[borders].astype(float) for x in (own, everyone))
    best, last = np.zeros(len(borders)), np.zeros(len(borders), int)
    for end in range(1, len(borders)):
        costs = best[:end] + _cost(k[end] - k[:end], m[end] - m[:end]) + np.log(n) * (np.arange(end) > 0)
        last[end] = costs.argmin()
        best[end] = costs[last[end]]
    runs, end = [], len(borders) - 1
    while end > 0:
        end = int(last[end])
        runs.append(int(borders[end]))
    return runs[::-1]


def rate_changes(errors: DataFrame) -> DataFrame:
    """The days on which a device's share of all error reports changed: cpe_id, day (the first
    of the new run), share_before and share_after. Repeated reports count each time.

    Reports are counted by device and day first. The totals of all days, one number a day,
    are known to every task; a device has a row per day at most, however much it reports."""
    counts = _dated(errors).groupBy("cpe_id", "day").agg(F.count(F.lit(1)).alias("n"))
    totals = _dated(errors).groupBy("day").agg(F.count(F.lit(1)).alias("n")).toPandas().sort_values("day", ignore_index=True)
    places = {day: i for i, day in enumerate(totals["day"])}
    everyone = totals["n"].to_numpy(np.int64)

    def divide(device: pd.DataFrame) -> pd.DataFrame:
        own = np.zeros(len(everyone), np.int64)
        own[device["day"].map(places).to_numpy()] = device["n"]
        runs = best_runs(own, everyone)
        edges = [*runs, len(own)]
        shares = [own[a:b].sum() / everyone[a:b].sum() for a, b in zip(edges, edges[1:])]
        return pd.DataFrame({"cpe_id": device["cpe_id"].iloc[0], "day": totals["day"][runs[1:]].to_numpy(), "share_before": shares[:-1], "share_after": shares[1:]})

    return counts.groupBy("cpe_id").applyInPandas(divide, "cpe_id string, day date, share_before double, share_after double")


# ------------------------------------------------------------------- table bindings


def run_device_activity_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = new_folder(spark, "device-activity")
    add_activity(error_records(read_table(spark, tables_dir, "log_lines")), path)
    return recent_devices(spark, path)


def run_device_error_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return error_peaks(read_table(spark, tables_dir, "log_lines"))


def run_device_error_rate_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rate_changes(error_records(read_table(spark, tables_dir, "log_lines")))
