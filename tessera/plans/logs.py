"""Access-log ETL: pick the lines that report errors and parse them into typed records.

A log line is split on runs of ASCII white space (leading blanks give an empty
token 0). Token 12 is the request URL; tokens 1 and 2 are the day and time. A line
is an error report when its URL contains the marker host name and matches the
error-URL pattern; the pattern's groups give the device, the action and the code.

The same DataFrame functions serve the batch jobs below and the continuous job in
``tessera.streaming.log_errors``: every step is a per-row projection or filter, so
a micro-batch needs no shuffle and no state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.dates import iso_date, local_datetime
from tessera.functions.text import token, whitespace_tokens
from tessera.operators.lag import lag_across_buckets
from tessera.operators.ranking import top_n_values
from tessera.sources.files import read_json, write_json
from tessera.sources.scratch import new_folder
from tessera.sources.tables import read_table

# Host-name marker of the error-report service, matched case-sensitively in the URL.
ERROR_HOST_MARKER = "omwssu"
# Error-report URL: (fqdn up to /errors)/(device)/(action, may span segments)/(n/m).
ERROR_URL_PATTERN = r"(.*?/errors)/(.*?)/(.*?)/(\d+/\d+)"
# Output time format: hundredths of a second, and a literal Z with no zone shift.


def timestamp_text(moment):
    """A zone-less time as ``yyyy-MM-ddTHH:mm:ss.SSZ``. Z is a letter here: the time is
    written as it stands, also where the session's zone has no such hour."""
    text = moment.cast("string")
    hundredths = F.rpad(F.substring(text, 21, 2), 2, "0")
    return F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("."), hundredths, F.lit("Z"))

URL_TOKEN = 12
MIN_TOKENS = URL_TOKEN + 1

ERROR_SCHEMA = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("cpe_id", T.StringType()),
    T.StructField("fqdn", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("error_code", T.FloatType()),
    T.StructField("message", T.StringType()),
])
ERROR_COLUMNS = [f.name for f in ERROR_SCHEMA.fields]

OUTCOMES = ["unreadable", "short", "other_host", "unparsed", "error_record"]


def select_requests(lines: DataFrame, marker: str = ERROR_HOST_MARKER, keep: tuple = ()) -> DataFrame:
    """Lines whose URL token contains ``marker``, as (timestamp, message=URL).

    NULL and short lines have no URL token and are dropped. The time is tokens 1
    and 2 read as a local date-time; NULL when unreadable. ``keep`` names input
    columns to carry along (after the two output columns).
    """
    tokens = whitespace_tokens(F.col("message"))
    staged = lines.select(tokens.alias("__tokens"), *keep)
    url = token(F.col("__tokens"), URL_TOKEN)
    moment = local_datetime(F.concat(token(F.col("__tokens"), 1), F.lit(" "), token(F.col("__tokens"), 2)))
    return staged.where(url.contains(marker)).select(
        timestamp_text(moment).alias("timestamp"), url.alias("message"), *keep
    )


def parse_errors(requests: DataFrame, on_error: str = "drop", keep: tuple = ()) -> DataFrame:
    """Break each URL into fqdn, device (cpe_id), action and error code.

    ``on_error='drop'`` skips URLs without a match; ``on_error='fail'`` makes the job
    fail at the first such URL (the check runs inside the same pass, so a write
    fed by it commits nothing). The code's '/' becomes '.', read as a float.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    url = F.col("message")
    matches = url.rlike(ERROR_URL_PATTERN)
    if on_error == "drop":
        kept = requests.where(matches)
    else:
        failure = F.raise_error(F.concat(F.lit("error URL does not fit the pattern: "), url))
        kept = requests.where(F.when(matches, F.lit(True)).otherwise(failure.cast("boolean")))

    def group(i: int):
        return F.regexp_extract(url, ERROR_URL_PATTERN, i)

    return kept.select(
        "timestamp",
        group(2).alias("cpe_id"),
        group(1).alias("fqdn"),
        group(3).alias("action"),
        F.replace(group(4), F.lit("/"), F.lit(".")).try_cast("float").alias("error_code"),
        "message",
        *keep,
    )


def error_records(lines: DataFrame, on_error: str = "drop", keep: tuple = ()) -> DataFrame:
    """Log lines to error records: ``select_requests`` then ``parse_errors``; ``keep``
    names input columns to carry along."""
    return parse_errors(select_requests(lines, keep=keep), on_error, keep)


def strict_error_records(lines: DataFrame) -> DataFrame:
    """The error records of ``lines``, or ``ValueError`` before any row is returned if a
    URL does not fit the pattern. The check reads all lines once."""
    misfit = select_requests(lines).where(~F.col("message").rlike(ERROR_URL_PATTERN)).select("message").first()
    if misfit:
        raise ValueError(f"error URL does not fit the pattern: {misfit.message}")
    return error_records(lines, on_error="fail")


def line_outcomes(lines: DataFrame) -> DataFrame:
    """Count every line under exactly one outcome, in one pass and one small aggregate."""
    tokens = whitespace_tokens(F.col("message"))
    url = token(tokens, URL_TOKEN)
    outcome = (
        F.when(F.col("message").isNull(), F.lit("unreadable"))
        .when(F.size(tokens) < MIN_TOKENS, F.lit("short"))
        .when(~url.contains(ERROR_HOST_MARKER), F.lit("other_host"))
        .when(~url.rlike(ERROR_URL_PATTERN), F.lit("unparsed"))
        .otherwise(F.lit("error_record"))
    )
    counts = lines.select(outcome.alias("o")).agg(
        *[F.count_if(F.col("o") == F.lit(name)).alias(name) for name in OUTCOMES]
    )
    pairs = ", ".join(f"'{name}', {name}" for name in OUTCOMES)
    return counts.select(F.expr(f"stack({len(OUTCOMES)}, {pairs}) AS (outcome, lines)"))


def device_error_summary(errors: DataFrame) -> DataFrame:
    """Per device: reports, distinct actions, first and last report time (text order is time order)."""
    return errors.groupBy("cpe_id").agg(
        F.count(F.lit(1)).alias("error_reports"),
        F.count_distinct("action").alias("distinct_actions"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def _report_day(errors: DataFrame) -> DataFrame:
    return errors.withColumn("day", iso_date(F.substring("timestamp", 1, 10)))


def daily_error_counts(errors: DataFrame) -> DataFrame:
    """Reports and distinct reporting devices per day and action (NULL time -> NULL day)."""
    return _report_day(errors).groupBy("day", "action").agg(
        F.count(F.lit(1)).alias("error_reports"), F.count_distinct("cpe_id").alias("devices")
    )


def approx_daily_active_devices(errors: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per day, in fixed memory per day."""
    return _report_day(errors).groupBy("day").agg(
        F.approx_count_distinct("cpe_id", relative_error).alias("devices_estimate")
    )


def error_code_counts(errors: DataFrame) -> DataFrame:
    """Error reports and distinct reporting devices per (action, error code)."""
    return errors.groupBy("action", "error_code").agg(
        F.count(F.lit(1)).alias("error_reports"), F.count_distinct("cpe_id").alias("devices")
    )


def top_error_devices(errors: DataFrame, n: int = 10) -> DataFrame:
    """Devices on the ``n`` highest distinct report counts, ties included, with the dense rank."""
    counts = errors.groupBy("cpe_id").agg(F.count(F.lit(1)).alias("error_reports"))
    return top_n_values(counts, "error_reports", n, "report_rank").select(
        "cpe_id", "error_reports", F.col("report_rank").cast("int").alias("report_rank")
    )


# A line counts as late when its landing file arrived more than this after the line's time.
LATE_AFTER_SECONDS = 24 * 3600


def _utc_micros(moment: Column) -> Column:
    """Microseconds since the epoch of a zone-less date-time read as UTC."""
    seconds = F.date_part(F.lit("SECOND"), moment)
    return F.unix_micros(F.make_timestamp(
        F.year(moment), F.month(moment), F.dayofmonth(moment), F.hour(moment), F.minute(moment),
        seconds, F.lit("UTC"),
    ))


def late_arrivals(lines: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per arrival day (UTC): lines with a readable time, how many arrived more than
    ``late_after_seconds`` after that time, and the largest delay in seconds.

    The line's own time has no zone and is read as UTC, like the arrival instant;
    both are turned into epoch microseconds directly, so the session time zone
    does not matter.
    """
    tokens = whitespace_tokens(F.col("message"))
    moment = local_datetime(F.concat(token(tokens, 1), F.lit(" "), token(tokens, 2)))
    arrived = F.unix_micros(F.col("arrived_at"))
    staged = lines.select(
        F.date_from_unix_date(F.floor(arrived / F.lit(86_400_000_000)).cast("int")).alias("arrival_day"),
        ((arrived - _utc_micros(moment)) / F.lit(1e6)).alias("__delay"),
    ).where(F.col("__delay").isNotNull())
    return staged.groupBy("arrival_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("__delay") > late_after_seconds).alias("late_lines"),
        F.max("__delay").alias("max_delay_seconds"),
    )


# A device's next error report starts a new session after a gap of at least this.
SESSION_GAP_SECONDS = 3600


def _report_seconds(timestamp: Column) -> Column:
    """Seconds since the epoch of a formatted report time read as UTC (hundredths
    kept). Plain arithmetic on the text's fields, so no session time zone or
    daylight-saving shift enters the gaps."""
    def part(start: int, length: int) -> Column:
        return F.substring(timestamp, start, length).cast("int")

    day = F.unix_date(F.to_date(F.substring(timestamp, 1, 10)))
    clock = part(12, 2) * 3600 + part(15, 2) * 60 + part(18, 2)
    return day.cast("double") * 86400 + clock + part(21, 2) / F.lit(100.0)


def report_hundredths(timestamp: Column) -> Column:
    """A report's time in hundredths of a second since 1970, as a whole number."""
    part = lambda start, length: F.substring(timestamp, start, length).cast("long")
    day = F.unix_date(F.to_date(F.substring(timestamp, 1, 10))).cast("long")
    return ((day * 24 + part(12, 2)) * 60 + part(15, 2)) * 6000 + part(18, 2) * 100 + part(21, 2)


def device_error_sessions(lines: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per device, runs of error reports whose consecutive gaps are under
    ``gap_seconds``: session_start, session_end (report time texts) and reports.

    Reports are ordered per device by time, then by line id (``line_id`` must be a
    unique column of ``lines``); reports without a readable time are left out.
    Both steps that follow the order run per (device, day) bucket in parallel and
    stitch buckets with small carry tables, so a device sending a large share of
    all reports is not gathered into one task: the previous report's time comes
    from ``lag_across_buckets``, and each report's session start is the latest
    start at or before it (a running maximum, carried across buckets the same way).
    """
    errors = error_records(lines, keep=("line_id",)).where(F.col("timestamp").isNotNull())
    timed = errors.withColumn("__t", _report_seconds(F.col("timestamp"))).withColumn(
        "__day", F.substring("timestamp", 1, 10)
    )
    with_prev = lag_across_buckets(
        timed, "__t", order_by=["__t", "line_id"], buckets=[F.col("__day")],
        previous="__prev_t", has_previous="__has_prev", partition_by=["cpe_id"],
    )
    start_key = F.struct(F.col("__t").alias("t"), F.col("line_id").alias("id"), F.col("timestamp").alias("ts"))
    is_start = ~F.col("__has_prev") | (F.col("__t") - F.col("__prev_t") >= F.lit(gap_seconds))
    marked = with_prev.withColumn("__start", F.when(is_start, start_key))

    in_bucket = (
        Window.partitionBy("cpe_id", "__day").orderBy("__t", "line_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = marked.withColumn("__start_in", F.max("__start").over(in_bucket))
    per_bucket = marked.groupBy("cpe_id", "__day").agg(F.max("__start").alias("__bucket_start"))
    earlier = Window.partitionBy("cpe_id").orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("cpe_id", "__day", F.max("__bucket_start").over(earlier).alias("__carry"))
    sessions = filled.join(carry, ["cpe_id", "__day"], "inner").withColumn(
        "__session", F.coalesce(F.col("__start_in"), F.col("__carry"))
    )
    return sessions.groupBy("cpe_id", "__session").agg(
        F.max_by(F.col("timestamp"), F.struct("__t", "line_id")).alias("session_end"),
        F.count(F.lit(1)).alias("reports"),
    ).select("cpe_id", F.col("__session.ts").alias("session_start"), "session_end", "reports")


def append_error_json(errors: DataFrame, folder: str) -> None:
    """Append error records as JSON-lines files; files already there are not touched."""
    write_json(errors, folder, mode="append")


def read_error_json(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of error-record JSON lines with the declared output schema."""
    return read_json(spark, folder, ERROR_SCHEMA)


# ------------------------------------------------------------------- table bindings


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_lines")


def run_log_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select_requests(_lines(spark, tables_dir))


def run_log_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return error_records(_lines(spark, tables_dir))


def run_log_errors_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raises ``ValueError`` if any marker line's URL does not fit the error pattern."""
    return strict_error_records(_lines(spark, tables_dir))


def run_log_errors_json_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the error records to a fresh JSON-lines folder and read the folder back."""
    folder = new_folder(spark, "log-errors-json")
    append_error_json(error_records(_lines(spark, tables_dir)), folder)
    return read_error_json(spark, folder)


def run_log_line_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_outcomes(_lines(spark, tables_dir))


def run_device_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return device_error_summary(error_records(_lines(spark, tables_dir)))


def run_daily_error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_error_counts(error_records(_lines(spark, tables_dir)))


def run_log_error_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return error_code_counts(error_records(_lines(spark, tables_dir)))


def run_log_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arrivals(_lines(spark, tables_dir))


def run_device_error_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return device_error_sessions(_lines(spark, tables_dir))


def run_top_error_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_error_devices(error_records(_lines(spark, tables_dir)))


def run_approx_daily_active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_active_devices(error_records(_lines(spark, tables_dir)))


# ------------------------------------------------------------- the same in plain SQL

_TOKENS_SQL = r"""
tok AS (
  SELECT message AS line, string_split_regex(message, '[ \t\n\x0B\f\r]+') AS t FROM log_lines),
req AS (
  SELECT
    left(strftime(TRY_CAST(t[2] || ' ' || t[3] AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S.%f'), 22) || 'Z'
      AS timestamp,
    t[13] AS message
  FROM tok WHERE len(t) >= 13 AND contains(t[13], 'omwssu'))
"""

_ERRORS_SQL = r"""
err AS (
  SELECT timestamp,
         regexp_extract(message, '(.*?/errors)/(.*?)/(.*?)/(\d+/\d+)', 2) AS cpe_id,
         regexp_extract(message, '(.*?/errors)/(.*?)/(.*?)/(\d+/\d+)', 1) AS fqdn,
         regexp_extract(message, '(.*?/errors)/(.*?)/(.*?)/(\d+/\d+)', 3) AS action,
         TRY_CAST(replace(regexp_extract(message, '(.*?/errors)/(.*?)/(.*?)/(\d+/\d+)', 4), '/', '.')
                  AS FLOAT) AS error_code,
         message
  FROM req WHERE regexp_matches(message, '(.*?/errors)/(.*?)/(.*?)/(\d+/\d+)'))
"""

LOG_REQUESTS_SQL = f"WITH {_TOKENS_SQL} SELECT * FROM req"

LOG_ERRORS_SQL = f"WITH {_TOKENS_SQL}, {_ERRORS_SQL} SELECT * FROM err"

LOG_ERRORS_JSON_APPEND_SQL = LOG_ERRORS_SQL

LOG_LINE_OUTCOMES_SQL = rf"""
WITH tok AS (
  SELECT message, string_split_regex(message, '[ \t\n\x0B\f\r]+') AS t FROM log_lines),
o AS (
  SELECT CASE WHEN message IS NULL THEN 'unreadable'
              WHEN len(t) < 13 THEN 'short'
              WHEN NOT contains(t[13], 'omwssu') THEN 'other_host'
              WHEN NOT regexp_matches(t[13], '(.*?/errors)/(.*?)/(.*?)/(\d+/\d+)') THEN 'unparsed'
              ELSE 'error_record' END AS outcome
  FROM tok),
k(outcome) AS (VALUES ('unreadable'), ('short'), ('other_host'), ('unparsed'), ('error_record'))
SELECT k.outcome, COUNT(o.outcome)::BIGINT AS lines FROM k LEFT JOIN o ON k.outcome = o.outcome
GROUP BY k.outcome
"""

DEVICE_ERROR_SUMMARY_SQL = f"""
WITH {_TOKENS_SQL}, {_ERRORS_SQL}
SELECT cpe_id, COUNT(*)::BIGINT AS error_reports, COUNT(DISTINCT action)::BIGINT AS distinct_actions,
       MIN(timestamp) AS first_timestamp, MAX(timestamp) AS last_timestamp
FROM err GROUP BY cpe_id
"""

DAILY_ERROR_COUNTS_SQL = f"""
WITH {_TOKENS_SQL}, {_ERRORS_SQL}
SELECT TRY_CAST(left(timestamp, 10) AS DATE) AS day, action, COUNT(*)::BIGINT AS error_reports,
       COUNT(DISTINCT cpe_id)::BIGINT AS devices
FROM err GROUP BY 1, 2
"""

TOP_ERROR_DEVICES_SQL = f"""
WITH {_TOKENS_SQL}, {_ERRORS_SQL},
c AS (SELECT cpe_id, COUNT(*)::BIGINT AS error_reports FROM err GROUP BY cpe_id),
r AS (SELECT *, DENSE_RANK() OVER (ORDER BY error_reports DESC)::INTEGER AS report_rank FROM c)
SELECT * FROM r WHERE report_rank <= 10
"""

LOG_ERROR_CODES_SQL = f"""
WITH {_TOKENS_SQL}, {_ERRORS_SQL}
SELECT action, error_code, COUNT(*)::BIGINT AS error_reports, COUNT(DISTINCT cpe_id)::BIGINT AS devices
FROM err GROUP BY action, error_code
"""

LOG_LATE_ARRIVALS_SQL = r"""
WITH tok AS (
  SELECT arrived_at, string_split_regex(message, '[ \t\n\x0B\f\r]+') AS t FROM log_lines),
d AS (
  SELECT CAST(arrived_at AS DATE) AS arrival_day,
         (epoch_us(CAST(arrived_at AS TIMESTAMP)) - epoch_us(TRY_CAST(t[2] || ' ' || t[3] AS TIMESTAMP)))
           / 1e6 AS delay
  FROM tok)
SELECT arrival_day, COUNT(*)::BIGINT AS lines, COUNT(*) FILTER (WHERE delay > 86400)::BIGINT AS late_lines,
       MAX(delay) AS max_delay_seconds
FROM d WHERE delay IS NOT NULL GROUP BY arrival_day
"""

DEVICE_ERROR_SESSIONS_SQL = r"""
WITH tok AS (
  SELECT line_id, string_split_regex(message, '[ \t\n\x0B\f\r]+') AS t FROM log_lines),
req AS (
  SELECT line_id,
    left(strftime(TRY_CAST(t[2] || ' ' || t[3] AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S.%f'), 22) || 'Z' AS ts,
    t[13] AS url
  FROM tok WHERE len(t) >= 13 AND contains(t[13], 'omwssu')),
err AS (
  SELECT line_id, ts, regexp_extract(url, '(.*?/errors)/(.*?)/(.*?)/(\d+/\d+)', 2) AS cpe_id
  FROM req WHERE regexp_matches(url, '(.*?/errors)/(.*?)/(.*?)/(\d+/\d+)') AND ts IS NOT NULL),
timed AS (
  SELECT *, epoch(CAST(replace(left(ts, 19), 'T', ' ') AS TIMESTAMP)) + CAST(substr(ts, 21, 2) AS INT) / 100.0
            AS secs FROM err),
gaps AS (
  SELECT *, secs - LAG(secs) OVER (PARTITION BY cpe_id ORDER BY secs, line_id) AS gap FROM timed),
numbered AS (
  SELECT *, SUM(CASE WHEN gap IS NULL OR gap >= 3600 THEN 1 ELSE 0 END)
              OVER (PARTITION BY cpe_id ORDER BY secs, line_id ROWS UNBOUNDED PRECEDING) AS session FROM gaps)
SELECT cpe_id, arg_min(ts, (secs, line_id)) AS session_start, arg_max(ts, (secs, line_id)) AS session_end,
       COUNT(*)::BIGINT AS reports
FROM numbered GROUP BY cpe_id, session
"""
