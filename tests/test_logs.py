"""Log ETL: SQL comparison on the tables and hand-worked lines."""

import pytest
from pyspark.sql import functions as F

from tessera.plans import logs
from tests.conftest import assert_matches_sql, assert_rows_match

CASES = [
    ("log_requests", logs.run_log_requests, logs.LOG_REQUESTS_SQL),
    ("log_errors", logs.run_log_errors, logs.LOG_ERRORS_SQL),
    ("log_errors_json_append", logs.run_log_errors_json_append, logs.LOG_ERRORS_JSON_APPEND_SQL),
    ("log_line_outcomes", logs.run_log_line_outcomes, logs.LOG_LINE_OUTCOMES_SQL),
    ("device_error_summary", logs.run_device_error_summary, logs.DEVICE_ERROR_SUMMARY_SQL),
    ("daily_error_counts", logs.run_daily_error_counts, logs.DAILY_ERROR_COUNTS_SQL),
    ("top_error_devices", logs.run_top_error_devices, logs.TOP_ERROR_DEVICES_SQL),
    ("log_error_codes", logs.run_log_error_codes, logs.LOG_ERROR_CODES_SQL),
    ("log_late_arrivals", logs.run_log_late_arrivals, logs.LOG_LATE_ARRIVALS_SQL),
    ("device_error_sessions", logs.run_device_error_sessions, logs.DEVICE_ERROR_SESSIONS_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck, tables_dir, name, run, sql):
    assert_matches_sql(run(spark, tables_dir), duck, sql)


# Made-up access-log lines with invented hosts and device ids, for the test only.
GOOD = ("edge1.cdn  2019-08-27  10:19:36  0.001  192.0.2.1  15192  external g.nl  -  -  -  GET  "
        "http://omwssu.example.com/errors/BOX-1/devupdate/0/5/note  1.1")
OTHER_HOST = GOOD.replace("omwssu", "cdn")
SHIFTED = "   " + GOOD  # leading blanks shift every token by one
SHORT = "edge1.cdn 2019-08-27 10:19:36"
FRACTION = GOOD.replace("10:19:36", "10:19:36.987654").replace("0/5/note", "1/10")
MULTI_ACTION = GOOD.replace("devupdate/0/5", "config/push/3/7")
BAD_URL = GOOD.replace("/errors/BOX-1/devupdate/0/5/note", "/status/ok")


def _lines(spark, messages):
    return spark.createDataFrame([(m,) for m in messages], "message string")


def test_sample_lines(spark):
    got = [tuple(r) for r in logs.error_records(_lines(spark, [GOOD, OTHER_HOST, None, GOOD])).collect()]
    url = "http://omwssu.example.com/errors/BOX-1/devupdate/0/5/note"
    row = ("2019-08-27T10:19:36.00Z", "BOX-1", "http://omwssu.example.com/errors", "devupdate", 0.5, url)
    assert_rows_match(got, [row, row], rel=1e-6)


def test_fraction_code_and_multi_segment_action(spark):
    got = {r.message: r for r in logs.error_records(_lines(spark, [FRACTION, MULTI_ACTION])).collect()}
    frac = next(r for r in got.values() if r.action == "devupdate")
    assert frac.timestamp == "2019-08-27T10:19:36.98Z"
    assert frac.error_code == pytest.approx(1.1, rel=1e-6)
    multi = next(r for r in got.values() if r.action != "devupdate")
    assert multi.action == "config/push" and multi.error_code == pytest.approx(3.7, rel=1e-6)


def test_shifted_and_short_lines(spark):
    lines = _lines(spark, [SHIFTED, SHORT, None, OTHER_HOST, BAD_URL, GOOD])
    outcomes = {r.outcome: r.lines for r in logs.line_outcomes(lines).collect()}
    # The shifted line's token 12 is the method, not the URL.
    assert outcomes == {"unreadable": 1, "short": 1, "other_host": 2, "unparsed": 1, "error_record": 1}
    assert logs.select_requests(lines).count() == 2


def test_strict_parse_fails_on_bad_url(spark):
    lines = _lines(spark, [GOOD, BAD_URL])
    with pytest.raises(Exception) as info:
        logs.error_records(lines, on_error="fail").collect()
    assert "does not fit" in str(info.value)
    assert logs.error_records(_lines(spark, [GOOD, SHORT, None]), on_error="fail").count() == 1


def test_json_append_twice_doubles(spark, workdir):
    lines = _lines(spark, [GOOD, FRACTION, OTHER_HOST])
    folder = f"{workdir}/errors"
    logs.append_error_json(logs.error_records(lines), folder)
    first = sorted(tuple(r) for r in logs.read_error_json(spark, folder).collect())
    logs.append_error_json(logs.error_records(lines), folder)
    second = sorted(tuple(r) for r in logs.read_error_json(spark, folder).collect())
    assert len(first) == 2 and second == sorted(first + first)
    assert sorted(r[4] for r in first) == [pytest.approx(0.5), pytest.approx(1.1)]


def test_approx_devices_within_error(spark, tables_dir):
    errors = logs.run_log_errors(spark, tables_dir)
    truth = {r.day: r.n for r in logs._report_day(errors).groupBy("day")
             .agg(F.count_distinct("cpe_id").alias("n")).collect()}
    approx = {r.day: r.devices_estimate
              for r in logs.run_approx_daily_active_devices(spark, tables_dir).collect()}
    assert set(approx) == set(truth)
    for day, n in truth.items():
        assert abs(approx[day] - n) <= (1 if n < 20 else 0.05 * n)


def test_sessions_cross_midnight_and_split_on_gaps(spark):
    # Made-up report times of two invented devices.
    times = [("BOX-1", "2019-08-27 23:30:00"), ("BOX-1", "2019-08-28 00:10:00"), ("BOX-1", "2019-08-28 00:59:59.99"),
             ("BOX-1", "2019-08-28 02:00:00"), ("BOX-1", "2019-08-28 02:00:00"), ("BOX-2", "2019-08-28 00:00:00"),
             ("BOX-2", "2019-08-28 01:00:00")]
    rows = []
    for i, (device, moment) in enumerate(times):
        day, clock = moment.split(" ")
        line = (f"edge1.cdn {day} {clock} 0.001 192.0.2.1 15192 external g.nl - - - GET "
                f"http://omwssu.example.com/errors/{device}/reboot/1/2 1.1")
        rows.append((i, line))
    lines = spark.createDataFrame(rows, "line_id long, message string")
    got = sorted(tuple(r) for r in logs.device_error_sessions(lines).collect())
    assert got == [
        ("BOX-1", "2019-08-27T23:30:00.00Z", "2019-08-28T00:59:59.99Z", 3),
        ("BOX-1", "2019-08-28T02:00:00.00Z", "2019-08-28T02:00:00.00Z", 2),
        ("BOX-2", "2019-08-28T00:00:00.00Z", "2019-08-28T00:00:00.00Z", 1),
        ("BOX-2", "2019-08-28T01:00:00.00Z", "2019-08-28T01:00:00.00Z", 1),
    ]


def test_time_results_do_not_depend_on_session_zone(spark, tables_dir):
    utc = {n: sorted(map(tuple, f(spark, tables_dir).collect()), key=repr)
           for n, f in [("late", logs.run_log_late_arrivals), ("sessions", logs.run_device_error_sessions),
                        ("errors", logs.run_log_errors)]}
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        for n, f in [("late", logs.run_log_late_arrivals), ("sessions", logs.run_device_error_sessions),
                     ("errors", logs.run_log_errors)]:
            assert sorted(map(tuple, f(spark, tables_dir).collect()), key=repr) == utc[n], n
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_strict_records_raise_before_any_row(spark, tables_dir):
    with pytest.raises(ValueError, match="does not fit"):
        logs.run_log_errors_strict(spark, tables_dir).take(1)
    assert logs.strict_error_records(_lines(spark, [GOOD, SHORT, None])).count() == 1


def test_times_keep_hours_that_the_zone_skips(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        times = spark.sql("SELECT timestamp_ntz'2019-03-10 02:30:00' AS t UNION ALL SELECT timestamp_ntz'2019-03-10 02:30:00.5'")
        got = sorted(r.t for r in times.select(logs.timestamp_text(F.col("t")).alias("t")).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["2019-03-10T02:30:00.00Z", "2019-03-10T02:30:00.50Z"]
