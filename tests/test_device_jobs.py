"""Device jobs against plain restatements, on made-up log lines and report counts."""

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from tessera.plans import devices

LINES = "line_id long, file_name string, arrived_at timestamp, message string"


def log_line(device, moment):
    """A made-up access-log line that reports an error."""
    return f"x {moment:%Y-%m-%d} {moment:%H:%M:%S}.{moment.microsecond // 10000:02d} " + "y " * 9 + f"http://omwssu.z3.example.net/errors/{device}/boot/1/10"


def made_up_lines(spark, reports):
    return spark.createDataFrame([(i, "f", None, log_line(*report)) for i, report in enumerate(reports)], LINES)


def test_peaks_equal_counting_at_every_moment(spark):
    dice, start = random.Random(3), dt.datetime(2020, 2, 28, 22)
    reports = [(f"d{dice.randrange(6)}", start + dt.timedelta(minutes=10 * dice.randrange(400))) for _ in range(150)]
    reports += reports[:20] + [("steady", start + dt.timedelta(minutes=30 * i)) for i in range(110)]  # repeats, and one without a break
    hour = dt.timedelta(hours=1)
    moments = {m for _, m in reports} | {m + hour for _, m in reports}
    moments |= {dt.datetime.combine(m.date(), dt.time()) for m in moments}
    want = {}
    for moment in sorted(moments):
        n = len({device for device, m in reports if m <= moment < m + hour})
        if n > want.get(moment.date(), (0,))[0]:
            want[moment.date()] = (n, f"{moment:%Y-%m-%dT%H:%M:%S}.00Z")
    got = {row.day: (row.peak_devices, row.peak_at) for row in devices.error_peaks(made_up_lines(spark, reports)).collect()}
    assert got == want
    assert devices.error_peaks(made_up_lines(spark, reports[:1]).limit(0)).collect() == []


def cheapest(own, everyone):
    """The lowest cost of any division, trying every border."""
    def cost(a, b):
        k, m = own[a:b].sum(), everyone[a:b].sum()
        return -sum(x * math.log(x / m) for x in (k, m - k) if x)

    best = [0.0]
    for end in range(1, len(own) + 1):
        best.append(min(best[a] + cost(a, end) + (math.log(len(own)) if a else 0) for a in range(end)))
    return best[-1], lambda runs: sum(cost(a, b) for a, b in zip(runs, [*runs[1:], len(own)])) + math.log(len(own)) * (len(runs) - 1)


@pytest.mark.parametrize("seed", range(8))
def test_runs_cost_least(seed):
    dice = np.random.default_rng(seed)
    share = np.repeat(dice.choice([0, 0.02, 0.2, 0.6], 6), 12)
    everyone = dice.integers(1, 40, 72)
    own = dice.binomial(everyone, share)
    least, cost = cheapest(own, everyone)
    assert cost(devices.best_runs(own, everyone)) == pytest.approx(least, abs=1e-9)


def test_rate_change_is_found_and_steady_devices_have_none(spark):
    day = dt.date(2021, 3, 1)
    rows = [(name, f"{day + dt.timedelta(days=i)}T10:00:00.00Z") for i in range(40) for name, n in (("steady", 5), ("broken", 20 if i >= 25 else 1), ("other", 10)) for _ in range(n)]
    got = devices.rate_changes(spark.createDataFrame([*rows, ("no time", None)], "cpe_id string, timestamp string")).collect()
    broken = [row for row in got if row.cpe_id == "broken"]
    assert [row.day for row in broken] == [day + dt.timedelta(days=25)]
    assert broken[0].share_before == pytest.approx(1 / 16) and broken[0].share_after == pytest.approx(20 / 35)


def test_activity_is_merged_from_stored_days(spark, workdir):
    dice, seen = random.Random(5), defaultdict(set)
    rows = []
    for i in range(40):
        for _ in range(300):
            name = f"d{dice.randrange(4000)}"
            seen[i].add(name)
            rows.append((name, f"{dt.date(2021, 5, 1) + dt.timedelta(days=i)}T10:00:00.00Z"))
    store = f"{workdir}/activity"
    for part in (rows[:7000], rows[7000:], rows[3000:5000]):  # the last ones again
        devices.add_activity(spark.createDataFrame(part, "cpe_id string, timestamp string"), store)
    got = {row.day: row for row in devices.recent_devices(spark, store).collect()}
    assert len(got) == 40
    for i in range(40):
        row = got[dt.date(2021, 5, 1) + dt.timedelta(days=i)]
        for n, found in ((7, row.devices_7_days), (30, row.devices_30_days)):
            exact = len(set().union(*(seen[k] for k in range(max(0, i - n + 1), i + 1))))
            assert abs(found - exact) <= 0.05 * exact
    exact = len(set().union(*(seen[k] for k in range(3, 20))))
    assert abs(devices.devices_in_period(spark, store, "2021-05-04", "2021-05-20") - exact) <= 0.05 * exact
