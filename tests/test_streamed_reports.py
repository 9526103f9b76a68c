"""Streamed counts and alerts do not depend on how files are dealt into batches. Made-up log lines."""

import datetime as dt
import json
import os
import random

import pytest

from tessera.plans.logs import error_records
from tessera.streaming import error_alerts, error_days
from tests.test_device_jobs import log_line


def made_up_files():
    dice, start = random.Random(4), dt.datetime(2021, 6, 1)
    files = []
    for i in range(6):
        lines = [log_line(f"d{dice.randrange(2)}", start + dt.timedelta(hours=12 * i + dice.choice([0, 0, 1, -30, -60]), minutes=dice.randrange(60))) for _ in range(25)]
        files.append([None, *lines, *lines[:5]])
    return files


def write(folder, i, lines):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{i}.json", "w") as f:
        f.writelines(json.dumps({"file_name": f"f{i}", "arrived_micros": i, "message": line}) + "\n" for line in lines)


@pytest.mark.parametrize("kind", ["counts", "alerts"])
def test_batches_and_restarts_change_nothing(spark, workdir, kind):
    def start(lines, output, checkpoint):
        if kind == "counts":
            return error_days.start_daily_counts(lines, output, checkpoint)
        return error_alerts.start_alerts(error_records(lines), output, checkpoint)

    read = error_days.read_daily_counts if kind == "counts" else error_alerts.read_alerts
    results = []
    for name, groups in (("single", [[0], [1], [2], [3], [4], [5]]), ("all", [range(6)]), ("uneven", [[0, 1, 2, 3], [4, 5], []])):
        folder = f"{workdir}/{name}"
        for group in groups:
            for i in group:
                write(f"{folder}/landing", i, made_up_files()[i])
            start(error_days.landing_stream(spark, f"{folder}/landing"), f"{folder}/output", f"{folder}/checkpoint").awaitTermination()
        results.append(sorted(map(tuple, read(spark, f"{folder}/output").collect())))
    assert results[0] and results[0] == results[1] == results[2]
    if kind == "counts":
        assert sum(row[2] + row[3] for row in results[0]) == 6 * 30 and any(row[3] for row in results[0])
    else:
        assert len(set(results[0])) == len(results[0])
