"""The continuous log job: restart without loss or repeats, nothing added on rerun."""

import json
import os

from tessera.streaming.log_errors import read_error_output, run_until_caught_up

# Made-up access-log lines with invented hosts and device ids, for the test only.
LINE = ("edge1.cdn 2019-08-27 10:19:{s:02d} 0.001 192.0.2.1 15192 external g.nl - - - GET "
        "http://omwssu.example.com/errors/BOX-{d}/reboot/{s}/2 1.1")


def _land(folder, name, records):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
        for rec in records:
            out.write(rec + "\n")


def test_restart_and_rerun(spark, workdir):
    landing, output, checkpoint = f"{workdir}/landing", f"{workdir}/out", f"{workdir}/cp"
    first = [json.dumps({"message": LINE.format(s=i, d=1)}) for i in range(5)]
    first.append('{"message": "unterminated')  # a broken record reads as NULL
    first.append(first[0])  # a repeated delivery is kept
    _land(landing, "a.json", first)
    run_until_caught_up(spark, landing, output, checkpoint)
    assert read_error_output(spark, output).count() == 6

    _land(landing, "b.json", [json.dumps({"message": LINE.format(s=i, d=2)}) for i in range(3)])
    run_until_caught_up(spark, landing, output, checkpoint)
    rows = read_error_output(spark, output).collect()
    assert len(rows) == 9
    assert sorted(r.cpe_id for r in rows) == ["BOX-1"] * 6 + ["BOX-2"] * 3

    run_until_caught_up(spark, landing, output, checkpoint)
    assert read_error_output(spark, output).count() == 9


def test_strict_stream_fails_and_commits_nothing(spark, workdir):
    landing, output, checkpoint = f"{workdir}/landing", f"{workdir}/out", f"{workdir}/cp"
    bad = LINE.format(s=1, d=1).replace("/errors/BOX-1/reboot/1/2", "/status/ok")
    _land(landing, "a.json", [json.dumps({"message": LINE.format(s=2, d=1)}), json.dumps({"message": bad})])
    try:
        run_until_caught_up(spark, landing, output, checkpoint, on_error="fail")
        raised = False
    except Exception:
        raised = True
    assert raised
    assert not os.path.exists(output) or read_error_output(spark, output).count() == 0


def test_continuous_trigger_picks_up_new_files(spark, workdir):
    from tessera.streaming.log_errors import start_error_stream

    landing, output, checkpoint = f"{workdir}/landing", f"{workdir}/out", f"{workdir}/cp"
    _land(landing, "a.json", [json.dumps({"message": LINE.format(s=i, d=7)}) for i in range(2)])
    query = start_error_stream(spark, landing, output, checkpoint, processing_time="1 second")
    try:
        query.processAllAvailable()
        assert read_error_output(spark, output).count() == 2
        _land(landing, "b.json", [json.dumps({"message": LINE.format(s=9, d=8)})])
        query.processAllAvailable()
        assert sorted(r.cpe_id for r in read_error_output(spark, output).collect()) == ["BOX-7", "BOX-7", "BOX-8"]
    finally:
        query.stop()
