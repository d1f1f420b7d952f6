"""Rate histories of workers who stay logged in for weeks: every row is there, in little room."""

from __future__ import annotations

import dataclasses
import datetime
import json
import os

import pytest

from pickpulse import schema as S
from pickpulse.operators import activity
from pickpulse.sinks.tables import read_batches, write_spans

DAY = 86_400_000 // S.LIVE_INTERVAL_MS
FIRST = 119_000_000
LAST = FIRST + 10 * DAY
# made up for the test: one worker picks once, another's login ends the log ten days later
EVENTS = [("7", "LoggedIn", FIRST), ("7", "PickConfirm", FIRST), ("8", "LoggedIn", LAST)]


def _size(folder) -> int:
    return sum(os.path.getsize(os.path.join(path, f)) for path, _, files in os.walk(folder)
               for f in files if f.endswith(".parquet"))


def test_spans_become_one_row_per_batch_by_date(spark, tmp_path):
    spans = spark.createDataFrame([("a", 3, 2 * DAY + 1), ("b", DAY, DAY)], "user_id string, batch_id bigint, end_batch bigint")
    write_spans(spans, str(tmp_path / "run=0"), S.LIVE_INTERVAL_MS)
    (tmp_path / "run=0" / "_SUCCESS").touch()
    found = read_batches(spark, str(tmp_path))
    assert sorted((r["user_id"], r["batch_id"]) for r in found.collect()) == [
        *(("a", b) for b in range(3, 2 * DAY + 2)), ("b", DAY)]
    epoch = datetime.date(1970, 1, 1)
    assert all((r["batch_date"] - epoch).days == r["batch_id"] // DAY for r in found.collect())


MESSAGES = "topic string, kafka_partition int, kafka_offset bigint, value binary, arrival_ts timestamp"


def test_logout_lookup_reads_a_long_log_once(spark):
    # made up for the test: two shifts, and an event after the last logout
    log = [("LoggedIn", 1), ("PickConfirm", 2), ("LoggedOut", 2), ("PickConfirm", 4), ("LoggedOut", 6), ("LoggedIn", 7)]
    events = spark.createDataFrame([("7", kind, b * 10, b) for kind, b in log],
                                   "user_id string, event_type string, time_stamp bigint, batch_id bigint")
    found = activity.logout_event_lookup(events)
    assert sorted((r["logout_batch"], r["batch_id"], r["event_type"]) for r in found.collect()) == [
        (2, 1, "LoggedIn"), (2, 2, "LoggedOut"), (2, 2, "PickConfirm"), (6, 4, "PickConfirm"), (6, 6, "LoggedOut")]
    # a frame up to the partition's end is computed anew for every row
    assert "unboundedfollowing" not in found._jdf.queryExecution().optimizedPlan().toString().lower()
