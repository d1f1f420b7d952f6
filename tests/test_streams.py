"""The streaming jobs give the same tables as a replay of the same messages."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root, rows_of
from pickpulse import schema as S
from pickpulse.functions.events import valid_events
from pickpulse.functions.json import payload_text
from pickpulse.operators import live_state
from pickpulse.plans import streams
from pickpulse.sources.messages import batch_of, epoch_millis, subscribe


def _replayed_events(spark, data_dir, table, value, time_col, interval, topic=None):
    raw = spark.read.parquet(os.path.join(data_dir, f"{table}.parquet"))
    if topic:
        raw = subscribe(raw, topic)
    msgs = raw.select(payload_text(F.col(value)).alias("_text"),
                      batch_of(epoch_millis(F.col(time_col)), interval).alias("batch_id"))
    clock = msgs.agg(F.max("batch_id")).first()[0]
    return valid_events(msgs, "_text"), clock


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def test_live_stream_equals_replay(spark, folder):
    events, clock = _replayed_events(spark, folder, "topic_messages", "value", "arrival_ts",
                                     S.LIVE_INTERVAL_MS, S.PICK_TOPIC)
    expected = live_state.current_rates(events, last=clock)
    assert_same_rows(rows_of(streams.pick_rate_live_stream(spark, folder)), rows_of(expected))


def test_live_history_stream_equals_replay(spark, folder):
    events, clock = _replayed_events(spark, folder, "topic_messages", "value", "arrival_ts",
                                     S.LIVE_INTERVAL_MS, S.PICK_TOPIC)
    expected = live_state.rate_history(events, last=clock).select(
        "uid", "user_id", "batch_id", "pick_rate", "time_stamp")
    assert_same_rows(rows_of(streams.rate_history_stream(spark, folder)), rows_of(expected))


def test_sharded_stream_equals_replay(spark, folder):
    events, clock = _replayed_events(spark, folder, "shard_records", "data",
                                     "approx_arrival_ts", S.SHARDED_INTERVAL_MS)
    expected = live_state.current_rates(events, S.SHARDED_INTERVAL_MS, last=clock)
    assert_same_rows(rows_of(streams.pick_rate_sharded_stream(spark, folder)), rows_of(expected))


def test_sharded_history_stream_equals_replay(spark, folder):
    events, clock = _replayed_events(spark, folder, "shard_records", "data",
                                     "approx_arrival_ts", S.SHARDED_INTERVAL_MS)
    expected = live_state.rate_history(events, S.SHARDED_INTERVAL_MS, last=clock).select(
        "uid", "user_id", "batch_id", "pick_rate", "time_stamp")
    found = streams.sharded_rate_history_stream(spark, folder)
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_session_stream_equals_replay(spark, folder):
    from pickpulse.operators import earlier_state
    events, clock = _replayed_events(spark, folder, "topic_messages", "value", "arrival_ts",
                                     S.EARLIER_INTERVAL_MS, S.EARLIER_TOPIC)
    expected = earlier_state.user_rates_as_of(events, clock, S.EARLIER_INTERVAL_MS)
    assert_same_rows(rows_of(streams.session_rate_job(spark, folder)), rows_of(expected))
