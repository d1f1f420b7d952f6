"""Operator edge cases on small rows built by the tests."""

from __future__ import annotations

import datetime
import json
import math

import pytest
from pyspark.sql import functions as F

from pickpulse import schema as S
from pickpulse.functions.events import rejected_messages, valid_events, with_event_fields
from pickpulse.functions.rates import live_rate, session_rate
from pickpulse.functions.tokens import tokens
from pickpulse.operators import activity, jsondocs, live_state, words
from pickpulse.plans import streams
from pickpulse.sources.messages import union_shards


def test_rates(spark):
    df = spark.createDataFrame([(3, 0, 120000), (0, 0, 0), (3, 0, -1), (3, 0, 0)],
                               "c long, login long, now long")
    out = df.select(live_rate(F.col("c"), F.col("login"), F.col("now")).alias("live"),
                    session_rate(F.col("c"), F.col("login"), F.col("now")).alias("session"))
    rows = out.collect()
    assert rows[0].live == 1.5 and rows[0].session == 1.5
    assert rows[1].session == 0.0
    assert rows[2].live == 0.0 and rows[2].session == 0.0
    assert math.isinf(rows[3].live) and math.isinf(rows[3].session)


def _messages(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")


GOOD = '{"timeStamp": 1422769200000, "userId": 1000, "eventType": "LoggedIn"}'


def test_parse_rejects_with_first_failed_reason(spark):
    # Deliberately broken messages, made up for the test.
    texts = [
        GOOD,
        '{"timeStamp": 1422769200000, "userId": "1000", "eventType": "Lo',
        "",
        "null",
        "[1, 2]",
        GOOD + " " + GOOD,
        '{"userId": "1000", "eventType": "LoggedIn"}',
        '{"timeStamp": 1.5, "userId": "1000", "eventType": "LoggedIn"}',
        '{"timeStamp": 1, "eventType": "LoggedIn"}',
        '{"timeStamp": 1, "userId": 1.5, "eventType": "LoggedIn"}',
        '{"timeStamp": 1, "userId": "7", "eventType": 3}',
        '{"timeStamp": 1, "userId": "7", "EventType": "LoggedIn"}',
    ]
    got = dict(rejected_messages(_messages(spark, texts), "text").select("id", "reason").collect())
    assert 0 not in got
    assert [got[i] for i in range(1, 12)] == [
        S.NOT_ONE_OBJECT, S.NOT_ONE_OBJECT, S.NOT_ONE_OBJECT, S.NOT_ONE_OBJECT, S.NOT_ONE_OBJECT,
        S.MISSING_TIMESTAMP, S.MISSING_TIMESTAMP, S.MISSING_USER, S.MISSING_USER,
        S.MISSING_EVENT_TYPE, S.MISSING_EVENT_TYPE,
    ]


def test_parse_fail_mode_raises(spark):
    # A truncated message, made up for the test.
    df = _messages(spark, [GOOD, '{"timeStamp": 1'])
    with pytest.raises(Exception, match="unusable message"):
        valid_events(df, "text", on_error="fail").collect()


def test_parse_keeps_events_with_bad_optional_fields(spark):
    texts = [
        '{"timeStamp": 5, "userId": 42, "eventType": "loggedin", "quantity": "2", '
        '"sessionId": 34133, "lot": "", "toteId": 3232423, "partitionerKey": 99999999999, '
        '"topicName": "x", "payload": "{}"}',
    ]
    row = valid_events(_messages(spark, texts), "text").first()
    assert row.user_id == "42" and row.quantity is None and row.session_id == "34133"
    assert row.lot == "" and row.tote_id == "3232423" and row.partitioner_key is None
    assert row.event_type == "loggedin"
    cells = live_state.batch_cells(
        valid_events(_messages(spark, texts), "text").withColumn("batch_id", F.lit(1)))
    assert cells.count() == 0


def test_parse_reads_the_sample_message(spark):
    sample = ('{"topicName":"page_visits","payload":"{}","eventType":"LoggedIn",'
              '"timeStamp":1422769200000,"userId":1000,"partitionerKey":1000,"sessionId":34133,'
              '"item":2,"orderId":2,"toteId":3232423,"quantity":2,"fromLocation":"AC-3"}')
    row = with_event_fields(_messages(spark, [sample]), "text").first()
    assert row.reason is None
    assert (row.user_id, row.item, row.order_id, row.quantity, row.partitioner_key) == \
        ("1000", "2", "2", 2, 1000)


def test_drop_logged_out_keeps_all_without_logouts(spark):
    rates = spark.createDataFrame([("a", "1", 1.0, 1), ("b", None, 2.0, 2)],
                                  "uid string, user_id string, pick_rate double, time_stamp long")
    events = spark.createDataFrame([("1", "PickConfirm")], "user_id string, event_type string")
    assert activity.drop_logged_out(rates, events).count() == 2
    gone = spark.createDataFrame([("1", "LoggedOut")], "user_id string, event_type string")
    assert [r.uid for r in activity.drop_logged_out(rates, gone).collect()] == ["b"]


def test_union_keeps_duplicates(spark):
    one = spark.createDataFrame([("s1", "1", b"x")], "shard_id string, seq string, data binary")
    two = spark.createDataFrame([("s2", "1", b"x")], "shard_id string, seq string, data binary")
    assert union_shards([one, two]).count() == 2


def test_tokens(spark):
    df = spark.createDataFrame([(" a  b  ",), ("  ",), ("",), ("a\tb,c",)], "line string")
    got = [r.t for r in df.select(tokens(F.col("line")).alias("t")).collect()]
    assert got == [["", "a", "", "b"], [], [""], ["a\tb,c"]]
    commas = [r.t for r in df.select(tokens(F.col("line"), ",").alias("t")).collect()]
    assert commas[3] == ["a\tb", "c"]


def test_word_and_char_counts(spark):
    lines = spark.createDataFrame([("ab ab ab bc bc c",)], "line string")
    assert dict(words.word_counts(lines).collect()) == {"ab": 3, "bc": 2, "c": 1}
    assert dict(words.frequent_words(lines, 2).collect()) == {"ab": 3, "bc": 2}
    assert dict(words.char_counts(lines, 2).collect()) == {"a": 1, "b": 2, "c": 1}


def test_sliding_windows_hold_each_line_in_every_window(spark):
    t = datetime.datetime(2026, 11, 3, 10, 0, 1)
    lines = spark.createDataFrame([(t, "tote")], "written_at timestamp, line string")
    out = words.sliding_word_counts(lines, "written_at").collect()
    assert len(out) == 300 and all(r["count"] == 1 for r in out)
    assert all(r.window_start <= t < r.window_end for r in out)


def test_sliding_stream_shuffles_its_stored_counts_once(spark, tmp_path):
    t = datetime.datetime(2026, 11, 3, 10, 0, 1)
    lines = spark.createDataFrame([(t, "tote bin"), (t, "tote")], "written_at timestamp, line string")
    lines.write.parquet(str(tmp_path / "text_lines.parquet"))
    found = streams.sliding_word_counts(spark, str(tmp_path))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert {(r["word"], r["count"]) for r in found.collect()} == {("tote", 2), ("bin", 1)}


def test_multi_object_lines_and_nested_documents(spark):
    docs = spark.createDataFrame(
        [(1, '{"userId":2312,"id":2313} {"userId":132,"id":12}'),
         (2, '{"name":"p","children":[{"name":"a","age":5},{"name":"b","age":3},7]}')],
        "doc_id long, body string")
    pairs = jsondocs.multi_object_line_fields(docs).where("doc_id = 1").collect()
    assert [(r.pos, r.user_id, r.id) for r in pairs] == [(0, "2312", "2313"), (1, "132", "12")]
    sums = dict(jsondocs.json_field_sum(spark, docs, "age").collect())
    assert sums == {1: None, 2: 8}
    names = jsondocs.json_find_all(spark, docs, ["name"]).where("doc_id = 2").collect()
    assert sorted(r.value for r in names) == ["a", "b", "p"]
    parsed = {r.doc_id: r for r in jsondocs.nested_doc_parse(docs).collect()}
    assert 1 not in parsed
    assert [tuple(c) if c else None for c in parsed[2].children] == [("a", 5), ("b", 3), None]


def test_two_workers_sample(spark):
    base = 1422769200000
    rows = [(base, u, "LoggedIn") for u in ("1000", "2000")]
    rows += [(base + i * 1000, "1000", "PickConfirm") for i in range(1, 4)]
    rows += [(base + i * 1000, "2000", "PickConfirm") for i in range(1, 6)]
    events = spark.createDataFrame(rows, "time_stamp long, user_id string, event_type string") \
        .withColumn("batch_id", F.lit(base // 120_000).cast("bigint"))
    rates = dict(live_state.pick_rate(events, None, 120_000).select("user_id", "pick_rate")
                 .collect())
    assert rates == {"1000": 1.5, "2000": 2.5}
