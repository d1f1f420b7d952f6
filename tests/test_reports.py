"""Merged history, floor board, partition rules and reports on small rows (all made up) and stored tables."""

from __future__ import annotations

import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from pickpulse import schema as S
from pickpulse.functions.events import with_event_fields
from pickpulse.operators import jsondocs, reports


def _rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(data_root(), folder, f"{table}.parquet")).to_pylist()


def test_numbers_stay_as_written(spark):
    """Fractions, exponents and long integers in text fields; look-alikes inside strings and nested values."""
    cases = {
        '{"timeStamp":1,"userId":12345678901234567890,"eventType":"x","item":1.50}': (None, "12345678901234567890", "1.50"),
        '{"timeStamp":1,"userId":7,"eventType":"a \\"item\\": 2.0","item": 1e5 }': (None, "7", "1e5"),
        '{"timeStamp":1,"userId":"u","eventType":"x","payload":{"item":3.25},"item":-100.0}': (None, "u", "-100.0"),
        '{"timeStamp":1,"userId":"u","eventType":"x","item":true}': (None, "u", None),
        '{"timeStamp":1,"userId":"u","eventType":"x","item":-0}': (None, "u", "-0"),
        '{"timeStamp":1,"userId":"u","eventType":"x-0","item":0}': (None, "u", "0"),
        '{"timeStamp":1,"userId":7.0,"eventType":"x"}': (S.MISSING_USER, None, None),
        '{"timeStamp":1.0,"userId":7,"eventType":"x"}': (S.MISSING_TIMESTAMP, None, None),
    }
    rows = spark.createDataFrame([(t,) for t in cases], "text string")
    found = with_event_fields(rows, "text", ("user_id", "item")).collect()
    assert {r["text"]: (r["reason"], r["user_id"], r["item"]) for r in found} == cases


def test_searched_fields_keep_numbers_as_written(spark):
    body = '{"a":1.50,"b":[{"a":1e5},{"a":-0},{"a":{"c":[2.0,"2.0",-0],"d":"x 7"}}],"e":{"a":"3.10"},"f":[{"a":null},{"a":true}]}'
    docs = spark.createDataFrame([(1, body)], "doc_id long, body string")
    found = sorted((r["value"] or "" for r in jsondocs.json_find_all(spark, docs, ("a",)).collect()))
    assert found == sorted(["1.50", "1e5", "-0", '{"c":[2.0,"2.0",-0],"d":"x 7"}', "3.10", "", "true"])
    top = jsondocs.top_fields(docs.withColumn("body", F.lit('{"a":-0,"b":0,"c":1.50}')), "body", {"a": "a", "b": "b", "c": "c"})
    assert tuple(top.first()) == ("-0", "0", "1.50")


def test_idle_run_is_broken_by_one_busy_batch(spark):
    """A login ahead of the clock gives rate 0, then infinity for one batch, then a falling rate."""
    events = spark.createDataFrame(
        [("a", 0, 60_000, S.LOGGED_IN), ("a", 0, 1, S.PICK_CONFIRM), ("b", 12, 1, "Heartbeat")],
        "user_id string, batch_id long, time_stamp long, event_type string")
    found = {tuple(r)[:4] for r in reports.idle_workers(events, threshold=0.75, batches=2).collect()}
    # batches 0-2 end before 60 s; batch 3 ends at it; the rate falls below 0.75 in batch 9 (90 s later)
    assert found == {("a", 0, 2, 1), ("a", 9, 12, 10)}
