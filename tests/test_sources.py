"""Bus sources: topic lists, payload decoding and arrival batches."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from pickpulse.operators.words import word_counts
from pickpulse.sources.messages import decode_payload, micro_batches, subscribe
from pickpulse.sources.text import text_scan


def _log(spark, rows):
    return spark.createDataFrame(
        rows, "topic string, kafka_partition int, kafka_offset long, value binary, "
              "arrival_ts timestamp")


def test_topic_list_matches_names_exactly(spark):
    t = datetime.datetime(2026, 11, 2, 5, 0, 0)
    log = _log(spark, [("a", 0, 0, b"x", t), ("b", 0, 0, b"x", t), (" b", 0, 1, b"x", t),
                       ("A", 0, 2, b"x", t)])
    assert sorted(r.topic for r in subscribe(log, "a, b").collect()) == [" b", "a"]
    assert sorted(r.topic for r in subscribe(log, "a,b").collect()) == ["a", "b"]


def test_payload_decoding_replaces_invalid_bytes(spark):
    t = datetime.datetime(2026, 11, 2, 5, 0, 0)
    # Invalid UTF-8 bytes, made up for the test.
    payloads = [b"\xff\xfeA\xe6\x97", b"", "café 破".encode(), b"  {}  "]
    log = _log(spark, [("a", 0, i, p, t) for i, p in enumerate(payloads)])
    got = {r.kafka_offset: r.value for r in decode_payload(log).collect()}
    assert got == {i: p.decode("utf-8", "replace") for i, p in enumerate(payloads)}


def test_arrival_batches_floor_on_the_interval(spark):
    base = datetime.datetime(2026, 11, 2, 5, 0, 0, tzinfo=datetime.timezone.utc)
    times = [base, base + datetime.timedelta(milliseconds=14_999),
             base + datetime.timedelta(milliseconds=15_000)]
    log = _log(spark, [("a", 0, i, b"x", t) for i, t in enumerate(times)])
    rows = micro_batches(log, "arrival_ts", 15_000).orderBy("kafka_offset").collect()
    start = int(base.timestamp() * 1000) // 15_000
    assert [r.batch_id - start for r in rows] == [0, 0, 1]
    assert rows[2].batch_end == (start + 2) * 15_000
    assert micro_batches(log, "arrival_ts", 15_000).select(F.max("batch_id")).first()[0] \
        == start + 1


def test_text_files_are_read_line_by_line(spark, tmp_path):
    (tmp_path / "a.txt").write_text("Tote  7 \n\n\tlate shift\n")
    (tmp_path / "b.txt").write_text("é")
    found = text_scan(spark, str(tmp_path)).collect()
    assert sorted((r["source_file"][-5:], r["line"]) for r in found) == [("a.txt", ""), ("a.txt", "\tlate shift"), ("a.txt", "Tote  7 "), ("b.txt", "é")]
    counts = dict(word_counts(text_scan(spark, str(tmp_path))).collect())
    assert counts["Tote"] == 1 and counts[""] == 2
