"""Streams carried over many micro-batches, and resumed from a checkpoint,
give the same tables as a replay of all messages at once."""

from __future__ import annotations

import datetime
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root, rows_of
from pickpulse import schema as S
from pickpulse.functions.events import valid_events
from pickpulse.functions.json import payload_text
from pickpulse.operators import earlier_state
from pickpulse.sources.messages import batch_of, epoch_millis, file_stream, subscribe
from pickpulse.streaming import session_job

PARTS = 4


def _split_log(folder: str, shuffled: bool) -> tuple[str, list[str]]:
    """The message log cut into files with increasing times, in arrival order or shuffled.

    In arrival order, every cut falls between two messages of the same 5-second
    bucket, so the 10- and 15-second batches around each cut are split across
    micro-batches.  Shuffled, nearly every worker has late messages in every file.
    """
    table = pq.read_table(os.path.join(data_root(), folder, "topic_messages.parquet"))
    table = table.sort_by("arrival_ts")
    if shuffled:  # two days hold enough late messages
        arrivals = table.column("arrival_ts")
        table = table.filter(pc.less(arrivals, pa.scalar(arrivals[0].as_py() + datetime.timedelta(days=2), arrivals.type)))
    millis = [int(t.timestamp() * 1000) for t in table.column("arrival_ts").to_pylist()]
    out = tempfile.mkdtemp(prefix="pickpulse-split-")
    step = table.num_rows // PARTS
    cuts = [0]
    for i in range(1, PARTS):
        k = i * step
        while k < table.num_rows - 1 and millis[k] // 5000 != millis[k - 1] // 5000:
            k += 1
        cuts.append(max(k, cuts[-1] + 1))
    cuts.append(table.num_rows)
    if shuffled:
        table = table.take(random.Random(7).sample(range(table.num_rows), table.num_rows))
    paths = []
    for i in range(PARTS):
        path = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        paths.append(path)
    return out, paths


def _stream_in_two_runs(spark, paths, start, cfg, topic):
    """Run over the first half of the files, stop, add the rest, resume."""
    live_dir = tempfile.mkdtemp(prefix="pickpulse-live-")
    schema = spark.read.parquet(paths[0]).schema
    checkpoint = os.path.join(cfg.root, "_checkpoint")
    half = len(paths) // 2
    for group in (paths[:half], paths[half:]):
        for p in group:
            os.link(p, os.path.join(live_dir, os.path.basename(p)))
        source = subscribe(file_stream(spark, live_dir, schema, files_per_trigger=1), topic)
        query = start(source, cfg, checkpoint, trigger={"availableNow": True})
        assert query.awaitTermination(600)
        assert query.exception() is None


def _replay(spark, split_dir, interval, topic):
    raw = subscribe(spark.read.parquet(split_dir), topic)
    msgs = raw.select(payload_text(F.col("value")).alias("_text"),
                      batch_of(epoch_millis(F.col("arrival_ts")), interval).alias("batch_id"))
    return valid_events(msgs, "_text"), msgs.agg(F.max("batch_id")).first()[0]


@pytest.fixture(scope="module", params=[False, True], ids=["in order", "shuffled"])
def split(request):
    return _split_log("sf0.001", request.param)


def test_session_job_resumes_without_loss_or_repeats(spark, split):
    split_dir, paths = split
    cfg = session_job.SessionJobConfig(root=tempfile.mkdtemp(prefix="pickpulse-job-"), settle_every=1)
    _stream_in_two_runs(spark, paths, session_job.start, cfg, S.EARLIER_TOPIC)
    events, clock = _replay(spark, split_dir, S.EARLIER_INTERVAL_MS, S.EARLIER_TOPIC)
    expected = earlier_state.user_rates_as_of(events, clock, S.EARLIER_INTERVAL_MS)
    assert_same_rows(rows_of(session_job.read_user_rates(spark, cfg)), rows_of(expected))
    assert_same_rows(rows_of(session_job.read_held_picks(spark, cfg)), rows_of(earlier_state.pruned_picks(events, clock)))
    expected_history = earlier_state.session_history(events).select("user_id", "pick_rate",
                                                                    "time_stamp")
    actual_history = session_job.read_history(spark, cfg).select("user_id", "pick_rate",
                                                                 "time_stamp")
    assert_same_rows(rows_of(actual_history), rows_of(expected_history))
