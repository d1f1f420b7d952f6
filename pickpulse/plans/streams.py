"""Named streaming jobs, replayed over stored message logs.

Each job streams a stored log through the same code a live deployment runs on
its connector (``availableNow`` trigger: process what is there, then stop), then
returns what its sinks hold.  Outputs and checkpoints go to a fresh folder of
the shared working folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickpulse import schema as S
from pickpulse.session import accept_repeated_keys, new_output_dir
from pickpulse.sources.messages import file_stream, sharded_source, stream_path, subscribe, topic_source, with_clock
from pickpulse.sources.tables import read_table, table_path
from pickpulse.operators import words
from pickpulse.streaming import counts_job, live_job, logout_job, session_job, shard_job, state_job, text_streams, zone_job


#: Most files of a stored log that one micro-batch takes.
FILES_PER_TRIGGER = 256


def _table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = table_path(data_dir, name)
    accept_repeated_keys(spark)
    return file_stream(spark, path, spark.read.parquet(path).schema, FILES_PER_TRIGGER)


def _topic_stream(spark: SparkSession, data_dir: str, topics: str) -> DataFrame:
    """The stored message log as a stream of the given topics, as a live job gets them from the bus."""
    path = table_path(data_dir, "topic_messages")
    accept_repeated_keys(spark)
    options = {"path": stream_path(path), "maxFilesPerTrigger": str(FILES_PER_TRIGGER)}
    return topic_source(spark, topics, "parquet", options, spark.read.parquet(path).schema)


def run_live_job(spark: SparkSession, source: DataFrame, cfg: live_job.LiveJobConfig) -> None:
    """Run the live job over a bounded stream until it is drained."""
    query = live_job.start(source, cfg, os.path.join(cfg.root, "_checkpoint"),
                           trigger={"availableNow": True})
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _live(spark: SparkSession, data_dir: str, instance_id=None) -> live_job.LiveJobConfig:
    cfg = live_job.LiveJobConfig(root=new_output_dir(spark, "live_job"), instance_id=instance_id)
    source = _topic_stream(spark, data_dir, S.PICK_TOPIC)
    run_live_job(spark, source, cfg)
    return cfg


def _sharded(spark: SparkSession, data_dir: str, instance_id=None) -> live_job.LiveJobConfig:
    cfg = live_job.LiveJobConfig(
        root=new_output_dir(spark, "sharded_job"), interval_ms=S.SHARDED_INTERVAL_MS,
        time_col="approx_arrival_ts", value_col="data",
        coordinates=("shard_id", "sequence_number"), instance_id=instance_id,
    )
    # one scan brings all shards, those that appear later too
    run_live_job(spark, _table_stream(spark, data_dir, "shard_records"), cfg)
    return cfg


def pick_rate_live_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live job over the pick topic; returns the final current-rate table."""
    return live_job.read_current(spark, _live(spark, data_dir))


def rate_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live job over the pick topic; returns its rate history."""
    return live_job.read_history(spark, _live(spark, data_dir))


def dashboard_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live job over the pick topic; returns every dashboard message it published."""
    return live_job.read_dashboard(spark, _live(spark, data_dir))


def pick_rate_sharded_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sharded job; returns the final current-rate table."""
    return live_job.read_current(spark, _sharded(spark, data_dir))


def sharded_rate_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sharded job; returns its rate history (five-second batches)."""
    return live_job.read_history(spark, _sharded(spark, data_dir))


def quiet_topic_rates(spark: SparkSession, data_dir: str, quiet: int = 240) -> DataFrame:
    """Live job with a clock that runs on for ``quiet`` batches after the last message; returns its board.

    The stored log has no clock of its own, so one tick per quiet batch is written beside it; a live job unites
    its topic with :func:`pickpulse.sources.messages.clock_ticks` instead.
    """
    cfg = live_job.LiveJobConfig(root=new_output_dir(spark, "quiet_topic"))
    stored = subscribe(read_table(spark, data_dir, "topic_messages", ("topic", "arrival_ts")), S.PICK_TOPIC)
    last = stored.select(F.max("arrival_ts").alias("last")).where(F.col("last").isNotNull())
    ticks = last.select(F.explode(F.sequence(F.lit(1), F.lit(quiet))).alias("n"), "last").select(
        F.timestamp_millis(F.unix_millis("last") + F.col("n") * cfg.interval_ms).alias("tick"))
    ticks.write.parquet(cfg.folder("ticks"))
    source = with_clock(_topic_stream(spark, data_dir, S.PICK_TOPIC),
                        file_stream(spark, cfg.folder("ticks"), ticks.schema))
    run_live_job(spark, source, cfg)
    return live_job.read_board(spark, cfg)


def logout_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """At each logout on the pick topic, the shift just ended and the worker's earlier ones."""
    cfg = live_job.LiveJobConfig(root=new_output_dir(spark, "logout_history"))
    logout_job.take_over(read_table(spark, data_dir, "archived_events"), cfg)
    source = _topic_stream(spark, data_dir, S.PICK_TOPIC)
    _await(logout_job.start(source, cfg, cfg.folder("_checkpoint"), trigger={"availableNow": True}))
    return logout_job.read_history(spark, cfg)


def shard_progress_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each shard of the stored sharded stream as a stream of its own; returns how far each has come."""
    root = new_output_dir(spark, "shard_progress")
    records = read_table(spark, data_dir, "shard_records")
    shards = shard_job.split_shards(records, os.path.join(root, "shards"))
    if shards:
        source = sharded_source(spark, shards, "parquet", {"maxFilesPerTrigger": str(FILES_PER_TRIGGER)}, records.schema)
        _await(shard_job.start(source, root, trigger={"availableNow": True}))
    return shard_job.read_progress(spark, root)


def live_state_takeover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take over each worker's state from the archive, keep it up with the pick topic, and return it."""
    cfg = live_job.LiveJobConfig(root=new_output_dir(spark, "worker_states"))
    state_job.take_over(read_table(spark, data_dir, "archived_events"), cfg)
    source = _topic_stream(spark, data_dir, S.PICK_TOPIC)
    for query in state_job.start(source, cfg, trigger={"availableNow": True}):
        _await(query)
    return state_job.read_states(spark, cfg)


def running_pick_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each worker's running pick total over the pick topic, kept by a streaming aggregate."""
    cfg = live_job.LiveJobConfig(root=new_output_dir(spark, "running_counts"))
    source = _topic_stream(spark, data_dir, S.PICK_TOPIC)
    _await(counts_job.start(source, cfg, cfg.folder("_checkpoint"), trigger={"availableNow": True}))
    return counts_job.read_running_counts(spark, cfg)


def zone_throughput_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floor board over the pick topic: picks, units and workers per zone and five minutes."""
    root = new_output_dir(spark, "zone_board")
    source = _topic_stream(spark, data_dir, S.PICK_TOPIC)
    _await(zone_job.start(source, root, trigger={"availableNow": True}))
    return zone_job.read_board(spark, root)


# --- text streams ------------------------------------------------------------------

def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def topic_echo_stream(spark: SparkSession, data_dir: str, topics: str = S.PICK_TOPIC) -> DataFrame:
    """Echo job over the message log: first ten messages of each two-second batch."""
    root = new_output_dir(spark, "topic_echo")
    out = os.path.join(root, "preview")
    query = text_streams.start_echo(_table_stream(spark, data_dir, "topic_messages"), topics,
                                    S.ECHO_INTERVAL_MS, out, os.path.join(root, "_checkpoint"),
                                    trigger={"availableNow": True})
    _await(query)
    return text_streams.read_echo(spark, out)


def comma_word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts of comma-separated tokens over the note lines, as a stream."""
    root = new_output_dir(spark, "comma_word_counts")
    out = os.path.join(root, "counts")
    _await(text_streams.start_counts(
        _table_stream(spark, data_dir, "text_lines"), lambda lines: words.word_counts(lines, sep=","),
        out, os.path.join(root, "_checkpoint"), trigger={"availableNow": True}))
    return text_streams.read_counts(spark, out, "word string")


def sliding_word_counts(spark: SparkSession, data_dir: str, length_ms: int = 600_000,
                        slide_ms: int = 2_000) -> DataFrame:
    """Word counts per sliding ten-minute window of note lines, streamed by write time.

    Each micro-batch stores its counts per two-second bucket and word; the sliding
    windows are built from those when read.
    """
    root = new_output_dir(spark, "sliding_word_counts")
    out = os.path.join(root, "buckets")
    _await(text_streams.start_counts(
        _table_stream(spark, data_dir, "text_lines"),
        lambda lines: words.bucket_counts(lines, "written_at", slide_ms),
        out, os.path.join(root, "_checkpoint"), trigger={"availableNow": True}))
    stored = text_streams.read_stored_counts(spark, out, "bucket timestamp, word string")
    return words.spread_to_windows(stored, length_ms, slide_ms)


def _session_job(spark: SparkSession, data_dir: str) -> session_job.SessionJobConfig:
    cfg = session_job.SessionJobConfig(root=new_output_dir(spark, "session_job"))
    source = _topic_stream(spark, data_dir, S.EARLIER_TOPIC)
    _await(session_job.start(source, cfg, os.path.join(cfg.root, "_checkpoint"), trigger={"availableNow": True}))
    return cfg


def session_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier session job over its topic; returns the final user rate table."""
    return session_job.read_user_rates(spark, _session_job(spark, data_dir))


def held_picks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier session job over its topic; returns the picks that each worker still holds."""
    return session_job.read_held_picks(spark, _session_job(spark, data_dir))
