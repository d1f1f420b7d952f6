"""Hand-written cases for message checks, tokens, partitions and reruns (all rows are made up)."""

from pyspark.sql import functions as F

from pickpulse.functions import json as J
from pickpulse.functions.tokens import tokens
from pickpulse.operators.jsondocs import json_field_sum
from pickpulse.sinks.tables import read_batches, read_keyed, write_batches, write_keyed
from pickpulse.streaming import epochs


def test_exactly_one_json_value(spark):
    cases = {
        '{"a":{"b":1}}': "object", '{"a":1}}': None, '{"a":{"b":1}} x}': None, "[1]]": None, "[[1],[2]]": "array",
        '{"a":1,"a":2}': "object", '{"a":1}{"b":2}': None, '{"a":"}"}': "object", " 1.5\n": "number",
    }
    rows = spark.createDataFrame([(k,) for k in cases], "t string").withColumn("v", F.try_parse_json("t"))
    assert {r[0]: r[1] for r in rows.select("t", J.json_kind(F.col("t"), F.col("v"))).collect()} == cases


def test_field_sum_skips_broken_text(spark):
    docs = spark.createDataFrame([(1, '{"age":5}}'), (2, '{"age":5}'), (3, '{"age":1,"x":[{"age":2}]}')], "doc_id long, body string")
    assert {tuple(r) for r in json_field_sum(spark, docs).collect()} == {(1, None), (2, 5), (3, 3)}


def test_tokens_keep_spaces_before_a_line_break(spark):
    lines = {"foo \r": ["foo", "\r"], "foo \n": ["foo", "\n"], "a  b  ": ["a", "", "b"], "a  ": ["a", " "], "": [""], "  ": []}
    rows = spark.createDataFrame([(k,) for k in lines], "line string")
    assert {r[0]: r[1] for r in rows.select("line", tokens(F.col("line"))).collect()} == lines


def test_rerun_replaces_its_own_batches_only(spark, tmp_path):
    target, schema = str(tmp_path / "table"), "batch_id long, x string"
    write_batches(spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (9000, "d")], schema), target, 15_000)
    write_batches(spark.createDataFrame([(1, "new")], schema), target, 15_000)
    (tmp_path / "table" / "run=2").mkdir()  # a run that broke off before it wrote a row
    found = read_batches(spark, target).select("batch_id", "x").collect()
    assert sorted(map(tuple, found)) == [(1, "new"), (2, "b"), (2, "c"), (9000, "d")]


def test_keyed_table_is_the_last_finished_write(spark, tmp_path):
    target = str(tmp_path / "table")
    for rows in ([(1, "a"), (2, "b")], [(2, "c")]):
        write_keyed(spark.createDataFrame(rows, "k long, x string"), target, ["k"])
    (tmp_path / "table" / "run=2").mkdir()
    assert [tuple(r) for r in read_keyed(spark, target).collect()] == [(2, "c")]


def test_replayed_epoch_counts_once(spark, tmp_path):
    folder = str(tmp_path / "out")
    for epoch, x in ((0, "a"), (1, "first try"), (1, "b"), (2, "c")):
        epochs.write_epoch(spark.createDataFrame([(x,)], "x string"), folder, epoch)
    assert sorted(map(tuple, epochs.read_epochs(spark, folder).collect())) == [("a", 0), ("b", 1), ("c", 2)]
    assert epochs.previous_epoch(spark, folder, 2) == 1 and epochs.previous_epoch(spark, folder, 9) == 2
    assert epochs.previous_epoch(spark, folder, 0) is None


def test_flat_objects_must_end_the_text(spark):
    # made up for the test: brackets and quotes in strings, a long string list, and text after the object
    long = "{" + ",".join(f'"k{i}":"a\\"}}{{"' for i in range(20_000)) + "}"
    cases = {' {"a": "}{\\"[", "b": 1}\n': "object", long: "object", '{"a": 1} "}"': None, '{"a": 1} {"b": "}"}': None,
             '{"a": 1}}': None, '{"a": 1}\u00a0': None, '{"a": {"b": 1}}': "object", "{}": "object"}
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", F.try_parse_json("t").alias("v"))
    assert {r[0]: r[1] for r in rows.select("t", J.json_kind(F.col("t"), F.col("v"))).collect()} == cases
