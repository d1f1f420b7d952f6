"""The cleaning pipeline on small made-up tables with odd rows and clashing column names."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pickpulse.llm import shards

WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in ("an", "or", "um", "el") for c in ("", "is", "at")]
PASSAGE = "every careful reader counts seven silver boats before the morning tide turns away from shore"


def _text(n: int) -> str:
    return " ".join(WORDS[(n * 7 + k * (n % 11 + 1)) % len(WORDS)] + ("s" if (n >> k % 8) & 1 else "") for k in range(60))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean texts 0-79, toxic ones from 100, then near and exact copies, a benchmark passage and odd rows."""
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = {n: _text(n) for n in range(80)} | {n: _text(n) + " you rotter" * 3 for n in range(100, 160)}
    texts |= {200: texts[3], 201: f"{_text(300)} {PASSAGE}", 202: None, 203: "", 204: "?! 12", 205: f"{_text(301)} " * 300}
    rows = [(n, t, "en", None, n, f"extra {n}", n, n) for n, t in texts.items()]
    columns = "doc_id long, text string, lang string, source string, n_chars long, _row string, _toxicity long, row long"
    spark.createDataFrame([*rows, rows[5]], columns).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(n, 1, int(n >= 100)) for n in range(160) if n in texts], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("a", PASSAGE), ("b", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_keep_clean_documents_whole(spark, folder):
    docs = before = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == before.columns
    kept = docs.collect()
    assert sorted(r.doc_id for r in kept) == [*range(80), 205]
    assert docs.exceptAll(before).isEmpty() and all(r["_row"] == f"extra {r.doc_id}" for r in kept)


def test_pipeline_packs_what_it_keeps(spark, folder):
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == {*range(80), 205}


def test_stages_take_empty_tables(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert all(stage(spark, none, folder).isEmpty() for _, stage in corpus_pipeline.STAGES)


def test_shards_keep_columns_with_clashing_names(spark):
    names = ["_weight", "_group_at", "_key_at", "_part", "_of", "_group", "_start", "_all"]
    rows = spark.range(50).select("id", *(F.col("id").alias(name) for name in names))
    found = shards.shard(rows, 4, F.lit(1), F.col("id"), F.col("id")).collect()
    assert len(found) == 50 and all(r[name] == r.id for r in found for name in names)
