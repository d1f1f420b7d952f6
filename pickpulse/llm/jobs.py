"""Named corpus jobs: each takes (spark, folder) and covers the folder's whole tables.

The folder holds `documents`, `labels`, `benchmark`, `pages` and `embeddings` as
`<name>.parquet`. Vocabulary files are read from the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickpulse.llm import decontamination, hard_negatives, language, main_text, neighbours, packing, periodic, quality, shards, simhash, token_files, toxicity, voronoi
from pickpulse.llm.rows import bounded_sample, fold
from pickpulse.session import new_output_dir

#: Most labelled rows that a classifier is fitted on.
TRAINING_ROWS = 16_000
LEAST_SCORE = 0.3


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _labelled(spark: SparkSession, folder: str, label: str) -> DataFrame:
    """Documents with a label; of a document labelled more than once the larger label counts."""
    labels = read(spark, folder, "labels").groupBy("doc_id").agg(F.max(label).alias("label")).dropna()
    return read(spark, folder, "documents").select("doc_id", "text").join(labels, "doc_id")


def language_model(spark: SparkSession, folder: str) -> language.LanguageModel:
    """Fitted on a bounded sample of the documents outside the held-out fold."""
    known = read(spark, folder, "documents").select("doc_id", "text", "lang").where((fold("doc_id", 4) != 2) & F.col("lang").isNotNull())
    return language.fit(bounded_sample(known, "doc_id", TRAINING_ROWS), vocabulary("byte_bpe_multi_50k.tiktoken"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out fold."""
    found = language.detect(read(spark, folder, "documents").select("doc_id", "text"), language_model(spark, folder))
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), F.col("language.name").alias("lang_pred"), F.col("language.score").alias("score"))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Fitted on a bounded sample of the labelled documents outside the held-out fold."""
    known = _labelled(spark, folder, "toxic").where(fold("doc_id", 4) != 2)
    return toxicity.fit(bounded_sample(known, "doc_id", TRAINING_ROWS), label="label")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic."""
    found = toxicity.score(read(spark, folder, "documents").select("doc_id", "text"), toxicity_model(spark, folder), into="score")
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))


def quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """Trusted positives against unlabelled documents, both outside the held-out fold.

    Labels of bad quality are not used.
    """
    known = _labelled(spark, folder, "quality").where(fold("doc_id", 5) != 0)
    anything = read(spark, folder, "documents").select("doc_id", "text").where(fold("doc_id", 5) != 0)
    positives = bounded_sample(known.where("label = 1"), "doc_id", TRAINING_ROWS)
    return quality.fit(positives, bounded_sample(anything, "doc_id", TRAINING_ROWS))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality."""
    found = quality.score(read(spark, folder, "documents").select("doc_id", "text"), quality_model(spark, folder), into="score")
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = main_text.main_text(read(spark, folder, "pages").select("page_id", "url", "html"), new_output_dir(spark, "page_blocks"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as packed shards, and list the documents found in them."""
    path = new_output_dir(spark, "token_shards")
    token_files.write_tokens(read(spark, folder, "documents"), path, vocabulary("byte_bpe_50k.json"), end_id=2)
    return token_files.read_documents(spark, path).withColumnRenamed("key", "doc_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, by 3-word shingles and at most 2 differing bits."""
    prints = simhash.fingerprints(read(spark, folder, "documents").select("doc_id", "text")).drop("text").checkpoint()
    found = simhash.groups(prints)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal bytes."""
    text = F.col("text")
    rows = read(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("copy"),
    )
    found = shards.shard(rows, 40, F.col("size"), F.col("copy"), F.col("doc_id"))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and of which items."""
    found = decontamination.overlaps(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), decontamination.contaminated().alias("contaminated"),
    )


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' tokens packed into sequences of at most 2048."""
    return packing.pack(read(spark, folder, "documents"), vocabulary("byte_bpe_50k.json")).withColumnRenamed("key", "doc_id")


def anchored_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth of the labelled vectors: ten below each of its five best positives."""
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Every document's periodic runs: how many, the longest one, and digests of all runs and of the collapsed text."""
    found = periodic.collapse(docs.select("doc_id", "text"))
    runs = F.col("repeats.runs")
    # of runs of equal length the one that starts first, then the one of the smaller period
    longest = F.array_max(F.transform(runs, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", *(r[name].cast("string") for name in ("start", "length", "period"))), F.lit("\n")))
    return found.select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), longest.alias("longest"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("repeats.collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors of largest inner product with every fiftieth one, exactly."""
    vectors = read(spark, folder, "embeddings")
    return voronoi.top_products(vectors, vectors.where("vec_id % 50 = 0"))
