"""A corpus cleaning pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder), works on everything that its predecessor kept, and
returns a DataFrame; all but the last return the columns of the documents. `run` stores every
stage's result as Parquet in the shared folder and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickpulse.llm import decontamination, jobs, language, packing, simhash, toxicity
from pickpulse.llm.rows import row_key, whole_row
from pickpulse.session import new_output_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the toxicity model, fitted on the folder's labels, doesn't flag."""
    scored = toxicity.score(docs.select(whole_row(docs).alias("doc")), jobs.toxicity_model(spark, folder), text="doc.text")
    return scored.where(F.col("toxicity") < jobs.LEAST_SCORE).select("doc.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents whose text has a recognisable language."""
    found = language.detect(docs.select(whole_row(docs).alias("doc")), jobs.language_model(spark, folder), text="doc.text")
    return found.where(F.col("language.name") != language.UNKNOWN).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the least doc_id, once."""
    prints = simhash.fingerprints(docs.select("doc_id", "text", row_key("doc_id", "text").alias("row")), shingle=3).drop("text").checkpoint()
    first = simhash.groups(prints, radius=2).groupBy("component_id").agg(F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("row"))
    keyed = docs.select(whole_row(docs).alias("doc"), row_key("doc_id", "text").alias("row"))
    return keyed.join(first.select("row"), "row", "left_semi").dropDuplicates(["row"]).select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents of which benchmark passages make up a twentieth or more."""
    found = decontamination.overlaps(docs, jobs.read(spark, folder, "benchmark"))
    bad = found.where(decontamination.contaminated()).select("row_key").distinct()
    keyed = docs.select(whole_row(docs).alias("doc"), row_key("doc_id", "text").alias("row_key"))
    return keyed.join(bad, "row_key", "left_anti").select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into training sequences of at most 2048."""
    return packing.pack(docs, jobs.vocabulary("byte_bpe_50k.json")).withColumnRenamed("key", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the packed pieces."""
    docs = jobs.read(spark, folder, "documents")
    for _, stage in STAGES:
        path = new_output_dir(spark, "corpus")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
