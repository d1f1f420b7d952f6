"""Schema-free JSON: top-level fields, recursive search and nested records.

Bodies are parsed once into Spark's VARIANT type; all look-ups stay in the JVM.
Searching at any depth is a recursive common table expression over
``variant_explode``, which Spark evaluates level by level until no object or
array is left, so documents of any depth are searched whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickpulse import schema as S
from pickpulse.functions import json as J
from pickpulse.functions.tokens import tokens

# Recursion limits are lifted so that every level and every row of a document
# is visited; the traversal ends when no nested value remains.
_UNLIMITED_RECURSION = {
    "spark.sql.cteRecursionLevelLimit": "-1",
    "spark.sql.cteRecursionRowLimit": "-1",
}

# Stands before every number while documents are searched; a private-use character.
_NUMBER_MARK = "\ue000"


def _parsed(df: DataFrame, text: str) -> DataFrame:
    parsed = df.withColumn("_v", F.try_parse_json(F.col(text)))
    return parsed.withColumn("_kind", J.json_kind(F.col(text), F.col("_v")))


def top_fields(df: DataFrame, text: str, fields: dict[str, str],
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Top-level ``fields`` (JSON key -> column) of each row's JSON text.

    Strings give their content, numbers their text as written, objects and
    arrays their JSON; an absent key, JSON null or a text that is not exactly one
    object gives null.
    """
    parsed = _parsed(df, text)

    def written(key: str):
        value = J.field(F.col("_v"), key)
        return F.when(J.is_respelt(F.col(text), value),
                      J.number_as_written(F.col(text), key)).otherwise(J.as_text(value))

    cols = [
        F.when(F.col("_kind") == "object", written(key)).alias(col)
        for key, col in fields.items()
    ]
    return parsed.select(*keep, *cols)


def json_top_fields(messages: DataFrame) -> DataFrame:
    """Routing key, time and user of each bus message, read without a schema."""
    text = messages.select(
        "topic", "kafka_partition", "kafka_offset",
        J.payload_text(F.col("value")).alias("_text"),
    )
    return top_fields(
        text, "_text",
        {"partitionerKey": "partitioner_key", "timeStamp": "time_stamp", "userId": "user_id"},
        keep=("topic", "kafka_partition", "kafka_offset"),
    )


def _all_fields(spark: SparkSession, docs: DataFrame, id_col: str, text: str,
                mark: str | None = None) -> DataFrame:
    """Every (id, key, value) of every object at any depth, arrays included.

    With a ``mark``, numbers are text behind it, spelled as written.
    """
    value = F.col("_v") if mark is None else F.try_parse_json(J.numbers_marked(F.col(text), mark))
    roots = _parsed(docs, text).where(F.col("_kind").isNotNull()).select(
        F.col(id_col).alias("_id"), value.alias("_v")
    )
    for key, value in _UNLIMITED_RECURSION.items():
        spark.conf.set(key, value)  # for the session, as the limits are read when the plan runs
    return spark.sql(
        """
        WITH RECURSIVE nodes(_id, key, value) AS (
          SELECT _id, CAST(NULL AS STRING), _v FROM {roots}
          UNION ALL
          SELECT n._id, e.key, e.value
          FROM nodes n, LATERAL variant_explode(n.value) e
        )
        SELECT _id, key, value FROM nodes WHERE key IS NOT NULL
        """,
        roots=roots,
    )


def json_find_all(spark: SparkSession, docs: DataFrame, keys=("name",),
                  id_col: str = "doc_id", text: str = "body") -> DataFrame:
    """Every field named one of ``keys`` (exactly) at any depth, value as text, numbers as written."""
    found = _all_fields(spark, docs, id_col, text, _NUMBER_MARK).where(F.col("key").isin(*keys))
    return found.select(
        F.col("_id").alias(id_col), "key",
        J.marks_removed(J.as_text(F.col("value")), _NUMBER_MARK).alias("value")
    )


def json_field_sum(spark: SparkSession, docs: DataFrame, key: str = "age",
                   id_col: str = "doc_id", text: str = "body") -> DataFrame:
    """Per document, the sum of the integer values of fields named ``key``.

    Null when nothing matches or the body is not exactly one JSON value.
    """
    found = _all_fields(spark, docs, id_col, text).where(
        (F.col("key") == key) & J.is_integer(F.col("value"))
    )
    sums = found.groupBy("_id").agg(F.sum(F.variant_get("value", "$", "bigint")).alias("total"))
    return docs.select(F.col(id_col)).join(
        sums.withColumnRenamed("_id", id_col), id_col, "left"
    ).select(id_col, F.col("total").cast("bigint"))


def nested_doc_parse(docs: DataFrame, id_col: str = "doc_id", text: str = "body") -> DataFrame:
    """Typed crew records: top-level ``name`` and ``children`` with names and ages.

    Only bodies that are exactly one object give a row.  Children keep their
    order; an element that is not an object becomes null; ``age`` must be a JSON
    integer and ``name`` a string, else null.  Keys are case-sensitive.
    """
    parsed = _parsed(docs, text).where(F.col("_kind") == "object")
    name = J.field(F.col("_v"), "name")
    kids = J.field(F.col("_v"), "children")

    def child(e):
        return F.when(
            J.value_type(e).startswith("OBJECT"),
            F.struct(
                F.when(J.value_type(J.field(e, "name")) == "STRING",
                       J.as_text(J.field(e, "name"))).alias("name"),
                J.integer_or_null(J.field(e, "age"), "bigint").alias("age"),
            ),
        )

    children = F.when(
        J.value_type(kids).startswith("ARRAY"),
        F.transform(F.variant_get(kids, "$", "array<variant>"), child),
    ).cast(f"array<{S.CHILD.simpleString()}>")
    return parsed.select(
        F.col(id_col),
        F.when(J.value_type(name) == "STRING", J.as_text(name)).alias("name"),
        children.alias("children"),
    )


def multi_object_line_fields(docs: DataFrame, id_col: str = "doc_id",
                             text: str = "body") -> DataFrame:
    """Split lines holding several JSON objects on spaces; read userId and id.

    One row per space-separated token that is exactly one JSON object.
    """
    parts = docs.select(F.col(id_col), F.posexplode(tokens(F.col(text))).alias("pos", "_tok"))
    fields = top_fields(parts, "_tok", {"userId": "user_id", "id": "id"},
                        keep=(id_col, "pos", "_kind"))
    return fields.where(F.col("_kind") == "object").select(
        id_col, F.col("pos").cast("int"), "user_id", "id"
    )
