"""Parsing bus messages into the fixed event record.

A message is usable when its text is exactly one JSON object with an integer
``timeStamp``, a string-or-integer ``userId`` and a string ``eventType``.  Keys are
case-sensitive and extra keys are ignored.  Text fields take numbers as written.  A wrong type in an optional field
never rejects a message; the field is just left null.  Unusable messages are not
dropped silently: :func:`with_event_fields` records the first failed check as a
``reason`` so callers can quarantine them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickpulse import schema as S
from pickpulse.functions import json as J

_V = "_event_json"
_KIND = "_event_kind"
_PLAIN = "_event_plain"
# In the type of a whole message: a value that is neither a string nor a 64-bit integer.
_OTHER_VALUES = ": (DECIMAL|DOUBLE|FLOAT|BOOLEAN|OBJECT|ARRAY)"


def _column_for(kind: str, text: Column, variant: Column, key: str) -> Column:
    if kind == "text":
        # Most messages hold strings and small integers only, which need no look at each field's type.
        return F.when(F.col(_PLAIN), F.try_variant_get(variant, J.path_of(key), "string")).otherwise(
            J.scalar_text(text, variant, key))
    value = J.field(variant, key)
    if kind == "int":
        return J.integer_or_null(value, "int")
    if kind == "long":
        return F.when(J.is_integer(value), F.variant_get(value, "$", "bigint"))
    return J.scalar_text(text, variant, key)


def _is_id(text: Column, variant: Column, key: str) -> Column:
    """True for a string or an integer of any length."""
    kind = J.value_type(J.field(variant, key))
    return F.when(kind.isin("STRING", "BIGINT"), True).when(
        kind.rlike("^(DECIMAL|DOUBLE)"), J.number_as_written(text, key).rlike(r"^-?[0-9]+\z"))


def rejection_reason(kind: Column, text: Column, variant: Column) -> Column:
    """First failed check of a message, or null when the message is usable."""
    ts = J.field(variant, "timeStamp")
    etype = J.field(variant, "eventType")
    return (
        F.when(kind.isNull() | (kind != "object"), F.lit(S.NOT_ONE_OBJECT))
        .when(~F.coalesce(J.is_integer(ts), F.lit(False)), F.lit(S.MISSING_TIMESTAMP))
        .when(~F.coalesce(_is_id(text, variant, "userId"), F.lit(False)), F.lit(S.MISSING_USER))
        .when(~F.coalesce(J.value_type(etype) == "STRING", F.lit(False)),
              F.lit(S.MISSING_EVENT_TYPE))
    )


def with_event_fields(df: DataFrame, text: str, columns=S.EVENT_COLUMNS) -> DataFrame:
    """Add ``reason`` and the typed event ``columns`` parsed from the text column.

    Rows keep their other columns.  Event columns are null on rejected rows.
    """
    wanted = set(columns)
    parsed = df.withColumn(_V, F.try_parse_json(F.col(text)))
    parsed = parsed.withColumn(_KIND, J.json_kind(F.col(text), F.col(_V)))
    parsed = parsed.withColumn("reason", rejection_reason(F.col(_KIND), F.col(text), F.col(_V)))
    parsed = parsed.withColumn(_PLAIN, ~J.value_type(F.col(_V)).rlike(_OTHER_VALUES) & ~J.has_minus_zero(F.col(text)))
    fields = [
        F.when(F.col("reason").isNull(), _column_for(kind, F.col(text), F.col(_V), key)).alias(col)
        for key, col, kind in S.EVENT_FIELDS
        if col in wanted
    ]
    keep = [c for c in df.columns if c not in wanted]
    return parsed.select(*keep, "reason", *fields)


def valid_events(df: DataFrame, text: str, columns=S.EVENT_COLUMNS,
                 on_error: str = "skip") -> DataFrame:
    """Only the usable messages, as event rows; ``on_error="fail"`` raises on the first bad one."""
    parsed = with_event_fields(df, text, columns)
    if on_error == "fail":
        parsed = parsed.withColumn(
            "reason",
            F.when(F.col("reason").isNotNull(),
                   F.raise_error(F.concat(F.lit("unusable message: "), F.col("reason")))),
        )
    elif on_error != "skip":
        raise ValueError("on_error must be 'skip' or 'fail'")
    return parsed.where(F.col("reason").isNull()).drop("reason")


def rejected_messages(df: DataFrame, text: str) -> DataFrame:
    """Only the unusable messages, with the reason each was rejected."""
    parsed = with_event_fields(df, text, columns=())
    return parsed.where(F.col("reason").isNotNull())
