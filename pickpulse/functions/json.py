"""JSON column expressions that stay inside the JVM.

Spark's ``try_parse_json`` turns text into a VARIANT but, like most JSON readers,
stops after the first value and ignores whatever follows.  Messages holding two
objects on one line therefore need a separate check that the first value spans the
whole text; :func:`json_kind` provides it without leaving whole-stage codegen
except for a short bracket walk on nested values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON string literal, written with possessive quantifiers so that long
# strings (multi-kilobyte remarks) cannot exhaust the regex stack.
_STRING_LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_JSON_WHITESPACE = " \t\n\r"
_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Everything up to the next number outside of strings, then that number.
_NEXT_NUMBER = r'\G((?:' + _STRING_LITERAL + r'|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'
# A zero with a sign, which a 64-bit integer can't keep.
_MINUS_ZERO = r"-0(?![.0-9eE])"
# Types of a field that reads the same as text whether it is a string or a number.
_PLAIN_TYPES = ("STRING", "BIGINT")
_NOT_BRACKETS = r"[^\[\]{}]+"
_FLAT_OBJECT = r"^\{[^\[\]{}]*\}\z"
_FLAT_ARRAY = r"^\[[^\[\]{}]*\]\z"
# A text that is one object without nested ones; possessive, so it is read once and without recursion.
_ONE_FLAT_OBJECT = r'\A[ \t\n\r]*+\{(?:[^"\[\]{}]++|' + _STRING_LITERAL + r')*+\}[ \t\n\r]*+\z'


def payload_text(binary: Column) -> Column:
    """UTF-8 text of a binary payload; each invalid byte sequence becomes U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def _first_value_spans_text(skeleton: Column) -> Column:
    """True when the bracket depth of ``skeleton`` returns to zero once, at its end.

    ``skeleton`` is the message with string literals blanked out and edge
    whitespace removed; brackets inside strings therefore cannot interfere.
    """
    brackets = F.regexp_replace(skeleton, _NOT_BRACKETS, "")
    walk = F.aggregate(
        F.split(brackets, ""),
        F.struct(F.lit(0).alias("depth"), F.lit(0).alias("closes")),
        lambda acc, ch: F.struct(
            (acc["depth"] + F.when(ch.isin("{", "["), 1).otherwise(-1)).alias("depth"),
            (acc["closes"] + F.when(
                acc["depth"] + F.when(ch.isin("{", "["), 1).otherwise(-1) == 0, 1
            ).otherwise(0)).alias("closes"),
        ),
    )
    return (walk["closes"] == 1) & (walk["depth"] == 0)


def json_kind(text: Column, variant: Column) -> Column:
    """Kind of the single JSON value in ``text``, or null when it is not exactly one.

    ``variant`` must be ``try_parse_json(text)``, which validates the first value
    (its kind is then told by its first character) but ignores anything after
    it; the rest of the check makes sure nothing follows.  Kinds are
    ``object``, ``array``, ``string``, ``number``, ``boolean`` and ``null``.
    Flat objects, the common case, are settled by one look at the text.  All others
    have their strings blanked out first, and nested values walk their brackets.
    """
    skeleton = F.btrim(F.regexp_replace(text, _STRING_LITERAL, '""'), F.lit(_JSON_WHITESPACE))
    first = F.substring(skeleton, 1, 1)
    last = F.substring(skeleton, -1, 1)
    return (
        F.when(variant.isNull(), F.lit(None))
        .when(text.rlike(_ONE_FLAT_OBJECT), F.lit("object"))
        .when(first == "{",
              F.when((last == "}") & (skeleton.rlike(_FLAT_OBJECT)
                                      | _first_value_spans_text(skeleton)), F.lit("object")))
        .when(first == "[",
              F.when((last == "]") & (skeleton.rlike(_FLAT_ARRAY)
                                      | _first_value_spans_text(skeleton)), F.lit("array")))
        .when(first == '"', F.when(skeleton == '""', F.lit("string")))
        .when(skeleton == "null", F.lit("null"))
        .when(skeleton.isin("true", "false"), F.lit("boolean"))
        .when(skeleton.rlike(_NUMBER), F.lit("number"))
    )


def path_of(key: str) -> str:
    """JSON path of the top-level field ``key``."""
    return "$." + key if key.isidentifier() else "$['" + key.replace("'", "\\'") + "']"


def field(variant: Column, key: str) -> Column:
    """The top-level field ``key`` as a VARIANT (null when absent)."""
    return F.try_variant_get(variant, path_of(key), "variant")


def value_type(value: Column) -> Column:
    """Spark's type name of a VARIANT value: BIGINT, STRING, DOUBLE, OBJECT<...>, VOID..."""
    return F.schema_of_variant(value)


def number_as_written(text: Column, key: str) -> Column:
    """The number in the top-level field ``key``, spelled as in ``text``.

    A VARIANT keeps a number's value but not its spelling (``1.50``, ``1e5``), so the
    text is parsed again with its numbers put in quotes.  Worth its cost only for
    fractions, exponents and integers beyond 64 bits.
    """
    return F.try_variant_get(F.try_parse_json(numbers_marked(text, "")), path_of(key), "string")


def has_minus_zero(text: Column) -> Column:
    """True if the text may hold the number ``-0``."""
    return text.rlike(_MINUS_ZERO)


def is_respelt(text: Column, value: Column) -> Column:
    """True for a number that a VARIANT may spell otherwise than ``text`` does."""
    kind = value_type(value)
    return kind.rlike("^(DECIMAL|DOUBLE|FLOAT)") | ((kind == "BIGINT") & (as_text(value) == "0") & has_minus_zero(text))


def numbers_marked(text: Column, mark: str) -> Column:
    """``text`` with every number in quotes behind ``mark``, so that parsing keeps its spelling."""
    return F.regexp_replace(text, _NEXT_NUMBER, f'$1"{mark}$2"')


def marks_removed(text: Column, mark: str) -> Column:
    """Text from a JSON value whose numbers were marked, with the numbers as they were."""
    return F.regexp_replace(F.regexp_replace(text, f'"{mark}([^"]*)"', "$1"), f"^{mark}", "")


def scalar_text(text: Column, variant: Column, key: str) -> Column:
    """The field's string content, or its number as written; null for any other value."""
    value = field(variant, key)
    return F.when(is_respelt(text, value), number_as_written(text, key)).when(
        value_type(value).isin(*_PLAIN_TYPES), as_text(value))


def is_integer(value: Column) -> Column:
    """True for a JSON integer literal that fits a 64-bit long."""
    return value_type(value) == "BIGINT"


def as_text(value: Column) -> Column:
    """A string's content, a number or literal as text, an object or array as JSON."""
    return F.variant_get(value, "$", "string")


def integer_or_null(value: Column, sql_type: str) -> Column:
    """The value when it is a JSON integer that fits ``sql_type``, else null."""
    return F.when(is_integer(value), F.try_variant_get(value, "$", sql_type))
