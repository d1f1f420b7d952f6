"""Splitting text lines into tokens.

A line splits at every single separator.  Empty tokens at the end are dropped,
leading and inner ones are kept, so a line of only separators gives no token and
an empty line gives one empty token.  Nothing is case-folded or normalised.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(line: Column, sep: str = " ") -> Column:
    """Array of the tokens of ``line`` split at ``sep``."""
    escaped = re.escape(sep)
    trimmed = F.regexp_replace(line, rf"(?:{escaped})+\z", "")
    return (
        F.when((trimmed == "") & (line != ""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, escaped, -1))
    )


def characters(word: Column) -> Column:
    """Array of the Unicode code points of ``word``, each as a string."""
    return F.split(word, "")
