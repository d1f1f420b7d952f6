"""Each job that has reference SQL returns exactly the SQL's rows."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, rows_of
from oracle import duck_rows, reference_sql


@pytest.mark.parametrize("name", ["comma_word_count_stream", "sliding_word_counts"])
def test_stream_matches_reference_sql(spark, sf_small, name):
    from pickpulse.plans import streams
    actual = rows_of(getattr(streams, name)(spark, sf_small))
    assert_same_rows(actual, duck_rows(reference_sql(name), sf_small))
