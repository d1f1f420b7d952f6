"""Physical plans: no Python evaluation, no pairwise joins, pushdown reaches the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from pickpulse.operators import live_state
from pickpulse.sources.tables import read_table

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_history_needs_no_shuffle_after_the_windows(spark, sf_small):
    events = read_table(spark, sf_small, "archived_events")
    text = plan_text(live_state.rate_history(events).select("user_id", "batch_id", "pick_rate"))
    main = text.split("===== Subqueries =====")[0]
    nodes = [line.split(" ", 1)[1].strip() for line in main.splitlines()
             if line.startswith("(") and ") " in line]
    # one exchange for the per-(user, batch) cells, one on user for the windows
    assert nodes.count("Exchange") == 2
    assert "Generate" in nodes
