"""Both jobs against a step-by-step model on random events.

The model walks one worker at a time through the batches in order, exactly as
the state rules read; the operators must agree with it on every row.  Event
times are drawn around their batch, so late events, device times ahead of
arrival, duplicates and logins older than earlier ones all occur.
"""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from conftest import assert_same_rows, rows_of
from pickpulse.operators import earlier_state, live_state

INTERVAL = 10_000
KINDS = ["LoggedIn", "PickConfirm", "PickConfirm", "PickConfirm", "LoggedOut", "Heartbeat"]


def rate(count, login, end):
    if end == login:
        return math.inf
    if end < login:
        return 0.0
    return count * 60000.0 / (end - login)


def random_events(seed: int, users: int = 4, batches: int = 12, per_batch: int = 3):
    rnd = random.Random(seed)
    rows = []
    for u in range(users):
        for b in range(batches):
            for _ in range(rnd.randint(0, per_batch)):
                ts = b * INTERVAL + rnd.randint(-3 * INTERVAL, 2 * INTERVAL)
                row = (ts, f"u{u}", rnd.choice(KINDS), b, None, None, None, None)
                rows.append(row)
                if rnd.random() < 0.1:
                    rows.append(row)
    return rows


def by_user_batch(rows):
    grouped = defaultdict(lambda: defaultdict(list))
    for ts, user, kind, b, *_ in rows:
        grouped[user][b].append((kind, ts))
    return grouped


def live_model(rows, last):
    out = []
    for user, batches in by_user_batch(rows).items():
        login, count = None, None
        for b in range(min(batches), last + 1):
            events = batches.get(b, [])
            logins = [ts for k, ts in events if k == "LoggedIn"]
            if logins:
                login = max(logins)
            if any(k == "LoggedOut" for k, _ in events):
                count = None
            else:
                picks = sum(1 for k, _ in events if k == "PickConfirm")
                if picks:
                    count = (count or 0) + picks
            if count and login is not None:
                out.append((user, b, count, login, rate(count, login, (b + 1) * INTERVAL)))
    return out


def earlier_model(rows, last):
    as_of, at_logout = [], []
    for user, batches in by_user_batch(rows).items():
        login, held, exists = None, [], False
        for b in range(min(batches), last + 1):
            events = batches.get(b, [])
            logins = [ts for k, ts in events if k == "LoggedIn"]
            if logins:
                login = max(logins)
            picks = [ts for k, ts in events if k == "PickConfirm"]
            if picks and login is not None:
                held = [t for t in held + picks if t > login]
                exists = True
            if exists:
                for k, ts in events:
                    if k == "LoggedOut":
                        end_rate = 0.0 if not held else rate(len(held), login, ts)
                        at_logout.append((user, b, ts, len(held), login, end_rate))
                end = (b + 1) * INTERVAL
                as_of.append((user, b, len(held), login,
                              0.0 if not held else rate(len(held), login, end)))
    return as_of, at_logout


SCHEMA = ("time_stamp bigint, user_id string, event_type string, batch_id bigint, "
          "session_id string, item string, order_id string, quantity int")


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_live_history_matches_model(spark, seed):
    rows = random_events(seed)
    events = spark.createDataFrame(rows, SCHEMA)
    last = max(r[3] for r in rows)
    actual = live_state.rate_history(events, INTERVAL).select(
        "user_id", "batch_id", "pick_count", "login_time", "pick_rate")
    expected = spark.createDataFrame(
        live_model(rows, last),
        "user_id string, batch_id bigint, pick_count bigint, login_time bigint, pick_rate double")
    assert_same_rows(rows_of(actual), rows_of(expected))


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_earlier_job_matches_model(spark, seed):
    rows = random_events(seed)
    events = spark.createDataFrame(rows, SCHEMA)
    last = max(r[3] for r in rows)
    as_of, at_logout = earlier_model(rows, last)
    closed = earlier_state.session_final_rates(events).select(
        "user_id", "batch_id", "logout_time", "pick_count", "login_time", "session_rate")
    expected = spark.createDataFrame(
        at_logout, "user_id string, batch_id bigint, logout_time bigint, pick_count bigint, "
                   "login_time bigint, session_rate double")
    assert_same_rows(rows_of(closed), rows_of(expected))
    for b in (last // 2, last):
        actual = earlier_state.user_rates_as_of(events, b, INTERVAL)
        want = [(u, c, lt, r) for (u, bb, c, lt, r) in as_of if bb == b]
        assert_same_rows(rows_of(actual), rows_of(spark.createDataFrame(
            want, "user_id string, pick_count bigint, login_time bigint, pick_rate double")))
