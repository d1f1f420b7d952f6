"""State rules of both jobs on one worker over three 60-second batches.

Events are written ``I``/``P``/``O`` (login, pick, logout) with their time in
seconds after a base instant; ``/`` separates arrival batches.  Expected values
are ``count @ rate`` at the close of each batch, ``-`` for no row.
"""

from __future__ import annotations

import math

import pytest

from pickpulse.operators import earlier_state, live_state

BASE = 1422769200000
INTERVAL = 60_000
FIRST = BASE // INTERVAL
KIND = {"I": "LoggedIn", "P": "PickConfirm", "O": "LoggedOut"}

CASES = {
    "idle decay": ("I0 P10 P20 / P70 / -",
                   "2@2.0 / 3@1.5 / 3@1.0", "2@2.0 / 3@1.5 / 3@1.0", []),
    "login only": ("I0 / - / -", "- / - / -", "- / - / -", []),
    "no login": ("P10 / - / -", "- / - / -", "- / - / -", []),
    "pick before login": ("P10 / I60 P70 / -",
                          "- / 2@2.0 / 2@1.0", "- / 1@1.0 / 1@0.5", []),
    "logout": ("I0 P10 / P70 O80 / -",
               "1@1.0 / - / -", "1@1.0 / 2@1.0 / 2@0.6667", ["2@1.5"]),
    "logout and login in one batch": ("I0 P10 / O65 I90 P100 / P130",
                                      "1@1.0 / - / 1@0.6667", "1@1.0 / 1@2.0 / 2@1.3333",
                                      ["1@0.0"]),
    "second login, no logout": ("I0 P10 P20 / I90 / P130",
                                "2@2.0 / 2@4.0 / 3@2.0", "2@2.0 / 2@4.0 / 1@0.6667", []),
    "pick after logout": ("I0 P10 / O60 / P130",
                          "1@1.0 / - / 1@0.3333", "1@1.0 / 1@0.5 / 2@0.6667", ["1@1.0"]),
    "late, older login": ("I30 P40 / I0 / -",
                          "1@2.0 / 1@0.5 / 1@0.3333", "1@2.0 / 1@0.5 / 1@0.3333", []),
    "two logins in one batch": ("I30 I0 P40 / - / -",
                                "1@2.0 / 1@0.6667 / 1@0.4", "1@2.0 / 1@0.6667 / 1@0.4", []),
    "login after, then at, now": ("I120 P130 / - / -",
                                  "1@0.0 / 1@inf / 1@1.0", "1@0.0 / 1@inf / 1@1.0", []),
    "pick at the login instant": ("I0 P0 / - / -",
                                  "1@1.0 / 1@0.5 / 1@0.3333", "0@0.0 / 0@0.0 / 0@0.0", []),
    "duplicates": ("I0 P10 P10 / O60 O60 / -",
                   "2@2.0 / - / -", "2@2.0 / 2@1.0 / 2@0.6667", ["2@2.0", "2@2.0"]),
}


def events_of(spark, script: str, user: str = "1000"):
    rows = []
    for k, part in enumerate(script.split("/")):
        for token in part.split():
            if token == "-":
                continue
            ts = BASE + int(token[1:]) * 1000
            rows.append((ts, user, KIND[token[0]], FIRST + k, None, None, None, None))
    return spark.createDataFrame(
        rows, "time_stamp bigint, user_id string, event_type string, batch_id bigint, "
              "session_id string, item string, order_id string, quantity int")


def parse_expected(text: str) -> list:
    out = []
    for cell in text.split("/"):
        cell = cell.strip()
        if cell == "-":
            out.append(None)
        else:
            count, rate = cell.split("@")
            out.append((int(count), float(rate)))
    return out


def same(actual, expected):
    if actual is None or expected is None:
        return actual == expected
    count, rate = actual
    if count != expected[0]:
        return False
    if math.isinf(expected[1]):
        return math.isinf(rate)
    return abs(rate - expected[1]) < 5e-5


@pytest.mark.parametrize("name", sorted(CASES))
def test_live_job(spark, name):
    script, live, _, _ = CASES[name]
    events = events_of(spark, script)
    history = live_state.rate_history(events, INTERVAL, last=FIRST + 2).collect()
    by_batch = {r.batch_id - FIRST: (r.pick_count, r.pick_rate) for r in history}
    actual = [by_batch.get(k) for k in range(3)]
    assert all(same(a, e) for a, e in zip(actual, parse_expected(live))), actual


@pytest.mark.parametrize("name", sorted(CASES))
def test_live_job_as_of_each_batch(spark, name):
    script, live, _, _ = CASES[name]
    events = events_of(spark, script)
    for k, expected in enumerate(parse_expected(live)):
        rows = live_state.pick_rate(events, FIRST + k, INTERVAL).collect()
        actual = (rows[0].pick_count, rows[0].pick_rate) if rows else None
        assert same(actual, expected), (k, actual)


@pytest.mark.parametrize("name", sorted(CASES))
def test_earlier_job(spark, name):
    script, _, earlier, _ = CASES[name]
    events = events_of(spark, script)
    for k, expected in enumerate(parse_expected(earlier)):
        rows = earlier_state.user_rates_as_of(events, FIRST + k, INTERVAL).collect()
        actual = (rows[0].pick_count, rows[0].pick_rate) if rows else None
        assert same(actual, expected), (k, actual)


@pytest.mark.parametrize("name", sorted(CASES))
def test_earlier_job_at_logout(spark, name):
    script, _, _, at_logout = CASES[name]
    events = events_of(spark, script)
    rows = earlier_state.session_final_rates(events).collect()
    actual = sorted((r.pick_count, r.session_rate) for r in rows)
    expected = sorted(parse_expected(" / ".join(at_logout))) if at_logout else []
    assert len(actual) == len(expected)
    assert all(same(a, e) for a, e in zip(actual, expected)), actual
