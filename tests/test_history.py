"""Versions of reviews against applying the events one by one, and merges of several edit logs in turn."""

import datetime as dt
import random

import pytest
from quire.operators.history import latest_copies, review_versions

EVENTS = "edit_id long, review_id long, action string, asin string, review_rating int, review_text string, changed_at timestamp"
BASE = "id long, asin string, review_rating int, review_text string"


def _day(n):
    return dt.datetime(2015, 1, 1) + dt.timedelta(days=n)


def _events(rnd, n, first=0):
    """Made-up events; review 1 has half of them, some are late, repeated or impossible."""
    events = []
    for i in range(first, first + n):
        action = rnd.choice(["insert", "update", "update", "delete", "other"])
        new = action in ("insert", "update")
        events.append((i, rnd.choice([1, rnd.randrange(12)]), action, rnd.choice(["P", "Q", None]) if action == "insert" else None,
                       rnd.choice([1, 5, None]) if new else None, f"text {i}" if new else None, _day(i // 3 + rnd.randrange(4) + (1000 if first else 0))))
    return events + events[::7]


def _apply(base, events):
    """All versions and the open one of each review, event by event."""
    state, versions = {}, []
    for row in base:
        state[row[0]] = [*row[1:], None]
    count = dict.fromkeys(state, 1)
    for _, i, action, asin, rating, text, at in sorted(set(events), key=lambda e: (e[6], e[0])):
        if action not in ("insert", "update", "delete") or (action == "insert" and asin is None) or (action != "insert" and i not in state):
            continue
        if old := state.pop(i, None):
            versions.append((i, count[i], *old, at))
        if action != "delete":
            count[i] = count.get(i, 0) + 1
            state[i] = [asin if action == "insert" else old[0], rating, text, at]
    return versions + [(i, count[i], *row, None) for i, row in state.items()], state


def test_versions_match_event_by_event(spark):
    base = [(i, f"B{i}", i % 5, f"old {i}") for i in range(8)]
    events = _events(random.Random(5), 300)
    got = [tuple(r) for r in review_versions(spark.createDataFrame(base, BASE), spark.createDataFrame(events, EVENTS).repartition(5)).collect()]
    assert sorted(got, key=repr) == sorted(_apply(base, events)[0], key=repr)


def test_copies_that_differ_leave_the_latest(spark):
    rows = [(1, "B", 4, "b", _day(1)), (1, "A", 5, "a", _day(2)), (1, "A", None, "z", _day(2)), (2, None, 1, None, _day(0))]
    table = spark.createDataFrame(rows, BASE + ", added_at timestamp")
    assert sorted(tuple(r) for r in latest_copies(table).collect()) == [(1, "A", None, "z"), (2, None, 1, None)]
