"""Daily reports over the request log."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from wordsift.operators import commands
from wordsift.plans import log_reports


@pytest.fixture(scope="module")
def requests(spark):
    """Requests made up for the test; one comes twice."""
    rows = [
        (1, 1, datetime(2026, 1, 5, 9), "/letter", '{"letter": "e"}'),
        (1, 2, datetime(2026, 1, 5, 9), "/letter", '{"letter": "7"}'),
        (1, 2, datetime(2026, 1, 5, 9), "/letter", '{"letter": "7"}'),
        (2, 1, datetime(2026, 1, 5, 10), "/level", '{"level": "Easy"}'),
        (2, 2, datetime(2026, 1, 6, 10), "/hint", None),
        (2, 3, datetime(2026, 1, 6, 10), "/undo", None),
        (3, 1, datetime(2026, 1, 6, 11), "/restart", "{}"),
    ]
    return spark.createDataFrame(rows, "player_id long, seq long, ts timestamp, path string, body string")


EXPECTED = {
    "reject_reasons_daily": {(date(2026, 1, 5), "not_letter", 1), (date(2026, 1, 5), "bad_level", 1), (date(2026, 1, 6), "unknown", 1)},
    "daily_active_players": {(date(2026, 1, 5), 1, 1), (date(2026, 1, 6), 2, 2)},
}


@pytest.mark.parametrize("name", EXPECTED)
def test_repeated_deliveries_are_found_without_shuffling_bodies(requests, name):
    report = getattr(log_reports, name)(requests)
    assert {tuple(r) for r in report.collect()} == EXPECTED[name]
    assert "first(body" not in report._jdf.queryExecution().optimizedPlan().toString()


def test_longer_logs_are_judged_in_more_tasks(requests, monkeypatch):
    monkeypatch.setattr(commands, "TASK_COMMANDS", 1)
    assert log_reports.judged_by_day(requests).rdd.getNumPartitions() == requests.count()


# Bodies made up for the test, with the argument and the reject reason of a guess.
BODIES = {
    '{"letter":"e"}': ("E", None),
    ' { "letter" : "e" }\r\n': ("E", None),
    '{"letter":"\\u0065"}': ("E", None),
    '{"by":1,"letter":"e"}': ("E", None),
    '{"letter":"a","letter":"e"}': ("E", None),
    '{"letter":"sTart"}': (None, None),
    '{"letter":"start "}': ("start ", "not_letter"),
    '{"letter":"e"}{}': (None, "not_letter"),
    '{"letter":"e"}\x0b': (None, "not_letter"),
    '{"letter":5}': (None, "not_letter"),
    '{"level":"easy"}': (None, "not_letter"),
    "": (None, "not_letter"),
    None: (None, "not_letter"),
}


def test_rejected_commands_are_found_without_parsing_bodies_many_times(spark):
    log = spark.createDataFrame([("/letter", b) for b in BODIES], "path string, body string")
    decoded = commands.decode_requests(log)
    assert {r.body: (r.arg, r.reject) for r in decoded.collect()} == BODIES
    rejected = decoded.filter("reject IS NOT NULL").select("body", "reject")
    assert {r.body: r.reject for r in rejected.collect()} == {b: reject for b, (_, reject) in BODIES.items() if reject}
    assert rejected._jdf.queryExecution().optimizedPlan().toString().count("parseJson") <= 30
