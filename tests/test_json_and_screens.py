"""Known answers for strict JSON bodies and banded screen lines, on made-up rows."""

from __future__ import annotations

from wordsift.operators import commands, lexicon, reports


def test_bodies_must_hold_exactly_one_value(spark):
    bodies = ['{"letter":"a"}', '{"letter":"a"}]', '{"letter":"a"} {"letter":"b"}', '{"letter":"a"},{"v":1}', '["a"]', None, ""]
    rows = spark.createDataFrame([("/letter", b) for b in bodies], "path string, body string")
    got = {r.body: r.arg for r in commands.decode_requests(rows).collect()}
    assert got == {b: "A" if b == bodies[0] else None for b in bodies}
    lists = [(1, '["abc","de"]'), (2, '["abc","de"] junk'), (3, '{"a":1}')]
    frame = spark.createDataFrame(lists, "list_id long, body string").selectExpr("*", "timestamp'2026-01-01' AS fetched_at")
    assert {(r.list_id, r.word) for r in lexicon.build_lexicon(frame).collect()} == {(1, "abc"), (1, "de")}


def test_a_line_shows_only_within_its_band(spark):
    templates = [("t", 1, 7, 9, "late"), ("t", 2, 0, 5, ":WORD:"), ("t", 3, 9, 7, "never"), ("other", 1, 0, 9, "x")]
    frame = spark.createDataFrame(templates, "theme string, line_no int, lo int, hi int, template string")
    state = spark.createDataFrame(
        [(1, 1, 5, "guess", "_A", "B"), (1, 2, 7, "lost", "__", "B"), (1, 3, 6, "lost", "__", "B")],
        "player_id long, round_no long, miss_count long, phase string, mask string, miss_list string",
    )
    got = {r.round_no: r.report for r in reports.render_round_screens(state, frame, "t", "T").collect()}
    assert got == {1: "_A", 2: "late", 3: ""}
    assert {(r.round_no, r.line) for r in reports.screen_lines(state, frame, "t", "T").collect()} == {(1, "_A"), (2, "late")}
