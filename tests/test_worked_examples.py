"""Small hand-built tables with known answers: state, candidates, hints, log replay, draws, screens.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from wordsift.operators import commands, lexicon as lex_ops, reports, search, state

WORDS = ["lime", "mime", "dime", "dome", "lamp", "kiwi", "fig", "yam", "mango", "melon"]


@pytest.fixture(scope="module")
def lexicon(spark):
    raw = spark.createDataFrame([(1, json.dumps(WORDS))], "list_id BIGINT, body STRING")
    v = F.try_variant_get(F.try_parse_json("body"), "$", "array<string>")
    return raw.select(F.posexplode(v).alias("word_id", "word")).select(F.col("word_id").cast("long"), "word")


ROUNDS = [
    # player, word_id, guesses, mask, miss_list, status, phase, candidate ids
    (1, None, "", "", "...", "guess", "not_started", []),
    (2, 0, "", "____", "...", "guess", "awaiting_guess", [0, 1, 2, 3, 4, 5]),
    (3, 0, "M", "__M_", "...", "guess", "in_progress", [0, 1, 2, 3, 4]),
    (4, 0, "MOE", "__ME", "O", "guess", "in_progress", [0, 1, 2]),
    (5, 6, "FIG", "FIG", "...", "win", "won", [6]),
    (6, 6, "ABCDEH", "___", "A,B,C,D,E,H", "gameover", "lost", [6]),
    (7, 6, "ABCDEHJ", "___", "A,B,C,D,E,H,J", "guess", "in_progress", [6]),
    (8, 6, "FIGABCDEH", "FIG", "A,B,C,D,E,H", "gameover", "lost", [6]),
    (9, 6, "FIGABCDEHJ", "FIG", "A,B,C,D,E,H,J", "win", "won", [6]),
]


@pytest.fixture(scope="module")
def rounds(spark):
    rows = [(p, 0 if p == 1 else 1, "normal", w, list(g), dt.datetime(2024, 1, 1)) for p, w, g, *_ in ROUNDS]
    return spark.createDataFrame(
        rows, "player_id BIGINT, round_no BIGINT, level STRING, word_id BIGINT, guesses ARRAY<STRING>, updated_at TIMESTAMP"
    )


@pytest.fixture(scope="module")
def round_state(rounds, lexicon):
    return state.derive_round_state(rounds, lexicon).cache()


def test_lexicon_from_json_numbers_from_zero(lexicon):
    got = {r.word_id: r.word for r in lexicon.collect()}
    assert got == dict(enumerate(WORDS))


def test_state_columns(round_state):
    got = {r.player_id: (r.mask, r.miss_list, r.status, r.phase) for r in round_state.collect()}
    for p, _, _, mask, miss_list, status, phase, _ in ROUNDS:
        assert got[p] == (mask, miss_list, status, phase), p


def test_revealed_only_when_lost(round_state):
    got = {r.player_id: r.revealed for r in round_state.collect()}
    assert got[6] == "FIG" and got[8] == "FIG"
    assert all(v is None for p, v in got.items() if p not in (6, 8))


def test_candidates(round_state, lexicon):
    got = {}
    for r in search.round_candidates(round_state, lexicon).collect():
        got.setdefault(r.player_id, []).append(r.word_id)
    for p, *_, cands in ROUNDS:
        assert sorted(got.get(p, [])) == cands, p


def test_candidates_equal_pattern_matches_minus_excluded(round_state, lexicon):
    pm = {(r.player_id, r.word_id) for r in search.pattern_match(round_state, lexicon).collect()}
    ex = {(r.player_id, r.word_id) for r in search.excluded_words(round_state, lexicon).collect()}
    cands = {(r.player_id, r.word_id) for r in search.round_candidates(round_state, lexicon).collect()}
    assert cands == pm - ex


def test_hints_for_player_3(round_state, lexicon):
    got = [
        (r.hint_rank, r.letter, r.n_words, r.words)
        for r in search.letter_hints(round_state, lexicon).filter("player_id = 3").orderBy("hint_rank").collect()
    ]
    assert got == [
        (1, "E", 4, "lime, mime, dime, dome"),
        (2, "I", 3, "lime, mime, dime"),
        (3, "D", 2, "dime, dome"),
        (4, "L", 2, "lime, lamp"),
        (5, "A", 1, "lamp"),
        (6, "O", 1, "dome"),
        (7, "P", 1, "lamp"),
    ]


def test_hints_count_words_not_occurrences(round_state, lexicon):
    got = {r.letter: r.n_words for r in search.round_hints(round_state, lexicon).filter("player_id = 2").collect()}
    assert got["M"] == 5 and got["I"] == 4


def test_unguessed_letters(rounds):
    got = {r.player_id: 0 for r in rounds.collect()}
    for r in state.unguessed_letters(rounds).collect():
        got[r.player_id] += 1
    assert got[1] == 26 and got[4] == 23 and got[9] == 16


def test_missed_letters_positions(round_state):
    got = [(r.guess_no, r.letter) for r in state.missed_letters(round_state).filter("player_id = 4").collect()]
    assert got == [(1, "O")]


def _ts(seq):
    return dt.datetime(2024, 1, 1) + dt.timedelta(seconds=seq)


LOG = [
    # seq, path, body, kind, reject, round_no, level, guesses after the row
    (1, "/letter", '{"letter":"e"}', "guess", None, 0, "normal", ""),
    (2, "/letter", '{"letter":"StArT"}', "start", None, 1, "normal", ""),
    (3, "/letter", '{"letter":"m"}', "guess", None, 1, "normal", "M"),
    (4, "/letter", '{"letter":"7"}', "guess", "not_letter", 1, "normal", "M"),
    (5, "/letter", '{"letter":"ab"}', "guess", "not_letter", 1, "normal", "M"),
    (6, "/letter", '{"letter":"é"}', "guess", "not_letter", 1, "normal", "M"),
    (7, "/letter", "{oops", "guess", "not_letter", 1, "normal", "M"),
    (8, "/letter", '{"letter":"o"}', "guess", None, 1, "normal", "MO"),
    (9, "/letter", '{"letter":"M"}', "guess", None, 1, "normal", "MO"),
    (10, "/undo", None, "undo", None, 1, "normal", "M"),
    (11, "/letter", '{"letter":"o"}', "guess", None, 1, "normal", "MO"),
    (12, "/level", '{"level":"easy"}', "level", None, 1, "easy", "MO"),
    (13, "/level", '{"level":"NORMAL"}', "level", "bad_level", 1, "easy", "MO"),
    (14, "/restart", None, "start", None, 2, "easy", ""),
    (15, "/undo", None, "undo", None, 2, "easy", ""),
    (16, "/other", None, "unknown", "unknown", 2, "easy", ""),
    (17, "/letter", '{"letter":"k"}', "guess", None, 2, "easy", "K"),
]


@pytest.fixture(scope="module")
def requests(spark):
    rows = [(1, s, _ts(s), _ts(s), p, b, "test/1") for s, p, b, *_ in LOG]
    # One repeated delivery, as the collector sometimes stores.
    rows.append(rows[7])
    return spark.createDataFrame(
        rows,
        "player_id BIGINT, seq BIGINT, ts TIMESTAMP, received_at TIMESTAMP, path STRING, body STRING, client STRING",
    )


def test_decode_and_scan(requests):
    cmds = commands.ingest_requests(requests)
    got = {r.seq: (r.kind, r.reject, r.round_no, r.level) for r in commands.scan_commands(cmds).collect()}
    assert len(got) == len(LOG)
    for seq, _, _, kind, reject, rnd, level, _ in LOG:
        assert got[seq] == (kind, reject, rnd, level), seq


def test_replay_guesses_after_each_prefix(spark, requests, lexicon):
    for cut in (9, 10, 11, 13, 15, 17):
        prefix = requests.filter(F.col("seq") <= cut)
        rounds = {r.round_no: "".join(r.guesses) for r in commands.rebuild_rounds(prefix, lexicon).collect()}
        expected = [row for row in LOG if row[0] <= cut][-1]
        assert rounds[expected[5]] == expected[7], cut


def test_draws_with_seed_42(spark, lexicon):
    keys = spark.createDataFrame([(1, 1), (1, 2), (1, 0)], "player_id BIGINT, round_no BIGINT")
    got = {r.round_no: r.word_id for r in commands.assign_targets(keys, lexicon, 42).collect()}
    assert got == {1: 0, 2: 7, 0: None}


def test_draw_from_empty_lexicon_is_null(spark, lexicon):
    keys = spark.createDataFrame([(1, 1)], "player_id BIGINT, round_no BIGINT")
    assert commands.assign_targets(keys, lexicon.limit(0), 42).first().word_id is None


def test_undo_usage(requests):
    got = commands.undo_usage(requests).first()
    assert (got.n_undo, got.n_effective, got.n_noop) == (2, 1, 1)


def _proposal(spark, rows):
    return spark.createDataFrame(
        [(1, p, 1, letter, dt.datetime(2024, 2, 1)) for p, letter in rows],
        "batch_id BIGINT, player_id BIGINT, round_no BIGINT, letter STRING, proposed_at TIMESTAMP",
    )


TEMPLATES = [
    ("classic", 0, 0, 6, "# :TITLE:"),
    ("classic", 1, 0, 5, "open [:WORD:]"),
    ("classic", 1, 6, 6, "closed [:WORD:]"),
    ("classic", 2, 0, 6, "missed :GUESSES:"),
    ("classic", 3, 0, 6, ":WORD: / :MSG:"),
    ("other", 0, 0, 9, "never shown :MSG:"),
]


def test_reports(spark, round_state):
    t = spark.createDataFrame(TEMPLATES, "theme STRING, line_no INT, lo INT, hi INT, template STRING")
    got = {r.player_id: r.report for r in reports.render_round_screens(round_state, t, "classic", "demo").collect()}
    assert got[1] == "# demo\nopen []\nmissed ...\n:WORD: / not_started"
    assert got[4] == "# demo\nopen [__ME]\nmissed O\n:WORD: / in_progress"
    assert got[6] == "# demo\nclosed [___]\nmissed A,B,C,D,E,H\n:WORD: / lost"
    assert got[7] == ""


def test_template_band_coverage(spark):
    t = spark.createDataFrame(TEMPLATES, "theme STRING, line_no INT, lo INT, hi INT, template STRING")
    got = {(r.theme, r.miss_count): (r.n_lines, r.n_line_nos) for r in reports.template_band_coverage(t).collect()}
    assert got[("classic", 0)] == (4, 4) and got[("classic", 6)] == (4, 4) and got[("classic", 7)] == (0, 0)
    assert got[("other", 10)] == (0, 0) and len(got) == 22


def test_wordlists(spark):
    made_up = [
        (1, "a", dt.datetime(2024, 1, 1), '["Apple", "b c", 3, null, "x\\u0041", "ok", "ok"]'),
        (1, "a", dt.datetime(2024, 1, 2), '["late", "fetch"]'),
        (2, "b", dt.datetime(2024, 1, 1), '{"words": ["no"]}'),
        (3, "c", dt.datetime(2024, 1, 1), None),
        (4, "d", dt.datetime(2024, 1, 1), '["trunc'),
        (5, "e", dt.datetime(2024, 1, 1), '["Zed", "café", "ok"]'),
    ]
    wl = spark.createDataFrame(made_up, "list_id BIGINT, source STRING, fetched_at TIMESTAMP, body STRING")
    words = {(r.list_id, r.word_id): r.word for r in lex_ops.build_lexicon(wl).collect()}
    assert words == {(1, 0): "late", (1, 1): "fetch", (5, 0): "zed", (5, 2): "ok"}
    q = {r.list_id: (r.status, r.n_elements, r.n_kept, r.n_dropped) for r in lex_ops.wordlist_quality_report(wl).collect()}
    assert q == {
        1: ("ok", 2, 2, 0), 2: ("not_array", None, None, None), 3: ("null_body", None, None, None),
        4: ("not_array", None, None, None), 5: ("ok", 3, 2, 1),
    }
    lex = spark.createDataFrame([(10, "Late"), (12, "ok")], "word_id BIGINT, word STRING")
    ext = lex_ops.extend_lexicon(lex, lex_ops.build_lexicon(wl))
    assert sorted((r.word_id, r.word) for r in ext.collect()) == [(10, "Late"), (12, "ok"), (13, "fetch"), (14, "zed")]
    again = lex_ops.extend_lexicon(ext, lex_ops.build_lexicon(wl))
    assert again.count() == ext.count()


def test_a_round_of_very_many_commands(spark):
    """Made-up round: 300,000 guesses and undos in turn, then two guesses that stay."""
    ops = spark.range(1, 300_001).selectExpr("id AS seq", "if(id % 2 = 1, 'guess', 'undo') AS kind", "if(id % 2 = 1, char(65 + id % 26), null) AS arg")
    ends = spark.createDataFrame([(0, "start", None), (300_001, "guess", "Q"), (300_002, "guess", "A"), (300_003, "guess", "Q")], ops.schema)
    log = ops.union(ends).selectExpr("7L AS player_id", "*", "timestamp_seconds(seq) AS ts", "CAST(null AS string) AS reject")
    r = commands.replay_rounds(commands.scan_commands(log)).first()
    assert (r.round_no, r.guesses, r.last_seq, r.last_ts.timestamp()) == (1, ["Q", "A"], 300_003, 300_003)
