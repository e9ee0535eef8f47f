"""Jobs that follow players guess by guess, against plain-Python play on the small tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from functools import cache

import pytest

from tests.conftest import as_rows, duck_for
from tests.test_batches import UP, candidates, judge
from wordsift.plans import catalog, log_reports
from wordsift.sources.versions import read_stored


def phase(target, guesses):
    """Phase of a round that has a word."""
    misses = sum(g not in target for g in guesses)
    shown = all("A" <= c <= "Z" and c in guesses for c in target)
    return "awaiting_guess" if not guesses else "lost" if misses == 6 else "won" if shown else "in_progress"


@pytest.fixture(scope="module")
def words(small_dir):
    return dict(duck_for(small_dir).execute("SELECT word_id, word FROM lexicon").fetchall())


@pytest.fixture(scope="module")
def top_hint(words):
    """The best hint letter after some guesses on a word, or None."""

    @cache
    def of_pattern(mask, misses):
        # A word that shows exactly this mask: other characters stand for those not guessed.
        shown = set(mask) - {"_"}
        found = candidates(mask.replace("_", "-"), sorted(shown | misses), words)
        counts = Counter(c for _, u in found for c in set(u) if "A" <= c <= "Z" and c not in shown | misses)
        return min(counts, key=lambda c: (-counts[c], c), default=None)

    def hint(target, guesses):
        mask = "".join(c if "A" <= c <= "Z" and c in guesses else "_" for c in target)
        return of_pattern(mask, frozenset(g for g in guesses if g not in target))

    return hint


def test_hint_follow_rate(spark, small_dir, words, top_hint):
    rows = duck_for(small_dir).execute("SELECT DISTINCT player_id, round_no, level, word_id, guesses FROM rounds").fetchall()
    seen = defaultdict(list)
    for _, _, level, word_id, guesses in rows:
        if word_id in words:
            target = words[word_id].translate(UP)
            for i, letter in enumerate(guesses):
                best = top_hint(target, guesses[:i])
                if best:
                    seen[level].append((letter == best, phase(target, guesses) == "won"))

    def share(flags):
        return sum(flags) / len(flags) if flags else None

    expected = [
        (level, len(s), sum(f for f, _ in s), share([f for f, _ in s]), share([w for f, w in s if f]), share([w for f, w in s if not f]))
        for level, s in seen.items()
    ]
    assert as_rows(catalog.hint_follow_rate(spark, small_dir).collect()) == as_rows(expected)


def test_rate_words_by_hints(spark, small_dir, words, top_hint):
    expected = []
    for word_id, word in words.items():
        target, guesses = word.translate(UP), []
        while phase(target, guesses) in ("awaiting_guess", "in_progress") and (best := top_hint(target, guesses)):
            guesses.append(best)
        expected.append((word_id, word, guesses, len(guesses), sum(g not in target for g in guesses), phase(target, guesses)))
    assert as_rows(catalog.rate_words_by_hints(spark, small_dir).collect()) == as_rows(expected)


def test_swap_pressure(spark, small_dir, words):
    con = duck_for(small_dir)
    rounds = con.execute("SELECT DISTINCT player_id, round_no, word_id, guesses FROM rounds WHERE level = 'nightmare'").fetchall()
    table = {(p, r): {"level": "nightmare", "word_id": w, "guesses": g} for p, r, w, g in rounds}

    def pool(row):
        target = words.get(row["word_id"])
        return len(candidates(target.translate(UP), row["guesses"], words)) if target else 0

    found = {key: [0, 0, [pool(row)]] for key, row in table.items()}
    for _, p, r, letter in con.execute("SELECT DISTINCT batch_id, player_id, round_no, letter FROM proposals ORDER BY 1").fetchall():
        row = table.get((p, r))
        outcome, new, _ = judge(row, (p, r), letter, words)
        if outcome in ("hit", "miss", "unknown_word"):
            found[p, r][0] += 1
            found[p, r][1] += new != row["word_id"]
            row.update(word_id=new, guesses=row["guesses"] + [letter.translate(UP)])
            found[p, r][2].append(pool(row))
    expected = as_rows((*key, *f) for key, f in found.items())
    assert sum(f[1] for f in found.values()) > 0
    assert as_rows(catalog.swap_pressure(spark, small_dir).collect()) == expected


def test_replay_request_log(spark, small_dir, words):
    started = {(r.player_id, r.round_no): r for r in catalog.rebuild_rounds(spark, small_dir).collect()}
    log = catalog.round_assignment(spark, small_dir).join(catalog.level_timeline(spark, small_dir), ["player_id", "seq"])
    log = log.join(catalog.ingest_requests(spark, small_dir), ["player_id", "seq"]).orderBy("player_id", "seq").collect()
    table = {key: {"word_id": r.word_id, "guesses": [], "level": None, "swaps": 0} for key, r in started.items()}
    for c in log:
        key, row = (c.player_id, c.round_no), table[c.player_id, c.round_no]
        if c.round_no == 0 or c.reject:
            continue
        row["level"] = c.level
        if c.kind == "undo":
            row["guesses"] = row["guesses"][:-1]
        elif c.kind == "guess" and c.arg not in row["guesses"]:
            new = judge(row, key, c.arg, words)[1]
            row["swaps"] += new != row["word_id"]
            row.update(word_id=new, guesses=row["guesses"] + [c.arg])
    assert sum(row["swaps"] for row in table.values()) > 0
    got = catalog.replay_request_log(spark, small_dir).collect()
    assert len(got) == len(table)
    for r in got:
        row, first = table[r.player_id, r.round_no], started[r.player_id, r.round_no]
        assert (r.first_word_id, r.level, r.guesses) == (first.word_id, first.level, first.guesses)
        assert (r.word_id, r.n_swaps, r.guesses) == (row["word_id"], row["swaps"], row["guesses"])
        if r.word_id is not None:
            assert r.phase == phase(words[r.word_id].translate(UP), r.guesses)


def test_session_gaps(spark):
    """Made-up starts of one player: an hour idle, half an hour exactly, and a clock that runs ahead."""
    minutes = [0, 5, 65, 95, 300, 299]
    start = dt.datetime(2026, 1, 1, 0, 0)
    rows = [(1, i + 1, start + dt.timedelta(minutes=m), start, "/restart", None, None) for i, m in enumerate(minutes)]
    rows.append(rows[0])
    log = spark.createDataFrame(
        rows, "player_id BIGINT, seq BIGINT, ts TIMESTAMP, received_at TIMESTAMP, path STRING, body STRING, client STRING"
    )
    got = {r.round_no: (r.gap_s, r.sitting_no, r.sitting_rounds) for r in log_reports.session_gaps(log).collect()}
    assert got == {
        1: (None, 1, 2), 2: (300.0, 1, 2), 3: (3600.0, 2, 2), 4: (1800.0, 2, 2), 6: (12240.0, 3, 2), 5: (60.0, 3, 2),
    }


def test_session_gaps_of_overlapping_rounds(spark, small_dir):
    expected, last, sitting = [], {}, Counter()
    for r in catalog.round_durations(spark, small_dir).orderBy("player_id", "first_ts", "round_no").collect():
        p = r.player_id
        gap = (r.first_ts - last[p]) / dt.timedelta(seconds=1) if p in last else None
        sitting[p] += gap is None or gap > 1800
        last[p] = max(last.get(p, r.last_ts), r.last_ts)
        expected.append((p, r.round_no, r.first_ts, gap, sitting[p]))
    sizes = Counter((row[0], row[4]) for row in expected)
    expected = [(*row, sizes[row[0], row[4]]) for row in expected]
    assert any(row[3] is not None and row[3] < 0 for row in expected)
    assert as_rows(catalog.session_gaps(spark, small_dir).collect()) == as_rows(expected)


def test_refresh_leaves_its_own_tables_as_they_are(spark, small_dir, tmp_path):
    out = str(tmp_path)
    first = {r.table_name: r for r in catalog.refresh_game_tables(spark, small_dir, out).collect()}
    assert set(first) == {"commands", "rejected_commands", "player_levels", "rounds", "orphan_proposals"}
    assert first["rounds"].n_new > 0 and first["rounds"].n_changed > 0
    tables = {name: as_rows(read_stored(spark, f"{out}/{name}").collect()) for name in first}
    again = {r.table_name: r for r in catalog.refresh_game_tables(spark, small_dir, out).collect()}
    for name, r in again.items():
        assert r.n_rows == first[name].n_rows == len(tables[name])
        assert as_rows(read_stored(spark, f"{out}/{name}").collect()) == tables[name]
        if name in ("rounds", "player_levels"):
            assert (r.n_new, r.n_changed) == (0, 0)
