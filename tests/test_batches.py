"""Guess batches against a plain-Python replay of the same rules on the small tables."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck_for
from wordsift.plans import catalog

UP = str.maketrans("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def one_letter(s):
    return s is not None and len(s) == 1 and s.isascii() and s.isalpha()


def candidates(target, guesses, words):
    mask = "".join(c if "A" <= c <= "Z" and c in guesses else "_" for c in target)
    misses = [g for g in guesses if g not in target]
    out = []
    for wid, w in words.items():
        u = w.translate(UP)
        if len(u) != len(mask) or any(m != "_" and m != c for m, c in zip(mask, u)):
            continue
        if any(x in u for x in misses):
            continue
        out.append((wid, u))
    return out


def draw(pool, p, r, letter):
    return min(pool, key=lambda wid: hashlib.md5(f"42:swap:{p}:{r}:{letter}:{wid}".encode()).hexdigest())


def judge(row, key, letter, words, mode=None):
    """(outcome, new_word_id, pool_size) of one proposal against one round row."""
    if row is None:
        return "no_round", None, 0
    if row["word_id"] is None:
        return "no_target", None, 0
    if not one_letter(letter):
        return "not_letter", None, 0
    L = letter.translate(UP)
    if L in row["guesses"]:
        return "repeated", None, 0
    rule = mode or row["level"]
    wid = row["word_id"]
    pool = []
    if rule in ("nightmare", "easy") and wid in words:
        cands = candidates(words[wid].translate(UP), row["guesses"], words)
        pool = [i for i, u in cands if (L in u) == (rule == "easy")]
    new = draw(pool, key[0], key[1], L) if pool else wid
    if new not in words:
        return "unknown_word", new, len(pool)
    return ("hit" if L in words[new].translate(UP) else "miss"), new, len(pool)


@pytest.fixture(scope="module")
def tables(small_dir):
    con = duck_for(small_dir)
    rounds = {
        (p, r): {"level": lv, "word_id": w, "guesses": list(g), "updated_at": u}
        for p, r, lv, w, g, u in con.execute("SELECT DISTINCT * FROM rounds").fetchall()
    }
    props = con.execute("SELECT DISTINCT batch_id, player_id, round_no, letter, proposed_at FROM proposals").fetchall()
    words = dict(con.execute("SELECT word_id, word FROM lexicon").fetchall())
    return rounds, props, words


def brute_replay(tables):
    rounds, props, words = tables
    table = {k: dict(v, guesses=list(v["guesses"])) for k, v in rounds.items()}
    outcomes = {}
    for b, p, r, letter, at in sorted(props, key=lambda x: x[0]):
        row = table.get((p, r))
        outcome, new, _ = judge(row, (p, r), letter, words)
        swapped = False
        if outcome in ("hit", "miss", "unknown_word"):
            swapped = new != row["word_id"]
            row.update(word_id=new, guesses=row["guesses"] + [letter.translate(UP)], updated_at=at)
        outcomes[(b, p, r)] = (outcome, swapped)
    return table, outcomes


@pytest.mark.parametrize("mode", ["nightmare", "easy"])
def test_retarget_matches_plain_python(spark, small_dir, tables, mode):
    rounds, props, words = tables
    expected = {}
    for b, p, r, letter, _ in props:
        outcome, new, pool = judge(rounds.get((p, r)), (p, r), letter, words, mode)
        if outcome in ("hit", "miss", "unknown_word"):
            expected[(b, p, r)] = (new, pool)
    got = {
        (x.batch_id, x.player_id, x.round_no): (x.word_id, x.pool_size)
        for x in getattr(catalog, f"{mode}_retarget")(spark, small_dir).collect()
    }
    assert got == expected


def test_apply_first_batch(spark, small_dir, tables):
    rounds, props, words = tables
    expected = {k: (v["word_id"], list(v["guesses"])) for k, v in rounds.items()}
    for b, p, r, letter, _ in props:
        if b != 1:
            continue
        outcome, new, _ = judge(rounds.get((p, r)), (p, r), letter, words)
        if outcome in ("hit", "miss", "unknown_word"):
            expected[(p, r)] = (new, rounds[(p, r)]["guesses"] + [letter.translate(UP)])
    got = {(x.player_id, x.round_no): (x.word_id, list(x.guesses)) for x in catalog.apply_guess_batch(spark, small_dir).collect()}
    assert got == expected


def test_candidate_split_adds_up(spark, small_dir):
    split = catalog.candidate_split(spark, small_dir)
    counts = catalog.candidate_counts(spark, small_dir)
    j = split.join(counts, ["player_id", "round_no"])
    assert j.filter(F.col("n_with") + F.col("n_without") != F.col("n_candidates")).count() == 0
    assert split.count() > 0


def test_guess_batch_effects_law(spark, data_root):
    eff = catalog.guess_batch_effects(spark, os.path.join(data_root, "odd"))
    bad = eff.filter(F.col("n_proposals") != F.col("n_hits") + F.col("n_misses") + F.col("n_unknown_word") + F.col("n_ignored"))
    assert bad.count() == 0 and eff.count() > 0
