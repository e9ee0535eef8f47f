"""Player strength against an exact solution with dense matrices."""

from __future__ import annotations

import numpy as np
import pytest

from wordsift.operators.player_strength import player_strength
from wordsift.plans import catalog


def exact_effects(rounds: list[tuple], won: list[int]) -> dict:
    """Newton's method on the whole matrix; keys are (position in the row, value)."""
    names = sorted({(i, v) for r in rounds for i, v in enumerate(r)}, key=repr)
    place = {k: i for i, k in enumerate(names)}
    z = np.zeros((len(rounds), len(names)))
    for row, r in zip(z, rounds):
        row[[place[k] for k in enumerate(r)]] = 1
    x = np.zeros(len(names))
    for _ in range(30):
        p = 1 / (1 + np.exp(-z @ x))
        x -= np.linalg.solve(np.eye(len(names)) + z.T @ (z * (p * (1 - p))[:, None]), z.T @ (p - won) + x)
    return dict(zip(names, x))


def compare(state, found):
    rows = state.filter("phase IN ('won', 'lost')").collect()
    exact = exact_effects([(r.player_id, r.word_id, r.level) for r in rows], [r.phase == "won" for r in rows])
    assert {r.player_id for r in found} == {r.player_id for r in rows}
    for r in found:
        own = [x.phase for x in rows if x.player_id == r.player_id]
        assert (r.n_rounds, r.n_won) == (len(own), own.count("won"))
        assert r.odds_factor == pytest.approx(np.exp(exact[0, r.player_id]), rel=0.01)


def test_strength_of_the_small_tables(spark, small_dir):
    compare(catalog._state(spark, small_dir), catalog.player_strength(spark, small_dir).collect())


def test_strength_with_one_player_in_most_rounds(spark):
    """Made-up rounds: player 1 wins nearly all of many rounds of hard words that others lose."""
    rng = np.random.default_rng(3)
    rows = [(1, int(rng.integers(4)), "easy", "won" if rng.random() < 0.95 else "lost") for _ in range(400)]
    rows += [(p, int(rng.integers(6)), "normal", "won" if rng.random() < 0.2 else "lost") for p in range(2, 30) for _ in range(3)]
    state = spark.createDataFrame([*rows, (50, 1, "easy", "in_progress")], "player_id long, word_id long, level string, phase string")
    compare(state, player_strength(state).collect())
    assert player_strength(state.filter("phase = 'in_progress'")).collect() == []
