"""Approximate reports within their stated error, and the shape of the physical plans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck_for
from wordsift.plans import catalog


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_daily_players(spark, mid_dir):
    got = {r.day: r.n_players for r in catalog.approx_daily_players(spark, mid_dir).collect()}
    exact = dict(duck_for(mid_dir).execute(
        "SELECT CAST(timezone('UTC', ts) AS DATE), count(DISTINCT player_id) FROM requests GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_round_length_quantiles(spark, mid_dir):
    rows = duck_for(mid_dir).execute(
        "SELECT DISTINCT ON (player_id, round_no) level, len(guesses) FROM rounds").fetchall()
    by_level = {}
    for level, n in rows:
        by_level.setdefault(level, []).append(n)
    for r in catalog.approx_round_length_quantiles(spark, mid_dir).collect():
        values = by_level[r.level]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(1 for x in values if x < v) / len(values)
            at_most = sum(1 for x in values if x <= v) / len(values)
            assert below <= q + 0.01 and at_most >= q - 0.01


def test_approx_top_players(spark, mid_dir):
    con = duck_for(mid_dir)
    counts = dict(con.execute("SELECT player_id, count(DISTINCT seq) FROM requests GROUP BY 1").fetchall())
    total = sum(counts.values())
    got = {r.player_id: r.est_requests for r in catalog.approx_top_players(spark, mid_dir).collect()}
    assert {p for p, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert all(counts[p] >= 0.005 * total and abs(got[p] - counts[p]) <= 0.001 * total for p in got)


def test_approx_candidate_counts(spark, small_dir):
    exact = {(r.player_id, r.round_no): r.n_candidates for r in catalog.candidate_counts(spark, small_dir).collect()}
    got = catalog.approx_candidate_counts(spark, small_dir).collect()
    assert got
    for r in got:
        e = exact[(r.player_id, r.round_no)]
        assert abs(r.est_candidates - e) <= max(0.1 * e, 2)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_jobs_run_no_python(spark, small_dir):
    for name in ["rebuild_rounds", "round_hints", "letter_hints", "excluded_words", "render_round_screens"]:
        plan = _plan(getattr(catalog, name)(spark, small_dir))
        assert "PythonUDF" not in plan and "EvalPython" not in plan, name


def test_candidate_join_broadcasts_the_lexicon(spark, small_dir):
    plan = catalog.round_candidates(spark, small_dir)._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "CartesianProduct" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = catalog.word_lengths(spark, small_dir)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<word:string>" in plan


def test_partitioning_does_not_change_results(spark, small_dir):
    a = catalog.rebuild_rounds(spark, small_dir)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = catalog.rebuild_rounds(spark, small_dir)
        key = F.concat_ws(":", "player_id", "round_no", F.array_join("guesses", ""), "word_id")
        assert a.select(key).subtract(b.select(key)).count() == 0 and a.count() == b.count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
