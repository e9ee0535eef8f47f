"""Jobs that write: the tables they leave, and that a second run changes nothing."""

from __future__ import annotations

import pytest

from tests.conftest import as_rows
from wordsift.operators import commands
from wordsift.plans import catalog
from wordsift.sources.tables import read_table
from wordsift.sources.versions import latest_version, read_stored, store

WRITERS = {
    "rebuild_rounds": "rebuilt_rounds",
    "rebuilt_round_state": "rebuilt_round_state",
    "derive_round_state": "round_state",
    "merge_rebuilt_rounds": "rounds",
    "upsert_player_levels": "player_levels",
    "apply_guess_batch": "rounds",
    "build_lexicon": "words",
    "extend_lexicon": "lexicon",
    "render_round_screens": "screens",
    "screens_from_log": "log_screens",
}


def test_readers_see_the_latest_finished_version(spark, tmp_path):
    path = str(tmp_path / "numbers")
    assert read_stored(spark, path) is None
    store(spark.range(3), path)
    store(read_stored(spark, path).filter("id > 0"), path)
    spark.range(9).write.parquet(f"{path}/data-stopped")  # written, but never entered in the list
    assert latest_version(spark, path)[0] == 2
    assert sorted(r.id for r in read_stored(spark, path).collect()) == [1, 2]


@pytest.mark.parametrize("job", sorted(WRITERS))
def test_second_run_leaves_the_same_table(spark, small_dir, tmp_path, job):
    first = as_rows(getattr(catalog, job)(spark, small_dir, str(tmp_path)).collect())
    getattr(catalog, job)(spark, small_dir, str(tmp_path))
    assert first and as_rows(read_stored(spark, f"{tmp_path}/{WRITERS[job]}").collect()) == first


def test_requests_are_stored_once_however_often_the_job_runs(spark, small_dir, tmp_path):
    first = as_rows(catalog.ingest_requests(spark, small_dir, str(tmp_path)).collect())
    catalog.ingest_requests(spark, small_dir, str(tmp_path))
    accepted, rejected = (read_stored(spark, f"{tmp_path}/{name}") for name in ("commands", "rejected_commands"))
    assert accepted.filter("reject is not null").isEmpty() and rejected.filter("reject is null").isEmpty()
    assert not rejected.isEmpty() and as_rows(accepted.union(rejected).collect()) == first


def test_rows_set_aside(spark, small_dir, tmp_path):
    out = str(tmp_path)
    catalog.build_lexicon(spark, small_dir, out)
    report = catalog.wordlist_quality_report(spark, small_dir).filter("status != 'ok'")
    assert as_rows(read_stored(spark, f"{out}/unreadable_wordlists").collect()) == as_rows(
        report.select("list_id", "fetched_at", "status").collect()
    )
    catalog.apply_guess_batch(spark, small_dir, out)
    orphans = catalog.orphan_proposals(spark, small_dir).filter("batch_id = 1")
    assert as_rows(read_stored(spark, f"{out}/orphan_proposals").collect()) == as_rows(orphans.collect())


def test_log_is_shuffled_once_and_without_bodies(spark, small_dir):
    """The finished plan takes the dealt-out commands twice from one shuffle."""
    log = read_table(spark, small_dir, "requests")
    assigned = commands.round_assignment(commands.chunked_commands(log))
    assigned.collect()
    finished = assigned._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in finished
    assert not any("body" in line for line in finished.splitlines() if "Exchange" in line)


def test_a_longer_log_gets_more_tasks(spark, small_dir, monkeypatch):
    log = read_table(spark, small_dir, "requests")
    n_tasks = spark.sparkContext.defaultParallelism + 3
    monkeypatch.setattr(commands, "TASK_COMMANDS", -(-log.count() // n_tasks))
    n_tasks = commands.tasks_for(log)
    assert n_tasks > spark.sparkContext.defaultParallelism
    for job in (commands.level_timeline(commands.chunked_commands(log)), commands.undo_usage(log)):
        job.collect()
        finished = job._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        dealt = [line for line in finished.splitlines() if "REPARTITION_BY_NUM" in line]
        assert dealt and all(f", {n_tasks})" in line for line in dealt)
        assert "REPARTITION_BY_COL" not in finished
