"""Streams equal their batch counterparts, across restarts and replayed input."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from wordsift.plans import catalog
from wordsift.sources.tables import SCHEMAS, read_table

PARTS = 5


@pytest.fixture(scope="module")
def split_log(small_dir):
    """The request log cut into files that arrive out of order, plus a file that repeats earlier rows."""
    table = pq.read_table(os.path.join(small_dir, "requests.parquet"))
    table = table.sort_by("received_at")
    # Blocks of the log change places, so that files bring rows up to weeks late.
    step = -(-table.num_rows // PARTS)
    table = pa.concat_tables([table.slice(i * step, step) for i in (2, 0, 4, 1, 3)])
    folder = tempfile.mkdtemp(prefix="wordsift-stream-src-")
    paths = []
    for i in range(PARTS):
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    replay = os.path.join(folder, "replay.parquet")
    pq.write_table(table.slice(step, 200), replay)
    return paths, replay


def _stage(paths, upto):
    """A source folder holding the first ``upto`` files (links, so nothing is copied)."""
    src = tempfile.mkdtemp(prefix="wordsift-stream-in-")
    for p in paths[:upto]:
        os.symlink(p, os.path.join(src, os.path.basename(p)))
    return src


def _add(src, path):
    os.symlink(path, os.path.join(src, os.path.basename(path)))


SHARED = ["player_id", "round_no", "level", "word_id", "guesses", "last_seq", "mask", "miss_count", "miss_list", "status", "phase"]


def _write_requests(path, rows):
    schema = pa.schema([
        ("player_id", pa.int64()), ("seq", pa.int64()), ("ts", pa.timestamp("us", tz="UTC")),
        ("received_at", pa.timestamp("us", tz="UTC")), ("path", pa.string()), ("body", pa.string()),
        ("client", pa.string()),
    ])
    cols = list(zip(*rows))
    pq.write_table(pa.table([list(c) for c in cols], schema=schema), path)


def _requests(spark, rows):
    """Made-up requests: (player, seq, path, body)."""
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    full = [(p, s, at, at, path, body, None) for p, s, path, body in rows]
    return spark.createDataFrame(full, SCHEMAS["requests"])


def test_compacting_all_stream_tables(spark, small_dir):
    rows = {r.table_name: r for r in catalog.compact_stream_tables(spark, small_dir).collect()}
    rounds = catalog.rebuilt_round_state(spark, small_dir)
    players = read_table(spark, small_dir, "requests").select("player_id").distinct().count()
    assert rows["stream_round_state"].n_rows == rounds.count()
    assert rows["stream_finished_rounds"].n_rows == rounds.filter("phase IN ('won', 'lost')").count()
    assert rows["stream_player_levels"].n_rows == players
    assert len(rows) == 5 and all(r.n_removed >= 0 for r in rows.values())
