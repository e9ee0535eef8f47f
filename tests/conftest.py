"""Shared fixtures: one local session, the test data folder, a DuckDB connection."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from wordsift.session import build_session

GAME_TABLES = ["requests", "rounds", "proposals", "player_levels", "lexicon", "wordlists", "templates"]


@pytest.fixture(scope="session")
def spark():
    yield build_session("local[4]", shuffle_partitions=8, driver_memory="4g")


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in GAME_TABLES + ["events", "documents"]:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def as_rows(records) -> list[tuple]:
    """Rows as sorted tuples with floats rounded and time zones dropped, for comparison."""
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)
