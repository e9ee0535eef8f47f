"""Reading the game's tables with fixed schemas, and the one-row-per-key views.

Every reader takes the folder that holds the tables; nothing here names a
location of its own.  Schemas are fixed so that a stray file can never change a
column's type, and so that stream readers can use the same schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "requests": (
        "player_id BIGINT, seq BIGINT, ts TIMESTAMP, received_at TIMESTAMP, "
        "path STRING, body STRING, client STRING"
    ),
    "rounds": (
        "player_id BIGINT, round_no BIGINT, level STRING, word_id BIGINT, "
        "guesses ARRAY<STRING>, updated_at TIMESTAMP"
    ),
    "proposals": (
        "batch_id BIGINT, player_id BIGINT, round_no BIGINT, letter STRING, proposed_at TIMESTAMP"
    ),
    "player_levels": "player_id BIGINT, level STRING, as_of_seq BIGINT, updated_at TIMESTAMP",
    "lexicon": "word_id BIGINT, word STRING",
    "wordlists": "list_id BIGINT, source STRING, fetched_at TIMESTAMP, body STRING",
    "templates": "theme STRING, line_no INT, lo INT, hi INT, template STRING",
}

ROUND_KEY = ["player_id", "round_no"]
REQUEST_KEY = ["player_id", "seq"]
PROPOSAL_KEY = ["batch_id", "player_id", "round_no"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the game's tables with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_any(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table whose schema is not fixed here (shared tables)."""
    return spark.read.parquet(table_path(base_dir, name))


def distinct_rounds(rounds: DataFrame) -> DataFrame:
    """One row per round: repeated rows of a round are identical copies."""
    return rounds.dropDuplicates(ROUND_KEY)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request: repeated deliveries are identical copies."""
    return requests.dropDuplicates(REQUEST_KEY)


def distinct_proposals(proposals: DataFrame) -> DataFrame:
    """One row per (batch, round): repeated proposal rows are identical copies."""
    return proposals.dropDuplicates(PROPOSAL_KEY)
