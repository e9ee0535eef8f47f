"""Visible state of rounds: hidden word, mask, misses, status and phase.

All of it is per-row column arithmetic over the round's own guess array after
one equi-join from ``word_id`` to the lexicon; nothing here shuffles except
that join, which the planner turns into a broadcast when the lexicon is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsift.functions.letters import UPPER, ascii_upper
from wordsift.sources.tables import ROUND_KEY

# A round is lost at exactly this many misses (a seventh miss reopens it).
MAX_MISSES = 6
NO_MISSES = "..."


def attach_target(rounds: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``target``: the round's word with ASCII letters upper-cased, or null."""
    words = lexicon.select("word_id", ascii_upper(F.col("word")).alias("target"))
    return rounds.join(words, "word_id", "left")


def mask_of(target: Column, guesses: Column) -> Column:
    """Each ASCII letter of the target that was guessed, '_' for every other character."""
    shown = F.transform(
        F.split(target, ""),
        lambda ch: F.when((ch >= "A") & (ch <= "Z") & F.array_contains(guesses, ch), ch).otherwise(F.lit("_")),
    )
    return F.when(target.isNull(), F.lit("")).otherwise(F.array_join(shown, ""))


def misses_of(target: Column, guesses: Column) -> Column:
    """Guesses whose letter the target lacks, in guess order; empty without a target."""
    return F.when(target.isNull(), F.array().cast("array<string>")).otherwise(
        F.filter(guesses, lambda g: F.instr(target, g) == 0)
    )


def with_state(rounds_with_target: DataFrame, max_misses: int = MAX_MISSES) -> DataFrame:
    """Add mask, misses, miss_count, miss_list, status, phase and revealed."""
    df = rounds_with_target
    df = df.withColumn("mask", mask_of(F.col("target"), F.col("guesses")))
    df = df.withColumn("misses", misses_of(F.col("target"), F.col("guesses")))
    df = df.withColumn("miss_count", F.size("misses").cast("long"))
    df = df.withColumn(
        "miss_list", F.when(F.col("miss_count") == 0, F.lit(NO_MISSES)).otherwise(F.array_join("misses", ","))
    )
    df = df.withColumn(
        "status",
        F.when(F.col("miss_count") == max_misses, "gameover")
        .when(F.col("target").isNotNull() & (F.col("mask") == F.col("target")), "win")
        .otherwise("guess"),
    )
    df = df.withColumn(
        "phase",
        F.when(F.size("guesses") == 0, F.when(F.col("word_id").isNull(), "not_started").otherwise("awaiting_guess"))
        .when(F.col("status") == "gameover", "lost")
        .when(F.col("status") == "win", "won")
        .otherwise("in_progress"),
    )
    return df.withColumn("revealed", F.when(F.col("phase") == "lost", F.col("target")))


STATE_COLUMNS = [
    "player_id", "round_no", "level", "word_id", "guesses", "target", "mask", "misses",
    "miss_count", "miss_list", "status", "phase", "revealed",
]


def derive_round_state(rounds: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Visible state of every round (one row per round of the input)."""
    return with_state(attach_target(rounds, lexicon))


def missed_letters(state: DataFrame) -> DataFrame:
    """One row per missed guess with its 0-based position in the guess order."""
    ex = state.filter(F.col("target").isNotNull()).select(
        *ROUND_KEY, "target", F.posexplode("guesses").alias("guess_no", "letter")
    )
    return ex.filter(F.instr(F.col("target"), F.col("letter")) == 0).select(
        *ROUND_KEY, F.col("guess_no").cast("int"), "letter"
    )


def unguessed_letters(rounds: DataFrame) -> DataFrame:
    """Letters A-Z not in the round's guesses, comparing without regard to case."""
    alphabet = F.array(*[F.lit(c) for c in UPPER])
    guessed = F.transform("guesses", lambda g: ascii_upper(g))
    return rounds.select(*ROUND_KEY, F.explode(F.array_except(alphabet, guessed)).alias("letter"))
