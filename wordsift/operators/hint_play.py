"""Playing every dictionary word by always guessing the best hint letter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordsift.functions.letters import ascii_upper
from wordsift.operators.search import LexiconIndex, judge_patterns, seen_pattern
from wordsift.operators.state import MAX_MISSES, with_state
from wordsift.session import saved


def rate_words_by_hints(lexicon: DataFrame) -> DataFrame:
    """Each word with the guesses, misses and phase of a round in which every guess is the best hint.

    All words are played at once, one letter in each step, so there are at
    most 26 steps.  Equal words are played once, and words that look the same
    to the player so far share one search for the next letter.
    """
    index = LexiconIndex(lexicon)
    targets = lexicon.select(ascii_upper("word").alias("target")).distinct()
    rounds = saved(targets.select("target", F.array().cast("array<string>").alias("guesses"), F.lit(True).alias("open")))
    while not rounds.filter("open").isEmpty():
        seen = rounds.select("*", *seen_pattern(F.col("target"), F.col("guesses")))
        undecided = F.col("open") & (F.bit_count("miss_bits") < MAX_MISSES) & (F.col("mask") != F.col("target"))
        hints = judge_patterns(seen.filter(undecided), index)
        letter = F.when(undecided, F.col("top_letter"))
        guesses = F.when(letter.isNotNull(), F.array_append("guesses", letter)).otherwise(F.col("guesses"))
        rounds = saved(
            seen.join(hints, ["mask", "miss_bits"], "left").select(
                "target", guesses.alias("guesses"), letter.isNotNull().alias("open")
            )
        )
    index.release()
    played = lexicon.withColumn("target", ascii_upper("word")).join(rounds, "target")
    return with_state(played).select(
        "word_id", "word", "guesses", F.size("guesses").cast("long").alias("n_guesses"), "miss_count", "phase"
    )
