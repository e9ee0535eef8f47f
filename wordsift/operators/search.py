"""Candidate words of rounds: pattern match, exclusion, counts and letter hints.

A round's mask is a wildcard pattern over words of its length; missed letters
rule words out.  The match is an equi-join on length with a residual test that
starts with 64-bit arithmetic: every word carries its letter set (26 bits) and
every round the set of its missed letters and of the letters its mask shows.
Only pairs that pass both bit tests reach LIKE, and since all words of a length
meet one round in a row, LIKE reuses the round's compiled pattern.

The lexicon side is broadcast when a count shows it is small enough; beyond
that both sides are salted so that one hot length (most words have four or
five letters) is spread over many tasks.

Jobs that only count candidates, or the letters they hold, do not join at all:
see ``fitting_words``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordsift.functions.joins import BROADCAST_MAX_ROWS, fits_broadcast, salt_buckets, salted_sides
from wordsift.functions.letters import (
    UPPER,
    ascii_upper,
    bit_of,
    bit_set,
    draw_text,
    letter_array_bits,
    letter_bits,
    pow2,
)
from wordsift.operators.fitting_words import count_fitting, words_by_length
from wordsift.operators.state import mask_of, misses_of
from wordsift.operators.word_draws import draw_words
from wordsift.sources.tables import ROUND_KEY


def lexicon_features(lexicon: DataFrame) -> DataFrame:
    """Lexicon rows with ``len``, upper-cased ``uword`` and letter ``bits``."""
    return lexicon.select(
        "word_id",
        "word",
        F.length("word").alias("len"),
        ascii_upper(F.col("word")).alias("uword"),
        letter_bits(F.col("word")).alias("bits"),
    )


class LexiconIndex:
    """Lexicon features built once, with the broadcast-or-salt decision made once.

    Jobs that match patterns repeatedly (the batch replay) build one index and
    pass it instead of the lexicon, so each step skips the feature build and
    the size check.
    """

    def __init__(self, lexicon: DataFrame, broadcast_max_rows: int = BROADCAST_MAX_ROWS):
        self.words = lexicon_features(lexicon).persist()
        self.small = fits_broadcast(self.words, broadcast_max_rows)
        self.n_salt = 1 if self.small else salt_buckets(self.words.count())

    @cached_property
    def by_length(self) -> DataFrame:
        """The words as ``count_fitting`` and ``draw_words`` take them, built when first asked for."""
        return words_by_length(self.words).persist()

    def release(self) -> None:
        if "by_length" in vars(self):
            self.by_length.unpersist()
        self.words.unpersist()


def round_patterns(state: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Rounds with a target, as patterns: ``len``, ``mask`` and the bit sets of misses, hits and guesses."""
    cols = [
        *ROUND_KEY,
        F.length("mask").alias("len"),
        "mask",
        letter_array_bits(F.col("misses")).alias("miss_bits"),
        letter_bits(F.col("mask")).alias("hit_bits"),
        letter_array_bits(F.col("guesses")).alias("guess_bits"),
    ]
    cols += extra or []
    return state.filter(F.col("target").isNotNull()).select(*cols)


def _shows_hits(p: str = "p", w: str = "w") -> Column:
    """The word holds every letter the mask shows (implied by LIKE, but far cheaper)."""
    return F.col(f"{w}.bits").bitwiseAND(F.col(f"{p}.hit_bits")) == F.col(f"{p}.hit_bits")


def _fits_mask(p: str = "p", w: str = "w") -> Column:
    """The word fits the mask position by position ('_' is any one character)."""
    return F.like(F.col(f"{w}.uword"), F.col(f"{p}.mask"))


def _avoids_misses(p: str = "p", w: str = "w") -> Column:
    return F.col(f"{w}.bits").bitwiseAND(F.col(f"{p}.miss_bits")) == 0


def match_patterns(
    patterns: DataFrame,
    lexicon: DataFrame | LexiconIndex,
    require_no_miss: bool,
    keep: list[str],
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join patterns to the lexicon words they fit; adds ``miss_ok`` when misses are not required.

    ``keep`` lists the output columns, qualified as ``p.<col>`` or ``w.<col>``.
    """
    if isinstance(lexicon, LexiconIndex):
        words, small, n_salt = lexicon.words, lexicon.small, lexicon.n_salt
    else:
        words = lexicon_features(lexicon)
        small = fits_broadcast(words, broadcast_max_rows)
        n_salt = 1 if small else salt_buckets(words.count())
    # Cheapest tests first: AND stops at the first false term, so LIKE only
    # sees pairs that passed both bit tests.
    cond_extra = _shows_hits()
    if require_no_miss:
        cond_extra = cond_extra & _avoids_misses()
    cond_extra = cond_extra & _fits_mask()
    if small:
        joined = patterns.alias("p").join(
            F.broadcast(words).alias("w"), (F.col("p.len") == F.col("w.len")) & cond_extra, "inner"
        )
    else:
        w_s, p_s = salted_sides(words, patterns, n_salt, "word_id")
        joined = p_s.alias("p").join(
            w_s.alias("w"),
            (F.col("p.len") == F.col("w.len")) & (F.col("p._salt") == F.col("w._salt")) & cond_extra,
            "inner",
        )
    cols = [F.col(c).alias(c.split(".", 1)[1]) for c in keep]
    if not require_no_miss:
        cols.append(_avoids_misses().alias("miss_ok"))
    return joined.select(*cols)


def pattern_match(state: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Every lexicon word fitting each round's mask (missed letters not considered)."""
    pats = round_patterns(state)
    return match_patterns(pats, lexicon, False, ["p.player_id", "p.round_no", "w.word_id", "w.word"]).drop(
        "miss_ok"
    )


def round_candidates(state: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Every lexicon word fitting the mask and holding none of the missed letters."""
    pats = round_patterns(state)
    return match_patterns(pats, lexicon, True, ["p.player_id", "p.round_no", "w.word_id", "w.word"])


def blocks_of(lexicon: DataFrame | LexiconIndex) -> DataFrame:
    """The words of a lexicon, or of a prepared index of it, by length."""
    return lexicon.by_length if isinstance(lexicon, LexiconIndex) else words_by_length(lexicon_features(lexicon))


def count_candidates(patterns: DataFrame, lexicon: DataFrame | LexiconIndex) -> DataFrame:
    """``count_fitting`` over a lexicon or a prepared index of it."""
    return count_fitting(patterns, blocks_of(lexicon))


def candidate_letter_counts(state: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per round with a target: ``n_candidates``, ``guess_bits`` and ``letter_counts``.

    ``letter_counts[i]`` is the number of candidates holding letter i (A = 0).
    """
    rounds = round_patterns(state).select(*ROUND_KEY, "mask", "miss_bits", "guess_bits")
    counts = count_candidates(rounds, lexicon).filter("n_candidates > 0").drop("n_pattern")
    return rounds.join(counts, ["mask", "miss_bits"]).drop("mask", "miss_bits")


def candidate_counts(rounds: DataFrame, state: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per round: pattern matches and candidates; 0 and 0 for rounds without a target."""
    seen = round_patterns(state).select(*ROUND_KEY, "mask", "miss_bits")
    counts = seen.join(count_candidates(seen, lexicon).drop("letter_counts"), ["mask", "miss_bits"])
    keys = rounds.select(*ROUND_KEY)
    return keys.join(counts, ROUND_KEY, "left").select(
        *ROUND_KEY,
        F.coalesce("n_pattern", F.lit(0)).cast("long").alias("n_pattern"),
        F.coalesce("n_candidates", F.lit(0)).cast("long").alias("n_candidates"),
    )


def _ranked_letters() -> Column:
    """Untried letters found in a candidate, from ``letter_counts`` and ``guess_bits``.

    At most 26 entries are sorted inside the row: larger counts first, ties to
    the earlier letter.
    """

    def entry(n: Column, i: Column) -> Column:
        return F.struct(
            (-n).alias("neg"),
            F.substr(F.lit(UPPER), i + 1, F.lit(1)).alias("letter"),
            n.alias("n"),
            bit_set("guess_bits", i).alias("tried"),
        )

    return F.sort_array(F.filter(F.transform("letter_counts", entry), lambda e: (e["n"] > 0) & ~e["tried"]))


def hints_from_counts(counts: DataFrame) -> DataFrame:
    """Hint rows (letter, n_words, hint_rank) for untried letters found in a candidate."""
    ex = counts.select(*ROUND_KEY, "n_candidates", F.posexplode(_ranked_letters()).alias("pos", "e"))
    return ex.select(
        *ROUND_KEY,
        F.col("e.letter").alias("letter"),
        F.col("e.n").cast("long").alias("n_words"),
        (F.col("pos") + 1).cast("int").alias("hint_rank"),
        "n_candidates",
    )


def round_hints(state: DataFrame, lexicon: DataFrame) -> DataFrame:
    return hints_from_counts(candidate_letter_counts(state, lexicon)).drop("n_candidates")


def top_hint_per_round(state: DataFrame, lexicon: DataFrame) -> DataFrame:
    h = hints_from_counts(candidate_letter_counts(state, lexicon))
    return h.filter(F.col("hint_rank") == 1).select(*ROUND_KEY, "letter", "n_words", "n_candidates")


def seen_pattern(target: Column, guesses: Column) -> list[Column]:
    """What a player knows after ``guesses``: the ``mask`` and the set of missed letters, ``miss_bits``."""
    return [mask_of(target, guesses).alias("mask"), letter_array_bits(misses_of(target, guesses)).alias("miss_bits")]


def judge_patterns(patterns: DataFrame, lexicon: DataFrame | LexiconIndex) -> DataFrame:
    """Each distinct (mask, miss_bits) with its ``n_candidates`` and ``top_letter``, the best hint.

    Rounds in an early state share few patterns, so jobs over every guess ask
    for each pattern once.  Patterns without a candidate are left out;
    ``top_letter`` is null where no untried letter is in a candidate.
    """
    counts = count_candidates(patterns, lexicon).filter("n_candidates > 0")
    counts = counts.withColumn("guess_bits", letter_bits(F.col("mask")).bitwiseOR(F.col("miss_bits")))
    top = F.get(_ranked_letters(), F.lit(0))["letter"]
    return counts.select("mask", "miss_bits", "n_candidates", top.alias("top_letter"))


def letter_hints(state: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Hint rows plus ``words``: the candidates holding the letter, by word_id, joined by ', '.

    Rounds that show the same have the same hints.  So the candidates are collected once
    for each distinct pattern, and the letters' lists are made from them inside the row.
    """
    rounds = round_patterns(state).select(*ROUND_KEY, "mask", "miss_bits", "hit_bits", "len")
    asked = rounds.drop(*ROUND_KEY).distinct()
    found = match_patterns(asked, lexicon, True, ["p.mask", "p.miss_bits", "p.hit_bits", "w.word_id", "w.word", "w.bits"])
    own = found.groupBy("mask", "miss_bits", "hit_bits").agg(F.array_sort(F.collect_list(F.struct("word_id", "word", "bits"))).alias("own"))
    untried = F.filter(F.sequence(F.lit(0), F.lit(25)), lambda i: ~bit_set("miss_bits", i) & ~bit_set("hit_bits", i))

    def hint(i: Column) -> Column:
        words = F.transform(F.filter("own", lambda w: w["bits"].bitwiseAND(pow2(i)) != 0), lambda w: w["word"])
        letter = F.substr(F.lit(UPPER), i + 1, F.lit(1))
        return F.struct((-F.size(words)).alias("less"), letter.alias("letter"), F.array_join(words, ", ").alias("words"))

    hints = F.sort_array(F.filter(F.transform(untried, hint), lambda h: h["less"] < 0))
    hints = own.select("mask", "miss_bits", hints.alias("hints"))
    each = rounds.select(*ROUND_KEY, "mask", "miss_bits").join(hints, ["mask", "miss_bits"]).select(*ROUND_KEY, F.posexplode("hints").alias("pos", "h"))
    return each.select(
        *ROUND_KEY,
        F.col("h.letter").alias("letter"),
        (-F.col("h.less")).cast("long").alias("n_words"),
        (F.col("pos") + 1).cast("int").alias("hint_rank"),
        F.col("h.words").alias("words"),
    )


def excluded_words(state: DataFrame, lexicon: DataFrame, broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """For rounds with a miss: every lexicon word, of any length, holding a missed letter.

    An equi-join on letter: each round is exploded into its missed letters and
    each word into its letters, and a pair is kept only through the lowest
    missed letter the word holds, so every (round, word) appears once without
    a distinct.
    """
    words = lexicon.select("word_id", "word", letter_bits(F.col("word")).alias("bits"))
    words_x = words.select(
        "word_id", "word", "bits",
        F.explode(F.filter(F.sequence(F.lit(0), F.lit(25)), lambda i: bit_set("bits", i))).alias("i"),
    )
    rounds = state.filter(F.col("miss_count") > 0).select(
        *ROUND_KEY, letter_array_bits(F.col("misses")).alias("miss_bits")
    )
    rounds_x = rounds.select(
        *ROUND_KEY, "miss_bits",
        F.explode(F.filter(F.sequence(F.lit(0), F.lit(25)), lambda i: bit_set("miss_bits", i))).alias("i"),
    )
    lowest = (
        F.col("w.bits").bitwiseAND(F.col("r.miss_bits")).bitwiseAND(pow2(F.col("r.i")) - 1)
        == 0
    )
    if fits_broadcast(words_x, broadcast_max_rows):
        joined = rounds_x.alias("r").join(F.broadcast(words_x).alias("w"), (F.col("r.i") == F.col("w.i")) & lowest)
    else:
        n_salt = salt_buckets(words.count())
        w_s, r_s = salted_sides(words_x, rounds_x, n_salt, "word_id")
        joined = r_s.alias("r").join(
            w_s.alias("w"), (F.col("r.i") == F.col("w.i")) & (F.col("r._salt") == F.col("w._salt")) & lowest
        )
    return joined.select("r.player_id", "r.round_no", "w.word_id", "w.word")


def candidate_split(state: DataFrame, proposals: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per proposal with a valid letter on a round with a target: candidates with and without it."""
    from wordsift.functions.letters import is_one_ascii_letter

    props = proposals.filter(is_one_ascii_letter("letter")).select(
        "batch_id", *ROUND_KEY, ascii_upper(F.col("letter")).alias("letter")
    )
    targeted = state.filter(F.col("target").isNotNull()).select(*ROUND_KEY)
    props = props.join(targeted, ROUND_KEY, "left_semi")
    counts = candidate_letter_counts(state.join(props.select(*ROUND_KEY).distinct(), ROUND_KEY, "left_semi"), lexicon)
    j = props.join(counts, ROUND_KEY, "left")
    n_with = F.coalesce(F.col("letter_counts")[F.ascii("letter") - 65], F.lit(0)).cast("long")
    n_all = F.coalesce(F.col("n_candidates"), F.lit(0)).cast("long")
    return j.select(
        "batch_id", *ROUND_KEY, "letter", n_with.alias("n_with"), (n_all - n_with).alias("n_without")
    )


def draw_from_pool(proposals: DataFrame, lexicon: DataFrame | LexiconIndex, seed: int) -> DataFrame:
    """Per proposal: the pool row with the smallest md5 of '<seed>:swap:<player>:<round>:<L>:<word_id>'.

    ``proposals`` are rounds in their state with ``batch_id``, the letter ``L``
    and ``with_letter``, which says whether the pool keeps the candidates with
    L or those without it.  Returns batch_id, player_id, round_no, drawn_id,
    pool_size.
    """
    patterns = round_patterns(proposals.select("*", *draw_terms(seed)), ["batch_id", "letter_bit", "wanted_bit", "beginning"])
    turns = patterns.select("batch_id", *ROUND_KEY, "mask", "miss_bits", "letter_bit", "wanted_bit", "beginning")
    return draw_words(turns, blocks_of(lexicon))


def draw_terms(seed: int) -> list[Column]:
    """What a redraw for the letter ``L`` asks of words: ``letter_bit``, ``wanted_bit`` and the ``beginning`` of their texts."""
    begins = F.concat(draw_text(seed, "swap", F.col("player_id"), F.col("round_no"), F.col("L")), F.lit(":"))
    wanted = F.when(F.col("with_letter"), bit_of("L")).otherwise(F.lit(0).cast("long"))
    return [bit_of("L").alias("letter_bit"), wanted.alias("wanted_bit"), begins.alias("beginning")]
