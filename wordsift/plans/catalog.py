"""Ready-to-run jobs over a folder of game tables.

Each function takes a session and the folder holding the tables
(``requests``, ``rounds``, ``proposals``, ``player_levels``, ``lexicon``,
``wordlists``, ``templates``) and returns the job's result as a DataFrame.
They fix the parameters the game uses: seed 42, theme 'classic', title
'Word Game', batch 1 for a single batch merge.

Jobs with a parameter ``out`` write their tables below that folder and return
the main one as stored (see ``sources.versions``).  Jobs that change a table
start from the version in ``out``, if it has one, so a second run on the same
input changes nothing.  Without ``out`` they write to a new scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsift.operators import batches, combinations, commands, hint_play, hint_value, lexicon as lex_ops, log_replay, reports, search, state
from wordsift.operators import player_strength as strength
from wordsift.plans import log_reports, merges, round_reports
from wordsift.session import saved, scratch_dir
from wordsift.sources.tables import ROUND_KEY, distinct_proposals, distinct_rounds, read_table
from wordsift.sources.versions import read_stored, store

SEED = 42
THEME = "classic"
TITLE = "Word Game"


def _rounds(spark: SparkSession, base: str) -> DataFrame:
    return distinct_rounds(read_table(spark, base, "rounds"))


def _lexicon(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "lexicon")


def _state(spark: SparkSession, base: str) -> DataFrame:
    return state.derive_round_state(_rounds(spark, base), _lexicon(spark, base))


def _commands(spark: SparkSession, base: str) -> DataFrame:
    return commands.chunked_commands(read_table(spark, base, "requests"))


def _store(spark: SparkSession, df: DataFrame, out: str | None, name: str) -> DataFrame:
    return store(df, f"{out or scratch_dir(spark, 'tables')}/{name}")


def _stored(spark: SparkSession, base: str, out: str | None, name: str) -> DataFrame:
    """The table as an earlier run left it in ``out``, else that of the input folder."""
    found = read_stored(spark, f"{out}/{name}") if out else None
    return read_table(spark, base, name) if found is None else found


def _rebuilt_state(spark: SparkSession, base: str) -> DataFrame:
    lex = _lexicon(spark, base)
    rebuilt = commands.rebuild_rounds(read_table(spark, base, "requests"), lex, SEED)
    return state.with_state(state.attach_target(rebuilt, lex))


# -- commands and rounds from the log ------------------------------------------------

def ingest_requests(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes the accepted ``commands`` and, with their reasons, ``rejected_commands``; returns both."""
    found = saved(commands.ingest_requests(read_table(spark, base, "requests")))
    accepted = _store(spark, found.filter(F.col("reject").isNull()), out, "commands")
    return accepted.union(_store(spark, found.filter(F.col("reject").isNotNull()), out, "rejected_commands"))


def level_timeline(spark: SparkSession, base: str) -> DataFrame:
    return commands.level_timeline(_commands(spark, base))


def round_assignment(spark: SparkSession, base: str) -> DataFrame:
    return commands.round_assignment(_commands(spark, base))


def current_levels(spark: SparkSession, base: str) -> DataFrame:
    return commands.current_levels(_commands(spark, base))


def level_switch_matrix(spark: SparkSession, base: str) -> DataFrame:
    return commands.level_switches(_commands(spark, base))


def undo_usage(spark: SparkSession, base: str) -> DataFrame:
    return commands.undo_usage(read_table(spark, base, "requests"))


def rebuild_rounds(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes ``rebuilt_rounds``."""
    rebuilt = commands.rebuild_rounds(read_table(spark, base, "requests"), _lexicon(spark, base), SEED)
    return _store(spark, rebuilt, out, "rebuilt_rounds")


def assign_targets(spark: SparkSession, base: str) -> DataFrame:
    keys = read_table(spark, base, "rounds").filter(F.col("round_no") > 0).select(*ROUND_KEY).distinct()
    return commands.assign_targets(keys, _lexicon(spark, base), SEED).select(*ROUND_KEY, "word_id")


REBUILT_STATE_COLUMNS = [
    "player_id", "round_no", "level", "word_id", "guesses", "last_seq", "target", "mask", "misses",
    "miss_count", "miss_list", "status", "phase", "revealed",
]


def rebuilt_round_state(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes ``rebuilt_round_state``."""
    return _store(spark, _rebuilt_state(spark, base).select(*REBUILT_STATE_COLUMNS), out, "rebuilt_round_state")


def screens_from_log(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes ``log_screens``, one text report in each row."""
    screens = reports.render_round_screens(_rebuilt_state(spark, base), read_table(spark, base, "templates"), THEME, TITLE)
    return _store(spark, screens, out, "log_screens")


def merge_rebuilt_rounds(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes the new version of ``rounds``."""
    rebuilt = commands.rebuild_rounds(read_table(spark, base, "requests"), _lexicon(spark, base), SEED, with_last_ts=True)
    merged = merges.merge_rebuilt_rounds(distinct_rounds(_stored(spark, base, out, "rounds")), rebuilt)
    return _store(spark, merged, out, "rounds")


def upsert_player_levels(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes the new version of ``player_levels``."""
    merged = merges.upsert_player_levels(_stored(spark, base, out, "player_levels"), _commands(spark, base))
    return _store(spark, merged, out, "player_levels")


def replay_request_log(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes ``log_rounds``."""
    replayed = log_replay.replay_request_log(read_table(spark, base, "requests"), _lexicon(spark, base), SEED)
    return _store(spark, replayed, out, "log_rounds")


def refresh_game_tables(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Bring all stored tables up to date from the log and the guess batches, and report what was written.

    Writes ``commands``, ``rejected_commands``, ``player_levels``, ``rounds``
    and ``orphan_proposals``.  A stopped run is simply started again: each
    table is replaced as a whole, and letters a round already has are not
    applied twice.
    """
    out = out or scratch_dir(spark, "tables")
    old_levels, old_rounds = _stored(spark, base, out, "player_levels"), distinct_rounds(_stored(spark, base, out, "rounds"))
    ingest_requests(spark, base, out)
    levels = upsert_player_levels(spark, base, out)
    requests, lex, props = read_table(spark, base, "requests"), _lexicon(spark, base), _proposals(spark, base)
    rebuilt = commands.rebuild_rounds(requests, lex, SEED, with_last_ts=True)
    merged = saved(merges.merge_rebuilt_rounds(old_rounds, rebuilt))
    orphans = _store(spark, batches.orphan_proposals(props, merged), out, "orphan_proposals")
    replayed = batches.replay_guess_batches(spark, merged, props, lex, scratch_dir(spark, "replay"), SEED)[0]
    rounds = _store(spark, replayed, out, "rounds")
    report = merges.count_changes("player_levels", levels, old_levels, ["player_id"])
    report = report.union(merges.count_changes("rounds", rounds, old_rounds, ROUND_KEY))
    for name in ("commands", "rejected_commands"):
        report = report.union(merges.count_changes(name, read_stored(spark, f"{out}/{name}")))
    return report.union(merges.count_changes("orphan_proposals", orphans))


def round_durations(spark: SparkSession, base: str) -> DataFrame:
    return log_reports.round_durations(read_table(spark, base, "requests"))


def session_gaps(spark: SparkSession, base: str) -> DataFrame:
    return log_reports.session_gaps(read_table(spark, base, "requests"))


# -- log reports -----------------------------------------------------------------------

def requests_by_kind_daily(spark: SparkSession, base: str) -> DataFrame:
    return log_reports.requests_by_kind_daily(read_table(spark, base, "requests"))


def reject_reasons_daily(spark: SparkSession, base: str) -> DataFrame:
    return log_reports.reject_reasons_daily(read_table(spark, base, "requests"))


def daily_active_players(spark: SparkSession, base: str) -> DataFrame:
    return log_reports.daily_active_players(read_table(spark, base, "requests"))


def client_versions_report(spark: SparkSession, base: str) -> DataFrame:
    return log_reports.client_versions_report(read_table(spark, base, "requests"))


def duplicate_delivery_report(spark: SparkSession, base: str) -> DataFrame:
    return log_reports.duplicate_delivery_report(read_table(spark, base, "requests"))


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    return log_reports.late_arrival_report(read_table(spark, base, "requests"))


def approx_daily_players(spark: SparkSession, base: str) -> DataFrame:
    return log_reports.approx_daily_players(read_table(spark, base, "requests"))


def approx_top_players(spark: SparkSession, base: str) -> DataFrame:
    return log_reports.approx_top_players(read_table(spark, base, "requests"))


# -- round state and its reports -------------------------------------------------------

def derive_round_state(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes ``round_state``."""
    return _store(spark, _state(spark, base).select(*state.STATE_COLUMNS), out, "round_state")


def missed_letters(spark: SparkSession, base: str) -> DataFrame:
    return state.missed_letters(_state(spark, base))


def unguessed_letters(spark: SparkSession, base: str) -> DataFrame:
    return state.unguessed_letters(_rounds(spark, base))


def outcome_by_level(spark: SparkSession, base: str) -> DataFrame:
    return round_reports.outcome_by_level(_state(spark, base))


def miss_count_histogram(spark: SparkSession, base: str) -> DataFrame:
    return round_reports.miss_count_histogram(_state(spark, base))


def letter_hit_rates(spark: SparkSession, base: str) -> DataFrame:
    return round_reports.letter_hit_rates(_state(spark, base))


def guess_order_hit_curve(spark: SparkSession, base: str) -> DataFrame:
    return round_reports.guess_order_hit_curve(_state(spark, base))


def first_guess_frequency(spark: SparkSession, base: str) -> DataFrame:
    return round_reports.first_guess_frequency(_rounds(spark, base))


def player_scorecard(spark: SparkSession, base: str) -> DataFrame:
    return round_reports.player_scorecard(_state(spark, base))


def word_difficulty(spark: SparkSession, base: str) -> DataFrame:
    return round_reports.word_difficulty(_state(spark, base), _lexicon(spark, base))


def hardest_words_top_k(spark: SparkSession, base: str) -> DataFrame:
    return round_reports.hardest_words_top_k(_state(spark, base), _lexicon(spark, base))


def audit_rounds(spark: SparkSession, base: str) -> DataFrame:
    return round_reports.audit_rounds(_rounds(spark, base), _lexicon(spark, base))


def approx_round_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return round_reports.approx_round_length_quantiles(_rounds(spark, base))


def orphan_proposals(spark: SparkSession, base: str) -> DataFrame:
    props = distinct_proposals(read_table(spark, base, "proposals"))
    return batches.orphan_proposals(props, read_table(spark, base, "rounds"))


def unused_words(spark: SparkSession, base: str) -> DataFrame:
    return lex_ops.unused_words(_lexicon(spark, base), read_table(spark, base, "rounds"))


# -- candidates and hints --------------------------------------------------------------

def pattern_match(spark: SparkSession, base: str) -> DataFrame:
    return search.pattern_match(_state(spark, base), _lexicon(spark, base))


def round_candidates(spark: SparkSession, base: str) -> DataFrame:
    return search.round_candidates(_state(spark, base), _lexicon(spark, base))


def excluded_words(spark: SparkSession, base: str) -> DataFrame:
    return search.excluded_words(_state(spark, base), _lexicon(spark, base))


def candidate_counts(spark: SparkSession, base: str) -> DataFrame:
    rounds = _rounds(spark, base)
    return search.candidate_counts(rounds, state.derive_round_state(rounds, _lexicon(spark, base)), _lexicon(spark, base))


def approx_candidate_counts(spark: SparkSession, base: str) -> DataFrame:
    return round_reports.approx_candidate_counts(_state(spark, base), _lexicon(spark, base))


def round_hints(spark: SparkSession, base: str) -> DataFrame:
    return search.round_hints(_state(spark, base), _lexicon(spark, base))


def top_hint_per_round(spark: SparkSession, base: str) -> DataFrame:
    return search.top_hint_per_round(_state(spark, base), _lexicon(spark, base))


def letter_hints(spark: SparkSession, base: str) -> DataFrame:
    return search.letter_hints(_state(spark, base), _lexicon(spark, base))


def top_hint_accuracy(spark: SparkSession, base: str) -> DataFrame:
    return round_reports.top_hint_accuracy(_state(spark, base), _lexicon(spark, base))


def hint_follow_rate(spark: SparkSession, base: str) -> DataFrame:
    return round_reports.hint_follow_rate(_state(spark, base), _lexicon(spark, base))


# -- proposals and batches -------------------------------------------------------------

def _proposals(spark: SparkSession, base: str) -> DataFrame:
    return distinct_proposals(read_table(spark, base, "proposals"))


def candidate_split(spark: SparkSession, base: str) -> DataFrame:
    return search.candidate_split(_state(spark, base), _proposals(spark, base), _lexicon(spark, base))


def nightmare_retarget(spark: SparkSession, base: str) -> DataFrame:
    return batches.retarget(_rounds(spark, base), _proposals(spark, base), _lexicon(spark, base), SEED, "nightmare")


def easy_retarget(spark: SparkSession, base: str) -> DataFrame:
    return batches.retarget(_rounds(spark, base), _proposals(spark, base), _lexicon(spark, base), SEED, "easy")


def apply_guess_batch(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes the new version of ``rounds`` and, for proposals that name no round, ``orphan_proposals``."""
    props = _proposals(spark, base).filter(F.col("batch_id") == 1)
    rounds = distinct_rounds(_stored(spark, base, out, "rounds"))
    _store(spark, batches.orphan_proposals(props, rounds), out, "orphan_proposals")
    return _store(spark, batches.apply_guess_batch(rounds, props, _lexicon(spark, base), SEED), out, "rounds")


def _replay(spark: SparkSession, base: str, out: str | None = None) -> tuple[DataFrame, DataFrame]:
    work = f"{out}/replay" if out else scratch_dir(spark, "replay")
    return batches.replay_guess_batches(spark, _rounds(spark, base), _proposals(spark, base), _lexicon(spark, base), work, SEED)


def replay_guess_batches(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes ``replayed_rounds``; with the same ``out``, a stopped replay goes on where it was."""
    return _store(spark, _replay(spark, base, out)[0], out, "replayed_rounds")


def swap_pressure(spark: SparkSession, base: str) -> DataFrame:
    work, rounds, lex = scratch_dir(spark, "replay"), _rounds(spark, base), _lexicon(spark, base)
    batches.replay_guess_batches(spark, rounds, _proposals(spark, base), lex, work, SEED)
    return batches.swap_pressure(rounds, batches.replayed_changes(spark, work), lex)


def classify_proposals(spark: SparkSession, base: str) -> DataFrame:
    return _replay(spark, base)[1]


def guess_batch_effects(spark: SparkSession, base: str) -> DataFrame:
    outcomes = _replay(spark, base)[1]
    o = F.col("outcome")
    return outcomes.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_proposals"),
        F.count_if(o == "hit").alias("n_hits"),
        F.count_if(o == "miss").alias("n_misses"),
        F.count_if(o == "unknown_word").alias("n_unknown_word"),
        F.count_if(F.col("swapped")).alias("n_swaps"),
        F.count_if(o.isin("no_round", "no_target", "not_letter", "repeated")).alias("n_ignored"),
    )


# -- screens ---------------------------------------------------------------------------

def render_round_screens(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes ``screens``, one text report in each row."""
    screens = reports.render_round_screens(_state(spark, base), read_table(spark, base, "templates"), THEME, TITLE)
    return _store(spark, screens, out, "screens")


def screen_lines(spark: SparkSession, base: str) -> DataFrame:
    return reports.screen_lines(_state(spark, base), read_table(spark, base, "templates"), THEME, TITLE)


def template_band_coverage(spark: SparkSession, base: str) -> DataFrame:
    return reports.template_band_coverage(read_table(spark, base, "templates"))


# -- dictionary ------------------------------------------------------------------------

def build_lexicon(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes ``words`` and, for fetches that hold no JSON array, ``unreadable_wordlists``."""
    words, unreadable = lex_ops.parse_wordlists(read_table(spark, base, "wordlists"))
    _store(spark, unreadable, out, "unreadable_wordlists")
    return _store(spark, words, out, "words")


def wordlist_quality_report(spark: SparkSession, base: str) -> DataFrame:
    return lex_ops.wordlist_quality_report(read_table(spark, base, "wordlists"))


def extend_lexicon(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes the new version of ``lexicon``."""
    new = lex_ops.build_lexicon(read_table(spark, base, "wordlists"))
    return _store(spark, lex_ops.extend_lexicon(_stored(spark, base, out, "lexicon"), new), out, "lexicon")


def duplicate_words(spark: SparkSession, base: str) -> DataFrame:
    return lex_ops.duplicate_words(_lexicon(spark, base))


def word_lengths(spark: SparkSession, base: str) -> DataFrame:
    return lex_ops.word_lengths(_lexicon(spark, base))


def lexicon_letter_coverage(spark: SparkSession, base: str) -> DataFrame:
    return lex_ops.lexicon_letter_coverage(_lexicon(spark, base))


def rate_words_by_hints(spark: SparkSession, base: str) -> DataFrame:
    return hint_play.rate_words_by_hints(_lexicon(spark, base))


def letter_position_families(spark: SparkSession, base: str) -> DataFrame:
    return lex_ops.letter_position_families(_lexicon(spark, base), "E")


def winning_nightmare_sets(spark: SparkSession, base: str) -> DataFrame:
    return combinations.winning_sets(_lexicon(spark, base), 5, 1)


def min_decisive_set_size(spark: SparkSession, base: str) -> DataFrame:
    return combinations.min_decisive_set_size(_lexicon(spark, base), 5, 1)


def player_strength(spark: SparkSession, base: str) -> DataFrame:
    """Players compared fairly: their odds of winning with the difficulty of words and levels taken out."""
    return strength.player_strength(_state(spark, base))


def hints_by_words_left(spark: SparkSession, base: str) -> DataFrame:
    """Untried letters of each round, ranked by how few words would be left after guessing them."""
    return hint_value.hints_by_words_left(_state(spark, base), _lexicon(spark, base))


# -- streams ---------------------------------------------------------------------------

def _request_files(base: str) -> str:
    # A glob that names exactly the request file: file streams read globs or folders.
    return f"{base.rstrip('/')}/[r]equests.parquet"


def stream_round_state(spark: SparkSession, base: str) -> DataFrame:
    from wordsift.streaming.round_state import SNAPSHOT_COLUMNS, read_round_state, run_round_state

    work = scratch_dir(spark, "round-state")
    run_round_state(spark, _request_files(base), _lexicon(spark, base), f"{work}/table", f"{work}/checkpoint", SEED)
    return read_round_state(spark, f"{work}/table").select(*[c for c in SNAPSHOT_COLUMNS if c != "deleted"])


def stream_finished_rounds(spark: SparkSession, base: str) -> DataFrame:
    from wordsift.streaming.round_state import read_finished_rounds, run_round_state

    work = scratch_dir(spark, "finished-rounds")
    run_round_state(
        spark, _request_files(base), _lexicon(spark, base), f"{work}/table", f"{work}/checkpoint", SEED,
        finished_path=f"{work}/finished",
    )
    return read_finished_rounds(spark, f"{work}/finished")


def stream_request_volume(spark: SparkSession, base: str) -> DataFrame:
    from wordsift.streaming.counters import request_volume

    work = scratch_dir(spark, "request-volume")
    return request_volume(spark, _request_files(base), f"{work}/table", f"{work}/checkpoint")


def stream_reject_monitor(spark: SparkSession, base: str) -> DataFrame:
    from wordsift.streaming.counters import reject_monitor

    work = scratch_dir(spark, "reject-monitor")
    return reject_monitor(spark, _request_files(base), f"{work}/table", f"{work}/checkpoint")


def stream_player_levels(spark: SparkSession, base: str) -> DataFrame:
    from wordsift.streaming.counters import player_levels

    work = scratch_dir(spark, "player-levels")
    return player_levels(spark, _request_files(base), f"{work}/table", f"{work}/checkpoint")


def compact_stream_tables(spark: SparkSession, base: str) -> DataFrame:
    """Run all streams over the request log, compact the tables they keep, and count the rows of each."""
    from wordsift.streaming import counters, round_state, sinks

    work, source = scratch_dir(spark, "stream-tables"), _request_files(base)
    round_state.run_round_state(
        spark, source, _lexicon(spark, base), f"{work}/rounds", f"{work}/rounds-checkpoint", SEED, finished_path=f"{work}/finished"
    )
    counters.player_levels(spark, source, f"{work}/levels", f"{work}/levels-checkpoint")
    counters.request_volume(spark, source, f"{work}/volume", f"{work}/volume-checkpoint")
    counters.reject_monitor(spark, source, f"{work}/rejects", f"{work}/rejects-checkpoint")
    return sinks.compaction_report(
        {
            "stream_round_state": round_state.round_table(spark, f"{work}/rounds"),
            "stream_finished_rounds": round_state.finished_table(spark, f"{work}/finished"),
            "stream_player_levels": counters.level_table(spark, f"{work}/levels"),
            "stream_request_volume": counters.hourly_table(spark, f"{work}/volume", "path"),
            "stream_reject_monitor": counters.hourly_table(spark, f"{work}/rejects", "reject"),
        }
    )
