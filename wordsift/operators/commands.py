"""From a raw request log to commands, rounds and levels.

A request becomes a typed command (``start``, ``guess``, ``level``, ``undo`` or
``unknown``) with a validated argument.  Per player, in ``seq`` order, each
start opens a round, the level in force carries across rounds, and within a
round accepted guesses append new letters while an undo removes the last one.

Per-player order is a prefix scan.  One automated player may send a large
share of all requests, so the scan is split: a player's ``seq`` range is cut
into chunks, each chunk is summarised (starts, last level), the summaries are
scanned per player (few rows), and the rows of each chunk are finished with a
window partitioned by (player, chunk).  No task ever holds a whole player.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordsift.functions.json import strict_json
from wordsift.functions.letters import ascii_lower, ascii_upper, md5_prefix_int, draw_text
from wordsift.operators.round_fold import fold_rounds
from wordsift.sources.tables import ROUND_KEY

# Difficulty levels the game accepts, exactly as written.
LEVELS = ("easy", "normal", "nightmare")
DEFAULT_LEVEL = "normal"
# Width of a chunk of one player's seq range in the split prefix scan.
SEQ_CHUNK = 1 << 16
# Commands that a task sorts, about.  More commands get more tasks, not larger ones.
TASK_COMMANDS = 1 << 18
KINDS = ("start", "guess", "level", "undo", "unknown")


def _json_string_field(v: Column, field: str) -> Column:
    """The value of ``field`` when the parsed body is a JSON object and the value a JSON string."""
    value = F.try_variant_get(v, f"$.{field}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def _is_plain(body: str, field: str) -> Column:
    """The text is a JSON object with this field only, and its value a short ASCII string without escapes.

    Such a value is what stands between the third and the fourth quotation mark.
    """
    return F.col(body).rlike(rf'^[ \t\n\r]*\{{[ \t\n\r]*"{field}"[ \t\n\r]*:[ \t\n\r]*"[ !#-\[\]-~]{{0,99}}"[ \t\n\r]*\}}[ \t\n\r]*\z')


def decode_requests(requests: DataFrame) -> DataFrame:
    """Type each request as a command with ``kind``, ``arg`` and ``reject``.

    Paths must match exactly.  ``/letter`` carries a start when its letter is
    'start' in any ASCII case.  A guess must be one ASCII letter and is
    upper-cased; a level must be one of the three exact names.  Other columns
    of the input are kept.  Only bodies that a command needs are read, and only
    those that are not plain go through the JSON parser.
    """
    path, value = F.col("path"), F.col("_value")
    plain = F.when(path == "/letter", _is_plain("body", "letter")).when(path == "/level", _is_plain("body", "level"))
    requests = requests.withColumn("_plain", plain)
    requests = requests.withColumn("_v", F.when(~F.col("_plain"), strict_json("body")))
    requests = requests.withColumn(
        "_value",
        F.when(F.col("_plain"), F.split_part("body", F.lit('"'), F.lit(4)))
        .when(path == "/letter", _json_string_field(F.col("_v"), "letter"))
        .when(path == "/level", _json_string_field(F.col("_v"), "level")),
    )
    kind = (
        F.when(path == "/restart", "start")
        .when(path == "/undo", "undo")
        .when(path == "/level", "level")
        .when((path == "/letter") & F.coalesce(ascii_lower(value) == "start", F.lit(False)), "start")
        .when(path == "/letter", "guess")
        .otherwise("unknown")
    )
    # A filter on this column is computed from the body again, so it names the value once for each path.
    reject = (
        F.when(path == "/letter", F.when(~F.coalesce(value.rlike(r"^([A-Za-z]|[Ss][Tt][Aa][Rr][Tt])\z"), F.lit(False)), "not_letter"))
        .when(path == "/level", F.when(~F.coalesce(value.isin(*LEVELS), F.lit(False)), "bad_level"))
        .when(~F.coalesce(path.isin("/restart", "/undo"), F.lit(False)), "unknown")
    )
    out = requests.withColumns({"kind": kind, "reject": reject})
    arg = F.when((F.col("kind") == "guess") & F.col("reject").isNull(), ascii_upper(value)).when(F.col("kind").isin("guess", "level"), value)
    return out.withColumn("arg", arg).drop("_plain", "_v", "_value")


def tasks_for(requests: DataFrame) -> int:
    """How many tasks to deal the commands of a log to, so that none has to sort many more than ``TASK_COMMANDS``."""
    return max(requests.sparkSession.sparkContext.defaultParallelism, -(-requests.count() // TASK_COMMANDS))


def chunked_commands(requests: DataFrame, chunk: int = SEQ_CHUNK, n_tasks: int | None = None) -> DataFrame:
    """One command per request, dealt out by player and chunk of the player's ``seq`` range (``seq_chunk``).

    Requests are decoded first, so that no body is shuffled.  Repeated
    deliveries are dropped where they meet, and ``scan_commands`` goes on from
    there without another shuffle of the commands.
    """
    decoded = decode_requests(requests).withColumn("seq_chunk", F.floor(F.col("seq") / F.lit(chunk)).cast("long"))
    narrow = decoded.select("player_id", "seq", "ts", "kind", "arg", "reject", "seq_chunk")
    dealt = narrow.repartition(n_tasks or tasks_for(requests), "player_id", "seq_chunk")
    return dealt.dropDuplicates(["player_id", "seq_chunk", "seq"])


def ingest_requests(requests: DataFrame) -> DataFrame:
    """One command per request: decoded, repeated deliveries dropped."""
    return chunked_commands(requests).drop("seq_chunk")


def accepted_level(c: DataFrame | None = None) -> Column:
    return F.when((F.col("kind") == "level") & F.col("reject").isNull(), F.col("arg"))


def scan_commands(commands: DataFrame, chunk: int = SEQ_CHUNK, base: DataFrame | None = None) -> DataFrame:
    """Add ``round_no``, ``level`` (in force after the command) and ``level_before``.

    ``commands`` has one row per (player_id, seq) with ``kind``, ``arg`` and
    ``reject``.  The scan runs in two levels, chunk summaries then rows, so a
    player with a third of all requests is still spread over many tasks.
    Commands that ``chunked_commands`` has dealt out keep their chunks.
    Commands without a player or ``seq`` belong to no round and are left out.
    ``base`` tells where players stood before these commands, for a scan that starts
    inside the log: player_id, base_round, base_level.
    """
    if "seq_chunk" not in commands.columns:
        commands = commands.withColumn("seq_chunk", F.floor(F.col("seq") / F.lit(chunk)).cast("long"))
    # The join below would test one of its sides for nulls only, and so keep the two from sharing one shuffle.
    commands = commands.filter(F.col("player_id").isNotNull() & F.col("seq_chunk").isNotNull())
    c = commands.withColumn("_is_start", (F.col("kind") == "start").cast("long")).withColumn(
        "_lvl", accepted_level()
    )
    summary = c.groupBy("player_id", "seq_chunk").agg(
        F.sum("_is_start").alias("_c_starts"),
        F.max(F.when(F.col("_lvl").isNotNull(), F.struct("seq", "_lvl"))).alias("_c_last"),
    )
    before = Window.partitionBy("player_id").orderBy("seq_chunk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        "player_id",
        "seq_chunk",
        F.coalesce(F.sum("_c_starts").over(before), F.lit(0)).alias("_starts_before"),
        F.last(F.col("_c_last._lvl"), ignorenulls=True).over(before).alias("_level_before"),
    )
    if base is not None:
        summary = summary.join(base.select("player_id", "base_round", "base_level"), "player_id", "left").select(
            "player_id",
            "seq_chunk",
            (F.col("_starts_before") + F.coalesce("base_round", F.lit(0))).alias("_starts_before"),
            F.coalesce("_level_before", "base_level").alias("_level_before"),
        )
    within = (
        Window.partitionBy("player_id", "seq_chunk").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    )
    earlier = (
        Window.partitionBy("player_id", "seq_chunk").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    )
    out = c.join(summary, ["player_id", "seq_chunk"], "left")
    out = out.withColumn(
        "round_no", (F.col("_starts_before") + F.sum("_is_start").over(within)).cast("long")
    ).withColumn(
        "level",
        F.coalesce(F.last("_lvl", ignorenulls=True).over(within), F.col("_level_before"), F.lit(DEFAULT_LEVEL)),
    ).withColumn(
        "level_before",
        F.coalesce(F.last("_lvl", ignorenulls=True).over(earlier), F.col("_level_before"), F.lit(DEFAULT_LEVEL)),
    )
    return out.drop("seq_chunk", "_is_start", "_lvl", "_starts_before", "_level_before")


def level_timeline(commands: DataFrame) -> DataFrame:
    """Level in force after each command, carried across rounds."""
    return scan_commands(commands).select("player_id", "seq", "level")


def round_assignment(commands: DataFrame) -> DataFrame:
    """Round of each command: the number of starts at or before it."""
    return scan_commands(commands).select("player_id", "seq", "round_no")


def replay_rounds(scanned: DataFrame, n_tasks: int | None = None) -> DataFrame:
    """Group scanned commands into rounds: level at the last command, guesses, last_seq, last_ts."""
    return fold_rounds(scanned, n_tasks).drop("n_undone")


def dense_positions(lexicon: DataFrame, bucket_width: int = 1 << 16) -> DataFrame:
    """``word_id`` with its 0-based position in ``word_id`` order.

    Positions come from per-bucket counts and offsets plus a row number within
    each bucket, so no step sorts the whole lexicon in one task.
    """
    lex = lexicon.select("word_id").withColumn("_b", F.floor(F.col("word_id") / F.lit(bucket_width)))
    counts = lex.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_b",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    within = Window.partitionBy("_b").orderBy("word_id")
    return (
        lex.join(offsets, "_b")
        .select("word_id", (F.col("_off") + F.row_number().over(within) - 1).cast("long").alias("pos"))
    )


def assign_targets(keys: DataFrame, lexicon: DataFrame, seed: int = 42) -> DataFrame:
    """Seeded uniform draw of a hidden word for each started round.

    ``h`` is the first 15 hex digits of md5('<seed>:start:<player>:<round>')
    and the word is the one at position ``h mod N`` in ``word_id`` order.  Rows
    with ``round_no`` 0 get a null word, as does every row of an empty lexicon.
    """
    n_words = lexicon.count()
    keyed = keys.withColumn(
        "_pos",
        F.when(
            (F.col("round_no") > 0) & F.lit(n_words > 0),
            F.pmod(md5_prefix_int(draw_text(seed, "start", F.col("player_id"), F.col("round_no"))), F.lit(max(n_words, 1))),
        ),
    )
    positions = dense_positions(lexicon).withColumnRenamed("pos", "_pos")
    return keyed.join(positions, "_pos", "left").drop("_pos")


def rebuild_rounds(
    requests: DataFrame, lexicon: DataFrame, seed: int = 42, chunk: int = SEQ_CHUNK, with_last_ts: bool = False
) -> DataFrame:
    """Every player's rounds rebuilt from the request log.

    Columns: player_id, round_no, level, word_id, guesses, last_seq (and
    last_ts, the largest client time of the round, on request).
    """
    n_tasks = tasks_for(requests)
    rounds = replay_rounds(scan_commands(chunked_commands(requests, chunk, n_tasks)), n_tasks)
    rounds = assign_targets(rounds, lexicon, seed)
    extra = ["last_ts"] if with_last_ts else []
    return rounds.select(*ROUND_KEY, "level", "word_id", "guesses", "last_seq", *extra)


def current_levels(commands: DataFrame) -> DataFrame:
    """Latest accepted level per player by seq, else 'normal'; ``level_seq`` is its seq."""
    last = commands.groupBy("player_id").agg(
        F.max(F.when(accepted_level().isNotNull(), F.struct(F.col("seq"), F.col("arg")))).alias("_m")
    )
    return last.select(
        "player_id",
        F.coalesce(F.col("_m.arg"), F.lit(DEFAULT_LEVEL)).alias("level"),
        F.col("_m.seq").alias("level_seq"),
    )


def level_switches(commands: DataFrame) -> DataFrame:
    """Counts of level changes (from, to): accepted level commands that differ from the level in force."""
    scanned = scan_commands(commands)
    levels = scanned.filter(accepted_level().isNotNull()).select(
        F.col("level_before").alias("from_level"), F.col("arg").alias("to_level")
    )
    return (
        levels.filter(F.col("from_level") != F.col("to_level"))
        .groupBy("from_level", "to_level")
        .agg(F.count(F.lit(1)).alias("n_switches"))
    )


def undo_usage(requests: DataFrame, chunk: int = SEQ_CHUNK) -> DataFrame:
    """Per player: undo commands, and how many removed a letter (the guess list was non-empty)."""
    n_tasks = tasks_for(requests)
    scanned = scan_commands(chunked_commands(requests, chunk, n_tasks))
    sent = scanned.filter("kind = 'undo'").groupBy("player_id").agg(F.count("*").alias("n_undo"))
    effective = fold_rounds(scanned, n_tasks).groupBy("player_id").agg(F.sum("n_undone").alias("n_effective"))
    return sent.join(effective, "player_id").withColumn("n_noop", F.col("n_undo") - F.col("n_effective"))
