"""Reports over the request log: volumes, rejections, delays, players and clients.

Each report is one grouped aggregate over the decoded log (repeated
deliveries dropped first, where the report counts requests rather than rows),
so partial aggregation runs before every shuffle and a hot player costs no
more than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordsift.operators.commands import chunked_commands, decode_requests, scan_commands, tasks_for
from wordsift.session import saved
from wordsift.sources.tables import REQUEST_KEY, distinct_requests


REJECTS = ("not_letter", "bad_level", "unknown")


def decoded(requests: DataFrame) -> DataFrame:
    """Distinct requests with kind, arg and reject; every other column kept."""
    return decode_requests(distinct_requests(requests))


def judged_by_day(requests: DataFrame) -> DataFrame:
    """Distinct requests with their ``day`` and the number of their reject reason, from 1; null if accepted.

    Requests are decoded first, and only numbers are shuffled to find repeated
    deliveries: no body, and no text that would have to be sorted.  A longer log
    gets more tasks, not larger ones.
    """
    reason = F.array_position(F.array(*[F.lit(r) for r in REJECTS]), F.col("reject")).alias("reason")
    judged = decode_requests(requests).select(*REQUEST_KEY, day_of("ts").alias("day"), reason)
    return judged.repartition(tasks_for(requests), *REQUEST_KEY).dropDuplicates(REQUEST_KEY)


def day_of(ts: str) -> F.Column:
    """UTC calendar date (the session time zone is UTC)."""
    return F.to_date(F.col(ts))


def requests_by_kind_daily(requests: DataFrame) -> DataFrame:
    d = decoded(requests)
    return d.groupBy(day_of("ts").alias("day"), "kind").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count("reject").alias("n_rejected")
    )


def reject_reasons_daily(requests: DataFrame) -> DataFrame:
    counts = judged_by_day(requests).filter("reason IS NOT NULL").groupBy("day", "reason").agg(F.count(F.lit(1)).alias("n_requests"))
    reject = F.element_at(F.array(*[F.lit(r) for r in REJECTS]), F.col("reason").cast("int"))
    return counts.select("day", reject.alias("reject"), "n_requests")


def daily_active_players(requests: DataFrame) -> DataFrame:
    return judged_by_day(requests).filter("reason IS NULL").groupBy("day").agg(
        F.count_distinct("player_id").alias("n_players"), F.count(F.lit(1)).alias("n_requests")
    )


def client_versions_report(requests: DataFrame) -> DataFrame:
    d = decoded(requests)
    out = d.groupBy("client").agg(F.count(F.lit(1)).alias("n_requests"), F.count("reject").alias("n_rejected"))
    return out.withColumn("reject_share", F.col("n_rejected") / F.col("n_requests"))


def duplicate_delivery_report(requests: DataFrame) -> DataFrame:
    """Rows, distinct requests and repeats per arrival day (copies share ``received_at``)."""
    per_key = requests.groupBy(day_of("received_at").alias("day"), *REQUEST_KEY).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    out = per_key.groupBy("day").agg(F.sum("_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_requests"))
    return out.select("day", F.col("n_rows").cast("long"), "n_requests", (F.col("n_rows") - F.col("n_requests")).cast("long").alias("n_repeated"))


def late_arrival_report(requests: DataFrame, late_after_s: float = 300.0) -> DataFrame:
    d = distinct_requests(requests)
    delay = F.unix_micros("received_at") - F.unix_micros("ts")
    return d.groupBy(day_of("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(delay > F.lit(int(late_after_s * 1_000_000))).alias("n_late"),
        (F.max(delay) / 1_000_000.0).alias("max_delay_s"),
    )


def round_durations(requests: DataFrame) -> DataFrame:
    """Per started round: requests, first and last client time, and the span in seconds."""
    r = scan_commands(chunked_commands(requests)).filter(F.col("round_no") > 0)
    out = r.groupBy("player_id", "round_no").agg(
        F.count(F.lit(1)).alias("n_requests"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    return out.withColumn(
        "duration_s", (F.unix_micros("last_ts") - F.unix_micros("first_ts")) / 1_000_000.0
    )


def session_gaps(requests: DataFrame, idle_s: int = 1800) -> DataFrame:
    """Idle time before each round, and the sittings that longer gaps split a player's rounds into.

    A round's ``gap_s`` runs from the latest end of the player's earlier
    rounds, in order of their start by client time, and is negative where
    rounds overlap.  Both running values are scanned per player and hour, on
    top of one summary row for each hour, so that no task sorts a whole player.
    """
    rounds = saved(round_durations(requests).select("player_id", "round_no", "first_ts", "last_ts"))
    rounds = rounds.withColumn("hour", F.date_trunc("hour", "first_ts"))
    hour = ["player_id", "hour"]
    hours_before = Window.partitionBy("player_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(*hour).orderBy("first_ts", "round_no")
    earlier = so_far.rowsBetween(Window.unboundedPreceding, -1)

    ends = rounds.groupBy(*hour).agg(F.max("last_ts").alias("end"))
    ends = ends.select(*hour, F.max("end").over(hours_before).alias("end_before"))
    idle_from = F.greatest("end_before", F.max("last_ts").over(earlier))
    gaps = rounds.join(ends, hour).withColumn(
        "gap_s", (F.unix_micros("first_ts") - F.unix_micros(idle_from)) / 1_000_000.0
    )
    gaps = saved(gaps.withColumn("opens", (F.col("gap_s").isNull() | (F.col("gap_s") > idle_s)).cast("long")))

    opened = gaps.groupBy(*hour).agg(F.sum("opens").alias("n"))
    opened = opened.select(*hour, F.coalesce(F.sum("n").over(hours_before), F.lit(0)).alias("opened_before"))
    within = so_far.rowsBetween(Window.unboundedPreceding, 0)
    sittings = gaps.join(opened, hour).withColumn("sitting_no", F.col("opened_before") + F.sum("opens").over(within))
    sizes = sittings.groupBy("player_id", "sitting_no").agg(F.count("*").alias("sitting_rounds"))
    return sittings.join(sizes, ["player_id", "sitting_no"]).select(
        "player_id", "round_no", "first_ts", "gap_s", "sitting_no", "sitting_rounds"
    )


def approx_daily_players(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct players per day by HyperLogLog++ (any request counts; copies change nothing)."""
    return requests.groupBy(day_of("ts").alias("day")).agg(
        F.approx_count_distinct("player_id", rsd).alias("n_players")
    )


def approx_top_players(requests: DataFrame, share: float = 0.01, tracked: int = 1 << 14) -> DataFrame:
    """Players with about ``share`` of all requests or more, with their request counts.

    A summary of ``tracked`` players at most finds those that may matter: it is
    merged from all tasks and wrong by less than a thousandth of the log.
    Only these few are then counted, with repeated deliveries taken once, by
    setting a bit for each ``seq``.  No request is shuffled.  Every
    player with ``share`` is listed, none with less than half of it.
    """
    heaviest = F.expr(f"approx_top_k(player_id, {int(2 / share)}, {tracked})")
    summary = requests.agg(F.count("*").alias("n"), heaviest.alias("top"))
    least = F.col("n") * (0.75 * share)
    likely = summary.select(least.alias("least"), F.explode("top").alias("t")).filter("t.count >= least").select("t.item", "least")
    counted = requests.join(F.broadcast(likely), F.col("player_id") == F.col("item"))  # 2 / share players at most
    part = F.bitmap_bucket_number("seq").alias("part")
    parts = counted.groupBy("player_id", "least", part).agg(F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("seq"))).alias("n"))
    return parts.groupBy("player_id", "least").agg(F.sum("n").alias("est_requests")).filter("est_requests >= least").drop("least")
