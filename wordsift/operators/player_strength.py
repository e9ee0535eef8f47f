"""How strong players are once the difficulty of their words and levels is taken out.

Every player, word and level has a number, here called an effect.  The effects of a round add up to the log
odds of winning it, and large ones are penalised: a logistic regression with
as many unknowns as there are players and words.  It is solved with Newton's method, each step of which is found
by conjugate gradients.  All vectors are tables of effects, and only sums reach
the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsift.session import written

EFFECTS = ["player_id", "word_id", "level"]  # a row of effects has one of them, and nulls for the others


def sum_by_effect(rounds: DataFrame, **sums: Column) -> DataFrame:
    """One row for each player, word and level of ``rounds``, with sums over its rounds.

    They are summed up before the shuffle, so that a level with a third of all rounds is no burden.
    """
    keys = [F.col(c) for c in EFFECTS]
    return rounds.groupingSets([[k] for k in keys], *keys).agg(*[F.sum(v).alias(k) for k, v in sums.items()])


def with_effects(rounds: DataFrame, effects: DataFrame, value: str, name: str) -> DataFrame:
    """``rounds`` with the sum of their three effects' ``value``."""
    parts = [effects.filter(F.col(c).isNotNull()).select(c, F.col(value).alias(f"_{c}")) for c in EFFECTS]
    joined = reduce(lambda df, part: df.join(part, part.columns[0]), parts, rounds)
    return joined.withColumn(name, sum(F.col(f"_{c}") for c in EFFECTS)).drop(*[f"_{c}" for c in EFFECTS])


def joined_on_effect(a: DataFrame, b: DataFrame) -> DataFrame:
    same = reduce(lambda x, y: x & y, (F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in EFFECTS))
    return a.alias("a").join(b.alias("b"), same).select("a.*", *[f"b.{c}" for c in b.columns if c not in EFFECTS])


def newton_step(rounds: DataFrame, effects: DataFrame, forcing: float) -> DataFrame:
    """``effects`` with ``value`` moved by one step, found to a residual of ``forcing`` times the gradient.

    ``rounds`` has the ``weight`` of each round, ``effects`` the ``residual`` (the
    gradient turned round) and ``scale``, the diagonal of the second derivative.
    """
    state = effects.withColumns({"step": F.lit(0.0), "way": F.col("residual") / F.col("scale")})
    first = None
    while True:
        curved = sum_by_effect(with_effects(rounds, state, "way", "along"), curved=F.col("weight") * F.col("along"))
        state = written(joined_on_effect(state, curved).withColumn("curved", F.col("curved") + F.col("way")), "effects")
        s = state.agg(
            F.sum(F.expr("way * curved")).alias("bend"),
            F.sum(F.expr("residual * residual / scale")).alias("left"),
            F.sum(F.expr("residual * curved / scale")).alias("cross"),
            F.sum(F.expr("curved * curved / scale")).alias("square"),
        ).first()
        far = s["left"] / s["bend"]
        left = max(0.0, s["left"] - 2 * far * s["cross"] + far**2 * s["square"])
        first = first or s["left"]
        state = state.withColumns({"step": F.expr(f"step + {far!r}D * way"), "residual": F.expr(f"residual - {far!r}D * curved")})
        if left <= forcing**2 * first:
            return state.select(*EFFECTS, (F.col("value") + F.col("step")).alias("value"))
        state = state.withColumn("way", F.expr(f"residual / scale + {left / s['left']!r}D * way")).drop("curved")


def player_strength(state: DataFrame, tolerance: float = 0.003) -> DataFrame:
    """Per player of a finished round: ``n_rounds``, ``n_won`` and ``odds_factor``.

    ``state`` has the phase of each round.  An odds factor above 1 means more wins than words and levels
    explain.  The penalty makes the distance from the exact effects at most as long as the
    gradient, so the factors are right to a share of ``tolerance``.
    """
    won = F.when(F.col("phase") == "won", 1).when(F.col("phase") == "lost", 0)
    rounds = written(state.select(*EFFECTS, won.alias("won")), "finished").filter("won IS NOT NULL")
    rounds = written(rounds.groupBy(*EFFECTS).agg(F.count("*").alias("n"), F.sum("won").alias("n_won")), "finished")
    effects = sum_by_effect(rounds, value=F.lit(0.0))
    while True:
        effects = written(effects, "effects")
        chance = 1 / (1 + F.exp(-F.col("logit")))
        judged = with_effects(rounds, effects, "value", "logit").withColumn("chance", chance)
        judged = judged.selectExpr(*EFFECTS, "n * chance * (1 - chance) AS weight", "n_won - n * chance AS surplus")
        judged = written(judged, "judged")
        sums = sum_by_effect(judged, surplus=F.col("surplus"), weights=F.col("weight"))
        now = joined_on_effect(effects, sums).selectExpr(*EFFECTS, "value", "surplus - value AS residual", "1 + weights AS scale")
        now = written(now, "effects")
        length = (now.agg(F.sum(F.expr("residual * residual"))).first()[0] or 0.0) ** 0.5
        if length <= tolerance:
            break
        effects = newton_step(judged, now, forcing=min(0.1, max(0.01, tolerance / length / 3)))
    totals = rounds.groupBy("player_id").agg(F.sum("n").alias("n_rounds"), F.sum("n_won").alias("n_won"))
    players = effects.filter("player_id IS NOT NULL").select("player_id", F.exp("value").alias("odds_factor"))
    return totals.join(players, "player_id").select("player_id", "n_rounds", "n_won", "odds_factor")
