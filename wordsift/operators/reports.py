"""Text screens of rounds from banded line templates.

A template row is shown for a round when its inclusive band ``lo..hi`` holds
the round's miss count.  Of the placeholders ``:MSG:``, ``:TITLE:``,
``:WORD:`` and ``:GUESSES:`` (exact case, in that priority) only the first one
present in a line is filled, everywhere it occurs in that line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsift.sources.tables import ROUND_KEY

# Placeholders in priority order, with the state column each one is filled from.
PLACEHOLDERS = [(":MSG:", "phase"), (":TITLE:", None), (":WORD:", "mask"), (":GUESSES:", "miss_list")]


def fill_template(template: Column, title: str, bindings: list[tuple[str, str | None]] = PLACEHOLDERS) -> Column:
    """Replace the first placeholder kind present in ``template`` by its bound value."""
    expr = None
    for placeholder, column in bindings:
        value = F.lit(title) if column is None else F.col(column)
        branch = F.instr(template, placeholder) > 0
        repl = F.replace(template, F.lit(placeholder), value)
        expr = F.when(branch, repl) if expr is None else expr.when(branch, repl)
    return expr.otherwise(template)


def lines_by_misses(templates: DataFrame, theme: str) -> DataFrame:
    """For each possible number of misses (0 to 26 letters), the theme's lines in their order on the screen."""
    t = templates.filter(F.col("theme") == theme).select("line_no", "lo", "hi", "template")
    counts = templates.sparkSession.range(27).select(F.col("id").alias("miss_count"))
    shown = t.join(F.broadcast(counts), F.col("miss_count").between(F.col("lo"), F.col("hi")))
    return shown.groupBy("miss_count").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "lo", "hi", "template"))).alias("_lines")
    )


def screen_lines(state: DataFrame, templates: DataFrame, theme: str, title: str) -> DataFrame:
    """One row per round and template line shown for it, with the filled ``line``."""
    s = state.select(*ROUND_KEY, "miss_count", "phase", "mask", "miss_list")
    shown = s.join(lines_by_misses(templates, theme), "miss_count").select("*", F.inline("_lines"))
    return shown.select(*ROUND_KEY, "line_no", "lo", "hi", "template", fill_template(F.col("template"), title).alias("line"))


def render_round_screens(state: DataFrame, templates: DataFrame, theme: str, title: str) -> DataFrame:
    """Each round's lines, filled and joined with newlines; '' when none is shown."""
    s = state.select(*ROUND_KEY, "miss_count", "phase", "mask", "miss_list")
    shown = s.join(lines_by_misses(templates, theme), "miss_count", "left")
    filled = F.transform("_lines", lambda x: fill_template(x["template"], title))
    return shown.select(*ROUND_KEY, F.coalesce(F.array_join(filled, "\n"), F.lit("")).alias("report"))


def template_band_coverage(templates: DataFrame, max_misses: int = 10) -> DataFrame:
    """Per theme and miss count 0..max_misses: lines shown and distinct line numbers shown."""
    grid = templates.select("theme").distinct().select(
        "theme", F.explode(F.sequence(F.lit(0), F.lit(max_misses))).alias("miss_count")
    )
    t = templates.select("theme", "line_no", "lo", "hi")
    j = grid.alias("g").join(
        t.alias("t"),
        (F.col("g.theme") == F.col("t.theme"))
        & (F.col("g.miss_count") >= F.col("t.lo"))
        & (F.col("g.miss_count") <= F.col("t.hi")),
        "left",
    )
    return j.groupBy("g.theme", "g.miss_count").agg(
        F.count("t.line_no").alias("n_lines"), F.count_distinct("t.line_no").alias("n_line_nos")
    ).select(F.col("theme"), F.col("miss_count"), "n_lines", "n_line_nos")
