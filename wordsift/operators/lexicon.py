"""Dictionary work: building, extending and profiling the lexicon.

Word lists arrive as raw JSON text; the latest fetch of each list is parsed
with Spark's variant type, so that only elements that are genuine JSON strings
survive (numbers, nulls and nested values are dropped, escapes decoded).
Numbering in code-point order uses per-prefix bucket counts and offsets
instead of one global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordsift.functions.json import strict_json
from wordsift.functions.letters import UPPER, ascii_lower, has_bit, is_ascii_word, letter_bits


def dense_rank_strings(words: DataFrame, col: str = "word", prefix_len: int = 2) -> DataFrame:
    """Add ``rank``: the 0-based position of each (distinct) value in code-point order.

    Values are bucketed by their first ``prefix_len`` characters, which keeps
    order between buckets; bucket offsets come from a small table of counts.
    """
    b = words.withColumn("_b", F.substring(F.col(col), 1, prefix_len))
    counts = b.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_b",
        F.coalesce(F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_off"
        ),
    )
    within = Window.partitionBy("_b").orderBy(col)
    return b.join(offsets, "_b").withColumn(
        "rank", (F.col("_off") + F.row_number().over(within) - 1).cast("long")
    ).drop("_b", "_off")


def word_lengths(lexicon: DataFrame) -> DataFrame:
    """Distinct word lengths (code points) with the number of rows of each."""
    return lexicon.groupBy(F.length("word").alias("len")).agg(F.count(F.lit(1)).alias("n_words"))


def duplicate_words(lexicon: DataFrame) -> DataFrame:
    """Words (ASCII letters lower-cased) held by two or more rows, with their ids ascending."""
    return (
        lexicon.groupBy(ascii_lower("word").alias("word_key"))
        .agg(F.count(F.lit(1)).alias("n_ids"), F.array_sort(F.collect_list("word_id")).alias("word_ids"))
        .filter(F.col("n_ids") >= 2)
    )


def lexicon_letter_coverage(lexicon: DataFrame) -> DataFrame:
    """Per length and letter: words holding it, its rank within the length and its share."""
    bits = letter_bits(F.col("word"))
    per_len = lexicon.groupBy(F.length("word").alias("len")).agg(
        F.count(F.lit(1)).alias("_total"),
        F.array(*[F.sum(has_bit(bits, i)) for i in range(26)]).alias("_c"),
    )
    entries = F.array(
        *[F.struct((-F.col("_c")[i]).alias("neg"), F.lit(c).alias("letter"), F.col("_c")[i].alias("n")) for i, c in enumerate(UPPER)]
    )
    kept = F.sort_array(F.filter(entries, lambda e: e["n"] > 0))
    ex = per_len.select("len", "_total", F.posexplode(kept).alias("pos", "e"))
    return ex.select(
        "len",
        F.col("e.letter").alias("letter"),
        F.col("e.n").cast("long").alias("n_words"),
        (F.col("pos") + 1).cast("int").alias("rank"),
        (F.col("e.n") / F.col("_total")).alias("share"),
    )


def letter_position_families(lexicon: DataFrame, letter: str = "E") -> DataFrame:
    """Words grouped by where ``letter`` (either case) occurs: pattern per length with counts."""
    up, low = letter.upper(), letter.lower()
    pattern = F.regexp_replace(F.regexp_replace(F.col("word"), f"[^{up}{low}]", "_"), low, up)
    return lexicon.groupBy(F.length("word").alias("len"), pattern.alias("pattern")).agg(
        F.count(F.lit(1)).alias("n_words")
    )


def unused_words(lexicon: DataFrame, rounds: DataFrame) -> DataFrame:
    """Lexicon rows whose id is the hidden word of no round."""
    used = rounds.select("word_id").filter(F.col("word_id").isNotNull()).distinct()
    return lexicon.join(used, "word_id", "left_anti").select("word_id", "word")


def latest_fetches(wordlists: DataFrame) -> DataFrame:
    """The latest fetch of each list (copies of a fetch are identical)."""
    latest = wordlists.groupBy("list_id").agg(F.max("fetched_at").alias("fetched_at"))
    return wordlists.join(latest, ["list_id", "fetched_at"], "left_semi").dropDuplicates(["list_id", "fetched_at"])


def _elements(fetches: DataFrame) -> DataFrame:
    arr = F.try_variant_get(strict_json("body"), "$", "array<variant>")
    return fetches.withColumn("_arr", arr)


def _kept_word(el: Column) -> tuple[Column, Column]:
    text = F.when(F.schema_of_variant(el) == "STRING", F.try_variant_get(el, "$", "string"))
    return text, is_ascii_word(text)


def parse_wordlists(wordlists: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(words, quarantine) from the latest fetch of each list.

    ``words``: list_id, word_id (array position), word (lower-cased).
    ``quarantine``: list_id, fetched_at, status for fetches whose body is null
    or not a JSON array.
    """
    f = _elements(latest_fetches(wordlists))
    status = F.when(F.col("body").isNull(), "null_body").when(F.col("_arr").isNull(), "not_array").otherwise("ok")
    f = f.withColumn("status", status)
    ex = f.filter(F.col("status") == "ok").select("list_id", F.posexplode("_arr").alias("pos", "el"))
    text, ok = _kept_word(F.col("el"))
    words = ex.filter(ok).select("list_id", F.col("pos").cast("long").alias("word_id"), F.lower(text).alias("word"))
    quarantine = f.filter(F.col("status") != "ok").select("list_id", "fetched_at", "status")
    return words, quarantine


def build_lexicon(wordlists: DataFrame) -> DataFrame:
    return parse_wordlists(wordlists)[0]


def wordlist_quality_report(wordlists: DataFrame) -> DataFrame:
    """Per list: status of its latest fetch and element counts when readable."""
    f = _elements(latest_fetches(wordlists))
    status = F.when(F.col("body").isNull(), "null_body").when(F.col("_arr").isNull(), "not_array").otherwise("ok")
    kept = F.aggregate(
        F.coalesce(F.col("_arr"), F.array().cast("array<variant>")),
        F.lit(0).cast("long"),
        lambda acc, el: acc + F.when(_kept_word(el)[1], 1).otherwise(0).cast("long"),
    )
    ok = status == "ok"
    return f.select(
        "list_id",
        "fetched_at",
        status.alias("status"),
        F.when(ok, F.size("_arr").cast("long")).alias("n_elements"),
        F.when(ok, kept).alias("n_kept"),
        F.when(ok, F.size("_arr").cast("long") - kept).alias("n_dropped"),
    )


def extend_lexicon(lexicon: DataFrame, new_words: DataFrame) -> DataFrame:
    """Lexicon plus the words it lacks (compared ASCII lower-cased), numbered after its largest id.

    New words are numbered in code-point order; running again on the output
    adds nothing.
    """
    present = lexicon.select(ascii_lower("word").alias("word"))
    fresh = new_words.select("word").distinct().join(present, "word", "left_anti")
    ranked = dense_rank_strings(fresh)
    top = lexicon.agg(F.max("word_id")).first()[0]
    top = -1 if top is None else top
    added = ranked.select((F.lit(top) + F.col("rank") + 1).cast("long").alias("word_id"), "word")
    return lexicon.select("word_id", "word").unionByName(added)


def lexicon_from_text(docs: DataFrame, text_col: str = "text", min_len: int = 3, max_len: int = 14) -> DataFrame:
    """Distinct plain ASCII words of a text corpus, numbered in code-point order.

    Tokens are maximal runs of Unicode letters over the whole text; a token
    with any non-ASCII letter is dropped whole, before case is folded.
    """
    tokens = docs.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(r"\p{L}+"), 0)).alias("t"))
    ok = (F.length("t") >= min_len) & (F.length("t") <= max_len) & is_ascii_word("t")
    words = tokens.filter(ok).select(F.lower("t").alias("word")).distinct()
    return dense_rank_strings(words).select(F.col("rank").alias("word_id"), "word")
