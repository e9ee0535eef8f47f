"""Letter sets that rule out (nearly) every word of a length.

For a set S of letters and a length, ``n_left`` is the number of words of that
length holding none of S.  Testing every set against every word is a product
of 65,780 five-letter sets by the lexicon.  Instead, by inclusion-exclusion,

    n_left(S) = sum over T subset of S of (-1)^|T| * c(T)

where ``c(T)`` is the number of words holding every letter of T.  ``c`` comes
from exploding each word into the letter subsets (of size at most k) of its
distinct letters and counting per subset, with one column per length.  There
are few subsets however large the lexicon, so each set finds its 2^k subsets
in a broadcast table.  Length classes with at most one word qualify for every
set and are produced without any counting.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsift.functions.letters import bit_set, letter_bits, pow2

# Subset counts have at most 83,682 rows for sets of five letters, whatever the lexicon, and may be broadcast.
BROADCAST_SET_SIZE = 5


def letter_sets(spark: SparkSession, k: int = 5) -> DataFrame:
    """All ascending k-sets of A-Z as columns l1..lk plus their bit set ``set_bits``.

    Each step explodes, per partial set, only the letters after its last one,
    so only ascending tuples ever exist (C(26, 5) = 65,780 rows for k = 5).
    """
    if k == 0:
        return spark.range(1).select(F.lit(0).cast("long").alias("set_bits"))
    df = spark.range(26).select(F.col("id").cast("int").alias("i1"))
    for j in range(2, k + 1):
        prev = F.col(f"i{j - 1}")
        df = df.withColumn(f"i{j}", F.explode(F.filter(F.sequence(F.lit(0), F.lit(25)), lambda x: x > prev)))
    bits = None
    for j in range(1, k + 1):
        b = pow2(F.col(f"i{j}"))
        bits = b if bits is None else bits.bitwiseOR(b)
    letters = [F.char(F.col(f"i{j}") + 65).alias(f"l{j}") for j in range(1, k + 1)]
    return df.select(*letters, bits.alias("set_bits"))


def subset_counts(lexicon: DataFrame, max_k: int) -> DataFrame:
    """``c(T)`` per letter set T of at most ``max_k`` letters: how many words of each length hold every letter of T.

    Columns: t_bits, t_size and one column ``n<len>`` per length.  Words are
    first grouped by (length, letter set), so each distinct signature is
    expanded once.  A subset grows by one later letter at a time, which makes
    every subset exactly once.
    """
    words = lexicon.select(F.length("word").alias("len"), letter_bits(F.col("word")).alias("bits"))
    signatures = words.groupBy("len", "bits").agg(F.count(F.lit(1)).alias("n"))
    held = F.filter(F.sequence(F.lit(0), F.lit(25)), lambda i: bit_set("bits", i))
    # The sizes of signatures vary little, their numbers of subsets much: deal them out evenly before growing.
    level = signatures.repartition("bits", "len").select(
        "len", "n", held.alias("later"), F.lit(0).cast("long").alias("t_bits"), F.lit(0).alias("t_size")
    )
    levels = [level]
    for size in range(1, max_k + 1):
        # An inner explode would also test its array for rows before the grouping, where ``bits`` is a long expression.
        grown = level.select("len", "n", "later", "t_bits", F.posexplode_outer("later").alias("at", "letter"))
        level = grown.filter(F.col("letter").isNotNull()).select(
            "len",
            "n",
            F.slice("later", F.col("at") + 2, F.lit(26)).alias("later"),
            F.col("t_bits").bitwiseOR(pow2(F.col("letter"))).alias("t_bits"),
            F.lit(size).alias("t_size"),
        )
        levels.append(level)
    subsets = reduce(DataFrame.unionByName, levels)
    counts = subsets.groupBy("t_bits", "t_size", "len").agg(F.sum("n").alias("n"))
    by_length = [F.sum(F.when(F.col("len") == n, F.col("n")).otherwise(0)).alias(f"n{n}") for n in word_sizes(lexicon)]
    return counts.groupBy("t_bits", "t_size").agg(F.count(F.lit(1)).alias("n_lengths"), *by_length).drop("n_lengths")


def word_sizes(lexicon: DataFrame) -> dict[int, int]:
    """The number of words of each length; at most as many entries as the longest word has characters."""
    rows = lexicon.groupBy(F.length("word").alias("len")).agg(F.count(F.lit(1)).alias("n")).orderBy("len").collect()
    return {r.len: r.n for r in rows if r.len is not None}


def _set_subsets(sets: DataFrame, k: int) -> DataFrame:
    """Each set with its 2^k subsets and the inclusion-exclusion sign of each."""
    picks = []
    for size in range(k + 1):
        for combo in combinations(range(k), size):
            picks.append(F.struct(F.lit(sum(1 << j for j in combo)).alias("pick"), F.lit(-1 if size % 2 else 1).alias("sign")))
    out = sets.withColumn("_p", F.explode(F.array(*picks))).withColumn("sign", F.col("_p.sign"))
    t_bits = F.lit(0).cast("long")
    for j in range(k):
        letter_bit = pow2(F.ascii(F.col(f"l{j + 1}")) - 65)
        t_bits = t_bits.bitwiseOR(F.when(F.col("_p.pick").bitwiseAND(1 << j) != 0, letter_bit).otherwise(F.lit(0).cast("long")))
    return out.withColumn("t_bits", t_bits).drop("_p")


def survivor_counts(lexicon: DataFrame, k: int, min_words: int = 2, counts: DataFrame | None = None) -> DataFrame:
    """``n_left`` for every ascending k-set and every length with at least ``min_words`` words.

    ``counts`` may carry precomputed subset counts (of any size >= k) to reuse.
    """
    lengths = [n for n, n_words in word_sizes(lexicon).items() if n_words >= min_words]
    set_cols = [f"l{j + 1}" for j in range(k)]
    subsets = _set_subsets(letter_sets(lexicon.sparkSession, k), k)
    if counts is None:
        counts = subset_counts(lexicon, k)
    counts = counts.filter(F.col("t_size") <= k).select("t_bits", *[f"n{n}" for n in lengths])
    if k <= BROADCAST_SET_SIZE:
        counts = F.broadcast(counts)
    left = subsets.join(counts, "t_bits").groupBy(*set_cols).agg(
        F.count(F.lit(1)).alias("n_subsets"), *[F.sum(F.col("sign") * F.col(f"n{n}")).alias(f"n{n}") for n in lengths]
    )
    per_length = [F.struct(F.lit(n).alias("len"), F.col(f"n{n}").alias("n_left")) for n in lengths]
    none = F.array().cast("array<struct<len:int,n_left:bigint>>")
    return left.select(*set_cols, F.inline(F.array(*per_length) if per_length else none))


def winning_sets(lexicon: DataFrame, k: int = 5, max_left: int = 1, counts: DataFrame | None = None) -> DataFrame:
    """(set, len) pairs whose set leaves at most ``max_left`` words of the length (zero included)."""
    spark = lexicon.sparkSession
    set_cols = [f"l{j + 1}" for j in range(k)]
    trivial_max = min(1, max_left)
    counted = survivor_counts(lexicon, k, trivial_max + 1, counts).filter(F.col("n_left") <= max_left)
    # Lengths with a single word (when max_left allows it): every set
    # qualifies, leaving the word unless the set hits one of its letters.
    # There are at most as many such lengths as characters in the longest word.
    singles = (
        lexicon.select(F.length("word").alias("len"), letter_bits(F.col("word")).alias("bits"))
        .groupBy("len").agg(F.count(F.lit(1)).alias("n"), F.max("bits").alias("bits"))
        .filter(F.col("n") <= trivial_max)
        .collect()
    )
    trivial = letter_sets(spark, k)
    if not singles:
        trivial = trivial.limit(0).select(*set_cols, F.lit(0).alias("len"), F.lit(0).cast("long").alias("n_left"))
    else:
        arr = F.array(*[F.struct(F.lit(r.len).alias("len"), F.lit(r.bits).cast("long").alias("bits")) for r in singles])
        trivial = trivial.withColumn("_s", F.explode(arr)).select(
            *set_cols,
            F.col("_s.len").alias("len"),
            F.when(F.col("set_bits").bitwiseAND(F.col("_s.bits")) != 0, F.lit(0)).otherwise(F.lit(1)).cast("long").alias("n_left"),
        )
    return counted.select(*set_cols, "len", "n_left").unionByName(trivial).select(
        *set_cols, F.col("len").cast("int").alias("len"), "n_left"
    )


def min_decisive_set_size(lexicon: DataFrame, max_k: int = 5, max_left: int = 1) -> DataFrame:
    """Per length: the smallest k whose k-sets can leave at most ``max_left`` words, and how many do."""
    sizes = lexicon.groupBy(F.length("word").alias("len")).agg(F.count(F.lit(1)).alias("n_words"))
    # Subset counts up to max_k serve every k; the k branches share one plan
    # for them, so Spark computes the exchange once and reuses it.
    counts = subset_counts(lexicon, max_k)
    per_k = []
    for k in range(0, max_k + 1):
        if k == 0:
            q = sizes.filter(F.col("n_words") <= max_left).select("len", F.lit(0).alias("k"), F.lit(1).cast("long").alias("n_sets"))
        else:
            wins = winning_sets(lexicon, k, max_left, counts)
            q = wins.groupBy("len").agg(F.count(F.lit(1)).alias("n_sets")).select("len", F.lit(k).alias("k"), "n_sets")
        per_k.append(q)
    allk = per_k[0]
    for q in per_k[1:]:
        allk = allk.unionByName(q)
    best = allk.groupBy("len").agg(F.min(F.struct("k", "n_sets")).alias("_b"))
    return sizes.select("len").join(best, "len", "left").select(
        F.col("len").cast("int").alias("len"),
        F.col("_b.k").cast("int").alias("k_min"),
        F.col("_b.n_sets").cast("long").alias("n_sets"),
    )
