"""Column expressions over letters and words.

Everything here returns a ``Column`` built from Spark built-ins, so it stays
inside whole-stage code generation.  The game only knows the 26 ASCII letters;
other characters are never folded, never guessed and never revealed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 26 ASCII letters, upper and lower case, in alphabet order.
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"

def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pow2(n: Column) -> Column:
    """2 to the power of an integer column (0 to 62), as a long."""
    return F.pow(F.lit(2.0), n).cast("long")


def bit_set(bits: str | Column, i: Column) -> Column:
    """True when bit ``i`` (a column) of ``bits`` is set."""
    return col_(bits).bitwiseAND(pow2(i)) != 0


def ascii_upper(c: str | Column) -> Column:
    """Upper-case ASCII letters only; every other character is kept."""
    return F.translate(col_(c), LOWER, UPPER)


def ascii_lower(c: str | Column) -> Column:
    """Lower-case ASCII letters only; every other character is kept."""
    return F.translate(col_(c), UPPER, LOWER)


def is_one_ascii_letter(c: str | Column) -> Column:
    """True when the text is exactly one character from A-Z or a-z (no trimming)."""
    return F.coalesce(col_(c).rlike(r"^[A-Za-z]\z"), F.lit(False))


def is_ascii_word(c: str | Column) -> Column:
    """True when the text is one or more ASCII letters and nothing else."""
    return F.coalesce(col_(c).rlike(r"^[A-Za-z]+\z"), F.lit(False))


def letter_bits(c: str | Column) -> Column:
    """26-bit set of the ASCII letters a text holds, ignoring case; A is bit 0."""
    u = ascii_upper(c)
    terms = [
        F.when(F.instr(u, letter) > 0, F.lit(1 << i)).otherwise(F.lit(0))
        for i, letter in enumerate(UPPER)
    ]
    out = terms[0]
    for t in terms[1:]:
        out = out.bitwiseOR(t)
    return out.cast("long")


def letter_array_bits(arr: str | Column) -> Column:
    """26-bit set of the upper-case letters in an array of one-letter strings."""
    return F.aggregate(
        col_(arr),
        F.lit(0).cast("long"),
        lambda acc, x: acc.bitwiseOR(
            F.when(x.rlike(r"^[A-Z]\z"), pow2(F.ascii(x) - 65)).otherwise(
                F.lit(0).cast("long")
            )
        ),
    )


def bit_of(letter: str | Column) -> Column:
    """Bit of one upper-case ASCII letter, 0 for anything else."""
    l_ = col_(letter)
    return F.when(l_.rlike(r"^[A-Z]\z"), pow2(F.ascii(l_) - 65)).otherwise(
        F.lit(0).cast("long")
    )


def has_bit(bits: str | Column, i: int) -> Column:
    """1 when bit ``i`` is set, else 0, as a long."""
    return F.shiftright(col_(bits), i).bitwiseAND(F.lit(1)).cast("long")


def md5_prefix_int(text: Column) -> Column:
    """Integer value of the first 15 hex digits of the MD5 of a text."""
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def draw_text(seed: int, *parts: Column | str) -> Column:
    """The text '<seed>:<part>:<part>...' hashed by seeded draws."""
    cols = [F.lit(str(seed))]
    for p in parts:
        cols.append(F.lit(p) if isinstance(p, str) else p.cast("string"))
    return F.concat_ws(":", *cols)
