"""Strict reading of JSON text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_json(text: str) -> Column:
    """The variant value of a column that holds exactly one JSON value, else null.

    The parser stops after the first value.  Whatever follows it breaks the
    text when the whole is put into an object or into an array.
    """
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), F.col(text), F.lit("}")))
    in_array = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit("]")))
    return F.when(in_object.isNotNull() & in_array.isNotNull(), F.try_parse_json(text))
