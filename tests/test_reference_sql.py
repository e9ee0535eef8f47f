"""Every job with reference SQL returns exactly the rows of that SQL.

Runs on the smallest scale and on the copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import os

import pytest

from tests.conftest import as_rows, duck_for
from wordsift.plans import catalog
from wordsift.plans.reference_sql import reference_sql

SQL = reference_sql()
# The five-letter sets scan every set against every word in the SQL; keep them to the small scale.
SLOW_ON_ODD = {"winning_nightmare_sets"}


@pytest.mark.parametrize("name", sorted(SQL))
def test_small_scale(spark, small_dir, name):
    got = as_rows(getattr(catalog, name)(spark, small_dir).collect())
    exp = as_rows(duck_for(small_dir).execute(SQL[name]).fetchall())
    assert got == exp


@pytest.mark.parametrize("name", sorted(set(SQL) - SLOW_ON_ODD))
def test_odd_rows(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    got = as_rows(getattr(catalog, name)(spark, folder).collect())
    exp = as_rows(duck_for(folder).execute(SQL[name]).fetchall())
    assert got == exp
