"""Every job with a DuckDB statement also matches it on the small tables with NULLs, repeated rows and keys."""

from __future__ import annotations

import inspect
import os

import pytest

from martflow.plans import airline, general, promos, quality, retail, users
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark


def _pairs():
    out = []
    for module in (airline, general, promos, quality, retail, users):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql is not None and fn.__module__ == module.__name__:
                out.append((name, fn, sql))
    return out


PAIRS = _pairs()


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-row tables next to the scale folders")
    return path


@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_duckdb_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same_rows(rows_of_spark(job(spark, odd_dir)), rows_of_duck(duck(odd_dir), sql))
