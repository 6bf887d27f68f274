"""Column functions against plain-Python definitions, over many generated values at once."""

from __future__ import annotations

import re
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martflow.functions import parse_decimal_text, parse_int_text, rounded_ratio


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(-10**6, 10**6).filter(lambda d: d != 0)),
                min_size=50, max_size=200))
def test_rounded_ratio_is_exact_half_away_from_zero(spark, pairs):
    # Include exact half-way cases.
    pairs = pairs + [(1, 200), (-1, 200), (3, 8), (-5, 8), (12345, 1000)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio("n", "d", 2, "decimal(38,2)")).collect()]
    for (n, d), value in zip(pairs, got):
        exact = Fraction(n, d)
        scaled = abs(exact) * 100
        whole = int(scaled) + (1 if scaled - int(scaled) >= Fraction(1, 2) else 0)
        expected = Decimal(whole) / 100 * (-1 if exact < 0 else 1)
        assert value == expected, (n, d, value, expected)


INT_TEXT = re.compile(r"^[+-]?[0-9]+(\.0*)?$")


def python_int(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not INT_TEXT.match(t):
        return None
    v = int(t.split(".")[0])
    return v if -2**31 <= v < 2**31 else None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.from_regex(r"\A ?[+-]?[0-9]{1,12}(\.[0-9]{0,2})? ?\Z"), st.text(max_size=5)),
                min_size=50, max_size=200))
def test_integer_text(spark, texts):
    texts = texts + ["2.0", "2.5", "", "two", " 3", "-1", "0", "2,0", "1e3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_int_text("t")).collect()]
    assert got == [python_int(t) for t in texts]


def test_decimal_text(spark):
    texts = [" 351.30 ", "428,74", "12", "-1.5", ".5", "1.", None, "abc", "12.345"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_decimal_text("t")).collect()]
    assert got == [Decimal("351.30"), None, Decimal("12.00"), Decimal("-1.50"), None, None, None, None, Decimal("12.35")]
