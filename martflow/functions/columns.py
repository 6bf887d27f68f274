"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; none of it evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer written as text: optional sign, digits, optionally a point followed only by zeros ("2.0").
INTEGER_TEXT = r"^[+-]?[0-9]+(\.0*)?$"
# A decimal written with a point (never a comma): optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# ISO-8601 local date-time with 'T' or a space between date and time, optional fraction, optional 'Z'.
ISO_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int_text(c: str | Column) -> Column:
    """Integer from text: surrounding spaces ignored, '2.0' is 2, anything else NULL.

    '2.5', '', 'two', '2,0' and NULL give NULL; '0' and '-1' are integers.
    Out-of-range digits give NULL instead of failing the query.
    """
    t = F.trim(col_(c))
    return F.when(t.rlike(INTEGER_TEXT), F.regexp_extract(t, r"^([+-]?[0-9]+)", 1).try_cast("int"))


def parse_decimal_text(c: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Decimal from text written with a point; spaces around it ignored; else NULL."""
    t = F.trim(col_(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(f"decimal({precision},{scale})"))


def parse_iso_timestamp(c: str | Column) -> Column:
    """Zoneless timestamp from ISO-8601 text ('T' or space, trailing 'Z' dropped); else NULL."""
    t = col_(c)
    body = F.regexp_replace(F.regexp_replace(t, "Z$", ""), " ", "T")
    return F.when(t.rlike(ISO_TIMESTAMP_TEXT), body.try_cast("timestamp_ntz"))


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    """Seconds from ``start`` to ``end`` as a double, fractions kept (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", col_(start), col_(end)) / F.lit(1_000_000.0)


def elapsed_micros(start: str | Column, end: str | Column) -> Column:
    return F.timestamp_diff("MICROSECOND", col_(start), col_(end))


def route_label(departure_city: str | Column, arrival_city: str | Column) -> Column:
    """'departure city - arrival city'; a NULL city counts as empty text."""
    return F.concat_ws("", col_(departure_city), F.lit(" - "), col_(arrival_city))


def to_cents(amount: str | Column) -> Column:
    """Money with two decimals as an exact integral decimal number of cents."""
    return (col_(amount) * F.lit(100)).cast("decimal(38,0)")


def rounded_ratio(numerator: str | Column, denominator: str | Column, scale: int = 2,
                  out_type: str = "decimal(18,2)") -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` places, exactly.

    Both inputs must be integral (counts, sums of cents, sums of microseconds). The
    rounding is done in integer arithmetic, so no intermediate decimal or double
    rounding can move a value across a half-way point. NULL when the denominator is
    0 or NULL.
    """
    n = col_(numerator).cast("decimal(38,0)")
    d = col_(denominator).cast("decimal(38,0)")
    scaled = F.abs(n) * F.lit(10 ** scale) * F.lit(2) + F.abs(d)
    twice = F.abs(d) * F.lit(2)
    # floor(scaled / twice) without any rounding step: remove the remainder first, so
    # the decimal division below is exact.
    q = F.try_divide(scaled - F.try_mod(scaled, twice), twice).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, (signed / F.lit(10 ** scale)).cast(out_type))


def money_mean(amount: str | Column, out_type: str = "decimal(12,2)") -> Column:
    """Mean of a two-decimal money column, rounded half away from zero to cents (aggregate)."""
    return rounded_ratio(F.sum(to_cents(amount)), F.count(col_(amount)) * F.lit(100), 2, out_type)


def round_half_up(c: str | Column, scale: int = 2, out_type: str | None = None) -> Column:
    """Round half away from zero (Spark's ``round``; ``bround`` would round half to even)."""
    r = F.round(col_(c), scale)
    return r.cast(out_type) if out_type else r


def sorted_with_repeats(value: str | Column, count: str | Column) -> Column:
    """Aggregate: all values sorted ascending with repeats, from (value, count) frequency rows.

    Feeding pre-counted pairs keeps the shuffle small when one group holds many equal
    values; the full list is only expanded once, in the final aggregate.
    """
    pairs = F.sort_array(F.collect_list(F.struct(col_(value).alias("v"), col_(count).alias("n"))))
    return F.flatten(F.transform(pairs, lambda p: F.array_repeat(p["v"], p["n"].cast("int"))))
