"""Column expressions shared by the staging models, marts and reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Exact rounding works on integer numerators and
denominators held as ``decimal(38,0)``; averages of decimals or doubles
would round before the final rounding and miss ties.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

WHOLE = "decimal(38,0)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_micros(start: str | Column, end: str | Column) -> Column:
    """Signed microseconds from ``start`` to ``end`` of zone-less timestamps.

    The difference of two zone-less times is an interval, so clock changes of the
    session's time zone play no part.
    """
    seconds = (col(end) - col(start)).cast("interval second").cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("bigint")


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Signed fractional days between two timestamps, as a double."""
    return elapsed_micros(start, end) / F.lit(float(MICROS_PER_DAY))


def elapsed_hours(start: str | Column, end: str | Column) -> Column:
    """Signed fractional hours between two timestamps, as a double."""
    return elapsed_micros(start, end) / F.lit(float(MICROS_PER_HOUR))


def floor_days(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded towards minus infinity."""
    m = elapsed_micros(start, end)
    return ((m - F.pmod(m, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")


def whole(c: str | Column) -> Column:
    """An integer-valued number as ``decimal(38,0)``."""
    return col(c).cast(WHOLE)


def exact_ratio(numerator: str | Column, denominator: str | Column, places: int,
                precision: int = 18) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places``.

    Both inputs must be integer valued.  The quotient is formed once in
    integer arithmetic: ``sign(n) * ((2|n| 10^k + d) div 2d) / 10^k``, so the
    result is exact whatever the size of the sums.  NULL when the
    denominator is 0 or either input is NULL.
    """
    n = whole(numerator)
    d = whole(denominator)
    scale = F.lit(10**places).cast(WHOLE)
    two = F.lit(2).cast(WHOLE)
    q = _int_div(two * F.abs(n) * scale + d, two * d)
    signed = F.when(n < 0, -q).otherwise(q)
    out = (signed / scale).cast(f"decimal({precision},{places})")
    return F.when(d == 0, F.lit(None)).otherwise(out)


def _int_div(a: Column, b: Column) -> Column:
    """Integer quotient of a non-negative by a positive ``decimal(38,0)``."""
    return ((a - F.pmod(a, b)) / b).cast(WHOLE)


def cents(c: str | Column) -> Column:
    """A ``decimal(_,2)`` amount as a whole number of cents."""
    return (col(c) * F.lit(100)).cast(WHOLE)


def mean_rounded(sum_units: Column, count: Column, unit: int, places: int,
                 precision: int = 18) -> Column:
    """Mean of values given as an integer sum in ``unit`` steps, rounded exactly.

    ``sum_units`` is the sum of the values expressed in integer units of
    ``1/unit`` (cents for money with ``unit=100``, microseconds for days with
    ``unit=MICROS_PER_DAY``); ``count`` is how many values were summed.
    """
    return exact_ratio(sum_units, whole(count) * F.lit(unit).cast(WHOLE), places, precision)


def percentage(part: Column, total: Column, places: int, precision: int = 18) -> Column:
    """``100 * part / total``, rounded half away from zero; NULL when total is 0."""
    return exact_ratio(whole(part) * F.lit(100).cast(WHOLE), total, places, precision)


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(col(ts)), "month")


def is_blank(c: str | Column) -> Column:
    """True for NULL, empty or all-white-space text."""
    return col(c).isNull() | (F.trim(col(c)) == F.lit(""))


TEXT_TIMESTAMP = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def parse_text_timestamp(c: str | Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` text after trimming outer spaces.

    Blank text is NULL.  Any other text that is not a real calendar date and
    time in exactly that layout also gives NULL; use
    :func:`text_timestamp_is_valid` to tell the two apart.
    """
    t = F.trim(col(c))
    parsed = t.try_cast("timestamp_ntz")
    ok_layout = t.rlike(TEXT_TIMESTAMP)
    return F.when(is_blank(c), F.lit(None).cast("timestamp_ntz")).when(ok_layout, parsed)


def text_timestamp_is_valid(c: str | Column) -> Column:
    """True when the text is blank or a real ``YYYY-MM-DD HH:MM:SS`` time."""
    return is_blank(c) | parse_text_timestamp(c).isNotNull()


def exact_ratio_sql(n: str, d: str, places: int, precision: int = 18) -> str:
    """The rounding of :func:`exact_ratio` as a DuckDB SQL expression, for tests."""
    nn = f"CAST({n} AS HUGEINT)"
    dd = f"CAST({d} AS HUGEINT)"
    q = f"((2 * abs({nn}) * {10**places} + {dd}) // (2 * {dd}))"
    signed = f"(CASE WHEN {nn} < 0 THEN -{q} ELSE {q} END)"
    unit = "1" if places == 0 else "0." + "0" * (places - 1) + "1"
    return (f"(CASE WHEN {dd} = 0 THEN NULL ELSE CAST(CAST({signed} AS DECIMAL(38,0)) * "
            f"CAST({unit} AS DECIMAL(18,{places})) AS DECIMAL({precision},{places})) END)")


def micros_sql(start: str, end: str) -> str:
    """Signed microseconds between two timestamps, DuckDB dialect."""
    return f"(epoch_us({end}) - epoch_us({start}))"
