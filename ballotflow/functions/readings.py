"""Lenient readings of raw text and the report arithmetic.

All expressions are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation and behave the same whatever the session's ANSI
setting is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ballotflow.schema import TIME_SHAPE

_INT_MIN = -(2**31)
_INT_MAX = 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_int(c: Column | str) -> Column:
    """Integer reading of text.

    Text reads as an integer when, trimmed of spaces, it is an optional sign
    followed by ASCII digits and fits in 32 bits; anything else (``1.0``,
    ``1e3``, full-width digits, ``-``, blanks, overflow) is null.

    The cast already rejects every other inner character and overflow; the
    first- and last-character checks keep it from accepting the control
    characters it would trim itself. No regular expression is evaluated.
    """
    t = F.trim(_col(c))
    first = F.substring(t, 1, 1)
    last = F.substring(t, -1, 1)
    digit_last = (last >= F.lit("0")) & (last <= F.lit("9"))
    sign_or_digit_first = ((first >= F.lit("0")) & (first <= F.lit("9"))) | first.isin("+", "-")
    return F.when(digit_last & sign_or_digit_first, t.try_cast("int"))


def read_time(c: Column | str) -> Column:
    """Timestamp without zone from ``dd/mm/yyyy HH:MM:SS`` text; other text is null.

    The text must have exactly that shape (two-digit day, month, hour, minute
    and second, four-digit year, ASCII digits); impossible values such as
    31/02 or 24:00:00 read as null too.
    """
    s = _col(c)
    shaped = F.translate(s, "123456789", "000000000") == F.lit(TIME_SHAPE)

    def part(start: int, size: int) -> Column:
        return F.substring(s, start, size).try_cast("int")

    second = part(18, 2)
    stamp = F.try_make_timestamp_ntz(part(7, 4), part(4, 2), part(1, 2), part(12, 2), part(15, 2), second)
    return F.when(shaped & (second < 60), stamp)


def checked_int(c: Column | str) -> Column:
    """Narrow a bigint to int, failing the query when the value does not fit."""
    x = _col(c)
    return F.when(x.isNull() | x.between(_INT_MIN, _INT_MAX), x.cast("int")).otherwise(
        F.raise_error(F.lit("integer overflow narrowing a vote sum to int"))
    )


def percent_of(part: Column | str, total: Column | str, scale: int = 2) -> Column:
    """``part / total * 100`` as a double, rounded half up to ``scale`` places.

    The division comes first and the result is then scaled, in double
    precision: 23/160 gives 14.37. Null when either side is null or the
    total is zero.
    """
    ratio = F.try_divide(_col(part).cast("double"), _col(total).cast("double"))
    return (ratio * F.lit(100.0)).try_cast(f"decimal({3 + scale},{scale})")


def point_change(before: Column | str, after: Column | str) -> Column:
    """Change of an already rounded share, in percentage points (decimal(6,2))."""
    return (_col(after) - _col(before)).cast("decimal(6,2)")


def count_change(before: Column | str, after: Column | str) -> Column:
    """``after - before``; null when either side is null."""
    return _col(after) - _col(before)
