"""Column expressions used across the operators.

All of them are built from Spark's built-in functions, so they run inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorframe.spec import MONTH_LABELS

# White space trimmed from both ends of text cells.
WHITESPACE = " \t\n\r\f\u000b"
# A trimmed number cell: optional minus, digits, optionally one decimal mark
# (comma or point) followed by digits.
NUMBER_PATTERN = r"^-?[0-9]+([.,][0-9]+)?$"
# A trimmed date: day/month/year, one or two digits for day and month, four
# for year. A trimmed time: hour.minute.second, one or two digits each.
DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
TIME_PATTERN = r"^[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{1,2}$"

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: str | Column) -> Column:
    """Text without leading and trailing white space (tabs and newlines too)."""
    return F.trim(col_of(c), F.lit(WHITESPACE))


def parse_decimal(c: str | Column) -> Column:
    """Decimal-comma or decimal-point text to double; anything else is NULL.

    ``2,6`` and ``2.6`` read as 2.6; ``NaN``, ``1d``, ``12,3,4``, ``1.234,5``,
    empty text and error dumps read as NULL.
    """
    return parse_trimmed_decimal(trim_space(c))


def parse_trimmed_decimal(t: Column) -> Column:
    """:func:`parse_decimal` of text already trimmed of white space.

    One anchored pattern check per cell guards the cast, which alone would
    also accept ``NaN``, ``Infinity`` or ``1d``.
    """
    return F.when(
        t.rlike(NUMBER_PATTERN), F.replace(t, F.lit(","), F.lit(".")).try_cast("double")
    )


def is_blank(c: str | Column) -> Column:
    """True when the text is NULL or only white space."""
    return F.coalesce(trim_space(c) == F.lit(""), F.lit(True))


def is_empty(t: Column) -> Column:
    """True when already trimmed text is NULL or empty."""
    return F.coalesce(t == F.lit(""), F.lit(True))


def split_date_time(date_text: Column, time_text: Column) -> tuple[Column, Column]:
    """Trimmed date and time text to arrays of their numeric fields, NULL
    unless the text has the ``d/M/yyyy`` and ``H.m.s`` shapes. Both
    separators split without compiling a pattern per call."""
    dp = F.when(date_text.rlike(DATE_PATTERN), F.split(date_text, "/"))
    tp = F.when(time_text.rlike(TIME_PATTERN), F.split(time_text, "\\."))
    return dp, tp


def timestamp_from_fields(dp: Column, tp: Column) -> Column:
    """A TIMESTAMP_NTZ from the arrays of :func:`split_date_time`; NULL for
    impossible dates, hours above 23 and minutes or seconds above 59."""

    def part(parts: Column, i: int) -> Column:
        return parts.getItem(i).cast("int")

    minute, second = part(tp, 1), part(tp, 2)
    ts = F.try_make_timestamp_ntz(
        part(dp, 2), part(dp, 1), part(dp, 0), part(tp, 0), minute, second
    )
    return F.when((second < 60) & (minute < 60), ts)


def parse_local_timestamp(date_text: str | Column, time_text: str | Column) -> Column:
    """``d/M/yyyy`` and ``H.m.s`` text to a wall-clock TIMESTAMP_NTZ.

    Surrounding white space is ignored. Impossible dates (31/02), hours
    above 23 and minutes or seconds above 59 give NULL instead of rolling
    over.
    """
    dp, tp = split_date_time(trim_space(date_text), trim_space(time_text))
    return timestamp_from_fields(dp, tp)


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp.

    ``unix_micros`` rejects TIMESTAMP_NTZ, so the difference is taken in
    whole microseconds with ``timestamp_diff``.
    """
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), col_of(ts))


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round half to even at ``digits`` decimals by scaling, as NumPy does.

    1.015 at 2 digits is 1.01 here (the scaled value is just below the tie),
    where Spark's ``round`` gives 1.02. Adding 0.0 turns -0.0 into 0.0.
    """
    scale = float(10**digits)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def format_fixed2(c: str | Column) -> Column:
    """Two decimals, point as decimal mark, no grouping; NULL is ``nan``.

    The value is rounded half to even first, so the text never rounds a tie up.
    """
    r = round_half_even(c, 2)
    # Java formats a NULL argument as text ("nu" at this precision), so the
    # NULL case is decided before formatting.
    return F.when(r.isNull(), F.lit("nan")).otherwise(F.format_string("%.2f", r))


def format_count(c: str | Column) -> Column:
    """Whole number with a comma between groups of three digits."""
    return F.format_number(col_of(c).cast("long"), 0)


def month_label(month: str | Column) -> Column:
    """1-12 to the report's month abbreviation; NULL outside that range."""
    labels = F.array(*[F.lit(x) for x in MONTH_LABELS])
    return F.try_element_at(labels, col_of(month).cast("int"))


def weekday_name(ts: str | Column) -> Column:
    """English weekday name such as ``Monday``."""
    return F.date_format(col_of(ts), "EEEE")


def iso_day_no(ts: str | Column) -> Column:
    """Monday 1 to Sunday 7."""
    return (F.dayofweek(col_of(ts)) + 5) % 7 + 1


def week_ending_sunday(day: str | Column) -> Column:
    """The Sunday that closes the Monday-to-Sunday week holding ``day``."""
    return F.next_day(F.date_sub(col_of(day), 1), "SUN")
