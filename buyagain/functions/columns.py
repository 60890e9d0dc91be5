"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they run JVM-side inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes SQL null; Spark's max and avg would otherwise return NaN rather than skip it."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def pay_date(ts: Column | str) -> Column:
    """Calendar date of a pay time."""
    return F.to_date(_col(ts))


def listing_days(start: Column | str, end: Column | str) -> Column:
    """Delist minus list time in fractional days; negative when the end precedes the start."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / F.lit(86_400_000_000.0)


def recency_days(last_date: Column | str, anchor: Column | str | dt.date) -> Column:
    """Days from the last purchase date to an anchor date, plus one (a purchase on the anchor gives 1)."""
    anchor_col = F.lit(anchor) if isinstance(anchor, dt.date) else _col(anchor)
    return (F.datediff(anchor_col, _col(last_date)) + F.lit(1)).cast("int")


def apply_threshold(p: Column | str, threshold: Column | str | float) -> Column:
    """Class 1 when the probability is strictly above the threshold, else 0."""
    t = F.lit(threshold) if isinstance(threshold, (int, float)) else _col(threshold)
    return (_col(p) > t).cast("int")


# ---------------------------------------------------------------------------
# Text parsing for the raw export.  Each parser returns the typed value, null
# when the text is missing or does not follow the rule; callers flag a field as
# bad when its trimmed text is present but the value is null.
# ---------------------------------------------------------------------------


# White space trimmed from both ends of export fields: space, tab, line breaks, form feed, vertical tab.
_WHITE_SPACE = " \t\n\r\f\u000b"


def trimmed_text(c: Column | str) -> Column:
    """Text without surrounding white space; empty text becomes null."""
    t = F.trim(_col(c), F.lit(_WHITE_SPACE))
    return F.when(t != "", t)


# Integers: optional sign, digits, optional fraction made only of zeros ("1.0" is 1).
_INTEGER_TEXT = r"^[+-]?[0-9]+(\.0*)?$"
# Doubles: plain decimal text with a point as separator.
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Times: YYYY-MM-DD HH:MM:SS, YYYY/MM/DD HH:MM:SS or YYYY-MM-DDTHH:MM:SS.
_TIME_TEXT = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[ T]|[0-9]{4}/[0-9]{2}/[0-9]{2} )[0-9]{2}:[0-9]{2}:[0-5][0-9]$"
)


def parse_integer_text(text: Column, type_name: str = "bigint") -> Column:
    """Trimmed text to an integer of ``type_name``; null when missing, malformed or out of range."""
    whole = F.substring_index(text, ".", 1)
    return F.when(text.rlike(_INTEGER_TEXT), whole.try_cast(type_name))


def parse_double_text(text: Column) -> Column:
    """Trimmed text to a double; 'NaN' in any case is missing, a comma separator is malformed."""
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))


def is_nan_text(text: Column) -> Column:
    """Whether trimmed text spells NaN, which the export uses for a missing number."""
    return F.lower(text) == F.lit("nan")


def parse_time_text(text: Column) -> Column:
    """Trimmed text in one of the three export layouts to a zone-less timestamp; impossible times give null."""
    def part(pos: int, n: int) -> Column:
        return F.substring(text, pos, n).cast("int")

    value = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), F.substring(text, 18, 2).cast("decimal(8,6)")
    )
    return F.when(text.rlike(_TIME_TEXT), value)
