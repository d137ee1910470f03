"""Lenient readers for the text fields of trip records.

Trip files carry every field as text, and some of it is dirt.  These readers
never fail: text that is not exactly the expected shape becomes NULL.  They
validate the shape with a regular expression and convert with ``try_cast``,
so they stay JVM-side and inside whole-stage code generation, and give the
same answer whatever the session's ANSI mode or time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'yyyy-MM-dd HH:mm:ss' with an optional fraction, white space around it allowed.
TIMESTAMP_PATTERN = r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)\s*$"
# An optional sign and digits, white space around them allowed.
WHOLE_NUMBER_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"
# A decimal number with an optional exponent, white space around it allowed.
DECIMAL_PATTERN = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text: Column | str) -> Column:
    """Zone-less timestamp of 'yyyy-MM-dd HH:mm:ss[.f]' naming a real calendar time, else NULL."""
    return F.regexp_extract(_col(text), TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def parse_whole_number(text: Column | str) -> Column:
    """64-bit integer of an optionally signed run of digits, else NULL ('1.5', '1e0', 'two')."""
    return F.regexp_extract(_col(text), WHOLE_NUMBER_PATTERN, 1).try_cast("bigint")


def parse_double(text: Column | str) -> Column:
    """Double of a finite decimal number (exponent allowed), else NULL; 'NaN' and overflow give NULL."""
    value = F.regexp_extract(_col(text), DECIMAL_PATTERN, 1).try_cast("double")
    # Unlike a condition on the value, nullif works it out once.
    return F.nullif(F.nullif(value, F.lit(float("inf"))), F.lit(float("-inf")))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of a zone-less timestamp read as UTC (fraction dropped, floor)."""
    return F.unix_timestamp(_col(ts))


def truncated(ts: Column | str, seconds: int) -> Column:
    """A zone-less timestamp cut to a multiple of ``seconds`` since 1970, whatever the session's time zone."""
    whole = (F.floor(epoch_seconds(ts) / seconds) * seconds).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=whole)


def trimmed(text: Column | str) -> Column:
    """Text without leading and trailing white space."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")
