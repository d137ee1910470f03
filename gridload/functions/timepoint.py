"""The request form's time text, turned into UTC epoch seconds.

The form takes the first 'yyyy-MM-dd HH:mm:ss' it finds in the text and hands
the fields to a calendar that rolls out-of-range values over (month 13 is
January of the next year, 31 February is 3 March) and reads years 0-99 as
1900-1999.  This module states that rule with integer column arithmetic, using
the well-known days-from-civil formula, so no date function can reject a field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_POINT_PATTERN = r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})"


def parse_time_point(text: Column | str) -> Column:
    """Epoch seconds (BIGINT) of the first date-time in ``text``; NULL without one."""
    text = F.col(text) if isinstance(text, str) else text

    def part(i: int) -> Column:
        return F.regexp_extract(text, TIME_POINT_PATTERN, i).try_cast("int")

    year, month, day, hour, minute, second = (part(i) for i in range(1, 7))
    year = F.when(year < 100, year + 1900).otherwise(year)
    first_of_month = F.add_months(F.make_date(year, F.lit(1), F.lit(1)), month - 1)
    days = F.datediff(F.date_add(first_of_month, day - 1), F.lit("1970-01-01").cast("date")).cast("bigint")
    seconds = days * 86400 + hour * 3600 + minute * 60 + second
    matched = F.regexp_extract(text, TIME_POINT_PATTERN, 0) != ""
    return F.when(matched, seconds.cast("bigint"))
