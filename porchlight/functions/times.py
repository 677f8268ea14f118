"""Strict parsing of the text times found in marketplace exports.

Exports carry times as text in one local zone without an offset. A small share
is malformed (impossible dates, slashes, a ``T`` separator, day-first order).
Spark's own string-to-timestamp cast is lenient (it accepts ``2018``,
``2018-1-2`` or surrounding spaces), so a value is only converted when its text
has exactly one of the two accepted shapes; the cast then rejects impossible
calendar values. The result is a zone-less timestamp, so no value is shifted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text shapes: "yyyy-MM-dd" (midnight) or "yyyy-MM-dd HH:mm:ss".
TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(text: str | Column) -> Column:
    """Text time -> TIMESTAMP_NTZ, or NULL when the text is missing or malformed."""
    c = _col(text)
    return F.when(c.rlike(TIME_TEXT_PATTERN), c.try_cast("timestamp_ntz"))


def day_diff(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar days between two times (times are cut to their date first).

    23:59 on one day to 00:01 on the next is one day; negative results are
    kept; NULL when either side is NULL.
    """
    return F.datediff(_col(later).cast("date"), _col(earlier).cast("date")).cast("bigint")


# Export timestamps may add up to six fractional digits to the seconds.
INSTANT_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d{1,6})?)?\z"


def parse_instant(text: str | Column) -> Column:
    """Like ``parse_time`` but also accepting fractional seconds."""
    c = _col(text)
    return F.when(c.rlike(INSTANT_TEXT_PATTERN), c.try_cast("timestamp_ntz"))
