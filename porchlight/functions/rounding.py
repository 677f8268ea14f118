"""Decimal-style rounding of ratios, half away from zero.

Rounding ``sum / count`` after the division loses ties to binary error:
829 / 200 is 4.145 in decimal but 4.14499... as a double. Scaling the
numerator first keeps exact ties exact (82900 / 200 = 414.5), and Spark's
``round`` then rounds half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_ratio(num: str | Column, den: str | Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places``; NULL when den is 0 or NULL."""
    scale = 10**places
    scaled = F.try_divide(_col(num).cast("double") * F.lit(float(scale)), _col(den).cast("double"))
    # Passing through BIGINT also turns -0.0 into 0.
    return F.round(scaled, 0).cast("bigint") / F.lit(float(scale))


def round_half_away(value: str | Column, places: int) -> Column:
    """A double rounded half away from zero to ``places`` (via the ratio form)."""
    return round_ratio(value, F.lit(1), places)
