"""Pearson correlation as a single aggregate expression.

The marketplace analyses correlate a duration with a review score from five
means: r = (mean(xy) - mean(x) mean(y)) / sqrt(var(x) var(y)). In the default
``per_column`` form each mean skips NULLs on its own: mean(xy) uses rows where
both are present, while mean(x) and var(x) use every row with x present, and
likewise for y. That form can leave [-1, 1] when the NULL patterns differ, and
is kept because the published findings were computed that way. ``pairwise``
drops a row unless both values are present, which is the textbook r.

``F.corr`` is not used: it is pairwise only and raises on a constant column
when ANSI mode is on. Here r is NULL when there are no rows or the product
of the variances is not positive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pearson_r_from_means(
    mean_xy: Column, mean_x: Column, mean_y: Column, var_x: Column, var_y: Column
) -> Column:
    """r from already aggregated means and population variances."""
    prod = var_x * var_y
    return F.when(prod > 0, (mean_xy - mean_x * mean_y) / F.sqrt(prod))


def pearson_r(x: str | Column, y: str | Column, nulls: str = "per_column") -> Column:
    """Aggregate expression for Pearson's r of two numeric columns.

    ``nulls='per_column'`` skips NULLs per term; ``nulls='pairwise'`` keeps only
    rows where both values are present.
    """
    xc = _col(x).cast("double")
    yc = _col(y).cast("double")
    if nulls == "pairwise":
        both = xc.isNotNull() & yc.isNotNull()
        xc = F.when(both, xc)
        yc = F.when(both, yc)
    elif nulls != "per_column":
        raise ValueError(f"nulls must be 'per_column' or 'pairwise', not {nulls!r}")
    # var_pop uses a stable update, so a constant column gives exactly 0.
    return pearson_r_from_means(F.avg(xc * yc), F.avg(xc), F.avg(yc), F.var_pop(xc), F.var_pop(yc))
