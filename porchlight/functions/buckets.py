"""Fixed day buckets for wait times and delivery deltas.

Labels carry a numeric prefix so that sorting by label sorts the buckets.
Each scheme lists (inclusive upper bound in days, label) in order; the final
label has no bound and takes larger values and NULLs, so undelivered orders
land in the slowest bucket.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Customer wait (delivered - purchased) buckets, in days.
WAIT_BUCKETS = (
    (7, "1. 0-7 days"),
    (14, "2. 7-14 days"),
    (30, "3. 14-30 days"),
    (60, "4. 30-60 days"),
    (None, "5. 60+ days"),
)

# Delivery delta (delivered - promised) buckets, in days; negative is early.
DELTA_BUCKETS = (
    (-29, "01. 4+ weeks early"),
    (-22, "02. 3-4 weeks early"),
    (-15, "03. 2-3 weeks early"),
    (-8, "04. 1-2 weeks early"),
    (-1, "05. 1-7 days early"),
    (0, "06. on time"),
    (7, "07. 1-7 days late"),
    (14, "08. 1-2 weeks late"),
    (21, "09. 2-3 weeks late"),
    (28, "10. 3-4 weeks late"),
    (None, "11. 4+ weeks late"),
)


def bucket_label(value: str | Column, scheme=DELTA_BUCKETS) -> Column:
    """Label of the first bucket whose upper bound is >= value; NULL goes to the last."""
    c = F.col(value) if isinstance(value, str) else value
    expr = None
    for bound, label in scheme:
        if bound is None:
            return expr.otherwise(F.lit(label)) if expr is not None else F.lit(label)
        cond = c <= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
