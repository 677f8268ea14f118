"""Column-level building blocks shared by the operators."""

from porchlight.functions.buckets import DELTA_BUCKETS, WAIT_BUCKETS, bucket_label
from porchlight.functions.rounding import round_half_away, round_ratio
from porchlight.functions.stats import pearson_r, pearson_r_from_means
from porchlight.functions.times import day_diff, parse_time

__all__ = [
    "DELTA_BUCKETS",
    "WAIT_BUCKETS",
    "bucket_label",
    "day_diff",
    "parse_time",
    "pearson_r",
    "pearson_r_from_means",
    "round_half_away",
    "round_ratio",
]
