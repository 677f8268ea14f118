"""Mean review score per delivery bucket, renewed as reviews stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from porchlight.functions.buckets import DELTA_BUCKETS
from porchlight.operators.distribution import outcome_by_bucket
from porchlight.sources.batches import read_batches
from porchlight.streaming.common import REVIEW_SCHEMA, append_stream, require_own_output


def stream_review_buckets(
    spark: SparkSession, source: str, metrics: DataFrame, out: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Take every review file now in ``source`` into ``<out>/reviews`` and renew ``<out>/buckets``.

    Reviews are matched to ``metrics`` (current orders) as these are now, so a
    review also counts if its order arrives later. Repeated reviews count each, so
    the same files must not be read again under a new checkpoint.
    """
    require_own_output(spark, out, checkpoint)
    append_stream(spark, source, REVIEW_SCHEMA, f"{out}/reviews", checkpoint, max_files_per_trigger)
    reviews = read_batches(spark, f"{out}/reviews", REVIEW_SCHEMA).select("order_id", "review_score")
    reviewed = metrics.select("order_id", "delivery_delta").join(reviews, "order_id")
    buckets = outcome_by_bucket(reviewed, "delivery_delta", "review_score", DELTA_BUCKETS, "delivery_delta_bucket")
    buckets.write.mode("overwrite").parquet(f"{out}/buckets")
    # Not the written table, as the next run replaces its files.
    return buckets
