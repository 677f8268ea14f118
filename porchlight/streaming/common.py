"""Streams of new Parquet files that end up as batches of a table."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from porchlight.sources.batches import write_batch
from porchlight.sources.sink import list_children, path_exists

ORDER_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("order_purchase_timestamp", T.StringType()),
        T.StructField("order_approved_at", T.StringType()),
        T.StructField("order_delivered_carrier_date", T.StringType()),
        T.StructField("order_delivered_customer_date", T.StringType()),
        T.StructField("order_estimated_delivery_date", T.StringType()),
        T.StructField("exported_at", T.TimestampNTZType()),
    ]
)

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("review_score", T.IntegerType()),
        T.StructField("review_comment_title", T.StringType()),
        T.StructField("review_comment_message", T.StringType()),
        T.StructField("review_creation_date", T.StringType()),
        T.StructField("review_answer_timestamp", T.StringType()),
    ]
)


def query_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the query of a checkpoint folder when it first started."""
    return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]


def require_own_output(spark: SparkSession, out: str, checkpoint: str) -> None:
    """Refuse to read a source anew into the table of another query, which would double its rows."""
    if list_children(spark, out) and not path_exists(spark, f"{checkpoint.rstrip('/')}/metadata"):
        raise ValueError(f"{out} holds results of a query with another checkpoint than {checkpoint}")


def append_stream(
    spark: SparkSession, source: str, schema: T.StructType, table: str, checkpoint: str,
    max_files_per_trigger: int | None = None, after: Callable[[str], None] | None = None,
) -> None:
    """Append every Parquet file now in ``source`` to ``table``, oldest first, then stop.

    Each epoch is a batch named by its query and number. ``after`` is called with
    that name once the batch is written, and again if the epoch is repeated.
    Progress lives in ``checkpoint``; run again to go on.
    """

    def handle(rows: DataFrame, epoch: int) -> None:
        batch = f"{query_id(spark, checkpoint)}-{epoch}"
        write_batch(rows, table, batch)
        if after:
            after(batch)

    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source).writeStream.foreachBatch(handle)
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
