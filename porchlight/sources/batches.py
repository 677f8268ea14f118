"""Tables that grow by batches.

Each batch is one Parquet partition, which is written again if its batch is
processed again. So a stop and restart neither loses nor doubles rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from porchlight.sources.sink import path_exists


def write_batch(rows: DataFrame, path: str, batch: str) -> None:
    rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of the table with the name of their batch; none if nothing was written yet."""
    schema = T.StructType([*schema.fields, T.StructField("batch", T.StringType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
