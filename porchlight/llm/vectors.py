"""Embeddings as blocks of numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.llm.tables import column


def as_rows(vectors: pa.Array) -> np.ndarray:
    """Equally long vectors as the rows of a matrix."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def usable(vector: Column) -> Column:
    """Not NULL, not empty and without NULL or non-finite entries."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    return F.coalesce(~bad & (F.size(vector) > 0), F.lit(False))


def usable_vectors(df: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows with a usable vector of the most common length (of ties, the shortest)."""
    rows = df.where(usable(column(vector)))
    common = rows.groupBy(F.size(column(vector)).alias("width")).count().orderBy(F.desc("count"), "width").first()
    return rows.where(F.size(column(vector)) == (common["width"] if common else 0))


def in_steps(vector: Column, steps: int = 256) -> Column:
    """Entries cut down to whole steps of 1/``steps``, so that sums over any number of rows are exact."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps))
