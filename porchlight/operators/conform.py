"""Turning all-text tables into typed ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.functions.times import parse_instant, parse_time
from porchlight.schema import INSTANT, TIME


def conform(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast declared columns; values that do not convert become NULL, other columns pass through."""
    changes = {}
    for col, kind in types.items():
        if col not in df.columns:
            continue
        if kind == TIME:
            changes[col] = parse_time(col)
        elif kind == INSTANT:
            changes[col] = parse_instant(col)
        else:
            changes[col] = F.col(col).try_cast(kind)
    return df.withColumns(changes) if changes else df
