"""Connected components of links between rows, kept in Spark tables throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.llm.tables import store


def connected_components(links: DataFrame) -> DataFrame:
    """(``id``, ``label``) for every id in ``links`` (``a``, ``b``): the smallest id it connects to.

    Each turn takes the smallest label among an id and its neighbours, then
    the label of that label, so long chains shrink by half a turn or faster.
    """
    both = store(links.select("a", "b").unionAll(links.select("b", "a")).distinct(), "links")
    labels = store(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.min("a")).alias("label")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, labels["id"] == near["a"]).select("id", F.col("label").alias("old"), F.least("label", "near").alias("low"))
        above = labels.select(F.col("id").alias("low"), F.col("label").alias("top"))
        found = store(lower.join(above, "low").select("id", "old", F.least("low", "top").alias("label")), "labels")
        changed = found.where("label < old").limit(1).count()
        labels = found.select("id", "label")
        if not changed:
            return labels
