"""A training corpus from raw documents, stage by stage.

Each stage takes (spark, docs, root) and returns a DataFrame, which is written
as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from porchlight.llm import exact_dedup, mixing, near_dedup, pieces, quality_rules
from porchlight.llm.tables import store
from porchlight.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality_rules.keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class of near-copies."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, in the order of a mix that raises small sources."""
    return mixing.in_mixed_order(mixing.mix_sources(docs), docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Number of pieces and digests of the ids and of the decoded text, per document.

    Sorting by ``place`` gives the order of the mix.
    """
    return pieces.piece_digests(docs.withColumn("place", mixing.written_place()), keep=("place",))


STAGES = [
    ("quality rules", keep_good_text),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The last stage's result over the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
