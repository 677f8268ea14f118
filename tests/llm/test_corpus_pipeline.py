"""The corpus pipeline on built documents: what each stage must drop and keep."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from porchlight.llm import mixing


def test_stages_drop_junk_and_copies_and_keep_the_rest(spark, scratch):
    def prose(n):
        """Made-up prose; each n has its own words."""
        return " ".join(f"word{n}x{i}" for i in range(90)) + "."

    rows = [(i, prose(i), "en", f"s{i % 3}", 0) for i in range(12)]
    rows += [(20, prose(1), "en", "s1", 0), (21, prose(2) + " end", "en", "s1", 0), (22, "### " * 90, "en", "s1", 0), (23, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, scratch)
        assert out.columns == docs.columns, name
        out.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept.append(sorted(r["doc_id"] for r in docs.collect()))
    assert kept == [[*range(12), 20, 21], [*range(12), 21], [*range(12)], [*range(12)]]
    assert sorted(r["doc_id"] for r in corpus_pipeline.run(spark, scratch).collect()) == [*range(12)]


def test_result_tells_the_order_of_the_mix_over_several_files(spark, scratch):
    rows = [(i, f"text {i}", "en", "large" if i % 4 else "small", 0) for i in range(2_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    slots = {r["doc_id"]: r["slot"] for r in mixing.mix_sources(docs).collect()}
    # Later files are larger, so Spark reads them first.
    mixed = mixing.mix_sources(docs).withColumn("part", (F.col("slot") > sorted(slots.values())[300]).cast("int"))
    mixed.repartitionByRange(2, "part").sortWithinPartitions("slot").select(docs.columns).write.option("maxRecordsPerFile", 900).parquet(f"{scratch}/mixed")
    reread = spark.read.parquet(f"{scratch}/mixed")
    assert len(reread.inputFiles()) > 2
    encoded = corpus_pipeline.encode_pieces(spark, reread, scratch).orderBy("place").collect()
    found = [slots[r["doc_id"]] for r in encoded]
    assert found == sorted(slots.values())
    assert len({r["place"] for r in encoded}) == len(rows)
