"""Exact dedup, sharding and mixing on small built rows, against plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from porchlight.llm import exact_dedup, mixing, sharding

DOCS = "doc_id long, text string, digest string, row int"
ROWS = [
    (5, "a  b", "x", 1),
    (3, "a\tb", "y", 2),
    (9, "a\n\r b", "z", 3),
    (None, "a b", None, 4),
    (4, "a b ", "x", 5),
    (7, None, "x", 6),
    (8, "", "x", 7),
    (11, "once", None, 8),
    (12, "twice", None, 9),
    (12, "twice", None, 9),
    (13, "long " * 20_000, None, 10),
    (14, "long " * 20_000, None, 10),
] + [(100 + i, "copied often", None, i) for i in range(60)] + [(200 + i, f"own text {i}", None, i) for i in range(200)]


def plain_groups(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    return groups


@pytest.mark.parametrize("max_blocks, blocks", [(16_384, 1), (2, 5)])
def test_copies_equal_plain_grouping(spark, monkeypatch, max_blocks, blocks):
    monkeypatch.setattr(exact_dedup, "MAX_BLOCKS", max_blocks)
    monkeypatch.setattr(exact_dedup, "BITS_PER_ROW", blocks * exact_dedup.BLOCK_BITS / len(ROWS))
    got = exact_dedup.mark_copies(spark.createDataFrame(ROWS, DOCS)).collect()
    assert len(got) == len(ROWS)
    want = Counter()
    for text, ids in plain_groups(ROWS).items():
        first = min(i for i in ids if i is not None)
        for i in ids:
            want[(i, first, len(ids), hashlib.sha256(text.encode()).hexdigest())] += 1
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["digest"].hex()) for r in got) == want
    assert Counter(r["digest"].hex() for r in got if r["kept"]) == dict.fromkeys({k[3] for k in want}, 1)


def test_dropping_copies_keeps_whole_rows(spark):
    df = spark.createDataFrame(ROWS, DOCS)
    kept = exact_dedup.drop_copies(df)
    assert kept.columns == df.columns
    firsts = sorted(min(i for i in ids if i is not None) for ids in plain_groups(ROWS).values())
    assert sorted(r["doc_id"] for r in kept.collect()) == firsts


def test_only_possible_repeats_are_flagged(spark):
    df = spark.range(5_000).select(F.unhex(F.sha2((F.col("id") % 4_900).cast("string"), 256)).alias("digest"), "id")
    flagged = exact_dedup.flag_possible_repeats(df, "digest", 5_000, "repeated").where("repeated").collect()
    ids = {r["id"] for r in flagged}
    assert ids >= {*range(100), *range(4_900, 5_000)}
    assert len(ids) < 700


def test_filters_beyond_their_size_are_cut_into_ranges(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MAX_BLOCKS", 2)
    monkeypatch.setattr(exact_dedup, "BITS_PER_ROW", 60)
    df = spark.range(5_000).select(F.unhex(F.sha2((F.col("id") % 4_900).cast("string"), 256)).alias("digest"), "id")
    flagged = exact_dedup.flag_possible_repeats(df, "digest", 5_000, "repeated").collect()
    repeated = {r["id"] for r in flagged if r["repeated"]}
    assert sorted(r["id"] for r in flagged) == list(range(5_000))
    assert repeated >= {*range(100), *range(4_900, 5_000)} and len(repeated) < 700


def check_shards(got, shards, total, largest):
    slots, sizes = defaultdict(list), Counter()
    for r in got:
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(abs(sizes[s] - total / shards) <= largest for s in range(shards))


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    # A third of the rows share one key, and some rows are repeated whole.
    rows = [("hot" if i % 3 == 0 else None if i % 50 == 1 else f"k{i % 997}", 1 + i % 40, i % 2) for i in range(6_000)]
    df = spark.createDataFrame(rows, "key string, size int, part int").repartition(5)
    got = sharding.shard_by_size(df, ["key"], "size", 7).collect()
    assert Counter((r["key"], r["size"], r["part"]) for r in got) == Counter(rows)
    check_shards(got, 7, sum(r[1] for r in rows), 40)


def test_shards_follow_the_key_order(spark):
    df = spark.range(20_000).select("id", F.lit(10).alias("size")).repartition(6)
    got = sharding.shard_by_size(df, ["id"], "size", 4)
    ranges = got.groupBy("shard").agg(F.min("id").alias("low"), F.max("id").alias("high")).orderBy("shard").collect()
    assert all(abs(r["low"] - 5_000 * r["shard"]) <= 500 for r in ranges)


def test_sharding_odd_tables(spark):
    schema = "doc_id long, size long, shard string"
    assert sharding.shard_by_size(spark.createDataFrame([], schema), ["doc_id"], "size", 3).count() == 0
    got = sharding.shard_by_size(spark.createDataFrame([(None, 5, "x")], schema), ["doc_id"], "size", 3).collect()
    assert len(got) == 1 and got[0]["slot"] == 0


def test_plan_stays_within_a_block_of_every_weight():
    for weights in ({"a": 5, "b": 3, "c": 2}, {"a": 0.9, "b": 0.05, "c": 0.05}, {f"s{i}": i + 1 for i in range(40)}, {"a": 1}):
        shares = mixing.cycle_shares(weights)
        plan = mixing.plan_cycle(shares)
        assert Counter(s for s, _ in plan) == shares
        given = Counter()
        for slot, (s, block) in enumerate(plan, 1):
            assert block == given[s]
            given[s] += 1
            assert all(abs(given[s] - slot * shares[s] / len(plan)) < 1 for s in shares)


def test_mix_keeps_all_rows_and_the_target_shares(spark):
    rows = [(i, "big") for i in range(3_000)] + [(i, "small") for i in range(1_000)] + [(None, None), (7, ""), (1, "unlisted"), (1, "unlisted")]
    df = spark.createDataFrame(rows, "doc_id long, source string").repartition(4)
    got = mixing.mix_sources(df, weights={"big": 2, "small": 1, "": 0.01}, block_rows=10).collect()
    assert Counter((r["doc_id"], r["source"]) for r in got) == Counter(rows)
    blocks = sorted({(r["slot"], r["source"] or "") for r in got})
    assert len({slot for slot, _ in blocks}) == len(blocks)
    assert all(n <= 10 for n in Counter(r["slot"] for r in got).values())
    assert blocks[-1][1] == "unlisted"
    shares = Counter(s for _, s in blocks[:240])
    assert abs(shares["big"] - 160) <= 2 and abs(shares["small"] - 80) <= 2


def test_mix_places_long_texts_in_many_cells(spark, monkeypatch):
    monkeypatch.setattr(mixing, "CELL_BYTES", 5_000)
    rows = [(i, "a" if i % 3 else "b", "x" * (i % 50) * 10 if i % 7 else None) for i in range(900)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"), block_rows=10).collect()
    assert sorted((r["doc_id"], r["source"]) for r in got) == [r[:2] for r in rows]
    for source, n in (("a", 600), ("b", 300)):
        assert Counter(r["block"] for r in got if r["source"] == source) == dict.fromkeys(range(n // 10), 10)


def test_mix_of_an_empty_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, source string, slot int")).count() == 0


def test_mix_leaves_columns_with_its_names_alone(spark):
    df = spark.createDataFrame([(i, "a", "mine", "yours", i) for i in range(30)], "doc_id long, source string, slot string, target string, Block int")
    mixed = mixing.mix_sources(df)
    assert mixed.columns == [*df.columns, "target_", "block_", "slot_"]
    ordered = mixing.in_mixed_order(mixed, df.columns)
    assert ordered.columns == df.columns and sorted(map(tuple, ordered.collect())) == sorted(map(tuple, df.collect()))
