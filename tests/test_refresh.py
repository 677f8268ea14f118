"""Exports taken in one folder after another, and the reports over them."""

import os

import pytest
from pyspark.sql import functions as F

from porchlight.plans import refresh
from porchlight.plans.logistics import logistics_review_report, order_snapshot
from porchlight.sources import csv, sink
from porchlight.sources.tables import MARKET_TABLES, read_table
from tests.conftest import assert_same_rows, spark_rows, table_root


def write_export(folder, name, *lines):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}.csv", "w") as f:
        f.write("\n".join(lines) + "\n")


def tables(spark, target):
    return {n: sorted(map(str, spark.read.parquet(f"{target}/{n}").drop("load").collect())) for n in sorted(os.listdir(target))}


def test_each_folder_is_taken_in_once(spark, scratch, monkeypatch):
    # Made-up exports: the second folder repeats a row of the first and lacks a table.
    target, first, second = (f"{scratch}/{x}" for x in ("tables", "first", "second"))
    write_export(first, "merchants", '"seller_id","seller_state"', '"a","SP"', '"b",""', '"a","SP"')
    write_export(first, "order_lines", '"order_id","price"', '"o","1.5"')
    write_export(second, "merchants", '"seller_id","seller_state"', '"a","SP"')

    def stopped(df, path, write=sink.write_table):
        if "order_lines" in path:
            raise OSError("stopped")
        return write(df, path)

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(refresh, "write_table", stopped)
        refresh.take_in_exports(spark, first, target)
    for folder in (first, second, first, second):
        refresh.take_in_exports(spark, folder, target)
    both = tables(spark, target)
    assert {n: len(rows) for n, rows in both.items()} == {"merchants.parquet": 4, "order_lines.parquet": 1}

    # A ragged record leaves all tables as they are, although other exports of its folder are fine.
    write_export(second, "merchants", '"seller_id","seller_state"', '"c","RJ"')
    write_export(second, "order_lines", '"order_id","price"', '"o","1.5"', '"p"')
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ"):
        refresh.take_in_exports(spark, second, target)
    assert tables(spark, target) == both

    # The same folder and number of rows, but other content.
    write_export(second, "order_lines", '"order_id","price"', '"","2.5"')
    refresh.take_in_exports(spark, second, target)
    assert {n: len(rows) for n, rows in tables(spark, target).items()} == {"merchants.parquet": 5, "order_lines.parquet": 2}


def test_large_exports_are_taken_in_by_blocks(spark, scratch, monkeypatch):
    # Made-up reviews whose messages span lines; the last export is ragged.
    monkeypatch.setattr(csv, "BLOCK_BYTES", 500)
    target = f"{scratch}/tables"
    reviews = [f'"r{i}","{i % 5}","late,\n""{i}""\n"' for i in range(200)]
    write_export(f"{scratch}/one", "order_reviews", '"review_id","review_score","review_comment_message"', *reviews)
    for _ in range(2):
        refresh.take_in_exports(spark, f"{scratch}/one", target)
    taken = spark.read.parquet(f"{target}/order_reviews.parquet").drop("load")
    want = {(f"r{i}", i % 5, f'late,\n"{i}"\n') for i in range(200)}
    assert taken.count() == 200 and {tuple(r) for r in taken.collect()} == want
    assert len(taken.inputFiles()) > 5

    write_export(f"{scratch}/one", "order_reviews", '"review_id","review_score","review_comment_message"', *reviews, '"r"')
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ"):
        refresh.take_in_exports(spark, f"{scratch}/one", target)
    assert spark.read.parquet(f"{target}/order_reviews.parquet").count() == 200


def test_digest_tells_places_of_missing_fields_apart(spark):
    rows = [("a", None), (None, "a"), ("a", "a")]
    digests = {refresh.row_digest(spark.createDataFrame([r], "x string, y string")) for r in rows}
    assert len(digests) == 3
    both = spark.createDataFrame(rows, "x string, y string")
    assert refresh.row_digest(both) == refresh.row_digest(both.orderBy(F.rand(1)).repartition(3))


def test_reports_over_taken_in_tables_equal_those_over_all_rows(spark, scratch):
    root, target = table_root("odd"), f"{scratch}/tables"
    for name in MARKET_TABLES:
        rows = read_table(spark, root, name)
        half = F.pmod(F.xxhash64(*rows.columns), F.lit(2)) == 0
        for folder, part in (("one", rows.where(half)), ("two", rows.where(~half))):
            written = part.toPandas()
            os.makedirs(f"{scratch}/{folder}", exist_ok=True)
            written.to_csv(f"{scratch}/{folder}/{name}.csv", index=False, quoting=1, float_format="%.17g")
    for folder in ("two", "one"):
        refresh.take_in_exports(spark, f"{scratch}/{folder}", target)
    assert order_snapshot(spark, target).count() == order_snapshot(spark, root).where("order_id is not null").count()
    found = refresh.renew_reports(spark, target, f"{scratch}/reports")
    logistics = found.where("report = 'logistics_review_report'").select("section", "item", "metric", "value")
    assert_same_rows(spark_rows(logistics), spark_rows(logistics_review_report(spark, root)))
    assert {r[0] for r in found.select("report").distinct().collect()} == {"logistics_review_report", "seller_report", "regional_report"}
    assert found.count() == found.select("report", "section", "item", "metric").distinct().count()
