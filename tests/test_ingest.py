"""Snapshot upserts, all-or-nothing table writes and strict time parsing."""

import csv as stdlib_csv
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from porchlight.functions.times import day_diff, parse_time
from porchlight.plans import ingest, logistics
from porchlight.sources import csv
from porchlight.sources.batches import write_batch
from porchlight.sources.sink import TableExistsError, write_table
from porchlight.sources.tables import read_table
from porchlight.streaming.orders import ingest_order_stream, read_orders
from porchlight.streaming.reviews import stream_review_buckets
from tests.conftest import assert_same_rows, spark_rows, table_root


def test_parse_time_is_strict(spark):
    # Malformed time texts made up for the test, one per shape the exports contain.
    texts = ["2018-01-02 03:04:05", "2018-01-02", "", "2018", "2018-1-2", "2018-02-30 10:00:00",
             "2018/01/02 03:04:05", "2018-01-02T03:04:05", "02/01/2018 03:04:05", " 2018-01-02", "2018-01-02\n", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_time("t")).collect()]
    assert got[:2] == [dt.datetime(2018, 1, 2, 3, 4, 5), dt.datetime(2018, 1, 2)]
    assert got[2:] == [None] * (len(texts) - 2)


def test_day_diff_cuts_to_dates(spark):
    df = spark.createDataFrame([("2018-01-01 23:59:00", "2018-01-02 00:01:00")], "a string, b string")
    assert df.select(day_diff(parse_time("b"), parse_time("a"))).first()[0] == 1
    assert df.select(day_diff(parse_time("a"), parse_time("b"))).first()[0] == -1


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_snapshot_upserts_in_any_order(spark, scratch, root_name):
    root = table_root(root_name)
    shop = spark.read.parquet(f"{root}/shop_orders.parquet")
    expected = spark_rows(logistics.order_snapshot(spark, root))
    batches = shop.randomSplit([1.0] * 5, seed=7)
    for i in (3, 0, 4, 0, 2, 1, 2):
        write_batch(batches[i], f"{scratch}/t", str(i))
    assert_same_rows(spark_rows(read_orders(spark, f"{scratch}/t")), expected)


def test_snapshot_job_is_idempotent(spark, scratch):
    root = table_root("odd")
    a = ingest.order_snapshot_upsert(spark, root, table=f"{scratch}/c")
    b = ingest.order_snapshot_upsert(spark, root, table=f"{scratch}/c")
    assert_same_rows(spark_rows(a), spark_rows(b))
    assert_same_rows(spark_rows(a), spark_rows(logistics.order_snapshot(spark, root)))


def test_second_folder_adds_its_orders(spark, scratch):
    first, second = table_root("odd"), table_root("sf0.001")
    ingest.order_snapshot_upsert(spark, first, table=f"{scratch}/c")
    both = ingest.order_snapshot_upsert(spark, second, table=f"{scratch}/c")
    want = {r[0] for root in (first, second) for r in logistics.order_snapshot(spark, root).select("order_id").collect()}
    assert {r[0] for r in both.select("order_id").collect()} == want


def test_new_checkpoint_on_an_existing_table_loses_no_order(spark, scratch):
    want = set()
    for i, name in enumerate(("odd", "sf0.001")):
        exports = spark.read.parquet(f"{table_root(name)}/shop_orders.parquet")
        exports.write.parquet(f"{scratch}/exports{i}")
        table = ingest_order_stream(spark, f"{scratch}/exports{i}", f"{scratch}/orders", f"{scratch}/checkpoint{i}")
        want |= {r[0] for r in exports.select("order_id").collect() if r[0] is not None}
    assert {r[0] for r in table.select("order_id").collect() if r[0] is not None} == want


def test_reviews_refuse_a_new_checkpoint_on_existing_output(spark, scratch):
    spark.range(1).write.parquet(f"{scratch}/out/reviews/batch=other-0")
    with pytest.raises(ValueError, match="another checkpoint"):
        stream_review_buckets(spark, f"{scratch}/exports", spark.range(1), f"{scratch}/out", f"{scratch}/new")


def test_rewritten_table_reads_with_its_new_columns(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/t.parquet")
    assert read_table(spark, scratch, "t").columns == ["id"]
    spark.range(3).selectExpr("id as other").write.mode("overwrite").parquet(f"{scratch}/t.parquet")
    assert [r["other"] for r in read_table(spark, scratch, "t").orderBy("other").collect()] == [0, 1, 2]


def test_csv_load_resumes_only_its_own_unfinished_load(spark, scratch, monkeypatch):
    for folder, value in (("one", 1), ("two", 2)):
        os.makedirs(f"{scratch}/{folder}")
        for name in ("a", "b"):
            with open(f"{scratch}/{folder}/{name}.csv", "w") as f:
                f.write(f'"x"\n"{value}"\n')

    def stop_at_b(df, path, write=csv.write_table):
        if path.endswith("/b"):
            raise OSError("stopped")
        return write(df, path)

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(csv, "write_table", stop_at_b)
        csv.load_csv_folder(spark, f"{scratch}/one", f"{scratch}/tables")
    with pytest.raises(TableExistsError):
        csv.load_csv_folder(spark, f"{scratch}/two", f"{scratch}/tables")
    assert csv.load_csv_folder(spark, f"{scratch}/one", f"{scratch}/tables").count() == 2
    with pytest.raises(TableExistsError):
        csv.load_csv_folder(spark, f"{scratch}/one", f"{scratch}/tables")


def test_csv_load_can_be_finished_once_an_export_is_corrected(spark, scratch):
    # Made-up exports; "b" is ragged at first, and one has the name of a record that loads once kept among the tables.
    os.makedirs(f"{scratch}/exports")
    for name, text in (("a", '"x"\n"1"\n'), ("csv_sources", '"x"\n"1"\n"2"\n"3"\n'), ("b", '"x","y"\n"1","2"\n"3"\n')):
        with open(f"{scratch}/exports/{name}.csv", "w") as f:
            f.write(text)
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ"):
        csv.load_csv_folder(spark, f"{scratch}/exports", f"{scratch}/tables")
    with open(f"{scratch}/exports/b.csv", "w") as f:
        f.write('"x","y"\n"1","2"\n"3","4"\n')
    loaded = csv.load_csv_folder(spark, f"{scratch}/exports", f"{scratch}/tables").collect()
    assert {tuple(r) for r in loaded} == {("a", 1), ("b", 2), ("csv_sources", 3)}


def test_ragged_records_fail_counts_of_splittable_files(spark, scratch):
    # A deliberately ragged export, made up for the test.
    with open(f"{scratch}/bad.csv", "w") as f:
        f.write('"a","b"\n"1","2"\n"3"\n')
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ"):
        csv.read_csv_text(spark, f"{scratch}/bad.csv", multiline=False).count()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_exports_are_read_in_blocks(spark, scratch, monkeypatch, line_end):
    # Made-up messages with everything that can look like the end of a record; one is longer than several blocks.
    monkeypatch.setattr(csv, "BLOCK_BYTES", 300)
    messages = ["plain", 'a "quoted" word', '"\n"', '",\n,"', "two\nlines", '\n\n"', " ", "é,\n😀", "long\n" * 300, 'end"\n']
    rows = [(f"{i:03}", messages[i % len(messages)], "x") for i in range(95)]
    with open(f"{scratch}/a,b.csv", "w", newline="") as f:
        stdlib_csv.writer(f, quoting=stdlib_csv.QUOTE_ALL, lineterminator=line_end).writerows([("id", "message", "last"), *rows])
        f.write(f'095,5" pipe,{line_end}')
    found = csv.read_csv_text(spark, f"{scratch}/a,b.csv")
    assert found.columns == ["id", "message", "last"]
    assert [tuple(r) for r in found.collect()] == [*rows, ("095", '5" pipe', None)]
    assert found.rdd.getNumPartitions() > 50
    assert csv.scan_csv_directory(spark, scratch).collect() == [("a,b", 3, 96)]

    with open(f"{scratch}/a,b.csv", "a", newline="") as f:
        f.write(f'"ragged"{line_end}')
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ"):
        csv.read_csv_text(spark, f"{scratch}/a,b.csv").count()


def test_large_exports_are_loaded_by_many_tasks(spark, scratch, monkeypatch):
    # Made-up points, with a city name that spans lines.
    monkeypatch.setattr(csv, "BLOCK_BYTES", 500)
    os.makedirs(f"{scratch}/exports")
    with open(f"{scratch}/exports/zip_points.csv", "w") as f:
        f.write('"geolocation_lat","geolocation_city"\n' + "".join(f'"{i}.5"," são\n""{i}"""\n' for i in range(300)))
    assert csv.load_csv_folder(spark, f"{scratch}/exports", f"{scratch}/tables").collect() == [("zip_points", 300)]
    loaded = spark.read.parquet(f"{scratch}/tables/zip_points")
    assert {tuple(r) for r in loaded.collect()} == {(i + 0.5, f' são\n"{i}"') for i in range(300)}
    assert len(loaded.inputFiles()) > 5


def test_write_table_refuses_overwrite_and_leaves_no_partial(spark, scratch):
    # The second table is made up to fail part-way through its write.
    df = spark.range(10)
    write_table(df, f"{scratch}/t")
    with pytest.raises(TableExistsError):
        write_table(spark.range(3), f"{scratch}/t")
    assert spark.read.parquet(f"{scratch}/t").count() == 10
    failing = spark.range(5).select((F.lit(1) / (F.col("id") - F.lit(3))).cast("int").alias("x"))
    failing = failing.select(F.assert_true(F.col("x") < 0).alias("x"))
    with pytest.raises(Exception):
        write_table(failing, f"{scratch}/broken")
    import os

    assert not os.path.exists(f"{scratch}/broken")
    assert [n for n in os.listdir(scratch) if "staging" in n] == []


def test_table_sink_job(spark, scratch):
    rows = {r.table_name: (r.row_count, r.same_rows) for r in ingest.table_sink(spark, table_root("odd"), out=scratch).collect()}
    assert rows["shop_orders"] == (spark.read.parquet(table_root("odd") + "/shop_orders.parquet").count(), True)
    assert rows["order_reviews"][1] is True
