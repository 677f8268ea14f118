"""The profile of text times on built rows."""

from porchlight.plans import audit


def test_malformed_times(spark, scratch):
    # Malformed times made up for the test.
    values = ["2018-01-02 03:04:05", "2018-02-30 10:00:00", " ", "", None, "2018/01/02 03:04:05"]
    for table, names in audit.TIME_COLUMNS.items():
        rows = [(v,) * len(names) for v in (values if table != "order_lines" else [])]
        spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names)).write.parquet(f"{scratch}/{table}.parquet")
    got = audit.malformed_times(spark, scratch).collect()
    assert len(got) == 8
    for r in got:
        assert tuple(r[2:]) == ((0, 0, 0, None) if r["table_name"] == "order_lines" else (6, 2, 3, 50.0))
