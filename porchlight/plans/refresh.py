"""Further CSV exports taken into the loaded tables, and the reports renewed over all of them."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.operators.conform import conform
from porchlight.plans.logistics import logistics_review_report
from porchlight.plans.regions import regional_report
from porchlight.plans.sellers import seller_report
from porchlight.schema import MARKET_TYPES
from porchlight.session import work_dir
from porchlight.sources.csv import list_csv_files, read_csv_text
from porchlight.sources.sink import path_exists, write_table
from porchlight.sources.tables import table_path


def row_digest(df: DataFrame) -> str:
    """Equal for equal rows in any order. Reads every field, so a ragged record fails here."""
    columns = [F.col("`" + c.replace("`", "``") + "`") for c in df.columns]
    # NULLs don't change a hash, so their places are hashed too.
    places = F.concat_ws("", *(c.isNull().cast("int").cast("string") for c in columns))
    sums = [F.sum(F.xxhash64(F.lit(seed), places, *columns).cast("decimal(20,0)")) for seed in (1, 2)]
    return repr((df.columns, *df.agg(F.count(F.lit(1)), *sums).first()))


def take_in_exports(spark: SparkSession, folder: str, target: str, multiline: bool = True) -> str:
    """Add the CSV exports of ``folder`` to the typed tables under ``target`` and return the load's name.

    All exports are read and checked before the first row is added. Each becomes one
    partition ``load=<name>`` of ``<target>/<table>.parquet``, written all or nothing. The
    name follows from the folder and its rows: taking it in again, also after a
    stop, adds only what is missing, and the folder with other rows is another load.
    """
    exports = {name: read_csv_text(spark, path, multiline) for name, path in list_csv_files(spark, folder).items()}
    content = [folder.rstrip("/"), *(f"{name} {row_digest(df)}" for name, df in exports.items())]
    load = "csv-" + hashlib.sha256("\n".join(content).encode()).hexdigest()[:24]
    for name, df in exports.items():
        partition = f"{table_path(target, name)}/load={load}"
        if not path_exists(spark, partition):
            write_table(conform(df, MARKET_TYPES.get(name, {})), partition)
    return load


def _values(report: DataFrame, name: str, item: str) -> DataFrame:
    """A report as (report, section, item, metric, value) without missing values of wide rows."""
    if "metric" not in report.columns:
        metrics = [c for c in report.columns if c != item]
        report = report.select(item, *(F.col(c).cast("double").alias(c) for c in metrics))
        report = report.unpivot(item, metrics, "metric", "value").where("value is not null").withColumn("section", F.lit(None).cast("string"))
    return report.select(F.lit(name).alias("report"), "section", F.col(item).alias("item"), "metric", "value")


def renew_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The logistics, seller and regional reports over the tables under ``root``, one row per value.

    Each report is written as ``<out>/<report>/report``, beside the tables that it writes itself.
    """
    out = out or work_dir(spark, "reports")
    reports = {
        "logistics_review_report": (logistics_review_report, "bucket"),
        "seller_report": (seller_report, "seller_id"),
        "regional_report": (regional_report, "customer_state"),
    }
    written = []
    for name, (report, item) in reports.items():
        path = write_table(_values(report(spark, root, f"{out}/{name}"), name, item), f"{out}/{name}/report")
        written.append(spark.read.parquet(path))
    return reduce(DataFrame.unionByName, written)
