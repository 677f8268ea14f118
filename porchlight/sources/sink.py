"""Writing tables once, all or nothing.

A table is a folder. It is written under a hidden staging name next to the
target and renamed into place only after Spark has committed every task, so
readers never see a partial table, a failed or stopped write leaves no
table, and a second write to an existing table fails without touching it.
(The rename is atomic on HDFS and local file systems; object stores need a
committer with the same guarantee.)
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class TableExistsError(FileExistsError):
    """Raised when a table is written to a path that already holds one."""


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a folder (empty if it does not exist)."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def _delete_own(spark: SparkSession, path: str) -> None:
    p, fs = _hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new table at ``path``; fail if a table is already there."""
    spark = df.sparkSession
    if path_exists(spark, path):
        raise TableExistsError(f"table already exists: {path}")
    parent, _, name = path.rstrip("/").rpartition("/")
    staging = f"{parent}/.{name}.staging-{uuid.uuid4().hex}"
    try:
        writer = df.write.mode("errorifexists").format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(staging)
        src, fs = _hadoop_path(spark, staging)
        dst, _ = _hadoop_path(spark, path)
        if fs.exists(dst) or not fs.rename(src, dst):
            raise TableExistsError(f"table appeared while writing: {path}")
    except BaseException:
        _delete_own(spark, staging)
        raise
    return path


def write_tables(tables: dict[str, DataFrame], root: str, fmt: str = "parquet") -> dict[str, str]:
    """Write each table to ``<root>/<name>``; every table must be new."""
    return {name: write_table(df, f"{root.rstrip('/')}/{name}", fmt) for name, df in tables.items()}


def write_missing_tables(tables: dict[str, DataFrame], root: str, fmt: str = "parquet") -> dict[str, str]:
    """Write only the tables not yet committed, so a restarted load completes without doubling."""
    spark = next(iter(tables.values())).sparkSession if tables else None
    out = {}
    for name, df in tables.items():
        path = f"{root.rstrip('/')}/{name}"
        if not path_exists(spark, path):
            write_table(df, path, fmt)
        out[name] = path
    return out
