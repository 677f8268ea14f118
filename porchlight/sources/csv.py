"""Folders of headed CSV exports.

A folder holds one export per table as ``<table>.csv``. Only files directly
in the folder whose names end in lower-case ``.csv`` are tables; other
suffixes and subfolders are ignored. Every field is read as text so that
leading zeros, spaces, accents and quoted line breaks survive; empty fields
become NULL, and a record with too few or too many fields fails the read.

Quoted fields may span lines, so where a record begins depends on all text
before it. Large files are therefore read in blocks: a first pass finds how
each block leaves the quotes, and then every task reads the records that begin
in its block. ``multiline=False`` saves that pass when the exporter guarantees
no embedded line breaks.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain, islice

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.operators.conform import conform
from porchlight.schema import MARKET_TYPES
from porchlight.sources.sink import TableExistsError, _hadoop_path, path_exists, write_table

CSV_SUFFIX = ".csv"

# Larger files are read in blocks of this size, one per task.
BLOCK_BYTES = 32 << 20

# Text from the start of a field on that ends within a quoted field. Quotes within a field that began without one are text.
_ENDS_QUOTED = re.compile(r'(?:(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|(?!")[^,]*+),)*+"[^"]*+(?:""[^"]*+)*+')


def list_csv_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """{table name: file path} for ``*.csv`` files directly in ``folder`` (case-sensitive)."""
    p, fs = _hadoop_path(spark, folder)
    out = {}
    for status in fs.listStatus(p):
        name = str(status.getPath().getName())
        if status.isFile() and name.endswith(CSV_SUFFIX) and len(name) > len(CSV_SUFFIX):
            out[name[: -len(CSV_SUFFIX)]] = str(status.getPath().toString())
    return dict(sorted(out.items()))


def _quoted_after(line: str, quoted: bool) -> bool:
    """Whether a quoted field is open after ``line``, given whether one was before it."""
    if '"' not in line:
        return quoted
    return _ENDS_QUOTED.fullmatch('"' + line if quoted else line) is not None


def _records(lines: Iterable[str], quoted: bool) -> Iterator[tuple[list[str], bool]]:
    """The lines of each record and whether it ends there; the first is the rest of a record if ``quoted``."""
    record = []
    for line in lines:
        record.append(line)
        quoted = _quoted_after(line, quoted)
        if not quoted:
            yield record, True
            record = []
    if record:
        yield record, False


def _read_lines(spark: SparkSession, path: str) -> RDD[str]:
    """The lines of a file in order, one partition per block. Carriage returns stay."""
    conf = {
        "mapreduce.input.fileinputformat.inputdir": path.replace("\\", "\\\\").replace(",", "\\,"),
        "mapreduce.input.fileinputformat.split.maxsize": str(BLOCK_BYTES),
        "textinputformat.record.delimiter": "\n",
    }
    return spark.sparkContext.newAPIHadoopRDD(
        "org.apache.hadoop.mapreduce.lib.input.TextInputFormat", "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text", conf=conf
    ).values()


def _read_records(spark: SparkSession, path: str) -> RDD[str] | None:
    """The records after the header, each with its line breaks; None if the file doesn't divide into lines and records."""
    lines = _read_lines(spark, path)
    first = lines.first()
    if "\r" in first[:-1]:
        return None
    crlf = first.endswith("\r")

    def after_block(block):
        after = (False, True)
        for line in block:
            after = tuple(_quoted_after(line, quoted) for quoted in after) if after[0] != after[1] else (_quoted_after(line, after[0]),) * 2
        yield after

    starts = [False]
    for after in lines.mapPartitions(after_block).collect():
        starts.append(after[starts[-1]])
    if starts.pop():
        return None

    # A record that runs on into further blocks belongs to the block where it begins.
    def rest_of_record(i, block):
        yield next(_records(block, True), ([], False)) if starts[i] else ([], True)

    rests = lines.mapPartitionsWithIndex(rest_of_record).collect() if any(starts) else [([], True)] * len(starts)
    following = [[] for _ in starts]
    for i in range(len(starts) - 2, -1, -1):
        rest, ends = rests[i + 1]
        following[i] = rest if ends else rest + following[i + 1]

    def own_records(i, block):
        for record, _ in islice(_records(chain(block, following[i]), starts[i]), int(i == 0 or starts[i]), None):
            text = "\n".join(record)
            if crlf:  # Line breaks within fields then become "\n", as in files read whole.
                text = text.removesuffix("\r").replace("\r\n", "\n")
            # Spark skips blank records of text rows, but a blank field is a value.
            yield f'"{text}"' if text.isspace() else text

    return lines.mapPartitionsWithIndex(own_records)


def read_csv_text(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """A headed, double-quoted CSV export as all-text columns named by the header."""
    # With column pruning, counts and reads of few columns would accept ragged records.
    options = {
        "inferSchema": False,
        "quote": '"',
        "escape": '"',
        "mode": "FAILFAST",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "encoding": "UTF-8",
    }
    reader = spark.read.option("columnPruning", False)
    whole = reader.csv(path, header=True, multiLine=multiline, **options)
    p, fs = _hadoop_path(spark, path)
    if not multiline or not fs.isFile(p) or fs.getFileStatus(p).getLen() <= BLOCK_BYTES:
        return whole
    records = _read_records(spark, path)
    return whole if records is None else spark.read.csv(records, schema=whole.schema, header=False, **options)


def scan_csv_directory(spark: SparkSession, folder: str, multiline: bool = True) -> DataFrame:
    """One row per export: table_name, column_count (header fields), row_count (records)."""
    parts = []
    for name, path in list_csv_files(spark, folder).items():
        df = read_csv_text(spark, path, multiline)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), F.lit(len(df.columns)).cast("int").alias("column_count"), "row_count"
            )
        )
    if not parts:
        return spark.createDataFrame([], "table_name string, column_count int, row_count bigint")
    return reduce(DataFrame.unionByName, parts)


def _file_state(spark: SparkSession, path: str) -> tuple[str, int, int]:
    p, fs = _hadoop_path(spark, path)
    status = fs.getFileStatus(p)
    return path, status.getLen(), status.getModificationTime()


def load_csv_folder(
    spark: SparkSession, folder: str, target: str, types: dict[str, dict[str, str]] = MARKET_TYPES, multiline: bool = True
) -> DataFrame:
    """Load every export of ``folder`` into a typed Parquet table ``<target>/<name>``.

    ``<target>.exports/<name>`` records path, size and time of each export before
    its table is written. A load that was stopped is completed without doubling
    rows, and exports that failed may have been corrected. A finished load, or one
    of other exports, is never touched: loading there again fails.
    Returns (table_name, row_count) read from the written tables.
    """
    target = target.rstrip("/")
    files = list_csv_files(spark, folder)
    loaded = [name for name in files if path_exists(spark, f"{target}/{name}")]
    for name in loaded:
        source = f"{target}.exports/{name}"
        if not path_exists(spark, source) or tuple(spark.read.parquet(source).first()) != _file_state(spark, files[name]):
            raise TableExistsError(f"{target}/{name} holds another export already")
    if files and len(loaded) == len(files):
        raise TableExistsError(f"{target} holds these exports already")
    parts = []
    for name, path in files.items():
        out = f"{target}/{name}"
        if not path_exists(spark, out):
            source = spark.createDataFrame([_file_state(spark, path)], "path string, bytes long, modified long")
            source.write.mode("overwrite").parquet(f"{target}.exports/{name}")
            typed = conform(read_csv_text(spark, path, multiline), types.get(name, {}))
            write_table(typed, out)
        parts.append(
            spark.read.parquet(out).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
        )
    if not parts:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    return reduce(DataFrame.unionByName, parts)
