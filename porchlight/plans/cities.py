"""City names: one spelling for each city, however it was written."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from porchlight.plans.context import MarketData
from porchlight.session import work_dir
from porchlight.sources.sink import write_table

# The tables that name cities, with their state and city columns.
CITY_COLUMNS = {
    "buyers": ("customer_state", "customer_city"),
    "merchants": ("seller_state", "seller_city"),
    "zip_points": ("geolocation_state", "geolocation_city"),
}

WHITE_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")


def clean_name(text: str) -> str:
    """Lower case, single spaces, none at the ends, accents joined to their letters."""
    return unicodedata.normalize("NFC", WHITE_SPACE.sub(" ", text.lower()).strip(" "))


def plain_name(text: str) -> str:
    """The clean name without accents; equal for all spellings of a city."""
    return "".join(c for c in unicodedata.normalize("NFD", clean_name(text)) if not unicodedata.category(c).startswith("M"))


@F.pandas_udf(T.StructType().add("clean", "string").add("plain", "string"))
def name_forms(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for text in texts:
        yield pd.DataFrame({"clean": text.map(clean_name, na_action="ignore"), "plain": text.map(plain_name, na_action="ignore")})


def resolve_cities(counted: DataFrame) -> DataFrame:
    """(state, city_text, row_count) with ``city``, the clean name that most rows of the city carry.

    Names of one state are one city if they differ only in case, accents and
    white space. Ties go to the name that sorts first. ``counted`` has one row per
    distinct name, so Python sees each name once.
    """
    forms = counted.withColumn("form", name_forms("city_text")).select("*", "form.clean", "form.plain").drop("form")
    spelled = forms.groupBy("state", "plain", "clean").agg(F.sum("row_count").alias("n"))
    chosen = spelled.groupBy("state", "plain").agg(F.min_by("clean", F.struct(-F.col("n"), "clean")).alias("city"))
    same = F.col("f.state").eqNullSafe(F.col("c.state")) & F.col("f.plain").eqNullSafe(F.col("c.plain"))
    return forms.alias("f").join(chosen.alias("c"), same, "left").select("f.state", "city_text", "city", "row_count")


def city_name_resolution(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every written city name of buyers, sellers and map points with its city and number of rows.

    The three tables are written as ``<out>/<table>`` with a column ``city`` added.
    """
    out = out or work_dir(spark, "city_name_resolution")
    data = MarketData(spark, root)

    def named(table: str) -> list[Column]:
        state, city = CITY_COLUMNS[table]
        return [F.col(state).alias("state"), F.col(city).alias("city_text")]

    counts = [data.table(t).groupBy(*named(t)).agg(F.count(F.lit(1)).alias("row_count")) for t in CITY_COLUMNS]
    counted = reduce(DataFrame.unionAll, counts).groupBy("state", "city_text").agg(F.sum("row_count").alias("row_count"))
    write_table(resolve_cities(counted), f"{out}/city_names")
    names = spark.read.parquet(f"{out}/city_names")
    for table, (state, city) in CITY_COLUMNS.items():
        same = F.col(state).eqNullSafe(F.col("state")) & F.col(city).eqNullSafe(F.col("city_text"))
        rows = data.table(table)
        write_table(rows.join(names, same, "left").select(*rows.columns, "city"), f"{out}/{table}")
    return names
