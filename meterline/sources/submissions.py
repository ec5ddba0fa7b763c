"""Readers of the raw yearly submissions and the station weather table.

Both are read with declared schemas: every source field of a submission is
nullable text, as the open-data service delivers it, and numbers are parsed
only after the quality rules have looked at the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.config import RAW_FIELDS

SUBMISSION_SCHEMA = T.StructType(
    [
        T.StructField("source_order", T.LongType()),
        T.StructField("dataset_year", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
    + [T.StructField(name, T.StringType()) for name in RAW_FIELDS]
)

WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("station", T.StringType()),
        T.StructField("CDD", T.IntegerType()),
        T.StructField("HDD", T.IntegerType()),
        T.StructField("MeanMaxTemp", T.DoubleType()),
        T.StructField("MeanMinTemp", T.DoubleType()),
    ]
)

LANDED_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("dataset_year", T.IntegerType()),
        T.StructField("page_no", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)


def read_submissions(spark: SparkSession, path: str) -> DataFrame:
    """Raw submissions (Parquet) with every source field as text."""
    return spark.read.schema(SUBMISSION_SCHEMA).parquet(path)


def read_weather(spark: SparkSession, path: str) -> DataFrame:
    """Yearly weather per station: Parquet, or the delivered CSV if the name ends so."""
    if path.lower().endswith(".csv"):
        return read_weather_csv(spark, path)
    return spark.read.schema(WEATHER_SCHEMA).parquet(path)


def read_weather_csv(spark: SparkSession, path: str) -> DataFrame:
    """Station weather from a headed UTF-8 CSV file.

    Columns stand in the order of the schema. The file may start with a byte
    order mark, end lines with CR LF and leave out the last line end; quoted
    text may hold separators, doubled quotes and line breaks. ``NA`` is a missing
    measure, but an ordinary station name, so fields are read as text first.
    """
    # Lines are cut at LF alone, so that quoted text keeps its line ends; the CR then
    # trails the last measure. No station is named by a lone NUL, the null text here.
    text = spark.read.schema(T.StructType([T.StructField(f.name, T.StringType()) for f in WEATHER_SCHEMA])).options(
        header=True, multiLine=True, quote='"', escape='"', lineSep="\n", nullValue="\0", emptyValue="", encoding="UTF-8",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    ).csv(path)

    def measure(f: T.StructField):
        value = F.regexp_replace(f.name, "\r$", "")
        return F.when(value != "NA", value).cast(f.dataType).alias(f.name)

    return text.select(*[F.col(f.name) if f.dataType == T.StringType() else measure(f) for f in WEATHER_SCHEMA])


def read_landed_pages(spark: SparkSession, path: str) -> DataFrame:
    """Landed HTTP fetches of JSON pages (Parquet)."""
    return spark.read.schema(LANDED_PAGE_SCHEMA).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Location of one input table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
