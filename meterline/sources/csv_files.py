"""Headed CSV hand-over of the clean panel.

Nulls are written as ``NA``, quotes inside text are doubled and text holding
a separator, quote or line break is quoted, so the file reads back unchanged
with the declared column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meterline import config as C
from meterline.sources import snapshots

_CLEAN_TYPES = {"string": T.StringType(), "title": T.StringType(), "year": T.IntegerType(), "int": T.IntegerType(),
                "double": T.DoubleType(), "parking": T.DoubleType(), "leed": T.IntegerType()}

CLEAN_SCHEMA = T.StructType(
    [T.StructField(name, _CLEAN_TYPES[kind]) for name, _, kind in C.CLEAN_FIELDS]
    + [T.StructField(m, T.DoubleType()) for m in C.WEATHER_MEASURES]
)

CSV_OPTIONS = {
    "header": "true",
    "nullValue": "NA",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_clean_csv(df: DataFrame, table_dir: str) -> str:
    """Write a new CSV snapshot (a folder of headed part files); returns its path."""
    return snapshots.write_snapshot(df.select(*C.CLEAN_COLUMNS), table_dir, fmt="csv", **CSV_OPTIONS)


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CLEAN_SCHEMA).options(**CSV_OPTIONS).csv(path)
