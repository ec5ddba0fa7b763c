"""Profiles of tables that the library knows nothing about."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators import profiling
from meterline.sources.submissions import table_path

# Tables to profile, each with the column that the others are correlated with.
TARGETS = {"lineitem": "l_extendedprice", "weather_station_years": "CDD"}


def profile_any_table(spark: SparkSession, data_dir: str, targets: dict[str, str] = TARGETS) -> DataFrame:
    """Summary of every numeric column of the given tables, found by its type,
    with its correlation with the table's target column."""
    profiles = [
        profiling.numeric_summary(spark.read.parquet(table_path(data_dir, name)), target=target).select(
            F.lit(name).alias("table_name"), "column_name", "min", "q1", "median", "mean", "q3", "max", "n_null", "r"
        )
        for name, target in targets.items()
    ]
    return reduce(DataFrame.unionByName, profiles)
