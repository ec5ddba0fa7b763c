"""Profiles of a table: summaries, group statistics, correlations, box plots,
kernel densities and pivots. All are aggregations that Spark runs partially
on each map task before one shuffle of the small partial results.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.stats import QUARTILES, pearson
from meterline.functions.text import col_of
from meterline.operators.joins import sized
from meterline.operators.quantiles import column_quantiles, exact_quantiles


def numeric_columns(df: DataFrame) -> list[str]:
    """Columns declared as integer, float or decimal, in table order."""
    return [f.name for f in df.schema if isinstance(f.dataType, T.NumericType)]


def numeric_summary(df: DataFrame, columns: list[str] | None = None, target: str | None = None) -> DataFrame:
    """Min, interpolated quartiles, mean, max, null and row count of each column.

    Without ``columns``, every column of a numeric type is summarised. NaN counts
    as null, and a column without values has null statistics. With ``target``,
    ``r`` is each column's Pearson correlation with that column over all rows,
    null if either holds a null or is constant.
    """
    columns = numeric_columns(df) if columns is None else columns
    if not columns:
        columns, df = ["_none"], df.select(F.lit(None).cast("double").alias("_none")).limit(0)

    def value(c: str) -> Column:
        x = F.col(f"`{c}`").cast("double")
        return F.when(~F.isnan(x), x)

    wide = df.agg(F.count(F.lit(1)).alias("n_rows"), *[
        F.struct(
            F.lit(c).alias("column_name"), F.min(value(c)).alias("min"), F.avg(value(c)).alias("mean"), F.max(value(c)).alias("max"),
            F.count_if(value(c).isNull()).cast("long").alias("n_null"),
            (pearson(value(c), value(target)) if target else F.lit(None).cast("double")).alias("r"),
        ).alias(f"_s{i}")
        for i, c in enumerate(columns)
    ])
    basic = wide.select("n_rows", F.inline(F.array(*[f"_s{i}" for i in range(len(columns))]))).where("column_name != '_none'")
    quartiles = column_quantiles(df, columns, QUARTILES).select(F.col("column_name").alias("_c"), "q")
    # A column varies with itself exactly, whatever the rounding of its sums.
    r = F.when(F.col("r").isNotNull() & (F.col("column_name") == F.lit(target)), F.lit(1.0)).otherwise(F.col("r"))
    return basic.join(quartiles, F.col("column_name") == F.col("_c"), "left").select(
        "column_name", "min", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), "mean", F.col("q")[2].alias("q3"), "max",
        "n_null", "n_rows", r.alias("r"),
    )


def table_profile(df: DataFrame) -> DataFrame:
    """Position, type name, row count, null count and distinct count per column."""
    cols = df.columns
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"null_{i}"), F.count_distinct(F.col(c)).alias(f"dist_{i}")]
    wide = df.agg(F.count(F.lit(1)).alias("n_rows"), *aggs)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(c).alias("column_name"),
            F.lit(types[c]).alias("data_type"),
            F.col("n_rows").alias("n_rows"),
            F.col(f"null_{i}").cast("long").alias("n_null"),
            F.col(f"dist_{i}").cast("long").alias("n_distinct"),
        )
        for i, c in enumerate(cols)
    ]
    return wide.select(F.inline(F.array(*rows)))


def rounded_mean(c: str | Column, digits: int) -> Column:
    """Mean rounded half to even, computed on decimals so ties are exact.

    A double parsed from short decimal text converts back to that decimal
    exactly, so the sum and the tie test do not suffer from binary rounding.
    """
    return F.bround(F.avg(col_of(c).cast("decimal(28,8)")), digits).cast("double")


def ordered_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number the rows of a small, already aggregated table 1, 2, 3, ...

    Only for results with one row per group: the window has no partition key,
    so all rows meet in one task.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def group_profile(df: DataFrame, group_col: str, value_col: str, digits: int = 1) -> DataFrame:
    """Rounded mean and row count per group, null as a group."""
    return df.groupBy(group_col).agg(
        rounded_mean(value_col, digits).alias("mean_eui"), F.count(F.lit(1)).alias("n_rows")
    )


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns.

    Null when either column holds a null or is constant. One aggregate finds
    null counts and means; the columns without nulls are then centred and
    Spark ML computes their whole correlation matrix in one distributed pass.
    """
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Correlation

    vals = {c: F.col(c).cast("double") for c in columns}
    stats = df.agg(
        *[F.count_if(v.isNull()).alias(f"n_{i}") for i, v in enumerate(vals.values())],
        *[F.avg(v).alias(f"m_{i}") for i, v in enumerate(vals.values())],
        *[(F.max(v) > F.min(v)).alias(f"varies_{i}") for i, v in enumerate(vals.values())],
    ).first()
    full = [i for i in range(len(columns)) if stats[f"n_{i}"] == 0 and stats[f"varies_{i}"]]
    r = {}
    if full:
        vec = df.select(
            array_to_vector(F.array(*[vals[columns[i]] - F.lit(float(stats[f"m_{i}"])) for i in full])).alias("v")
        )
        matrix = Correlation.corr(vec, "v").first()[0].toArray()
        for a_pos, i in enumerate(full):
            for b_pos, j in enumerate(full):
                value = float(matrix[a_pos, b_pos])
                r[(i, j)] = None if np.isnan(value) else (1.0 if i == j else value)
    rows = [
        (columns[i], columns[j], r.get((i, j))) for i in range(len(columns)) for j in range(len(columns))
    ]
    return df.sparkSession.createDataFrame(rows, "column_a string, column_b string, r double")


def box_stats(df: DataFrame, value_col: str, group_cols: list[str]) -> DataFrame:
    """Box-plot numbers per group over the non-null values.

    Quartiles interpolate (bounded-memory exact search); the lower whisker is the smallest value at or above
    q1 - 1.5 IQR, the upper the largest at or below q3 + 1.5 IQR; outliers lie
    outside the whiskers. Two aggregations: quartiles per group, then, with
    the small quartile table broadcast back, whiskers and outlier counts.
    """
    v = F.col(value_col)
    rows = df.where(v.isNotNull()).select(*group_cols, v.cast("double").alias("_v"))
    quart = exact_quantiles(rows, "_v", QUARTILES, group_cols, out="_q").withColumnRenamed("_n", "n_rows")
    quart = quart.select(
        *group_cols,
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
        "n_rows",
    ).withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    )
    quart = sized(quart)
    fences = quart.select(*group_cols, "_lo", "_hi")
    keyed = rows.join(fences, [rows[g].eqNullSafe(fences[g]) for g in group_cols], "inner").select(
        *[rows[g] for g in group_cols], "_v", "_lo", "_hi"
    )
    # A value lies outside the whiskers exactly when it lies outside the fences.
    whiskers = keyed.groupBy(*group_cols).agg(
        F.min(F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(F.col("_v") <= F.col("_hi"), F.col("_v"))).alias("upper_whisker"),
        F.count_if((F.col("_v") < F.col("_lo")) | (F.col("_v") > F.col("_hi"))).alias("_outside"),
    )
    return quart.join(whiskers, [quart[g].eqNullSafe(whiskers[g]) for g in group_cols], "inner").select(
        *[quart[g] for g in group_cols],
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        F.col("_outside").cast("long").alias("n_outliers"),
        "n_rows",
    )


def flag_outside_whiskers(df: DataFrame, value_col: str, group_col: str) -> DataFrame:
    """Rows of non-null groups whose value lies outside their group's whiskers,
    with ``direction`` 'low' or 'high'."""
    grouped = df.where(F.col(group_col).isNotNull())
    stats = box_stats(grouped, value_col, [group_col]).select(group_col, "lower_whisker", "upper_whisker")
    stats = sized(stats)
    v = F.col(value_col)
    joined = grouped.join(stats, group_col, "inner")
    direction = F.when(v < F.col("lower_whisker"), "low").when(v > F.col("upper_whisker"), "high")
    return joined.withColumn("direction", direction).where(F.col("direction").isNotNull())


def kernel_density(
    df: DataFrame, value_col: str, group_col: str, points: int = 512, bins_per_bandwidth: int = 20, max_bins: int = 20_000
) -> DataFrame:
    """Gaussian kernel density per group on an evenly spaced grid.

    Bandwidth 0.9 min(sd, IQR / 1.34) n^(-1/5) (sd alone when IQR is 0); the
    grid runs from min - 3h to max + 3h. Values are first binned to a width of
    h / ``bins_per_bandwidth`` and each bin enters with its count at its mean,
    so the work per group is bounded by the bin count, not the row count.
    """
    v = F.col(value_col).cast("double")
    rows = df.where(v.isNotNull()).select(F.col(group_col).alias("_g"), v.alias("_v"))
    stats = rows.groupBy("_g").agg(
        F.count(F.lit(1)).alias("_n"),
        F.stddev_samp("_v").alias("_sd"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
    )
    quart = exact_quantiles(rows, "_v", QUARTILES, ["_g"], out="_q").drop("_n")
    stats = stats.join(quart, stats["_g"].eqNullSafe(quart["_g"]), "inner").drop(quart["_g"])
    iqr = (F.col("_q")[2] - F.col("_q")[0]) / 1.34
    spread = F.when(iqr > 0, F.least(F.col("_sd"), iqr)).otherwise(F.col("_sd"))
    stats = stats.withColumn("_h", 0.9 * spread * F.pow(F.col("_n").cast("double"), -0.2))
    span = F.col("_max") - F.col("_min")
    width = F.greatest(F.col("_h") / bins_per_bandwidth, span / max_bins)
    stats = stats.withColumn("_w", F.when(width > 0, width).otherwise(F.lit(1.0)))
    small = sized(stats.select("_g", "_h", "_w", "_min", "_max"))
    binned = (
        rows.join(small, rows["_g"].eqNullSafe(small["_g"]), "inner")
        .select(rows["_g"], "_v", "_h", "_min", "_max", F.floor((F.col("_v") - F.col("_min")) / F.col("_w")).alias("_bin"))
        .groupBy("_g", "_bin")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.avg("_v").alias("center"),
            F.first("_h").alias("bandwidth"),
            F.first("_min").alias("vmin"),
            F.first("_max").alias("vmax"),
        )
    )

    def evaluate(pdf: pd.DataFrame) -> pd.DataFrame:
        h = float(pdf["bandwidth"].iloc[0])
        lo, hi = float(pdf["vmin"].iloc[0]) - 3 * h, float(pdf["vmax"].iloc[0]) + 3 * h
        x = np.linspace(lo, hi, points)
        weights = pdf["count"].to_numpy(dtype=float)
        centers = pdf["center"].to_numpy(dtype=float)
        n = weights.sum()
        dens = np.zeros(points)
        if h > 0 and np.isfinite(h):
            for start in range(0, len(centers), 2048):
                z = (x[:, None] - centers[None, start : start + 2048]) / h
                dens += (np.exp(-0.5 * z * z) * weights[None, start : start + 2048]).sum(axis=1)
            dens = dens / (n * h * math.sqrt(2 * math.pi))
        else:
            dens[:] = np.nan
        return pd.DataFrame(
            {"_g": pdf["_g"].iloc[0], "point_no": np.arange(points, dtype="int32"), "x": x, "density": dens, "bandwidth": h}
        )

    schema = T.StructType(
        [
            T.StructField("_g", rows.schema["_g"].dataType),
            T.StructField("point_no", T.IntegerType()),
            T.StructField("x", T.DoubleType()),
            T.StructField("density", T.DoubleType()),
            T.StructField("bandwidth", T.DoubleType()),
        ]
    )
    return binned.groupBy("_g").applyInPandas(evaluate, schema).withColumnRenamed("_g", group_col)


def wide_by_year(df: DataFrame, key: str, year_col: str, value_col: str, years: list[int], prefix: str) -> DataFrame:
    """One row per key with the value of each listed year in its own column.

    Conditional aggregation over a fixed year list: one shuffle, no pivot
    discovery job. A key may hold at most one row per year.
    """
    cols = [F.max(F.when(F.col(year_col) == y, F.col(value_col))).alias(f"{prefix}{y}") for y in years]
    return df.groupBy(key).agg(*cols)
