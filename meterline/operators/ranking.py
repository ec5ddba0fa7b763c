"""Running counts within groups, where one group may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.operators.joins import sized
from meterline.operators.quantiles import same_keys


def counts_below(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """(group columns..., value, ``n``, ``below``, ``total``) per group and distinct value.

    ``n`` rows of the group have the value, ``below`` a smaller one, ``total`` any.
    Null values are left out; null groups are groups. Rows are counted per value
    first. Sorted ranges of the counts are then summed up each on its own, and
    only one sum per group and range meets the others, so that a group of any size
    is spread over many tasks.
    """
    keys = [f"_k{i}" for i in range(len(group_cols))]
    counted = df.where(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("n"))
    ranged = sized(counted.repartitionByRange(*group_cols, value_col).withColumn("_range", F.spark_partition_id()))
    group = Window.partitionBy(*group_cols)
    earlier = Window.unboundedPreceding, -1
    ranges = ranged.groupBy(*group_cols, "_range").agg(F.sum("n").alias("_n")).select(
        *[F.col(g).alias(k) for g, k in zip(group_cols, keys)], F.col("_range").alias("_r"), F.sum("_n").over(group).alias("total"),
        F.coalesce(F.sum("_n").over(group.orderBy("_range").rowsBetween(*earlier)), F.lit(0)).alias("_before"),
    )
    inside = F.sum("n").over(Window.partitionBy(*group_cols, "_range").orderBy(value_col).rowsBetween(*earlier))
    joined = ranged.withColumn("_inside", F.coalesce(inside, F.lit(0))).join(
        ranges, (F.col("_range") == F.col("_r")) & same_keys(group_cols, keys)
    )
    return joined.select(*group_cols, value_col, "n", (F.col("_before") + F.col("_inside")).alias("below"), "total")


def medians(counts: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """(group columns..., ``median``) from the result of ``counts_below``, interpolated."""
    def at(place):
        return F.min(F.when(F.col("below") + F.col("n") > place, F.col(value_col)))

    low, high = F.floor((F.col("total") - 1) / 2), F.floor(F.col("total") / 2)
    return counts.groupBy(*group_cols).agg((at(low) + (at(high) - at(low)) / 2).alias("median"))
