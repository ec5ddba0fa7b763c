"""Reproducible splits, samples and folds.

Every seeded choice orders rows by a 64-bit hash of (seed, purpose, key), so
the same seed picks the same rows whatever the partitioning. Ranks inside a
stratum are computed without a window over the whole stratum: rows are
counted per (stratum, hash bucket), the small count table gives each bucket's
offset, and rows are numbered only inside their bucket. A stratum holding a
third of all rows is thus spread over many buckets and tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.operators.joins import sized
from meterline.operators.quantiles import exact_quantiles

HASH_BUCKET_BITS = 16


def seeded_hash(seed: int, purpose: str, keys: list[str]) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *[F.col(k) for k in keys])


def quartile_breaks(df: DataFrame, value_col: str) -> list[float]:
    """Interpolated quartiles q0..q4 of a column with repeated breaks removed."""
    found = exact_quantiles(df, value_col, (0.0, 0.25, 0.5, 0.75, 1.0)).collect()
    if not found:
        return []
    row = found[0]
    breaks = []
    for q in row["q"]:
        if not breaks or q > breaks[-1]:
            breaks.append(float(q))
    return breaks


def stratum_column(value_col: str, breaks: list[float]) -> Column:
    """Stratum 1 is [b0, b1], then (b1, b2], ...; one stratum when all breaks coincide."""
    v = F.col(value_col)
    inner = breaks[1:-1]
    expr = F.lit(1)
    for b in inner:
        expr = expr + F.when(v > F.lit(b), 1).otherwise(0)
    return expr.cast("int")


def rank_within(df: DataFrame, group_col: str, keys: list[str], seed: int, purpose: str) -> DataFrame:
    """Add ``_rank`` (1..n in seeded hash order) and ``_group_rows`` (n) per group."""
    shift = 64 - HASH_BUCKET_BITS
    hashed = df.withColumn("_h", seeded_hash(seed, purpose, keys)).withColumn(
        "_b", F.shiftrightunsigned(F.col("_h"), shift)
    )
    counts = hashed.groupBy(group_col, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group_col).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).withColumn(
        "_group_rows", F.sum("_n").over(Window.partitionBy(group_col))
    )
    # At most (number of groups) x 2^bits rows, a bound set by the bucket width.
    offsets = sized(offsets.select(group_col, "_b", "_offset", "_group_rows"))
    joined = hashed.join(offsets, [group_col, "_b"], "inner")
    in_bucket = Window.partitionBy(group_col, "_b").orderBy("_h", *keys)
    return joined.withColumn("_rank", F.col("_offset") + F.row_number().over(in_bucket)).drop("_h", "_b", "_offset")


def stratified_split(
    df: DataFrame, value_col: str, keys: list[str], test_fraction: float, seed: int
) -> DataFrame:
    """Add ``stratum`` (EUI quartile stratum) and ``split`` ('test' or 'train').

    Each stratum of n rows gets exactly ceil(test_fraction * n) test rows.
    """
    breaks = quartile_breaks(df, value_col)
    strat = df.withColumn("stratum", stratum_column(value_col, breaks))
    ranked = rank_within(strat, "stratum", keys, seed, "split")
    is_test = F.col("_rank") <= F.ceil(F.col("_group_rows") * F.lit(test_fraction))
    return ranked.withColumn("split", F.when(is_test, "test").otherwise("train")).drop("_rank", "_group_rows")


def sample_rows(df: DataFrame, keys: list[str], n: int, seed: int) -> DataFrame:
    """Exactly min(n, rows) distinct rows, the ones with the smallest seeded hash.

    The limit is the sampling operator itself; it plans as a per-partition
    top-n followed by one merge of at most n rows per partition.
    """
    h = seeded_hash(seed, "sample", keys)
    return df.withColumn("_h", h).orderBy("_h", *keys).limit(n).drop("_h")


def assign_folds(df: DataFrame, value_col: str, keys: list[str], k: int, seed: int) -> DataFrame:
    """Add ``stratum`` and ``fold`` (0..k-1); fold sizes in a stratum differ by at most one."""
    breaks = quartile_breaks(df, value_col)
    strat = df.withColumn("stratum", stratum_column(value_col, breaks))
    ranked = rank_within(strat, "stratum", keys, seed, f"fold{k}")
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % F.lit(k)).cast("int")).drop("_rank", "_group_rows")


def test_rows_per_stratum(n: int, fraction: float) -> int:
    return int(math.ceil(fraction * n))
