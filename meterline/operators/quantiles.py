"""Exact interpolated quantiles of many columns, per group, from two short passes.

The p-quantile of n sorted values sits at 0-based position (n - 1) p,
interpolated between its two neighbours. A mergeable sketch first brackets that
position between two values of the column. Then the rows below each bracket are
counted, and only values inside brackets, a few in ten thousand, are sorted.
Columns stay side by side, and no group's values meet on the driver or, unless
they lie in one bracket, in one task.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.operators.joins import sized

# Ranks of the sketch are off by n / ACCURACY at most; brackets reach twice as far.
ACCURACY = 10_000


def same_keys(left: list[str], right: list[str]) -> Column:
    """All keys equal, with null equal to null."""
    return reduce(lambda a, b: a & b, (F.col(a).eqNullSafe(F.col(b)) for a, b in zip(left, right)))


def column_quantiles(
    df: DataFrame, columns: list[str], probs, group_cols: list[str] = (), accuracy: int = ACCURACY
) -> DataFrame:
    """(group columns..., column_name, ``q`` array of quantiles, ``n`` values) per group and column.

    Nulls and NaN are no values; a group and column without values has no row.
    Results equal Spark's exact ``percentile`` at any ``accuracy``: should a
    bracket miss its rank, it is opened towards it.
    """
    groups = [f"_g{i}" for i in range(len(group_cols))]
    values = [f"_v{c}" for c in range(len(columns))]
    numbers = [F.col(f"`{c}`").cast("double") for c in columns]
    rows = df.select(
        *[F.col(g).alias(a) for g, a in zip(group_cols, groups)],
        *[F.when(~F.isnan(x), x).alias(v) for x, v in zip(numbers, values)],
    )
    targets = [(c, float(p)) for c in range(len(columns)) for p in probs]
    around = [min(max(float(p) + side * 2 / accuracy, 0.0), 1.0) for p in probs for side in (-1, 1)]
    sketch = rows.groupBy(*groups).agg(*[F.percentile_approx(v, around, accuracy).alias(f"_q{v}") for v in values], *[F.count(v).alias(f"_n{v}") for v in values])
    unknown = f"array_repeat(CAST(NULL AS DOUBLE), {len(around)})"
    ends = _listed([f"coalesce(_q{v}, {unknown})" for v in values])
    joined, end, n = _attach(rows, sketch.select(*groups, F.expr(f"flatten({ends})").alias("_ends"), _array([f"_n{v}" for v in values], "_n")), groups, "_ends", "_n")

    # How many values lie below each bracket, and up to its end.
    counted = joined.groupBy(*groups).agg(
        _array([f"count_if({values[c]} < {end(2 * t)})" for t, (c, _) in enumerate(targets)], "_below"),
        _array([f"count_if({values[c]} <= {end(2 * t + 1)})" for t, (c, _) in enumerate(targets)], "_upto"),
        F.expr(f"any_value({_listed(map(end, range(2 * len(targets))))})").alias("_ends"),
        F.expr(f"any_value({_listed(map(n, range(len(columns))))})").alias("_n"),
    )
    # A place is a target's bracket, and the ranks of its two neighbours in there.
    places = sized(counted.select(*groups, F.expr(_listed(
        f"struct({t} AS t, _n[{c}] AS n, ({p}D * (_n[{c}] - 1)) AS position, _below[{t}] AS below, _upto[{t}] AS upto, _ends[{2 * t}] AS low, _ends[{2 * t + 1}] AS high)"
        for t, (c, p) in enumerate(targets)
    )).alias("_t")).select(*groups, F.expr("""transform(_t, x -> struct(
        x.t, x.n, x.position - floor(x.position) AS share,
        if(floor(x.position) < x.below, double('-inf'), x.low) AS low,
        if(least(floor(x.position) + 1, x.n - 1) >= x.upto, double('inf'), x.high) AS high,
        floor(x.position) - if(floor(x.position) < x.below, 0, x.below) AS rank,
        least(floor(x.position) + 1, x.n - 1) - if(floor(x.position) < x.below, 0, x.below) AS after
    ))""").alias("_places")))

    # The values inside brackets, counted, in order.
    joined, low, high = _attach(rows, places.select(*groups, F.col("_places.low").alias("_low"), F.col("_places.high").alias("_high")), groups, "_low", "_high")
    inside = _listed(f"if({values[c]} BETWEEN {low(t)} AND {high(t)}, struct({t} AS t, {values[c]} AS value), NULL)" for t, (c, _) in enumerate(targets))
    found = joined.select(*groups, F.expr(f"inline(array_compact({inside}))")).groupBy(*groups, "t", "value").count()
    order = Window.partitionBy(*groups, "t").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    asked = places.select(*[F.col(g).alias(f"{g}_") for g in groups], F.inline("_places")).withColumnRenamed("t", "_t")
    found = found.withColumn("upto", F.sum("count").over(order)).join(asked, same_keys(["t", *groups], ["_t", *[f"{g}_" for g in groups]]))
    each = found.groupBy(*groups, "t", "n", "share").agg(
        F.expr("min(if(upto > rank, value, NULL))").alias("from"), F.expr("min(if(upto > after, value, NULL))").alias("to")
    )
    name = F.array(*[F.lit(c) for c in columns])[F.floor(F.col("t") / len(probs)).cast("int")]
    return each.groupBy(*groups, name.alias("column_name"), "n").agg(
        F.expr("sort_array(collect_list(struct(t, from + share * (to - from) AS value))).value").alias("q")
    ).select(*[F.col(a).alias(g) for g, a in zip(group_cols, groups)], "column_name", "q", "n")


def _listed(parts) -> str:
    return f"array({', '.join(parts)})"


def _array(parts, name: str) -> Column:
    return F.expr(_listed(parts)).alias(name)


def _attach(rows: DataFrame, table: DataFrame, groups: list[str], *arrays: str) -> tuple:
    """Rows with the arrays of their group, and for each array a function from a
    place to the SQL text of its element. Without groups there is one row of
    arrays, whose elements are constants."""
    if not groups:
        row = table.first()
        return rows, *[lambda i, a=row[name]: "CAST(NULL AS DOUBLE)" if a[i] is None else f"{a[i]}L" if isinstance(a[i], int) else f"double('{a[i]!r}')" for name in arrays]
    side = sized(table.withColumnsRenamed({g: f"{g}_" for g in groups}))
    return rows.join(side, same_keys(groups, [f"{g}_" for g in groups])), *[lambda i, name=name: f"{name}[{i}]" for name in arrays]


def exact_quantiles(df: DataFrame, value_col: str, probs, group_cols=(), out: str = "q", accuracy: int = ACCURACY) -> DataFrame:
    """(group columns..., ``out`` array of quantiles, ``_n`` values) of one column per group."""
    return column_quantiles(df, [value_col], probs, list(group_cols), accuracy).select(
        *group_cols, F.col("q").alias(out), F.col("n").alias("_n")
    )
