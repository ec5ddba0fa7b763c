"""Aggregate expressions shared by profiles, metrics and model fits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterline.functions.text import col_of

QUARTILES = (0.25, 0.5, 0.75)


def quantiles(c: str | Column, probs=QUARTILES, exact: bool = True, accuracy: int = 10000) -> Column:
    """Array of quantiles of the non-null values, as one aggregate expression.

    Exact quantiles interpolate linearly at 0-based position (n - 1) * p; the
    aggregation buffer holds one count per distinct value, so use it only
    where the distinct values are few. For arbitrary columns use
    ``operators.quantiles.exact_quantiles`` (bounded memory, exact) or
    ``exact=False`` (bounded-memory sketch, approximate).
    """
    if exact:
        return F.percentile(col_of(c), F.array(*[F.lit(float(p)) for p in probs]))
    return F.percentile_approx(col_of(c), F.array(*[F.lit(float(p)) for p in probs]), accuracy)


def pearson(a: str | Column, b: str | Column) -> Column:
    """Sample Pearson correlation that is null, never an error, when undefined.

    Null when either column holds a null or is constant.
    """
    a, b = col_of(a), col_of(b)
    any_null = F.max(F.when(a.isNull() | b.isNull(), 1).otherwise(0)) == 1
    r = F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b))
    return F.when(any_null, F.lit(None).cast("double")).otherwise(r)


def squared_correlation(a: str | Column, b: str | Column) -> Column:
    """Squared Pearson correlation over rows where both are non-null; null when either is constant."""
    a, b = col_of(a), col_of(b)
    r = F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b))
    return r * r


def rmse(err: str | Column) -> Column:
    return F.sqrt(F.avg(col_of(err) * col_of(err)))


def mae(err: str | Column) -> Column:
    return F.avg(F.abs(col_of(err)))
