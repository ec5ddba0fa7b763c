"""Keyed merge of new rows into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.operators.quantiles import same_keys


def merge_by_key(current: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``current`` with an incoming row of the same key are replaced by it,
    new keys are added, all other rows stay as they are.

    Merging the same incoming rows again gives the same content.
    """
    new = incoming.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct()
    kept = current.join(new, same_keys(keys, [f"_k_{k}" for k in keys]), "left_anti")
    return kept.unionByName(incoming.select(*current.columns))
