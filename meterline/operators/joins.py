"""Join helpers."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sized(side: DataFrame) -> DataFrame:
    """Compute a join side once, so that Spark knows its size.

    Spark then broadcasts it only if it is smaller than
    ``spark.sql.autoBroadcastJoinThreshold``; a larger side is shuffled, where
    adaptive execution splits skewed keys. The rows are written to the shared
    checkpoint folder, or kept in memory and on disk if the session has none.
    """
    folder = side.sparkSession.sparkContext.getCheckpointDir()
    if not folder:
        kept = side.persist(StorageLevel.MEMORY_AND_DISK)
        kept.count()
        return kept
    path = f"{folder}/{uuid.uuid4().hex}"
    side.write.parquet(path)
    return side.sparkSession.read.schema(side.schema).parquet(path)


def attach_scalars(df: DataFrame, scalars: dict[str, object]) -> DataFrame:
    """Repeat driver-side scalars (model coefficients, a mean) on every row."""
    return df.withColumns({name: F.lit(value) for name, value in scalars.items()})
