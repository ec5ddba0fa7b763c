"""Helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

# The six ASCII white-space characters; a word is a run of anything else.
SPACES = r"[\x20\x09-\x0D]+"
NOT_SPACES = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which every executor can reach.

    It is the one the cluster names in ``spark.checkpoint.dir``. Only a local
    master may run without one: there a temporary folder serves.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured and not context.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        context.setCheckpointDir(configured or tempfile.mkdtemp(prefix="run-"))
    return context.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """Write slim rows to the shared folder and cut the lineage."""
    _shared_folder(df.sparkSession)
    return df.checkpoint()


def staged(df: DataFrame) -> DataFrame:
    """Like ``checkpointed``, but as compressed Parquet, for rows with texts.

    The files stay in the application's checkpoint folder.
    """
    path = f"{_shared_folder(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(column: Column, buckets: int) -> Column:
    """A bucket number from 0 to buckets - 1 that depends on the value alone."""
    return F.pmod(F.xxhash64(column), F.lit(buckets)).cast("int")


def with_position(df: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """Number all rows from 0 in the given order, without one task seeing all.

    Sampled range partitions are sorted in place; each row's number is its
    place in its partition plus the sizes of the partitions before it.
    """
    row = F.monotonically_increasing_id()
    ranged = checkpointed(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__row", row))
    part = F.shiftright("__row", 33)
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy(part.alias("__part")).count()
        .select("__part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))
    )
    place = F.col("__start") + F.col("__row").bitwiseAND((1 << 33) - 1)
    return (
        ranged.withColumn("__part", part).join(starts, "__part")
        .withColumn(name, place).drop("__part", "__start", "__row")
    )
