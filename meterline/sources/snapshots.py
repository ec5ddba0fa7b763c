"""Tables kept as immutable, numbered snapshots in a folder.

Each write goes to a new ``v=<number>`` sub-folder and nothing is ever deleted
or overwritten. A number is claimed by creating its file in ``_versions``, which
only one writer can, and numbers increase, so the newest snapshot is never in
doubt. A snapshot counts once Spark's job commit has written its ``_SUCCESS``
marker. So a rerun replaces the table's content, and a job stopped part-way
leaves the previous content readable and unchanged.

A snapshot of a partitioned table may carry partitions over from an earlier one.
Its number's file lists them; their files stay where they are.
"""

from __future__ import annotations

import json
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.merge import merge_by_key

SNAPSHOT_PREFIX = "v="
VERSIONS = "_versions"


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds, in order; none if it does not exist."""
    fs, folder = _filesystem(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _filesystem(spark, path)
    return bool(fs.exists(hadoop_path))


def new_version(spark: SparkSession, table_dir: str, carried: list[tuple[str, str]] = ()) -> str:
    """Claim the next number of a table; returns the folder to write.

    ``carried`` lists partitions of earlier snapshots as (snapshot folder, partition).
    """
    table_dir = table_dir.rstrip("/")
    number = max((int(n) for n in children(spark, f"{table_dir}/{VERSIONS}") if n.isdigit()), default=0)
    while True:
        number += 1
        fs, path = _filesystem(spark, f"{table_dir}/{VERSIONS}/{number:010d}")
        try:
            out = fs.create(path, False)
        except Py4JJavaError:
            if not fs.exists(path):
                raise
            continue  # another writer has it
        out.write(json.dumps({"carried": list(carried)}).encode())
        out.close()
        return f"{table_dir}/{SNAPSHOT_PREFIX}{number:010d}"


def write_snapshot(
    df: DataFrame, table_dir: str, partition_by: tuple[str, ...] = (), fmt: str = "parquet", carried: list[tuple[str, str]] = (), **options
) -> str:
    """Write ``df`` as a new snapshot of the table; returns its folder."""
    path = new_version(df.sparkSession, table_dir, carried)
    writer = df.write.mode("errorifexists").format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def latest_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the committed snapshot with the highest number."""
    for name in reversed(children(spark, table_dir)):
        path = f"{table_dir.rstrip('/')}/{name}"
        if name.startswith(SNAPSHOT_PREFIX) and exists(spark, f"{path}/_SUCCESS"):
            return path
    return None


def partitions(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """All partitions of a snapshot, its own and carried ones, as (snapshot folder, partition)."""
    table_dir, name = path.rsplit("/", 1)
    fs, claim = _filesystem(spark, f"{table_dir}/{VERSIONS}/{name.removeprefix(SNAPSHOT_PREFIX)}")
    stream = fs.open(claim)
    carried = json.loads(bytes(stream.readAllBytes()))["carried"]
    stream.close()
    return [(path, n) for n in children(spark, path) if "=" in n] + [tuple(c) for c in carried]


def read_partitions(spark: SparkSession, found: list[tuple[str, str]]) -> DataFrame | None:
    """The rows of some partitions, with the partition column; None without any."""
    frames = [
        spark.read.option("basePath", base).parquet(*[f"{b}/{part}" for b, part in found if b == base])
        for base in sorted({base for base, _ in found})
    ]
    return reduce(lambda a, b: a.unionByName(b), frames) if frames else None


def merge_into_snapshot(base: str, incoming: DataFrame, table_dir: str, keys: list[str], column: str) -> str:
    """Commit the snapshot ``base`` with ``incoming`` merged in by key; returns the new folder.

    Only partitions of ``column`` that incoming rows touch are read and written
    anew; the others are carried over. ``base`` may belong to another table.
    """
    spark = incoming.sparkSession
    values = [r[0] for r in incoming.select(column).distinct().collect()]
    touched = {f"{column}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for v in values}
    old = partitions(spark, base)
    current = read_partitions(spark, [p for p in old if p[1] in touched])
    merged = incoming
    if current is not None:
        typed = current.select(*[F.col(f.name).cast(f.dataType) for f in incoming.schema])
        merged = merge_by_key(typed, incoming, keys)
    return write_snapshot(merged, table_dir, (column,), carried=[p for p in old if p[1] not in touched])
