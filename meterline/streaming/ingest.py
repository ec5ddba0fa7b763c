"""Structured Streaming ingest of landed pages and raw submissions.

Each stream processes micro-batches with ``foreachBatch`` and keeps its
progress in a checkpoint folder, so a stopped job resumes where it stopped.
Sinks are append-only and every read of a sink is exact whatever batch was
replayed after a stop:

* landed records carry the fetch they came from; a page's records are read
  from its latest usable fetch, decided when the sink is read, so batch order
  and repeats do not matter;
* submission counts are written as partial counts, one table of snapshots per
  batch; of a replayed batch the newest committed snapshot counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterline import config as C
from meterline.operators.joins import sized
from meterline.sources import landed, snapshots
from meterline.sources.submissions import LANDED_PAGE_SCHEMA, SUBMISSION_SCHEMA


def file_source(spark: SparkSession, path: str) -> str:
    """Stream source for a path: folders as they are; a single file as a glob
    matching exactly that file (Spark's file stream source wants a folder or
    a glob)."""
    fs, hadoop_path = snapshots._filesystem(spark, path)
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def _reader(spark: SparkSession, schema, source: str, max_files: int | None):
    source = file_source(spark, source)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(source)


def _run(query_builder, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = query_builder.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ---------------------------------------------------------------- landed pages


def write_landed_batch(batch: DataFrame, sink_dir: str, epoch_id: int) -> None:
    """Append a batch of fetches: metadata of every fetch, records of usable
    ones, and unusable ones to the quarantine."""
    status = landed.with_fetch_status(batch).persist()
    try:
        status.select("page_id", "dataset_year", "page_no", "fetched_at", "http_status", "usable", "bad_reason").write.mode(
            "append"
        ).parquet(f"{sink_dir}/fetches")
        usable = status.where(F.col("usable")).withColumn("is_read", F.lit(True))
        landed.records(usable).withColumn("epoch", F.lit(int(epoch_id))).write.mode("append").parquet(
            f"{sink_dir}/records"
        )
        status.where(~F.col("usable")).select(
            "page_id", "dataset_year", "page_no", "http_status", "fetched_at", F.col("bad_reason").alias("reason")
        ).write.mode("append").parquet(f"{sink_dir}/quarantine")
    finally:
        status.unpersist()


def start_landed_ingest(
    spark: SparkSession, source: str, sink_dir: str, checkpoint: str, max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream landed page fetches from a folder of Parquet files into the sink."""
    stream = _reader(spark, LANDED_PAGE_SCHEMA, source, max_files)
    builder = stream.writeStream.foreachBatch(lambda df, epoch: write_landed_batch(df, sink_dir, epoch))
    return _run(builder, checkpoint, available_now)


def current_landed_records(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Records of each page's latest usable fetch (ties: larger page_id) seen so far."""
    fetches = spark.read.parquet(f"{sink_dir}/fetches").where(F.col("usable")).dropDuplicates(["page_id"])
    winners = fetches.groupBy("dataset_year", "page_no").agg(
        F.max(F.struct("fetched_at", "page_id")).alias("_w")
    ).select(F.col("_w.page_id").alias("page_id"))
    records = spark.read.parquet(f"{sink_dir}/records").drop("epoch").dropDuplicates(["page_id", "record_no"])
    return records.join(winners, "page_id", "left_semi")


def landed_quarantine(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Every fetch seen so far that is not the one used for its page, with the reason.

    Which fetch a page uses is decided when this is read, so a fetch that was in use
    is listed as soon as a later one replaces it.
    """
    fetches = spark.read.parquet(f"{sink_dir}/fetches").dropDuplicates(["page_id"])
    return landed.quarantine(landed.rank_fetches(fetches))


# ---------------------------------------------------------------- submission counts


def write_count_batch(batch: DataFrame, sink_dir: str, epoch_id: int) -> None:
    """Append partial counts per (dataset_year, fetch_day, property_id) of one batch."""
    # UTC calendar day from epoch seconds, whatever the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int"))
    partial = batch.groupBy("dataset_year", day.alias("fetch_day"), "property_id").agg(F.count(F.lit(1)).alias("n"))
    snapshots.write_snapshot(partial, f"{sink_dir}/partials/{int(epoch_id)}")


def start_submission_counts(
    spark: SparkSession, source: str, sink_dir: str, checkpoint: str, max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream raw submissions into partial counts. No watermark: late rows,
    however late, are counted."""
    stream = _reader(spark, SUBMISSION_SCHEMA, source, max_files)
    builder = stream.writeStream.foreachBatch(lambda df, epoch: write_count_batch(df, sink_dir, epoch))
    return _run(builder, checkpoint, available_now)


def submission_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Rows and distinct properties per (dataset_year, fetch_day) over all batches."""
    kept = spark.read.parquet(*filter(None, (
        snapshots.latest_snapshot(spark, f"{sink_dir}/partials/{epoch}") for epoch in snapshots.children(spark, f"{sink_dir}/partials")
    )))
    per_property = kept.groupBy("dataset_year", "fetch_day", "property_id").agg(F.sum("n").alias("n"))
    return per_property.groupBy("dataset_year", "fetch_day").agg(
        F.sum("n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_properties")
    )


# ---------------------------------------------------------------- clean panel upkeep


def write_upsert_batch(
    batch: DataFrame, sink_dir: str, epoch_id: int, base_dir: str, table_dir: str, weather: DataFrame
) -> None:
    """Land the batch, re-clean every landed record seen so far and commit a
    new panel snapshot: the base panel merged with the cleaned landed rows.

    Cleaning all landed rows again (rather than only the batch) makes first
    rows and rare-type counts end as if the year had arrived at once.
    """
    from meterline.plans.landed import clean_landed_rows

    write_landed_batch(batch, sink_dir, epoch_id)
    spark = batch.sparkSession
    incoming = sized(clean_landed_rows(current_landed_records(spark, sink_dir), weather).select(*C.CLEAN_COLUMNS))
    base = snapshots.latest_snapshot(spark, base_dir)
    snapshots.merge_into_snapshot(base, incoming, table_dir, ["property_id", "year"], "year")


def start_clean_upsert(
    spark: SparkSession, source: str, sink_dir: str, checkpoint: str, base_dir: str, table_dir: str,
    weather: DataFrame, max_files: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Keep the year-partitioned clean panel current as landed pages arrive."""
    stream = _reader(spark, LANDED_PAGE_SCHEMA, source, max_files)
    builder = stream.writeStream.foreachBatch(
        lambda df, epoch: write_upsert_batch(df, sink_dir, epoch, base_dir, table_dir, weather)
    )
    return _run(builder, checkpoint, available_now)
