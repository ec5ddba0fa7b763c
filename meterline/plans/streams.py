"""Streaming jobs run to completion over the given tables.

Each call starts a fresh stream (new checkpoint and sink below the session's
checkpoint folder), lets it take every file available now, and returns the
sink's current content. Re-running a stopped job with the same checkpoint
and sink folders resumes it instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.plans import panel
from meterline.session import new_run_id, work_root
from meterline.sources import snapshots
from meterline.sources.submissions import read_weather, table_path
from meterline.streaming import ingest


def _run_dir(spark: SparkSession, name: str) -> str:
    return f"{work_root(spark)}/streams/{name}/{new_run_id()}"


def stream_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run_dir(spark, "landed_pages")
    q = ingest.start_landed_ingest(spark, table_path(data_dir, "landed_pages"), f"{run}/sink", f"{run}/checkpoint")
    q.awaitTermination()
    recs = ingest.current_landed_records(spark, f"{run}/sink")
    return recs.select("dataset_year", "page_no", "record_no", "page_id", "property_id", "site_eui_kbtu_ft")


def landed_quarantine_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches that ingest must not use, kept current by a restartable stream."""
    run = _run_dir(spark, "landed_quarantine")
    ingest.start_landed_ingest(spark, table_path(data_dir, "landed_pages"), f"{run}/sink", f"{run}/checkpoint").awaitTermination()
    return ingest.landed_quarantine(spark, f"{run}/sink")


def stream_submission_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run_dir(spark, "submission_counts")
    q = ingest.start_submission_counts(
        spark, table_path(data_dir, "energy_submissions"), f"{run}/sink", f"{run}/checkpoint"
    )
    q.awaitTermination()
    return ingest.submission_counts(spark, f"{run}/sink")


def stream_clean_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run_dir(spark, "clean_upsert")
    base_dir, table_dir = panel.published_snapshot(spark, data_dir).rsplit("/", 1)[0], f"{run}/panel"
    weather = read_weather(spark, table_path(data_dir, "weather_station_years"))
    q = ingest.start_clean_upsert(
        spark, table_path(data_dir, "landed_pages"), f"{run}/sink", f"{run}/checkpoint", base_dir, table_dir, weather
    )
    q.awaitTermination()
    current = snapshots.latest_snapshot(spark, table_dir) or snapshots.latest_snapshot(spark, base_dir)
    out = panel.read_clean_table(spark, current)
    return out.select("property_id", "year", "primary_property_type", "site_eui", "energy_star_score")
