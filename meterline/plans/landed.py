"""Ingest of a newly landed reporting year: parse, quarantine, clean, merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import config as C
from meterline.operators import cleaning
from meterline.plans import panel
from meterline.sources import landed, snapshots
from meterline.sources.submissions import read_landed_pages, read_weather, table_path

_LANDED: dict[tuple, DataFrame] = {}

LANDED_CLEAN_COLUMNS = (
    "property_id", "year", "primary_property_type", "borough", "city", "energy_star_score", "site_eui",
    "property_gfa", "parking_gfa", "leed_project", "natural_gas_use", "electricity_use",
) + C.WEATHER_MEASURES


def landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the read fetches, staged once per input (lineage cut)."""
    key = (spark.sparkContext.applicationId, panel.data_key(spark, data_dir, "landed_pages"))
    found = _LANDED.get(key)
    if found is None:
        pages = read_landed_pages(spark, table_path(data_dir, "landed_pages"))
        found = cleaning.stage(landed.parse_pages(pages)[0])
        _LANDED[key] = found
    return found


def parse_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submission rows of the landed pages, each page read from one fetch.

    Also writes the parsed rows and the quarantine list as staged snapshots.
    """
    pages = read_landed_pages(spark, table_path(data_dir, "landed_pages"))
    # Parse each body once: both outputs read the staged, ranked fetches.
    ranked = cleaning.stage(landed.rank_fetches(landed.with_fetch_status(pages)))
    recs, quarantined = landed.records(ranked), landed.quarantine(ranked)
    base = f"{snapshots_root(spark, data_dir)}"
    path = snapshots.write_snapshot(recs, f"{base}/landed_records")
    snapshots.write_snapshot(quarantined, f"{base}/landed_quarantine")
    out = spark.read.parquet(path)
    return out.select(
        "dataset_year", "page_no", "record_no", "page_id", "property_id", "year_ending", "primary_property_type",
        "energy_star_score", "site_eui_kbtu_ft", "parking_gross_floor_area", "leed_us_project_id", "year_built", "postcode",
    )


def snapshots_root(spark: SparkSession, data_dir: str) -> str:
    from meterline.session import work_root

    return f"{work_root(spark)}/{panel.data_key(spark, data_dir, 'landed_pages')}"


def page_fetch_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = read_landed_pages(spark, table_path(data_dir, "landed_pages"))
    return landed.parse_pages(pages)[1]


def landed_run(records: DataFrame, weather: DataFrame) -> cleaning.CleanRun:
    """The panel's cleaning steps over landed records of one or more years.

    'First row' of a property is its smallest (page_no, record_no) within the
    dataset year, and rare-type counts use the landed rows alone.
    """
    raw = records.withColumn("_order", F.struct("page_no", "record_no")).select(
        "dataset_year", "_order", *C.RAW_FIELDS
    )
    return cleaning.CleanRun(raw, weather, order_col="_order")


def clean_landed_rows(records: DataFrame, weather: DataFrame) -> DataFrame:
    return landed_run(records, weather).clean()


def landed_run_of(spark: SparkSession, data_dir: str) -> cleaning.CleanRun:
    return landed_run(landed_records(spark, data_dir), read_weather(spark, table_path(data_dir, "weather_station_years")))


def cleaned_landed_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed year with all columns of the clean panel."""
    return landed_run_of(spark, data_dir).clean().select(*C.CLEAN_COLUMNS)


def clean_landed_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_landed_panel(spark, data_dir).select(*LANDED_CLEAN_COLUMNS)


def merged_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the cleaned landed year into the clean panel and commit the result.

    Each run starts from the published clean panel, so rows that a corrected page
    no longer holds disappear, and a repeated run or one restarted after a stop ends
    with the same content. Only the landed years are written; the merge log gets a
    line for each of them.
    """
    table_dir = panel.output_dir(spark, data_dir, "panel_with_landed")
    incoming = cleaning.stage(cleaned_landed_panel(spark, data_dir))
    path = snapshots.merge_into_snapshot(panel.published_snapshot(spark, data_dir), incoming, table_dir, ["property_id", "year"], "year")
    incoming.groupBy("year").agg(F.count(F.lit(1)).alias("incoming_rows")).select(
        F.lit(path).alias("snapshot"), "year", "incoming_rows", F.current_timestamp().alias("merged_at")
    ).write.mode("append").json(f"{table_dir}_merge_log")
    return panel.read_clean_table(spark, path)


def upsert_clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean panel with the landed year merged in by (property_id, year)."""
    return merged_panel(spark, data_dir).select(
        "property_id", "year", "primary_property_type", "site_eui", "energy_star_score", "property_gfa", "CDD"
    )
