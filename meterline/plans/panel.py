"""Cleaning and profiling jobs over a folder of input tables.

Each job takes a session and the folder holding ``energy_submissions``,
``weather_station_years`` and ``landed_pages`` and returns a DataFrame. Jobs
that publish tables write them below the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import config as C
from meterline.operators import cleaning, profiling
from meterline.functions.stats import QUARTILES
from meterline.operators.joins import sized
from meterline.operators.quantiles import exact_quantiles
from meterline.sources import snapshots
from meterline.sources.csv_files import CLEAN_SCHEMA, read_clean_csv, write_clean_csv
from meterline.sources.submissions import read_submissions, read_weather, table_path
from meterline.session import fingerprint, work_root

_RUNS: dict[tuple, cleaning.CleanRun] = {}


def input_signature(spark: SparkSession, path: str) -> tuple:
    """(path, size, modification time) of an input, to key reusable results."""
    fs, hadoop_path = snapshots._filesystem(spark, path)
    status = fs.getFileStatus(hadoop_path)
    if status.isDirectory():
        summary = fs.getContentSummary(hadoop_path)
        return (path, int(summary.getLength()), int(summary.getFileCount()), int(status.getModificationTime()))
    return (path, int(status.getLen()), int(status.getModificationTime()))


def data_key(spark: SparkSession, data_dir: str, *names: str, paths: tuple[str, ...] = ()) -> str:
    """Key of an input and the rules applied to it, naming saved results."""
    return fingerprint(C.RULES_VERSION, *[input_signature(spark, p) for p in [*(table_path(data_dir, n) for n in names), *paths]])


def clean_run(spark: SparkSession, data_dir: str, weather_path: str | None = None) -> cleaning.CleanRun:
    """The cleaning run of a data folder, shared by every job of this session.

    The weather comes from the folder's table unless ``weather_path`` names
    another one, Parquet or the headed CSV in which stations deliver it.
    """
    weather_path = weather_path or table_path(data_dir, "weather_station_years")
    key = (spark.sparkContext.applicationId, data_key(spark, data_dir, "energy_submissions", paths=(weather_path,)))
    run = _RUNS.get(key)
    if run is None:
        raw = read_submissions(spark, table_path(data_dir, "energy_submissions"))
        run = cleaning.CleanRun(raw, read_weather(spark, weather_path))
        _RUNS[key] = run
    return run


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean panel as published: profiles and models read its saved columns."""
    return published_clean_table(spark, data_dir)


def modelling_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_panel(spark, data_dir).where(F.col("year").isin(*C.MODEL_YEARS))


def output_dir(spark: SparkSession, data_dir: str, name: str, weather_path: str | None = None) -> str:
    paths = (weather_path or table_path(data_dir, "weather_station_years"),)
    return f"{work_root(spark)}/{data_key(spark, data_dir, 'energy_submissions', paths=paths)}/{name}"


# ---------------------------------------------------------------- cleaning


def clean_disclosures(spark: SparkSession, data_dir: str, weather_path: str | None = None) -> DataFrame:
    """Clean property-year panel: publish it and return the published rows.

    Writes a new snapshot of the Parquet table partitioned by year and, from its
    rows, of the headed CSV hand-over; readers of either see the rerun's content.
    """
    panel = clean_run(spark, data_dir, weather_path).clean()
    path = snapshots.write_snapshot(panel, output_dir(spark, data_dir, "clean_panel", weather_path), partition_by=("year",))
    published = read_clean_table(spark, path)
    write_clean_csv(published, output_dir(spark, data_dir, "clean_csv", weather_path))
    return published


def published_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published clean panel of this input: its newest snapshot, written
    first if there is none yet. Modelling reads this table, not raw data."""
    return read_clean_table(spark, published_snapshot(spark, data_dir))


def published_snapshot(spark: SparkSession, data_dir: str) -> str:
    table_dir = output_dir(spark, data_dir, "clean_panel")
    return snapshots.latest_snapshot(spark, table_dir) or snapshots.write_snapshot(
        clean_run(spark, data_dir).clean(), table_dir, partition_by=("year",)
    )


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """The rows of one snapshot of the panel, whatever snapshots its years lie in."""
    df = snapshots.read_partitions(spark, snapshots.partitions(spark, path))
    if df is None:
        return spark.createDataFrame([], CLEAN_SCHEMA)
    return df.withColumn("year", F.col("year").cast("int")).select(*C.CLEAN_COLUMNS)


def dedup_first_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """First downloaded submission of each property in each yearly dataset."""
    first = clean_run(spark, data_dir).first
    return first.select(
        "source_order",
        "dataset_year",
        "property_id",
        "site_eui_kbtu_ft",
        "energy_star_score",
        "primary_property_type",
        "year_ending",
        "fetched_at",
    )


FUNNEL_STAGES = ("raw", "first_submission", "quality_filter", "fuel_not_null", "eui_cutoff")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each cleaning stage per dataset year, from one aggregate."""
    first = clean_run(spark, data_dir).first
    ok = cleaning.passes_quality()
    fuel = ok & cleaning.fuel_present()
    eui = F.col("site_eui_kbtu_ft").try_cast("double")
    counts = first.groupBy("dataset_year").agg(
        F.sum("n_submissions").cast("long").alias("raw"),
        F.count(F.lit(1)).alias("first_submission"),
        F.count_if(ok).alias("quality_filter"),
        F.count_if(fuel).alias("fuel_not_null"),
        F.count_if(fuel & (eui < F.lit(C.EUI_CUTOFF))).alias("eui_cutoff"),
    )
    rows = [
        F.struct(F.lit(i + 1).alias("stage_no"), F.lit(s).alias("stage"), F.col(s).cast("long").alias("rows_left"))
        for i, s in enumerate(FUNNEL_STAGES)
    ]
    return counts.select("dataset_year", F.inline(F.array(*rows))).select("stage_no", "stage", "dataset_year", "rows_left")


def weather_year_means(spark: SparkSession, data_dir: str) -> DataFrame:
    weather = read_weather(spark, table_path(data_dir, "weather_station_years"))
    return cleaning.weather_year_means(weather).select("year", *C.WEATHER_MEASURES, "n_rows")


def quality_filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw submission with its quality verdict and first failing field."""
    raw = read_submissions(spark, table_path(data_dir, "energy_submissions"))
    failed = cleaning.failed_quality_rule()
    return raw.select("source_order", "dataset_year", "property_id", failed.isNull().alias("passes"), failed.alias("failed_rule"))


def rare_type_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_run(spark, data_dir).labels().select("raw_label", "n_rows", "final_label")


def place_title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct borough and city texts with their title-case form and row count.

    Values are counted first, so the title-case expression runs once per
    distinct text instead of once per row.
    """
    from meterline.functions.text import title_case

    raw = read_submissions(spark, table_path(data_dir, "energy_submissions"))
    pairs = raw.select(
        F.explode(
            F.array(
                F.struct(F.lit("borough").alias("field"), F.col("borough").alias("raw_value")),
                F.struct(F.lit("city").alias("field"), F.col("city").alias("raw_value")),
            )
        ).alias("p")
    ).select("p.*")
    counted = pairs.where(F.col("raw_value").isNotNull()).groupBy("field", "raw_value").agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select("field", "raw_value", title_case("raw_value").alias("title_value"), "n_rows")


def leed_parking_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    from meterline.functions import text

    raw = read_submissions(spark, table_path(data_dir, "energy_submissions"))
    return raw.select(
        "source_order",
        text.flag_present("leed_us_project_id").alias("leed_project"),
        text.default_missing("parking_gross_floor_area", 0.0).alias("parking_gfa"),
    )


def floor_area_class_column(c: str = "property_gfa", edges=C.FLOOR_AREA_EDGES):
    """Class 1..len(edges)+1 with right-closed edges; null stays null."""
    v = F.col(c)
    expr = F.when(v <= F.lit(edges[0]), F.lit(1))
    for i, e in enumerate(edges[1:], start=2):
        expr = expr.when(v <= F.lit(e), F.lit(i))
    return expr.when(v.isNotNull(), F.lit(len(edges) + 1))


def floor_area_class(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = clean_panel(spark, data_dir)
    return panel.select("property_id", "year", "property_gfa", floor_area_class_column().alias("gfa_class"))


def fuel_null_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """First submissions that pass the quality rule but miss gas or electricity."""
    passed = clean_run(spark, data_dir).quality_passed()
    return passed.where(~cleaning.fuel_present()).select(
        "source_order", "dataset_year", "property_id", cleaning.missing_fuel().alias("missing")
    )


def eui_cutoff_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    before = clean_run(spark, data_dir).before_cutoff()
    return before.where(F.col("site_eui") >= F.lit(C.EUI_CUTOFF)).select(
        "property_id", "year", "site_eui", "primary_property_type"
    )


def top_rows_with_ties(df: DataFrame, value_col: str, k: int) -> DataFrame:
    """Rows among the ``k`` largest values, ties kept; ``rank`` = 1 + rows strictly larger.

    ``rank() <= k`` over one global order plans as a per-partition group limit
    before the single-partition window, so only about ``k`` rows per task are
    shuffled.
    """
    from pyspark.sql import Window

    w = Window.orderBy(F.col(value_col).desc())
    return df.where(F.col(value_col).isNotNull()).withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)


def eui_top20_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    before = clean_run(spark, data_dir).before_cutoff()
    return top_rows_with_ties(before, "site_eui", 20).select("property_id", "year", "site_eui", F.col("rank").cast("int"))


def outlier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-by-year EUI (before the cutoff) of the properties owning a top-20 row."""
    before = clean_run(spark, data_dir).before_cutoff()
    owners = top_rows_with_ties(before, "site_eui", 20).select("property_id").distinct()
    owners = sized(owners)
    history = before.join(owners, "property_id", "left_semi")
    return profiling.wide_by_year(history, "property_id", "year", "site_eui", list(C.PANEL_YEARS), "eui_")


def eui_by_year_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = clean_panel(spark, data_dir)
    wide = profiling.wide_by_year(panel, "property_id", "year", "site_eui", list(C.PANEL_YEARS), "eui_")
    n_years = sum(F.when(F.col(f"eui_{y}").isNotNull(), 1).otherwise(0) for y in C.PANEL_YEARS)
    return wide.withColumn("n_years", n_years.cast("int"))


def export_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the headed CSV hand-over and return it read back with declared types."""
    panel = clean_panel(spark, data_dir)
    path = write_clean_csv(panel, output_dir(spark, data_dir, "clean_csv"))
    return read_clean_csv(spark, path).select(
        "property_id", "year", "property_name", "city", "site_eui", "natural_gas_use", "MeanMinTemp"
    )


# ---------------------------------------------------------------- profiles


def eui_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    before = clean_run(spark, data_dir).before_cutoff()
    return profiling.numeric_summary(before, ["site_eui"]).select(
        "min", "q1", "median", "mean", "q3", "max", "n_null", "n_rows"
    )


def numeric_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = clean_panel(spark, data_dir)
    return profiling.numeric_summary(panel, list(C.CLEAN_NUMERIC_COLUMNS)).select(
        "column_name", "min", "q1", "median", "mean", "q3", "max", "n_null"
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.table_profile(clean_panel(spark, data_dir))


def type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    grouped = profiling.group_profile(modelling_rows(spark, data_dir), C.TYPE_COLUMN, C.TARGET)
    order = [F.col("n_rows").desc(), F.col(C.TYPE_COLUMN).asc_nulls_last()]
    return profiling.ordered_positions(grouped, order).select(
        F.col("position").cast("int"), C.TYPE_COLUMN, "mean_eui", "n_rows"
    )


def floor_area_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = modelling_rows(spark, data_dir).withColumn("gfa_class", floor_area_class_column())
    return profiling.group_profile(rows, "gfa_class", C.TARGET).select("gfa_class", "mean_eui", "n_rows")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.correlation_matrix(modelling_rows(spark, data_dir), list(C.CORRELATION_COLUMNS))


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    matrix = correlation_matrix(spark, data_dir)
    ranked = matrix.where((F.col("column_b") == C.TARGET) & F.col("r").isNotNull()).select(
        F.col("column_a").alias("feature"), "r"
    )
    order = [F.abs(F.col("r")).desc(), F.col("feature").asc()]
    return profiling.ordered_positions(ranked, order).select(F.col("position").cast("int"), "feature", "r")


def type_order_by_median(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = modelling_rows(spark, data_dir).where(F.col(C.TYPE_COLUMN).isNotNull())
    medians = exact_quantiles(rows, C.TARGET, (0.5,), [C.TYPE_COLUMN]).select(C.TYPE_COLUMN, F.col("q")[0].alias("median_eui"))
    order = [F.col("median_eui").asc(), F.col(C.TYPE_COLUMN).asc()]
    return profiling.ordered_positions(medians, order).select(F.col("position").cast("int"), C.TYPE_COLUMN, "median_eui")


def box_stats_with_total(df: DataFrame, value_col: str, group_col: str, total_label: str = "ALL") -> DataFrame:
    """Box statistics per non-null group plus one row over all rows."""
    per_group = profiling.box_stats(df.where(F.col(group_col).isNotNull()), value_col, [group_col]).withColumnRenamed(
        group_col, "grp"
    )
    overall = profiling.box_stats(df.withColumn("grp", F.lit(total_label)), value_col, ["grp"])
    return per_group.unionByName(overall)


def eui_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_stats_with_total(modelling_rows(spark, data_dir), C.TARGET, C.TYPE_COLUMN)


def approx_eui_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p10, p50, p90 per type and year (bounded-memory sketch)."""
    from meterline.functions.stats import quantiles

    panel = clean_panel(spark, data_dir)
    q = quantiles(C.TARGET, (0.1, 0.5, 0.9), exact=False, accuracy=10_000)
    out = panel.groupBy(C.TYPE_COLUMN, "year").agg(q.alias("_q"), F.count(F.lit(1)).alias("n_rows"))
    return out.select(
        C.TYPE_COLUMN, "year", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"), "n_rows"
    )


def role_column(year: str = "year"):
    y = F.col(year)
    return (
        F.when(y.isin(*C.MODEL_YEARS), F.lit("model"))
        .when(y == F.lit(C.VALIDATION_YEAR), F.lit("validation"))
        .otherwise(F.lit("unused"))
    )


def time_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_panel(spark, data_dir).select("property_id", "year", role_column().alias("role"))


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls and sentinel texts per dataset year and raw field, in one aggregate."""
    raw = read_submissions(spark, table_path(data_dir, "energy_submissions"))
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, f in enumerate(C.RAW_FIELDS):
        aggs += [
            F.count_if(F.col(f).isNull()).alias(f"null_{i}"),
            F.count_if(F.col(f) == F.lit(C.SENTINEL)).alias(f"sent_{i}"),
        ]
    wide = raw.groupBy("dataset_year").agg(*aggs)
    rows = [
        F.struct(
            F.lit(f).alias("field"),
            F.col(f"null_{i}").cast("long").alias("n_null"),
            F.col(f"sent_{i}").cast("long").alias("n_sentinel"),
        )
        for i, f in enumerate(C.RAW_FIELDS)
    ]
    return wide.select("dataset_year", "n_rows", F.inline(F.array(*rows))).select(
        "dataset_year", "field", "n_rows", "n_null", "n_sentinel"
    )


def approx_distinct_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct properties per dataset year (0.5% standard error)."""
    raw = read_submissions(spark, table_path(data_dir, "energy_submissions"))
    return raw.groupBy("dataset_year").agg(
        F.approx_count_distinct("property_id", rsd=0.005).cast("long").alias("approx_properties"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def suspect_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged = profiling.flag_outside_whiskers(clean_panel(spark, data_dir), C.TARGET, C.TYPE_COLUMN)
    return flagged.select("property_id", "year", C.TYPE_COLUMN, C.TARGET, "direction")


def property_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    per_property = clean_panel(spark, data_dir).groupBy("property_id").agg(
        F.count_distinct("year").cast("int").alias("n_years")
    )
    return per_property.groupBy("n_years").agg(F.count(F.lit(1)).alias("n_properties"))


def floor_area_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = modelling_rows(spark, data_dir).where(F.col("property_gfa").isNotNull())
    out = exact_quantiles(rows, "property_gfa", QUARTILES, out="_q")
    return out.select(
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), F.col("_n").alias("n_rows")
    )


def eui_density(spark: SparkSession, data_dir: str) -> DataFrame:
    dens = profiling.kernel_density(clean_panel(spark, data_dir), C.TARGET, "year")
    return dens.select(F.col("year").cast("int"), "point_no", "x", "density", "bandwidth")
