"""Physical plans: pruned scans, no Python in the cleaning path, partial
aggregation before the de-duplication shuffle."""

from meterline.operators import cleaning
from meterline.plans import panel
from meterline.sources.submissions import read_submissions, table_path


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = plan_of(panel.quality_filter_rows(spark, sf_small))
    schema_line = next(line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line)
    assert "property_name" not in schema_line and "site_eui_kbtu_ft" in schema_line


def test_clean_panel_runs_without_python(spark, sf_small):
    plan = plan_of(panel.clean_run(spark, sf_small).clean())
    assert "Python" not in plan and "ArrowEval" not in plan


def test_first_submission_combines_before_shuffle(spark, sf_small):
    raw = read_submissions(spark, table_path(sf_small, "energy_submissions"))
    plan = plan_of(cleaning.keep_first(raw, ["dataset_year", "property_id"], "source_order"))
    before, _, after = plan.partition("Exchange")
    assert "Aggregate" in after and "Aggregate" in before


def test_rejected_submissions_are_not_dealt_out(spark, sf_small):
    shown = spark.conf.get("spark.sql.debug.maxToStringFields")
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        plan = plan_of(panel.clean_run(spark, sf_small).fuel_kept())
    finally:
        spark.conf.set("spark.sql.debug.maxToStringFields", shown)
    found = [line for line in plan.splitlines() if "Aggregate" in line]
    assert found and not any("default_values" in line or "site_eui_kbtu_ft" in line for line in found)
