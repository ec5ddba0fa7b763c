"""Operators on small tables built here, including odd rows."""

import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline import config as C
from meterline.functions.stats import quantiles
from meterline.functions.text import title_case
from meterline.operators import cleaning, profiling, splitting
from meterline.operators.merge import merge_by_key
from meterline.operators.quantiles import column_quantiles
from meterline.plans.panel import floor_area_class_column, top_rows_with_ties
from meterline.sources.submissions import SUBMISSION_SCHEMA


def submission(order, year, pid, **fields):
    """A raw submission that passes every rule unless ``fields`` say otherwise."""
    base = {
        "property_id": pid,
        "property_name": f"Building {pid}",
        "year_ending": f"{year}-12-31T00:00:00.000",
        "primary_property_type": "Office",
        "energy_star_score": "50",
        "site_eui_kbtu_ft": "100.0",
        "natural_gas_use_kbtu": "10",
        "electricity_use_grid_purchase": "10",
        "total_ghg_emissions_metric": "5",
        "property_gfa_calculated": "60000",
        "parking_gross_floor_area": C.SENTINEL,
        "leed_us_project_id": C.SENTINEL,
        "default_values": "No",
        "temporary_values": "No",
    }
    base.update(fields)
    row = [order, year, None] + [base.get(f) for f in C.RAW_FIELDS]
    return tuple(row)


@pytest.fixture(scope="module")
def weather(spark):
    rows = [(y, s, 1000 + y % 7, 4000 + s_i, 60.0 + s_i, 45.0) for y in (2016, 2017, 2018, 2019)
            for s_i, s in enumerate(["A", "B", "C"])]
    return spark.createDataFrame(rows, "year int, station string, CDD int, HDD int, MeanMaxTemp double, MeanMinTemp double")


def clean(spark, rows, weather):
    raw = spark.createDataFrame(rows, SUBMISSION_SCHEMA)
    return cleaning.CleanRun(raw, weather)


def test_first_submission_wins_even_with_sentinels(spark, weather):
    rows = [
        submission(1, 2016, "10", site_eui_kbtu_ft=C.SENTINEL),
        submission(2, 2016, "10", site_eui_kbtu_ft="90.0"),
        submission(3, 2016, "11"),
        submission(4, 2017, "10"),
        submission(5, 2016, "10 "),  # trailing space: another property id
    ]
    run = clean(spark, rows, weather)
    first = {(r.dataset_year, r.property_id): r.source_order for r in run.first.collect()}
    assert first == {(2016, "10"): 1, (2016, "11"): 3, (2017, "10"): 4, (2016, "10 "): 5}
    keys = {(r.property_id, r.year) for r in run.clean().collect()}
    assert ("10", 2016) not in keys and ("10", 2017) in keys


def test_first_submission_ignores_partitioning(spark, weather):
    rows = [submission(i, 2016, str(i % 7)) for i in range(200, 0, -1)]
    raw = spark.createDataFrame(rows, SUBMISSION_SCHEMA)
    a = cleaning.keep_first(raw, ["dataset_year", "property_id"], "source_order")
    b = cleaning.keep_first(raw.repartition(13), ["dataset_year", "property_id"], "source_order")
    assert sorted(a.select("source_order").collect()) == sorted(b.select("source_order").collect())
    assert sorted(r[0] for r in a.select("source_order").collect()) == list(range(1, 8))


def test_quality_rule_is_exact_text(spark):
    rows = [
        submission(1, 2016, "a", site_eui_kbtu_ft="not available"),
        submission(2, 2016, "b", default_values="yes"),
        submission(3, 2016, "c", energy_star_score=None),
        submission(4, 2016, "d", temporary_values="Yes", property_gfa_calculated=C.SENTINEL),
        submission(5, 2016, "e", default_values=None),
    ]
    raw = spark.createDataFrame(rows, SUBMISSION_SCHEMA)
    got = {r.source_order: r.f for r in raw.select("source_order", cleaning.failed_quality_rule().alias("f")).collect()}
    assert got == {1: None, 2: None, 3: "energy_star_score", 4: "property_gfa_calculated", 5: "default_values"}


def test_sentinel_fuel_survives_null_fuel_drops(spark, weather):
    rows = [
        submission(1, 2016, "a", natural_gas_use_kbtu=C.SENTINEL),
        submission(2, 2016, "b", natural_gas_use_kbtu=None),
        submission(3, 2016, "c", electricity_use_grid_purchase=None, natural_gas_use_kbtu=None),
    ]
    run = clean(spark, rows, weather)
    out = {r.property_id: r.natural_gas_use for r in run.clean().collect()}
    assert out == {"a": None}
    missing = {r.property_id: r.m for r in run.quality_passed().select("property_id", cleaning.missing_fuel().alias("m")).collect()}
    assert missing == {"a": None, "b": "gas", "c": "both"}


def test_cutoff_compares_numbers(spark, weather):
    values = ["95.2", "805.3", "805.4", "12000"]
    rows = [submission(i, 2016, f"p{i}", site_eui_kbtu_ft=v) for i, v in enumerate(values)]
    kept = sorted(r.site_eui for r in clean(spark, rows, weather).clean().collect())
    assert kept == [95.2, 805.3]


def test_rare_types_counted_before_filter(spark, weather):
    rows, order = [], 0
    for label, n in [("Ten", 10), ("Eleven", 11), (None, 11), (C.FRENCH_LABEL, 3)]:
        for i in range(n):
            order += 1
            bad = {"site_eui_kbtu_ft": C.SENTINEL} if i < 5 else {}
            rows.append(submission(order, 2016, f"{label}-{i}", primary_property_type=label, **bad))
    run = clean(spark, rows, weather)
    labels = {r.raw_label: (r.n_rows, r.final_label) for r in run.labels().collect()}
    assert labels == {"Ten": (10, "Other"), "Eleven": (11, "Eleven"), None: (11, None), C.FRENCH_LABEL: (3, "Other")}
    types = {r.primary_property_type for r in run.clean().collect()}
    assert types == {"Other", "Eleven", None}


def test_french_label_is_renamed_when_common(spark, weather):
    rows = [submission(i, 2016, f"f{i}", primary_property_type=C.FRENCH_LABEL) for i in range(12)]
    types = {r.primary_property_type for r in clean(spark, rows, weather).clean().collect()}
    assert types == {C.FRENCH_LABEL_FIX}


def test_leed_and_parking_defaults(spark, weather):
    rows = [
        submission(1, 2016, "a", leed_us_project_id=None, parking_gross_floor_area=None),
        submission(2, 2016, "b", leed_us_project_id=C.SENTINEL, parking_gross_floor_area="1200"),
        submission(3, 2016, "c", leed_us_project_id="L7", parking_gross_floor_area="n/a"),
    ]
    out = {r.property_id: (r.leed_project, r.parking_gfa) for r in clean(spark, rows, weather).clean().collect()}
    assert out == {"a": (0, 0.0), "b": (0, 1200.0), "c": (1, None)}


def test_weather_means_skip_nulls_and_unknown_years_get_null(spark):
    w = spark.createDataFrame(
        [(2016, "A", 1, 3, None, 1.0), (2016, "B", 3, 3, None, 1.0), (2016, "B", 3, 3, None, 1.0)],
        "year int, station string, CDD int, HDD int, MeanMaxTemp double, MeanMinTemp double",
    )
    means = cleaning.weather_year_means(w).collect()[0]
    assert means.CDD == pytest.approx(7 / 3) and means.MeanMaxTemp is None and means.n_rows == 3
    rows = [submission(1, 2016, "a"), submission(2, 2017, "b")]
    out = {r.year: r.CDD for r in clean(spark, rows, w).clean().collect()}
    assert out[2016] == pytest.approx(7 / 3) and out[2017] is None


def test_title_case_by_letter_runs(spark):
    values = ["bedford-stuyvesant", "STRAßENDORF", "  ridgeway ", "ßtart", "port élise", "3rd AVE", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.t for r in df.select(title_case("v").alias("t")).collect()]
    assert got == ["Bedford-Stuyvesant", "Straßendorf", "  Ridgeway ", "ßtart", "Port Élise", "3Rd Ave", None]


def test_floor_area_classes_are_right_closed(spark):
    values = [53900.0, 53901.0, 80000.0, 135575.0, 135576.0, None]
    df = spark.createDataFrame([(v,) for v in values], "property_gfa double")
    got = [r.c for r in df.select(floor_area_class_column().alias("c")).collect()]
    assert got == [1, 2, 2, 3, 4, None]


def test_interpolated_quartiles(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 4.0, 10.0, None]], "x double")
    assert df.agg(quantiles("x")).first()[0] == [1.75, 3.0, 5.5]


def test_rounded_mean_is_half_even(spark):
    df = spark.createDataFrame([("a", 2.0), ("a", 3.0), ("b", 0.25), ("b", 0.2)], "g string, x double")
    got = {r.g: r.m for r in df.groupBy("g").agg(profiling.rounded_mean("x", 0).alias("m")).collect()}
    got1 = {r.g: r.m for r in df.groupBy("g").agg(profiling.rounded_mean("x", 2).alias("m")).collect()}
    assert got["a"] == 2.0 and got1["b"] == 0.22


def test_top_rows_keep_ties(spark):
    df = spark.createDataFrame([(v,) for v in [9.0, 8.0, 8.0, 7.0, None]], "site_eui double")
    got = sorted((r.site_eui, r.rank) for r in top_rows_with_ties(df, "site_eui", 2).collect())
    assert got == [(8.0, 2), (8.0, 2), (9.0, 1)]


def test_correlation_undefined_columns_are_null(spark):
    rows = [(float(i), 5.0, float(i) if i else None, float(2 * i)) for i in range(6)]
    df = spark.createDataFrame(rows, "a double, const double, gap double, b double")
    m = {(r.column_a, r.column_b): r.r for r in profiling.correlation_matrix(df, ["a", "const", "gap", "b"]).collect()}
    assert m[("a", "b")] == pytest.approx(1.0) and m[("b", "a")] == pytest.approx(1.0)
    assert m[("a", "const")] is None and m[("gap", "a")] is None and m[("const", "const")] is None
    assert m[("a", "a")] == 1.0


def test_box_stats_whiskers_and_outliers(spark):
    values = [1.0, 2.0, 3.0, 4.0, 5.0, 100.0]
    df = spark.createDataFrame([("g", v) for v in values] + [("g", None)], "grp string, v double")
    r = profiling.box_stats(df, "v", ["grp"]).first()
    q1, q3 = np.percentile(values, 25), np.percentile(values, 75)
    hi = q3 + 1.5 * (q3 - q1)
    assert (r.q1, r.q3) == (q1, q3)
    assert r.upper_whisker == max(v for v in values if v <= hi) and r.lower_whisker == 1.0
    assert r.n_outliers == 1 and r.n_rows == 6


def test_kernel_density_matches_direct_sum(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.normal(100, 20, 400), rng.normal(300, 30, 100)])
    df = spark.createDataFrame([(1, float(v)) for v in values], "year int, v double")
    out = profiling.kernel_density(df, "v", "year").orderBy("point_no").toPandas()
    h = out["bandwidth"].iloc[0]
    q1, q3 = np.percentile(values, [25, 75])
    expect_h = 0.9 * min(values.std(ddof=1), (q3 - q1) / 1.34) * len(values) ** -0.2
    assert h == pytest.approx(expect_h)
    x = out["x"].to_numpy()
    exact = np.exp(-0.5 * ((x[:, None] - values[None, :]) / h) ** 2).sum(axis=1) / (len(values) * h * math.sqrt(2 * math.pi))
    assert len(out) == 512 and x[0] == pytest.approx(values.min() - 3 * h)
    assert np.max(np.abs(out["density"].to_numpy() - exact)) <= 0.01 * exact.max()


def test_stratified_split_sizes(spark):
    df = spark.createDataFrame([(str(i), 2016, float(i)) for i in range(1, 102)], "property_id string, year int, site_eui double")
    out = splitting.stratified_split(df, "site_eui", ["property_id", "year"], 0.2, 92)
    sizes = {r.stratum: r.n for r in out.groupBy("stratum").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert sizes == {1: 26, 2: 25, 3: 25, 4: 25}
    assert out.where("split = 'test'").count() == 21
    again = splitting.stratified_split(df.repartition(7), "site_eui", ["property_id", "year"], 0.2, 92)
    assert sorted(out.where("split='test'").select("property_id").collect()) == sorted(
        again.where("split='test'").select("property_id").collect()
    )
    other = splitting.stratified_split(df, "site_eui", ["property_id", "year"], 0.2, 7)
    assert sorted(out.where("split='test'").collect()) != sorted(other.where("split='test'").collect())


def test_folds_are_balanced_within_strata(spark):
    df = spark.createDataFrame([(str(i), 2017, float(i % 37)) for i in range(523)], "property_id string, year int, site_eui double")
    out = splitting.assign_folds(df, "site_eui", ["property_id", "year"], 10, 92)
    counts = out.groupBy("stratum", "fold").count().collect()
    for s in {r.stratum for r in counts}:
        sizes = [r["count"] for r in counts if r.stratum == s]
        assert max(sizes) - min(sizes) <= 1 and len(sizes) == 10


def test_sample_is_exact_and_repeatable(spark):
    df = spark.createDataFrame([(str(i), 2016) for i in range(300)], "property_id string, year int")
    a = splitting.sample_rows(df, ["property_id", "year"], 50, 92).collect()
    b = splitting.sample_rows(df.repartition(5), ["property_id", "year"], 50, 92).collect()
    assert len(a) == 50 and sorted(a) == sorted(b)
    assert splitting.sample_rows(df, ["property_id", "year"], 1000, 92).count() == 300


def test_merge_by_key_replaces_adds_and_is_idempotent(spark):
    current = spark.createDataFrame([("a", 2019, 1.0), ("b", 2019, 2.0), ("a", 2020, 3.0)], "property_id string, year int, v double")
    incoming = spark.createDataFrame([("a", 2020, 30.0), ("c", 2020, 40.0)], "property_id string, year int, v double")
    once = merge_by_key(current, incoming, ["property_id", "year"])
    twice = merge_by_key(once, incoming, ["property_id", "year"])
    expect = [("a", 2019, 1.0), ("a", 2020, 30.0), ("b", 2019, 2.0), ("c", 2020, 40.0)]
    assert sorted(map(tuple, once.collect())) == expect and sorted(map(tuple, twice.collect())) == expect


def quantile_rows(spark):
    """Groups with a smooth, a coarse and a heavy-tailed column, one group much larger than the others."""
    rng = np.random.default_rng(8)
    rows = [(g, float(x), float(int(x)), float(np.exp(x / 9))) for g, n in ((None, 6000), ("a", 500), ("b", 7), ("c", 1)) for x in rng.normal(50, 20, n)]
    rows += [("d", None, float("nan"), None), ("a", float("nan"), None, 3.0), ("b", -0.0, 0.0, 1e300)]
    return spark.createDataFrame(rows, "g string, x double, coarse double, tail double").repartition(5)


PROBS = (0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0)


@pytest.mark.parametrize("accuracy", [20, 300, 10_000])
def test_quantiles_of_groups_and_columns_match_percentile(spark, accuracy):
    df = quantile_rows(spark)
    columns = ["x", "coarse", "tail"]
    exact = {c: df.where(f"{c} IS NOT NULL AND NOT isnan({c})").groupBy("g").agg(quantiles(c, PROBS).alias("q"), F.count(c).alias("n")).collect() for c in columns}
    want = {(c, r.g): (r.q, r.n) for c, rows in exact.items() for r in rows}
    got = {(r.column_name, r.g): (r.q, r.n) for r in column_quantiles(df, columns, PROBS, ["g"], accuracy).collect()}
    assert got.keys() == want.keys()
    for key, (q, n) in want.items():
        assert got[key][0] == pytest.approx(q, rel=1e-12) and got[key][1] == n
    total = {r.column_name: r.q for r in column_quantiles(df, columns, PROBS, accuracy=accuracy).collect()}
    for c in columns:
        assert total[c] == pytest.approx(df.where(f"NOT isnan({c})").agg(quantiles(c, PROBS)).first()[0], rel=1e-12)


def test_brackets_that_miss_their_rank_are_opened(spark, monkeypatch):
    # A sketch that answers with the wrong end of the column.
    monkeypatch.setattr(F, "percentile_approx", lambda c, probs, accuracy: F.array(*[F.max(c) if p < 0.5 else F.min(c) for p in probs]))
    df = spark.range(1000).select(F.col("id").cast("double").alias("x"))
    assert column_quantiles(df, ["x"], (0.25, 0.5, 0.75)).first().q == [249.75, 499.5, 749.25]


def test_quantiles_without_values(spark):
    empty = quantile_rows(spark).limit(0)
    assert column_quantiles(empty, ["x"], (0.5,)).count() == column_quantiles(empty, ["x"], (0.5,), ["g"]).count() == 0


def test_summary_of_columns_found_by_type(spark):
    schema = "`a.b` int, f float, d decimal(10,2), text string, day date, flag boolean, none long, `list` array<int>"
    rows = [(1, 1.0, Decimal("2.50"), "7", None, True, None, [1]), (2, float("nan"), Decimal("3.50"), "8", None, True, None, None), (4, 3.0, Decimal("9.00"), "9", None, True, None, None)]
    got = {r.column_name: r for r in profiling.numeric_summary(spark.createDataFrame(rows, schema), target="d").collect()}
    assert set(got) == {"a.b", "f", "d", "none"}
    assert tuple(got["d"])[1:] == (2.5, 3.0, 3.5, 5.0, 6.25, 9.0, 0, 3, 1.0)
    assert got["a.b"].r == pytest.approx(np.corrcoef([1, 2, 4], [2.5, 3.5, 9])[0, 1])
    assert (got["f"].median, got["f"].n_null, got["f"].r) == (2.0, 1, None)
    assert tuple(got["none"])[1:] == (None,) * 6 + (3, 3, None)
    assert profiling.numeric_summary(spark.createDataFrame([("x",)], "t string")).count() == 0
