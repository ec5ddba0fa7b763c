"""Jobs over the sf0.01 tables checked against brute-force versions."""

import math

import numpy as np
import pandas as pd
import pytest

from meterline.plans import modelling, panel
from tests.frames import duckdb_result


def test_approx_distinct_within_two_percent(spark, sf_small):
    got = {r.dataset_year: r.approx_properties for r in panel.approx_distinct_properties(spark, sf_small).collect()}
    exact = duckdb_result(
        sf_small, "SELECT dataset_year, count(DISTINCT property_id) AS n FROM energy_submissions GROUP BY 1"
    )
    for year, n in zip(exact["dataset_year"], exact["n"]):
        assert abs(got[year] - n) <= 0.02 * n


def test_approx_quantiles_rank_within_one_percent(spark, sf_small):
    approx = panel.approx_eui_quantiles(spark, sf_small).toPandas()
    clean = panel.clean_panel(spark, sf_small).select("primary_property_type", "year", "site_eui").toPandas()
    for _, row in approx.iterrows():
        label = row["primary_property_type"]
        same_type = clean["primary_property_type"].isna() if pd.isna(label) else clean["primary_property_type"] == label
        grp = clean[(clean["year"] == row["year"]) & same_type]
        values = np.sort(grp["site_eui"].to_numpy())
        n = len(values)
        assert row["n_rows"] == n
        for p, col in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            target = math.ceil(p * n)
            ranks = np.nonzero(values == row[col])[0] + 1
            assert len(ranks) > 0
            assert min(abs(ranks - target)) <= max(1, 0.01 * n)


def test_split_sizes_and_folds_on_panel(spark, sf_small):
    split = modelling.stratified_split(spark, sf_small).toPandas()
    for _, grp in split.groupby("stratum"):
        assert (grp["split"] == "test").sum() == math.ceil(0.2 * len(grp))
    folds = modelling.fold_assignment(spark, sf_small).toPandas()
    assert len(folds) == (split["split"] == "train").sum()
    for _, grp in folds.groupby("stratum"):
        sizes = grp["fold"].value_counts()
        assert sizes.max() - sizes.min() <= 1 and len(sizes) == 10


def test_cv_baselines_match_refits_per_fold(spark, sf_small):
    md = modelling.model_data(spark, sf_small)
    folds = modelling.fold_assignment(spark, sf_small).toPandas()
    rows = md.train.select("property_id", "year", "primary_property_type", "energy_star_score", "site_eui").toPandas()
    data = rows.merge(folds, on=["property_id", "year"])
    per_method = {"mean": [], "type_mean": [], "ols_score": []}
    for f in range(10):
        train, test = data[data["fold"] != f], data[data["fold"] == f]
        preds = {"mean": np.full(len(test), train["site_eui"].mean())}
        means = train.groupby(train["primary_property_type"].astype(object).where(train["primary_property_type"].notna(), "<null>"))["site_eui"].mean()
        test_types = test["primary_property_type"].astype(object).where(test["primary_property_type"].notna(), "<null>")
        preds["type_mean"] = test_types.map(means).to_numpy(dtype=float)
        ok = train.dropna(subset=["energy_star_score"])
        slope, intercept = np.polyfit(ok["energy_star_score"], ok["site_eui"], 1)
        preds["ols_score"] = (intercept + slope * test["energy_star_score"]).to_numpy(dtype=float)
        for m, pred in preds.items():
            keep = ~np.isnan(pred)
            err = pred[keep] - test["site_eui"].to_numpy()[keep]
            per_method[m].append(np.sqrt(np.mean(err ** 2)))
    got = {r.method: r.cv_rmse for r in modelling.cv_baseline_metrics(spark, sf_small).collect()}
    for m, values in per_method.items():
        assert got[m] == pytest.approx(np.mean(values), rel=1e-9)


def test_design_matrix_follows_design_columns(spark, sf_small):
    names = [r.design_column for r in modelling.design_columns(spark, sf_small).orderBy("position").collect()]
    sample = modelling.design_matrix(spark, sf_small).where("features IS NOT NULL").limit(50).toPandas()
    clean = panel.clean_panel(spark, sf_small).toPandas().set_index(["property_id", "year"], drop=False)
    for _, row in sample.iterrows():
        src = clean.loc[(row["property_id"], row["year"])]
        for name, value in zip(names, row["features"]):
            if name.startswith("primary_property_type"):
                assert value == float(src["primary_property_type"] == name[len("primary_property_type"):])
            else:
                assert value == pytest.approx(float(src[name]))


def test_baseline_validation_scores_every_2019_row(spark, sf_small):
    out = {r.method: r for r in modelling.baseline_validation_metrics(spark, sf_small).collect()}
    n_2019 = panel.clean_panel(spark, sf_small).where("year = 2019").count()
    assert out["mean"].n_scored == n_2019 and out["mean"].rsquared is None
    assert out["ols_all"].rmse < out["mean"].rmse and out["type_mean"].rmse < out["mean"].rmse
