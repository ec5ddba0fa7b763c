"""Model reports: their small steps on rows made up here, and every report job once."""

import math

import pytest
from pyspark.sql import functions as F

from meterline import config as C
from meterline.plans import modelling, panel
from meterline.sources import snapshots


@pytest.fixture
def quick_search(monkeypatch):
    """A small tuning grid, so that the whole modelling job takes a minute."""
    for name, value in {"MTRY_GRID": (5, 9), "MTRY_TREES": 10, "NTREE_GRID": (10, 20)}.items():
        monkeypatch.setattr(C, name, value)
    modelling._TEST_PREDICTIONS.clear()
    yield
    modelling._TEST_PREDICTIONS.clear()


def test_every_report_job_runs(spark, sf_small, quick_search):
    board = modelling.compare_models(spark, sf_small).collect()
    assert [r.Method for r in board] == ["Method #1", "Method #2", "Method #3", "Method #4", "Method #5", "Method #6", "Validation"]
    assert board[0].improvement_text == "0.0%" and all(r.RMSE < board[0].RMSE for r in board[1:6])
    n_test = modelling.model_data(spark, sf_small).test.count()
    assert modelling.residuals_long(spark, sf_small).count() == len(C.METHODS) * n_test
    grid = modelling.prediction_grid(spark, sf_small).groupBy("Model").agg(F.sum("n_points").alias("n")).collect()
    assert len(grid) == len(C.METHODS) and all(0 < r.n <= n_test for r in grid)
    assert modelling.residual_box_stats(spark, sf_small).count() == len(C.METHODS)
    assert {r.Model for r in modelling.smooth_trend(spark, sf_small).select("Model").distinct().collect()} == {m for _, m, _, _ in C.METHODS}
    assert [r.position for r in modelling.top_features(spark, sf_small).collect()][:3] == [1, 2, 3]
    assert sum(r.is_best for r in modelling.tuning_curve(spark, sf_small).collect()) == 3
    assert modelling.rmse_by_type(spark, sf_small).agg(F.sum("Count")).first()[0] == modelling.model_data(spark, sf_small).validation.count()


def test_skipped_rows_of_least_squares_are_reported(spark, sf_small):
    modelling.multiple_ols_fit(spark, sf_small)
    report = spark.read.parquet(snapshots.latest_snapshot(spark, panel.output_dir(spark, sf_small, "ols_rows"))).first()
    md = modelling.model_data(spark, sf_small)
    assert report.n_fitted == md.train.where(md.design.complete()).count() and report.n_fitted + report.n_skipped == md.train.count()
