"""Tree and forest helpers against brute-force versions on a planted signal."""

import tempfile

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from meterline import config as C
from meterline.operators import forests
from meterline.operators.design import design_from_rows
from meterline.plans import modelling


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(5)
    n = 600
    x = rng.normal(size=(n, 4))
    y = 10 * (x[:, 0] > 0) + 3 * x[:, 1] + rng.normal(scale=0.5, size=n)
    rows = [(str(i), Vectors.dense(x[i].tolist()), float(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, ["id", "features", "label"]).cache()


def saved_forest(planted, trees_grown, **options):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/forest"
    return forests.fit_forest(planted, path, trees_grown, 2, 5, 10, 3, **options)


def predictions(spark, forest, rows):
    found = rows.withColumn("p", forest.prediction(spark)).select("id", "p").toPandas()
    return found.set_index("id").sort_index()["p"]


def test_first_split_is_the_best_one():
    rng = np.random.default_rng(4)
    bins, label = rng.integers(0, 8, (60, 3)).astype(np.uint8), rng.normal(size=60)
    tree = forests.grow_tree(bins, label, 3, 5, 1, np.random.default_rng(9))
    drawn = np.random.default_rng(9).integers(0, 60, 60)
    x, y = bins[drawn], label[drawn]

    def error(j, cut):
        low, high = y[x[:, j] <= cut], y[x[:, j] > cut]
        return ((low - low.mean()) ** 2).sum() + ((high - high.mean()) ** 2).sum() if min(len(low), len(high)) >= 5 else np.inf

    assert error(tree.feature[0], tree.cut[0]) == pytest.approx(min(error(j, c) for j in range(3) for c in range(8)))
    assert tree.value[1] == pytest.approx(y[x[:, tree.feature[0]] <= tree.cut[0]].mean())


def test_forest_prediction_is_the_mean_of_its_trees(spark, planted):
    forest = saved_forest(planted, 12)
    rows = forests.training_rows(planted, 3)
    grown = [forests.grow_tree(rows.bins, rows.label, 2, 5, 10, np.random.default_rng([3, t])) for t in range(12)]
    ids = [r.id for r in planted.select("id").collect()]
    want = dict(zip(ids, np.mean([t.predict(rows.bins) for t in grown], axis=0)))
    got = predictions(spark, forest, planted)
    assert np.allclose(got, [want[i] for i in got.index])
    assert forest.feature_importances(spark).sum() == pytest.approx(1.0)


def test_forest_beats_mean_on_planted_signal(spark, planted):
    train, test = planted.where(F.col("id").cast("int") % 5 != 0), planted.where(F.col("id").cast("int") % 5 == 0)
    forest = saved_forest(train, 30)
    mean = train.agg(F.avg("label")).first()[0]
    row = test.withColumn("prediction", forest.prediction(spark)).agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("rf"),
        F.sqrt(F.avg((F.lit(mean) - F.col("label")) ** 2)).alias("naive"),
    ).first()
    assert row.rf < 0.6 * row.naive
    assert int(np.argmax(forest.feature_importances(spark))) == 0


def test_held_out_error_matches_separate_forests(spark, planted):
    rows = forests.training_rows(planted.withColumn("fold", F.col("id").cast("int") % 3), 3)
    found = forests.held_out_rmse(spark, rows, [(2, 60), (2, 10), (3, 10)], 5, 10, 3)
    for (mtry, trees_grown), error in found.items():
        per_fold = []
        for fold in range(3):
            train = rows.fold != fold
            grown = [forests.grow_tree(rows.bins[train], rows.label[train], mtry, 5, 10, np.random.default_rng([3, t])) for t in range(trees_grown)]
            guess = np.mean([t.predict(rows.bins[~train]) for t in grown], axis=0)
            per_fold.append(np.sqrt(np.mean((guess - rows.label[~train]) ** 2)))
        assert error == pytest.approx(np.mean(per_fold))


def test_levels_of_a_category_equal_written_out_columns(spark, planted):
    levels = ["b", "c", "d"]
    kind = F.element_at(F.array(*map(F.lit, "abcd")), F.col("id").cast("int") % 4 + 1)
    numbers = vector_to_array("features")
    rows = planted.select("id", numbers.alias("numbers"), kind.alias("level"), F.expr("label + if(id % 4 = 2, 20, 0)").alias("label"))
    ones = F.transform(F.array(*map(F.lit, levels)), lambda v: (v == F.col("level")).cast("double"))
    written = rows.withColumn("features", array_to_vector(F.concat(F.slice("numbers", 1, 1), ones, F.slice("numbers", 2, 3))))
    compact = rows.withColumn("features", F.struct("numbers", "level"))
    wide = saved_forest(written, 12)
    narrow = saved_forest(compact, 12, indicators=forests.Indicators(levels, 1))
    found = compact.withColumn("p", narrow.prediction(spark, *forests.feature_parts(compact))).select("id", "p").toPandas()
    assert np.allclose(found.set_index("id").sort_index()["p"], predictions(spark, wide, written))
    assert np.allclose(narrow.feature_importances(spark), wide.feature_importances(spark))
    assert forests.training_rows(compact, 3, indicators=forests.Indicators(levels, 1)).bins.numbers.shape == (600, 4)


def test_least_squares_with_thousands_of_types(spark):
    numbers = {c: F.expr("id % 7") * 1.0 if c == "energy_star_score" else F.lit(1.0) for c in C.TRAILING_NUMERIC}
    rows = spark.range(6000).select(
        F.expr("2016 + id % 3").alias("year"), F.format_string("type %04d", F.expr("id div 3")).alias(C.TYPE_COLUMN),
        *[v.alias(c) for c, v in numbers.items()], F.expr("100 + id div 3 + 2.0 * (id % 7) + id % 3").alias(C.TARGET),
    )
    design = design_from_rows(rows)
    scored = modelling.closed_form_predictions(rows, rows, design)
    assert scored.agg(F.max(F.abs(F.col("ols_all") - F.col(C.TARGET)))).first()[0] < 1e-6
