"""Modelling jobs: split, design, six methods, tuning, scoring and reports.

The modelling rows are the clean panel's 2016-2018 rows; 2019 is held out
for final validation. Seeded choices (split, sample, folds, forests) all use
the same seed and are repeatable whatever the partitioning. Fitted models and
tuning tables are written below the session's checkpoint folder, keyed by
the input data and parameters, so later jobs score with the saved models
instead of training again.
"""

from __future__ import annotations

import json
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline import config as C
from meterline.operators import design as design_ops
from meterline.operators import evaluation, forests, linear, splitting, trees
from meterline.operators.cleaning import stage
from meterline.operators.joins import sized
from meterline.plans import panel
from meterline.session import fingerprint
from meterline.sources import snapshots

log = logging.getLogger(__name__)

KEYS = ["property_id", "year"]
MODEL_COLUMNS = list(C.MODEL_FRAME_COLUMNS)


# ---------------------------------------------------------------- shared state


@dataclass
class ModelData:
    rows: DataFrame  # modelling years with stratum and split
    design: design_ops.Design
    validation: DataFrame  # clean rows of the validation year

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == "test")


_MODEL_DATA: dict[tuple, ModelData] = {}


def model_data(spark: SparkSession, data_dir: str, seed: int = C.SEED) -> ModelData:
    key = (spark.sparkContext.applicationId, panel.data_key(spark, data_dir, "energy_submissions", "weather_station_years"), seed)
    found = _MODEL_DATA.get(key)
    if found is None:
        clean = panel.published_clean_table(spark, data_dir)
        rows = clean.where(F.col("year").isin(*C.MODEL_YEARS)).select(*MODEL_COLUMNS)
        split = splitting.stratified_split(rows, C.TARGET, KEYS, C.TEST_FRACTION, seed)
        # Kept by column: most readers need a few of them.
        split = sized(split)
        design = design_ops.design_from_rows(split)
        validation = clean.where(F.col("year") == C.VALIDATION_YEAR).select(*MODEL_COLUMNS)
        found = ModelData(split, design, validation)
        _MODEL_DATA[key] = found
    return found


def with_features(df: DataFrame, design: design_ops.Design) -> DataFrame:
    return df.withColumn("features", design.features_vector()).withColumn("label", F.col(C.TARGET).cast("double"))


def with_parts(df: DataFrame, design: design_ops.Design, target: str = C.TARGET) -> DataFrame:
    """Complete rows with the label and the features as forests read them: no column per property type."""
    return df.withColumn("features", design.features_parts()).withColumn("label", F.col(target).cast("double")).where("features IS NOT NULL")


FIT_ROWS_PER_PARTITION = 50_000


def fit_frame(df: DataFrame) -> DataFrame:
    """Rows for a seeded tree fit in a layout set by the data alone.

    Spark's bootstrap and feature sampling are seeded per partition, so the
    rows are hash-partitioned by key into a count fixed by the row count and
    sorted inside each partition; the same input then grows the same trees
    on any cluster.
    """
    n = df.count()
    parts = max(1, min(4096, -(-n // FIT_ROWS_PER_PARTITION)))
    return df.repartition(parts, *KEYS).sortWithinPartitions(*KEYS)


def artifact_dir(spark: SparkSession, data_dir: str, name: str, *params) -> str:
    return panel.output_dir(spark, data_dir, f"{name}_{fingerprint(*params)}")


def fit_pool_size(spark: SparkSession, per_fit_mb: int = 1024) -> int:
    """Concurrent model fits: one per core, as many as the driver heap holds.

    Spark keeps every fitted tree on the driver, so a fit's footprint grows
    with its tree count; ``per_fit_mb`` is the share each concurrent fit gets.
    """
    heap_mb = spark.sparkContext._jvm.java.lang.Runtime.getRuntime().maxMemory() / (1 << 20)
    return max(1, min(16, spark.sparkContext.defaultParallelism, int(heap_mb // per_fit_mb)))


# ---------------------------------------------------------------- splits and design


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_data(spark, data_dir).rows.select("property_id", "year", C.TARGET, "stratum", "split")


def training_sample_rows(spark: SparkSession, data_dir: str, n: int = C.SAMPLE_ROWS, seed: int = C.SEED) -> DataFrame:
    md = model_data(spark, data_dir, seed)
    return splitting.sample_rows(md.train.select(*MODEL_COLUMNS), KEYS, n, seed)


def training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_sample_rows(spark, data_dir).select(
        "property_id", "year", C.TARGET, C.TYPE_COLUMN, "energy_star_score"
    )


def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    md = model_data(spark, data_dir)
    folds = splitting.assign_folds(md.train.drop("stratum", "split"), C.TARGET, KEYS, C.CV_FOLDS, C.SEED)
    return folds.select("property_id", "year", "stratum", "fold")


def design_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    d = model_data(spark, data_dir).design
    rows = [(i + 1, n, k) for i, (n, k) in enumerate(zip(d.names, d.kinds))]
    schema = "position int, design_column string, kind string"
    return spark.createDataFrame(rows, schema)


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    md = model_data(spark, data_dir)
    clean = panel.clean_panel(spark, data_dir).where(F.col("year").isin(*C.PANEL_YEARS))
    return clean.select(
        "property_id",
        "year",
        panel.role_column().alias("role"),
        F.col(C.TARGET).alias("label"),
        md.design.features_array().alias("features"),
    )


# ---------------------------------------------------------------- closed-form methods


def _prediction_frame(df: DataFrame, pred: str) -> DataFrame:
    return df.withColumn("actual", F.col(C.TARGET)).withColumn("residual", F.col(pred) - F.col("actual"))


def naive_mean_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    md = model_data(spark, data_dir)
    mean = linear.fit_mean(md.train, C.TARGET)
    out = md.rows.withColumn("predicted", F.lit(mean).cast("double"))
    return _prediction_frame(out, "predicted").select("property_id", "year", "split", "actual", "predicted", "residual")


def type_mean_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    md = model_data(spark, data_dir)
    means = linear.fit_group_mean(md.train, C.TYPE_COLUMN, C.TARGET)
    out = linear.predict_group_mean(md.rows, means, C.TYPE_COLUMN, "predicted")
    return _prediction_frame(out, "predicted").select(
        "property_id", "year", "split", C.TYPE_COLUMN, "actual", "predicted", "residual"
    )


def simple_ols_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    md = model_data(spark, data_dir)
    a, b = linear.fit_simple_ols(md.train, "energy_star_score", C.TARGET)
    out = md.rows.withColumn("intercept", F.lit(a).cast("double")).withColumn("slope", F.lit(b).cast("double"))
    out = out.withColumn("predicted", F.col("intercept") + F.col("slope") * F.col("energy_star_score"))
    return _prediction_frame(out, "predicted").select(
        "property_id", "year", "split", "energy_star_score", "actual", "intercept", "slope", "predicted", "residual"
    )


def fit_design_ols(train: DataFrame, design: design_ops.Design, on_null: str = "skip") -> linear.LinearFit:
    """Least squares on the design; a null type counts as a null predictor."""
    complete = train.where(F.col(C.TYPE_COLUMN).isNotNull()) if on_null == "skip" else train
    ind = design.indicators
    fit = linear.fit_multiple_ols(complete, design.numbers(), design.names, C.TARGET, on_null, design.type_col, ind.levels, ind.position)
    fit.n_skipped = train.count() - fit.n_rows
    return fit


def predict_ols(df: DataFrame, fit: linear.LinearFit, design: design_ops.Design, out: str) -> DataFrame:
    """Attach the prediction; rows with a null predictor or an unseen type get null."""
    ind = design.indicators
    after = ind.position + len(ind.levels)
    effects = [(v, fit.coefficients[i] or 0.0) for i, v in enumerate(ind.levels, ind.position)]
    table = df.sparkSession.createDataFrame(effects, "_level string, _effect double")
    numbers = fit.prediction(design.numbers(), [*range(ind.position), *range(after, len(fit.terms))])
    joined = df.join(table, df[design.type_col] == table["_level"], "left")
    return joined.withColumn(out, F.when(design.complete(), numbers + F.coalesce("_effect", F.lit(0.0)))).drop("_level", "_effect")


def multiple_ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of least squares on all design columns; rows with a null
    predictor are left out of the fit. Their number is logged and saved with the
    number of fitted rows as ``ols_rows``."""
    md = model_data(spark, data_dir)
    fit = fit_design_ols(md.train, md.design)
    log.warning("least squares: %d training rows fitted, %d with a null predictor skipped", fit.n_rows, fit.n_skipped)
    report = spark.createDataFrame([(fit.n_rows, fit.n_skipped)], "n_fitted long, n_skipped long")
    snapshots.write_snapshot(report, panel.output_dir(spark, data_dir, "ols_rows"))
    rows = [("(Intercept)", False, fit.intercept)] + [
        (t, a, c) for t, a, c in zip(fit.terms, fit.aliased, fit.coefficients)
    ]
    return spark.createDataFrame(rows, "term string, aliased boolean, coefficient double")


def closed_form_predictions(train: DataFrame, scored: DataFrame, design: design_ops.Design) -> DataFrame:
    """Columns mean, type_mean, ols_score and ols_all on ``scored``, fitted on ``train``."""
    mean = linear.fit_mean(train, C.TARGET)
    a, b = linear.fit_simple_ols(train, "energy_star_score", C.TARGET)
    fit = fit_design_ols(train, design)
    out = scored.withColumn("mean", F.lit(mean).cast("double"))
    out = linear.predict_group_mean(out, linear.fit_group_mean(train, C.TYPE_COLUMN, C.TARGET), C.TYPE_COLUMN, "type_mean")
    out = out.withColumn("ols_score", F.lit(a).cast("double") + F.lit(b).cast("double") * F.col("energy_star_score"))
    return predict_ols(out, fit, design, "ols_all")


def baseline_validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    md = model_data(spark, data_dir)
    scored = closed_form_predictions(md.rows, md.validation, md.design)
    names = ["mean", "type_mean", "ols_score", "ols_all"]
    frames = [
        evaluation.regression_metrics(scored, C.TARGET, m).select(F.lit(m).alias("method"), "rmse", "mae", "rsquared", "n_scored")
        for m in names
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def cv_baseline_metrics(spark: SparkSession, data_dir: str, k: int = C.CV_FOLDS) -> DataFrame:
    """Fold-by-fold error of mean, type mean and score regression, averaged.

    Each method's fit on "all folds but f" comes from per-fold sums minus the
    totals, so all k fits cost one aggregation instead of k.
    """
    md = model_data(spark, data_dir)
    folds = splitting.assign_folds(md.train.drop("stratum", "split"), C.TARGET, KEYS, k, C.SEED)
    y, x = F.col(C.TARGET), F.col("energy_star_score")
    both = x.isNotNull() & y.isNotNull()
    per_fold = folds.groupBy("fold").agg(
        F.sum(y).alias("sy"),
        F.count(y).alias("ny"),
        F.sum(F.when(both, x)).alias("sx"),
        F.sum(F.when(both, y)).alias("sy2"),
        F.sum(F.when(both, x * x)).alias("sxx"),
        F.sum(F.when(both, x * y)).alias("sxy"),
        F.count_if(both).alias("nxy"),
    )
    names = ["sy", "ny", "sx", "sy2", "sxx", "sxy", "nxy"]
    # Totals over the k per-fold rows (a k-row table, so one task is enough).
    tot = [F.sum(c).over(Window.partitionBy()) for c in names]
    loo = per_fold.select("fold", *[(t - F.col(n)).alias(f"o_{n}") for t, n in zip(tot, names)])
    slope = (F.col("o_nxy") * F.col("o_sxy") - F.col("o_sx") * F.col("o_sy2")) / (
        F.col("o_nxy") * F.col("o_sxx") - F.col("o_sx") * F.col("o_sx")
    )
    fits = loo.select(
        "fold",
        (F.col("o_sy") / F.col("o_ny")).alias("fit_mean"),
        slope.alias("fit_slope"),
        ((F.col("o_sy2") - slope * F.col("o_sx")) / F.col("o_nxy")).alias("fit_intercept"),
    )
    fits = sized(fits)
    type_fold = folds.groupBy(C.TYPE_COLUMN, "fold").agg(F.sum(y).alias("s"), F.count(y).alias("n"))
    wt = Window.partitionBy(C.TYPE_COLUMN)
    type_fits = type_fold.select(
        C.TYPE_COLUMN,
        "fold",
        F.try_divide(F.sum("s").over(wt) - F.col("s"), F.sum("n").over(wt) - F.col("n")).alias("fit_type_mean"),
    )
    type_fits = sized(type_fits.withColumnRenamed(C.TYPE_COLUMN, "_t").withColumnRenamed("fold", "_f"))
    scored = folds.join(fits, "fold", "inner")
    scored = scored.join(
        type_fits, (scored[C.TYPE_COLUMN].eqNullSafe(type_fits["_t"])) & (scored["fold"] == type_fits["_f"]), "left"
    )
    scored = scored.select(
        "fold",
        F.col(C.TARGET),
        F.col("fit_mean").alias("mean"),
        F.col("fit_type_mean").alias("type_mean"),
        (F.col("fit_intercept") + F.col("fit_slope") * x).alias("ols_score"),
    )
    frames = []
    for m in ["mean", "type_mean", "ols_score"]:
        per = evaluation.regression_metrics(scored, C.TARGET, m, ["fold"])
        frames.append(
            per.agg(
                F.avg("rmse").alias("cv_rmse"), F.avg("mae").alias("cv_mae"), F.avg("rsquared").alias("cv_rsquared")
            ).select(F.lit(m).alias("method"), "cv_rmse", "cv_mae", "cv_rsquared", F.lit(k).alias("n_folds"))
        )
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


# ---------------------------------------------------------------- CART


_CART_CV: dict[tuple, list] = {}


def cart_cv(spark: SparkSession, data_dir: str, k: int = C.CV_FOLDS, cp_grid=C.CP_GRID, seed: int = C.SEED):
    """Cross-validated RMSE per cp: one deep tree per fold, pruned for every cp."""
    key = (spark.sparkContext.applicationId, panel.data_key(spark, data_dir, "energy_submissions", "weather_station_years"), k, cp_grid, seed)
    if key not in _CART_CV:
        _CART_CV[key] = _cart_cv(spark, data_dir, k, cp_grid, seed)
    return _CART_CV[key]


def grow_cart(rows: DataFrame, design: design_ops.Design, cp: float, seed: int, **options) -> list[trees.GrownTree]:
    """Regression trees of Method 5 on complete rows, ready to be pruned at ``cp`` or more."""
    return trees.grow(rows, design.indicators, C.CART_MIN_LEAF, C.CART_MIN_SPLIT, C.CART_MAX_DEPTH, cp, seed, **options)


def _cart_cv(spark: SparkSession, data_dir: str, k: int, cp_grid, seed: int):
    md = model_data(spark, data_dir)
    folds = splitting.assign_folds(md.train.drop("stratum", "split"), C.TARGET, KEYS, k, seed)
    vec = stage(fit_frame(with_parts(folds, md.design)).select("fold", "features", "label"))

    grown = grow_cart(vec, md.design, min(cp_grid), seed, folds=range(k))

    def one_fold(f: int):
        tree = grown[f]
        rows = []
        for cp in cp_grid:
            leaves = trees.prune(tree.nodes, cp * tree.nodes.root_sse, C.CART_MIN_SPLIT)
            rows += [(float(cp), leaf, pred) for leaf, pred in trees.leaf_predictions(tree.nodes, leaves).items()]
        table = spark.createDataFrame(rows, "cp double, _leaf int, _pred double")
        own = vec.where(F.col("fold") == f)
        scored = trees.score_pruned(own.withColumn("leaf", tree.leaf(*forests.feature_parts(own))), "leaf", table, "predicted")
        per_cp = scored.groupBy("cp").agg(F.sqrt(F.avg((F.col("predicted") - F.col("label")) ** 2)).alias("rmse")).collect()
        return {r["cp"]: r["rmse"] for r in per_cp}

    with ThreadPoolExecutor(fit_pool_size(spark, 256)) as pool:
        results = list(pool.map(one_fold, range(k)))
    vec.unpersist()
    table = []
    for cp in cp_grid:
        vals = [r[float(cp)] for r in results if float(cp) in r]
        table.append((float(cp), sum(vals) / len(vals)))
    best = min(table, key=lambda t: (t[1], -t[0]))
    return [(cp, rmse, cp == best[0]) for cp, rmse in table]


def cart_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten cp values by 10-fold CV; the best is refitted on all training rows and saved."""
    rows = cart_cv(spark, data_dir)
    final_cart(spark, data_dir, next(cp for cp, _, best in rows if best))
    return spark.createDataFrame(rows, "cp double, cv_rmse double, is_best boolean")


_CARTS: dict[tuple, forests.Forest] = {}


def final_cart(spark: SparkSession, data_dir: str, cp: float | None = None, seed: int = C.SEED) -> forests.Forest:
    """The tree on all training rows pruned at ``cp`` (the tuned value when None), saved as a forest of one."""
    if cp is None:
        cp = next(c for c, _, best in cart_cv(spark, data_dir) if best)
    key = (spark.sparkContext.applicationId, panel.data_key(spark, data_dir, "energy_submissions", "weather_station_years"), cp, seed)
    if key not in _CARTS:
        md = model_data(spark, data_dir, seed)
        tree = grow_cart(stage(fit_frame(with_parts(md.train, md.design)).select("features", "label")), md.design, cp, seed)[0]
        leaves = trees.prune(tree.nodes, cp * tree.nodes.root_sse, C.CART_MIN_SPLIT)
        path = snapshots.new_version(spark, artifact_dir(spark, data_dir, "cart_final", cp, seed))
        _CARTS[key] = forests.save_tree(spark, path, tree.pruned(leaves), tree.edges, tree.indicators)
    return _CARTS[key]


def cart_complexity_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weakest-link pruning sequence of one deep tree grown on all training rows."""
    md = model_data(spark, data_dir)
    train = with_features(md.train, md.design).where(F.col("features").isNotNull())
    model = trees.deep_tree(C.CART_MIN_LEAF, C.CART_MAX_DEPTH, C.SEED).fit(train)
    path = snapshots.new_version(spark, artifact_dir(spark, data_dir, 'cart_path', C.SEED))
    model.write().save(path)
    steps = trees.complexity_path(trees.read_tree_nodes(spark, path), C.CART_MIN_SPLIT)
    rows = [(s["step"], s["alpha"], s["cp"], s["n_leaves"], s["sse"]) for s in steps]
    return spark.createDataFrame(rows, "step int, alpha double, cp double, n_leaves int, sse double")


# ---------------------------------------------------------------- forest


@dataclass
class ForestSearch:
    mtry_table: list[tuple[int, float, bool]]
    tree_table: list[tuple[int, int, float, bool]]
    mtry: int
    ntree: int
    n_train: int
    test_rmse: float
    forest: forests.Forest


_SEARCHES: dict[tuple, ForestSearch] = {}


def _rmse_of(df: DataFrame, pred: str = "prediction") -> float:
    return df.agg(F.sqrt(F.avg((F.col(pred) - F.col("label")) ** 2))).first()[0]


def staged_search(spark: SparkSession, data_dir: str, seed: int = C.SEED) -> ForestSearch:
    """Sample, tune mtry (100 trees, 5 folds), tune the tree count at that
    mtry, fit the chosen forest on all training rows and save everything.

    All tuning forests of a step grow as tasks of one Spark job. A finished
    search is found again by its input and parameters and not repeated.
    """
    params = (C.SAMPLE_ROWS, C.FOREST_CV_FOLDS, C.MTRY_GRID, C.MTRY_TREES, C.NTREE_GRID, C.FOREST_MIN_LEAF, seed, forests.FIT_ROWS)
    key = (spark.sparkContext.applicationId, panel.data_key(spark, data_dir, "energy_submissions", "weather_station_years"), params)
    if key in _SEARCHES:
        return _SEARCHES[key]
    base = artifact_dir(spark, data_dir, "forest_search", *params)
    done = snapshots.latest_snapshot(spark, base)
    if done is not None:
        # Only the run's own metadata files: its sub-folders hold the saved models.
        meta = spark.read.json(f"{done}/part-*").first().asDict()
        found = ForestSearch(
            [tuple(r) for r in json.loads(meta["mtry_table"])],
            [tuple(r) for r in json.loads(meta["tree_table"])],
            meta["mtry"], meta["ntree"], meta["n_train"], meta["test_rmse"],
            forests.Forest(meta["forest_path"]),
        )
        _SEARCHES[key] = found
        return found
    md = model_data(spark, data_dir, seed)
    run = snapshots.new_version(spark, base)
    sample = training_sample_rows(spark, data_dir, C.SAMPLE_ROWS, seed)
    folds = splitting.assign_folds(sample, C.TARGET, KEYS, C.FOREST_CV_FOLDS, seed)
    vec = stage(fit_frame(with_parts(folds, md.design)))
    grid = sorted({min(m, len(md.design.names)) for m in C.MTRY_GRID})
    sampled = forests.training_rows(vec, seed, indicators=md.design.indicators)
    fixed = (C.FOREST_MIN_LEAF, C.CART_MAX_DEPTH, seed)
    cv = forests.held_out_rmse(spark, sampled, [(m, C.MTRY_TREES) for m in grid], *fixed)
    best_m = min(grid, key=lambda m: (cv[m, C.MTRY_TREES], m))
    mtry_table = [(m, cv[m, C.MTRY_TREES], m == best_m) for m in grid]
    sizes = sorted(C.NTREE_GRID)
    tcv = forests.held_out_rmse(spark, sampled, [(best_m, k) for k in sizes], *fixed)
    best_t = min(sizes, key=lambda k: (tcv[best_m, k], k))
    tree_table = [(k, best_m, tcv[best_m, k], k == best_t) for k in sizes]

    train = stage(fit_frame(with_parts(md.train, md.design)))
    final = forests.fit_forest(train, f"{run}/final_forest", best_t, best_m, *fixed, indicators=md.design.indicators)
    test = with_parts(md.test, md.design)
    test_rmse = _rmse_of(test.withColumn("prediction", final.prediction(spark, *forests.feature_parts(test))))
    n_train = md.train.count()
    meta = {
        "mtry_table": json.dumps(mtry_table),
        "tree_table": json.dumps(tree_table),
        "mtry": best_m,
        "ntree": best_t,
        "n_train": n_train,
        "test_rmse": test_rmse,
        "forest_path": final.path,
    }
    spark.createDataFrame([meta]).coalesce(1).write.mode("append").json(run)
    found = ForestSearch(mtry_table, tree_table, best_m, best_t, n_train, test_rmse, final)
    _SEARCHES[key] = found
    return found


def forest_mtry_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged_search(spark, data_dir)
    return spark.createDataFrame(s.mtry_table, "mtry int, cv_rmse double, is_best boolean")


def forest_tree_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged_search(spark, data_dir)
    return spark.createDataFrame(s.tree_table, "ntree int, mtry int, cv_rmse double, is_best boolean")


def staged_forest_search(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged_search(spark, data_dir)
    return spark.createDataFrame([(s.mtry, s.ntree, s.n_train, s.test_rmse)], "mtry int, ntree int, n_train bigint, test_rmse double")


def final_forest(spark: SparkSession, data_dir: str) -> forests.Forest:
    """The saved final forest of the staged search."""
    return staged_search(spark, data_dir).forest


def forest_predict(forest: forests.Forest, df: DataFrame, design: design_ops.Design, out: str) -> DataFrame:
    """Forest prediction per row; rows with a null predictor or unseen type get null."""
    ok = with_parts(df, design)
    ok = ok.withColumn(out, forest.prediction(df.sparkSession, *forests.feature_parts(ok)))
    missing = df.where(~design.complete()).withColumn(out, F.lit(None).cast("double"))
    cols = [c for c in df.columns] + [out]
    return ok.select(*cols).unionByName(missing.select(*cols))


def forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    md = model_data(spark, data_dir)
    imp = final_forest(spark, data_dir).feature_importances(spark).tolist()
    lo, hi = min(imp), max(imp)
    scaled = [0.0 if hi == lo else 100.0 * (v - lo) / (hi - lo) for v in imp]
    return spark.createDataFrame(list(zip(md.design.names, scaled)), "feature string, overall double")


def top_features(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    imp = forest_importance(spark, data_dir)
    prefix = C.TYPE_COLUMN
    label = F.when(F.col("feature").startswith(prefix) & (F.length("feature") > len(prefix)),
                   F.concat(F.lit(C.INDICATOR_LABEL), F.substring("feature", len(prefix) + 1, 1 << 20))).otherwise(F.col("feature"))
    ranked = imp.withColumn("feature_label", label).withColumn("_r", F.rank().over(Window.orderBy(F.col("overall").desc())))
    top = ranked.where(F.col("_r") <= k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(F.col("overall").desc(), F.col("feature_label")))).select(
        F.col("position").cast("int"), "feature_label", "overall"
    )


# ---------------------------------------------------------------- comparison


_TEST_PREDICTIONS: dict[tuple, DataFrame] = {}


def model_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six methods side by side on the test rows; staged once per input,
    since every residual report reads it."""
    key = (spark.sparkContext.applicationId, panel.data_key(spark, data_dir, "energy_submissions", "weather_station_years"))
    if key not in _TEST_PREDICTIONS:
        _TEST_PREDICTIONS[key] = stage(_test_predictions(spark, data_dir))
    return _TEST_PREDICTIONS[key]


def _test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    md = model_data(spark, data_dir)
    test = md.test.select(*MODEL_COLUMNS)
    out = closed_form_predictions(md.train, test, md.design)
    out = forest_predict(final_cart(spark, data_dir), out, md.design, "cart")
    out = forest_predict(final_forest(spark, data_dir), out, md.design, "forest")
    return out.select(
        "property_id", "year", F.col(C.TARGET).alias("actual"), "mean", "type_mean", "ols_score", "ols_all", "cart", "forest"
    )


def validation_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    md = model_data(spark, data_dir)
    out = forest_predict(final_forest(spark, data_dir), md.validation, md.design, "predicted")
    return out.select(
        "property_id", C.TYPE_COLUMN, F.col(C.TARGET).alias("actual"), "predicted",
        (F.col("predicted") - F.col(C.TARGET)).alias("residual"),
    )


def residuals_long(spark: SparkSession, data_dir: str) -> DataFrame:
    preds = model_test_predictions(spark, data_dir)
    names = {key: name for key, name, _, _ in C.METHODS}
    return evaluation.long_residuals(preds, KEYS, "actual", names)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    res = stage(residuals_long(spark, data_dir))
    test = evaluation.regression_metrics(res, "Actual", "Predicted", ["Model"]).select(
        "Model", F.lit("test").alias("dataset"), F.col("rmse").alias("RMSE"), F.col("mae").alias("MAE"),
        F.col("rsquared").alias("Rsquared"), "n_scored",
    )
    val = evaluation.regression_metrics(validation_predictions(spark, data_dir), "actual", "predicted").select(
        F.lit("Random Forest").alias("Model"), F.lit("validation").alias("dataset"), F.col("rmse").alias("RMSE"),
        F.col("mae").alias("MAE"), F.col("rsquared").alias("Rsquared"), "n_scored",
    )
    return test.unionByName(val)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics = regression_metrics(spark, data_dir).collect()
    by = {(r["Model"], r["dataset"]): r for r in metrics}
    naive = by[("Naive Model", "test")]["RMSE"]
    rows = []
    for _, model, method, label in C.METHODS:
        r = by[(model, "test")]
        rows.append((method, label, r["Rsquared"], r["MAE"], r["RMSE"]))
    v = by[("Random Forest", "validation")]
    rows.append((C.VALIDATION_METHOD[0], C.VALIDATION_METHOD[1], v["Rsquared"], v["MAE"], v["RMSE"]))
    df = spark.createDataFrame(rows, "Method string, Model string, Rsquared double, MAE double, RMSE double")
    imp = (F.col("RMSE") - F.lit(naive)) / F.lit(naive)
    return df.withColumn("improvement", imp).withColumn("improvement_text", evaluation.percent_text(F.col("improvement")))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole modelling job from the published clean table: split, six
    methods, leaderboard; residuals, leaderboard and error by type are written."""
    board = model_leaderboard(spark, data_dir)
    out = panel.output_dir(spark, data_dir, "model_reports")
    snapshots.write_snapshot(board, f"{out}/leaderboard")
    snapshots.write_snapshot(residuals_long(spark, data_dir), f"{out}/residuals")
    snapshots.write_snapshot(rmse_by_type(spark, data_dir).withColumnsRenamed(
        {"Property Type": "property_type"}), f"{out}/error_by_type")
    snapshots.write_snapshot(tuning_curve(spark, data_dir), f"{out}/tuning")
    snapshots.write_snapshot(forest_importance(spark, data_dir), f"{out}/importance")
    return board


def rmse_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE (2 decimals, halves to even; null predictions skipped)
    and row count (all rows) per type, largest group first."""
    val = validation_predictions(spark, data_dir)
    err = F.col("predicted") - F.col("actual")
    grouped = val.groupBy(C.TYPE_COLUMN).agg(
        F.bround(F.sqrt(F.avg(err * err)), 2).alias("RMSE"), F.count(F.lit(1)).alias("Count")
    )
    order = [F.col("Count").desc(), F.col(C.TYPE_COLUMN).asc_nulls_last()]
    return grouped.withColumn("_pos", F.row_number().over(Window.orderBy(*order))).orderBy("_pos").select(
        F.col(C.TYPE_COLUMN).alias("Property Type"), "RMSE", "Count"
    )


def tuning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged_search(spark, data_dir)
    rows = [("cp", float(cp), r, b) for cp, r, b in cart_cv(spark, data_dir)]
    rows += [("mtry", float(m), r, b) for m, r, b in s.mtry_table]
    rows += [("ntree", float(n), r, b) for n, _, r, b in s.tree_table]
    df = spark.createDataFrame(rows, "parameter string, value double, cv_rmse double, is_best boolean")
    return df.withColumn("cv_rmse", F.bround("cv_rmse", 2))


def prediction_grid(spark: SparkSession, data_dir: str, width: float = 20.0, cells: int = 35) -> DataFrame:
    res = residuals_long(spark, data_dir)
    top = width * cells
    inside = res.where(
        F.col("Predicted").isNotNull() & F.col("Actual").between(0, top) & F.col("Predicted").between(0, top)
    )

    def cell(c):
        return F.least(F.floor(F.col(c) / width), F.lit(cells - 1)).cast("int")

    return inside.groupBy("Model", cell("Actual").alias("actual_cell"), cell("Predicted").alias("predicted_cell")).agg(
        F.count(F.lit(1)).alias("n_points"), F.avg(F.abs("Residual")).alias("mean_abs_residual")
    )


def residual_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    from meterline.operators.profiling import box_stats

    res = residuals_long(spark, data_dir).where(F.col("Residual").isNotNull())
    return box_stats(res, "Residual", ["Model"])


def smooth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    from meterline.operators.smoothing import local_linear_trend

    res = residuals_long(spark, data_dir).where(F.col("Predicted").isNotNull())
    return local_linear_trend(res, "Model", "Actual", "Predicted")


# ---------------------------------------------------------------- scoring entry points


def score_landed_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the cleaned landed year with the model in use (loaded, not retrained)."""
    from meterline.plans import landed, refresh

    model, design = refresh.model_in_use(spark, data_dir)
    rows = landed.cleaned_landed_panel(spark, data_dir).select(*MODEL_COLUMNS)
    out = forest_predict(model, rows, design, "predicted")
    return out.select("property_id", "year", F.col(C.TARGET).alias("actual"), "predicted",
                      (F.col("predicted") - F.col(C.TARGET)).alias("residual"))


def impute_missing_eui(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest estimates of EUI for submissions rejected only for a missing EUI."""
    from meterline.operators import cleaning
    from meterline.functions import text

    run = panel.clean_run(spark, data_dir)
    md = model_data(spark, data_dir)
    others = cleaning.failed_quality_rule(sentinel_fields=C.SENTINEL_RULE_FIELDS[1:]).isNull()
    candidates = run.first.where(others & text.is_missing("site_eui_kbtu_ft") & cleaning.fuel_present())
    relabelled = cleaning.relabel_types(candidates, run.labels())
    parsed = cleaning.attach_weather(cleaning.parse_clean_fields(relabelled), run.weather).select(*MODEL_COLUMNS)
    out = forest_predict(final_forest(spark, data_dir), parsed, md.design, "predicted_eui")
    return out.select("property_id", "year", C.TYPE_COLUMN, "predicted_eui")


def temperature_what_if(spark: SparkSession, data_dir: str, deltas=(-2.0, 0.0, 2.0)) -> DataFrame:
    md = model_data(spark, data_dir)
    shifted = md.validation.select(*MODEL_COLUMNS).withColumn(
        "delta", F.explode(F.array(*[F.lit(float(d)) for d in deltas]))
    )
    shifted = shifted.withColumn("MeanMaxTemp", F.col("MeanMaxTemp") + F.col("delta")).withColumn(
        "MeanMinTemp", F.col("MeanMinTemp") + F.col("delta")
    )
    out = forest_predict(final_forest(spark, data_dir), shifted, md.design, "predicted")
    return out.select("property_id", "delta", "predicted")


def fuel_split_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forests for gas and electricity intensity next to the EUI forest, same
    split, features and chosen forest settings."""
    md = model_data(spark, data_dir)
    s = staged_search(spark, data_dir)
    fuels = panel.clean_panel(spark, data_dir).select(*KEYS, "natural_gas_use", "electricity_use")
    rows = md.rows.join(fuels, KEYS, "inner")
    rows = rows.withColumn("gas_intensity", F.try_divide(F.col("natural_gas_use"), F.col("property_gfa"))).withColumn(
        "electricity_intensity", F.try_divide(F.col("electricity_use"), F.col("property_gfa"))
    )

    def one_target(target: str):
        frame = with_parts(rows.where(F.col(target).isNotNull()), md.design, target)
        train, test = fit_frame(frame.where(F.col("split") == "train")), frame.where(F.col("split") == "test")
        if target == "site_eui":
            model = final_forest(spark, data_dir)
        else:
            out_dir = snapshots.new_version(spark, artifact_dir(spark, data_dir, 'fuel_forest', target, s.ntree, s.mtry))
            model = forests.fit_forest(train, out_dir, s.ntree, s.mtry, C.FOREST_MIN_LEAF, C.CART_MAX_DEPTH, C.SEED, indicators=md.design.indicators)
        mean = train.agg(F.avg("label")).first()[0]
        row = test.withColumn("prediction", model.prediction(spark, *forests.feature_parts(test))).agg(
            F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("rmse"),
            F.sqrt(F.avg((F.lit(mean) - F.col("label")) ** 2)).alias("naive"),
            F.count(F.lit(1)).alias("n"),
        ).first()
        return target, row["rmse"], row["naive"], row["n"]

    with ThreadPoolExecutor(min(2, fit_pool_size(spark, 1024))) as pool:
        results = list(pool.map(one_target, ["site_eui", "gas_intensity", "electricity_intensity"]))
    return spark.createDataFrame(results, "target string, test_rmse double, naive_rmse double, n_test bigint")
