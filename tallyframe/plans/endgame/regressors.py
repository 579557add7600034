"""Five families of regression models that predict a triangle's target from its area.

All models use the same seeded 50/50 train/test split, with the training size rounded down. Single-family
queries return every case with its prediction and the model's `test_rmse`.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    count,
    isnotnull,
    lit,
    min_by,
    stddev,
    struct,
    when,
)

from tallyframe.functions.metrics import accuracy
from tallyframe.models.kernels import gaussian_kernel, linear_kernel, polynomial_kernel
from tallyframe.models.regression import (
    HoldoutSplit,
    forest_curves,
    neighbor_curves,
    polynomial_curves,
    support_vector_curves,
    tree_curve,
)
from tallyframe.operators.joins import join_lookup
from tallyframe.operators.reshaping import union_all
from tallyframe.operators.splitting import Split, holdout_sizes, split_exactly
from tallyframe.plans import DEFAULT_SEED
from tallyframe.plans.endgame.positions import (
    join_nearest_next_move,
    build_regression_cases,
    compute_target_metrics,
    build_triangles,
    with_distances,
)
from tallyframe.session import run_concurrently
from tallyframe.sources.reports import Report
from tallyframe.sources.tables import ENDGAME_POSITIONS
from tallyframe.storage import (
    inline_table,
    keeps_only_result,
    materialize,
    scratch_space,
)

TEST_FRACTION = Fraction(1, 2)
REPEATED_SPLITS = 3
FAMILY_DECIMALS = 4

# Hyperparameter grid: 27 models in total, including the single decision tree.
DEGREES = range(3, 8)
NEIGHBOR_COUNTS = range(1, 10)
FOREST_SIZES = range(1, 10)
SVR_COST = 100.0
SVR_EPSILON = 0.1
# Triangle areas are multiples of 0.5 below 25, so every distinct area gets a landmark and the kernel is exact.
SVR_LANDMARKS = 256
SVR_KERNELS = {
    "linear": lambda holdout: linear_kernel(),
    "poly": lambda holdout: polynomial_kernel(
        n_inputs=1, degree=3, gamma=1.0, offset=1.0
    ),
    "rbf": lambda holdout: gaussian_kernel(holdout.landmarks(SVR_LANDMARKS), gamma=0.1),
}

_COLUMN_ROLES = {"position_id": "key", "area": "x", "target": "y"}


def _load_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        build_regression_cases(ENDGAME_POSITIONS.read(spark, data_dir)).drop("match_id")
    )


def _train_test_split(cases: DataFrame, seed: int) -> Split:
    return split_exactly(cases, "position_id", holdout_sizes(TEST_FRACTION), seed)


def _load_split(spark: SparkSession, data_dir: str, seed: int) -> Split:
    return _train_test_split(_load_cases(spark, data_dir), seed)


def _to_holdout(split: Split) -> HoldoutSplit:
    is_train = (col("subset") == "train").alias("is_train")
    return HoldoutSplit(
        split.rows.select(*_COLUMN_ROLES, is_train).withColumnsRenamed(_COLUMN_ROLES)
    )


def _predict(
    split: Split,
    fit_curves: Callable[[HoldoutSplit], DataFrame],
    setting_col: str | None = None,
    n_settings: int = 1,
) -> DataFrame:
    holdout = _to_holdout(split)
    return holdout.predictions(fit_curves(holdout), n_settings).select(
        *([col("setting").alias(setting_col)] if setting_col else []),
        *(col(role).alias(name) for name, role in _COLUMN_ROLES.items()),
        "is_train",
        "prediction",
        "test_rmse",
    )


def _make_svr_fitter(*kernels: str) -> Callable[[HoldoutSplit], DataFrame]:
    kernel_factories = {name: SVR_KERNELS[name] for name in kernels}
    return partial(
        support_vector_curves,
        kernels=kernel_factories,
        cost=SVR_COST,
        epsilon=SVR_EPSILON,
    )


def endgame_polynomial_regression(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run least-squares polynomial regression for degrees 3 to 7."""
    fit_curves = partial(polynomial_curves, degrees=DEGREES)
    return _predict(
        _load_split(spark, data_dir, seed), fit_curves, "degree", len(DEGREES)
    )


def endgame_neighbor_regression(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run k-nearest neighbors regression on area for k from 1 to 9."""
    fit_curves = partial(neighbor_curves, counts=NEIGHBOR_COUNTS)
    return _predict(
        _load_split(spark, data_dir, seed), fit_curves, "k", len(NEIGHBOR_COUNTS)
    )


def endgame_tree_regression(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run decision tree regression with a single fully grown tree."""
    return _predict(_load_split(spark, data_dir, seed), tree_curve)


def endgame_forest_regression(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run random forest regression with 1 to 9 fully grown trees."""
    fit_curves = partial(forest_curves, sizes=FOREST_SIZES, seed=seed)
    return _predict(
        _load_split(spark, data_dir, seed), fit_curves, "n_trees", len(FOREST_SIZES)
    )


def endgame_svr_linear(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run linear support vector regression."""
    return _predict(_load_split(spark, data_dir, seed), _make_svr_fitter("linear"))


def endgame_svr_cubic(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run support vector regression with the polynomial kernel (xy + 1)^3."""
    return _predict(_load_split(spark, data_dir, seed), _make_svr_fitter("poly"))


def endgame_svr_gaussian(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run support vector regression with the RBF kernel exp(-0.1 (x - y)^2)."""
    return _predict(_load_split(spark, data_dir, seed), _make_svr_fitter("rbf"))


def _model_families(seed: int) -> dict[str, Callable[[HoldoutSplit], DataFrame]]:
    return {
        "polynomial": partial(polynomial_curves, degrees=DEGREES),
        "neighbors": partial(neighbor_curves, counts=NEIGHBOR_COUNTS),
        "tree": tree_curve,
        "forest": partial(forest_curves, sizes=FOREST_SIZES, seed=seed),
        "svr": _make_svr_fitter(*SVR_KERNELS),
    }


def _evaluate_models(split: Split, seed: int) -> DataFrame:
    """Return the holdout `rmse` of all 27 models by `family` and `setting`. Families are fitted concurrently."""
    holdout = _to_holdout(split)
    spark = split.rows.sparkSession
    families = _model_families(seed)

    def evaluate_family(family: str) -> list[tuple]:
        return [
            (family, str(setting), error)
            for setting, error in holdout.errors(families[family](holdout)).collect()
        ]

    errors_by_family = run_concurrently(
        spark, {family: partial(evaluate_family, family) for family in families}
    )
    rows = sorted(
        row for family_rows in errors_by_family.values() for row in family_rows
    )
    return inline_table(spark, rows, "family string, setting string, rmse double")


def _build_leaderboard(errors: DataFrame) -> DataFrame:
    return errors.groupBy("family").agg(
        count("*").alias("n_models"),
        bround(avg("rmse"), FAMILY_DECIMALS).alias("family_rmse"),
        min_by("setting", when(isnotnull("rmse"), struct("rmse", "setting"))).alias(
            "best_setting"
        ),
        F.min("rmse").alias("best_rmse"),
    )


@keeps_only_result
def endgame_family_leaderboard(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each family's mean holdout RMSE across hyperparameter settings, and its best setting."""
    return _build_leaderboard(
        _evaluate_models(_load_split(spark, data_dir, seed), seed)
    )


@keeps_only_result
def endgame_repeated_holdout(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    n_splits: int = REPEATED_SPLITS,
) -> DataFrame:
    """Summarize each model's holdout RMSE over repeated splits to separate real differences from sampling noise."""
    cases = _load_cases(spark, data_dir)

    def evaluate_split(split_seed: int) -> DataFrame:
        return _evaluate_models(_train_test_split(cases, split_seed), split_seed)

    errors = run_concurrently(
        spark, {i: partial(evaluate_split, seed + i) for i in range(n_splits)}
    )
    return (
        union_all(errors.values())
        .groupBy("family", "setting")
        .agg(
            count("rmse").alias("n_splits"),
            avg("rmse").alias("mean_rmse"),
            stddev("rmse").alias("sd_rmse"),
        )
    )


def endgame_regressor_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Evaluate all 27 models and return each one's holdout RMSE alongside its family mean.

    Writes `triangles` (side lengths and areas), `target_agreement` (area versus target metrics),
    `model_errors` and the per-family `leaderboard`.
    """
    report = Report(spark, "endgame-regressors", output_dir)
    with scratch_space(spark):
        split = _load_split(spark, data_dir, seed)
        sections = {
            "model_errors": lambda: _evaluate_models(split, seed),
            "triangles": lambda: with_distances(
                build_triangles(ENDGAME_POSITIONS.read(spark, data_dir))
            ),
            "target_agreement": lambda: compute_target_metrics(split.rows),
        }
        errors = report.write_all(sections)["model_errors"]
    leaderboard = report.write("leaderboard", _build_leaderboard(errors))
    size_cols = (
        lit(size).cast("bigint").alias(f"n_{subset}")
        for subset, size in split.sizes.items()
    )
    return errors.join(leaderboard, "family").select(
        "family", "setting", *size_cols, "rmse", "family_rmse"
    )


def _best_curve(holdout: HoldoutSplit, seed: int) -> DataFrame:
    """Return the lowest-RMSE model's family, setting and `prediction` per `area`; empty if none has a test RMSE."""
    spark = holdout.cases.sparkSession

    def fit_family(
        family: str, fit_curves: Callable[[HoldoutSplit], DataFrame]
    ) -> DataFrame:
        model_key = struct(
            lit(family).alias("family"), col("setting").cast("string").alias("setting")
        )
        return materialize(fit_curves(holdout).withColumn("setting", model_key))

    fit_tasks = {
        family: partial(fit_family, family, fit_curves)
        for family, fit_curves in _model_families(seed).items()
    }
    curves = union_all(run_concurrently(spark, fit_tasks).values())
    best_model = (
        holdout.errors(curves).dropna().orderBy("test_rmse", "setting").limit(1)
    )
    best_curve = join_lookup(curves, best_model, ["setting"], lookup_rows=1)
    return materialize(
        best_curve.select(
            col("x").alias("area"), "prediction", "setting.*", "test_rmse"
        )
    )


def endgame_position_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict the position one move closer to the win for each case, using the best of the 27 regressors.

    `predicted_id` is the position whose area is nearest the model's `prediction`. Writes `predictions` and `hits`
    (the fraction of test cases where `predicted_id` is the true match). Returns no rows if the training set is empty.
    """
    report = Report(spark, "endgame-predictions", output_dir)
    positions = ENDGAME_POSITIONS.read(spark, data_dir)
    with scratch_space(spark):
        split = _train_test_split(materialize(build_regression_cases(positions)), seed)
        holdout = _to_holdout(split)
        scored = join_lookup(
            split.rows, _best_curve(holdout, seed), ["area"], holdout.n_cells
        )
        matched = join_nearest_next_move(scored, positions, "prediction").select(
            "position_id",
            "area",
            (col("subset") == "train").alias("is_train"),
            "match_id",
            "target",
            "prediction",
            col("match_key").alias("predicted_id"),
            "family",
            "setting",
            "test_rmse",
        )
        predictions = report.write("predictions", matched)
    hit_rate = accuracy("match_id", "predicted_id").alias("hit_share")
    report.write(
        "hits",
        predictions.filter("NOT is_train").agg(count("*").alias("n_test"), hit_rate),
    )
    return predictions
