"""Logistic regression model of stroke and derived queries, which return no rows if there is no unique finite fit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit

from tallyframe.functions.columns import weighted_sum
from tallyframe.functions.metrics import accuracy, log_loss, predicted_class
from tallyframe.functions.numbers import sigmoid
from tallyframe.models.inference import COEFFICIENT_SCHEMA, LogitFit
from tallyframe.models.logit import fit_univariate_logits, fit_logit, fit_per_group
from tallyframe.operators.roc import approximate_roc, roc_curve
from tallyframe.plans import DEFAULT_SEED
from tallyframe.plans.stroke.cleaning import TERMS, prepare_model_rows, sample_records
from tallyframe.plans.stroke.description import ROC_COLUMNS
from tallyframe.sources.tables import STROKE_RECORDS
from tallyframe.storage import inline_table

SIGNIFICANCE_LEVEL = 0.05
HYPOTHESES = {
    "all": tuple(TERMS),
    "physical": ("bmi", "glucose"),
    "social": ("private", "urban"),
}

# Log-odds coefficients of the existing risk formula, the baseline for fitted models.
FORMULA_INTERCEPT = -5.3
FORMULA_WEIGHTS = {"bmi": 0.04, "glucose": 0.012, "private": 0.3, "urban": 0.15}
# Log odds within rounding error of zero are classified as no stroke.
FORMULA_THRESHOLD = 1e-9


def fit_stroke_model(model_rows: DataFrame) -> LogitFit | None:
    """Fit a logistic regression of stroke on the four terms from `prepare_model_rows`."""
    return fit_logit(model_rows, list(TERMS), "stroke")


def with_probability(model_rows: DataFrame, fit: LogitFit | None) -> DataFrame:
    """Add the fitted stroke `probability` column. Return an empty DataFrame if `fit` is None."""
    if fit is None:
        return model_rows.withColumn("probability", lit(None).cast("double")).filter(
            lit(False)
        )
    return model_rows.withColumn("probability", fit.probability())


def _load_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_model_rows(STROKE_RECORDS.read(spark, data_dir))


def stroke_coefficient_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise coefficient covariances, including the intercept, for joint tests and confidence intervals."""
    fit = fit_stroke_model(_load_model_rows(spark, data_dir))
    entries = fit.covariance_rows() if fit else []
    return inline_table(
        spark, entries, "term_a string, term_b string, covariance double"
    )


def stroke_joint_wald_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run joint Wald tests of zero coefficients for the physical terms, the social terms and all terms."""
    fit = fit_stroke_model(_load_model_rows(spark, data_dir))
    tests = (
        [(name, *fit.wald_test(terms)) for name, terms in HYPOTHESES.items()]
        if fit
        else []
    )
    results = inline_table(
        spark, tests, "hypothesis string, df int, chi2 double, p_value double"
    )
    return results.withColumn("rejected", col("p_value") < SIGNIFICANCE_LEVEL)


def stroke_fitted_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed outcome and fitted stroke probability for each complete case."""
    model_rows = _load_model_rows(spark, data_dir)
    return with_probability(model_rows, fit_stroke_model(model_rows)).select(
        "record_id", "stroke", "probability"
    )


def stroke_model_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact in-sample ROC curve of the fitted probabilities."""
    return roc_curve(
        stroke_fitted_probabilities(spark, data_dir), "probability", "stroke"
    ).select(*ROC_COLUMNS)


def stroke_approximate_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the model's ROC curve and AUC with 101 points. The exact curve has nearly one point per record."""
    return approximate_roc(
        stroke_fitted_probabilities(spark, data_dir), "probability", "stroke"
    )


def stroke_unadjusted_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's odds ratio from a univariate model, for comparison with the adjusted odds ratios."""
    fits = fit_univariate_logits(
        _load_model_rows(spark, data_dir), list(TERMS), "stroke"
    )
    return fits.select("term", "n", "odds_ratio", "or_low", "or_high")


def stroke_models_by_smoking_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coefficient tests stratified by smoking status, to compare effects across groups."""
    records = STROKE_RECORDS.read(spark, data_dir).filter(isnotnull("smoking_status"))
    model_rows = prepare_model_rows(records, keep=["smoking_status"])
    fits = fit_per_group(model_rows, ["smoking_status"], list(TERMS), "stroke")
    return fits.select("smoking_status", "term", "n", "estimate", "std_error", "z")


def stroke_sample_model(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit the model to the exported 1,000-record sample and return its coefficient tests and odds ratios."""
    fit = fit_stroke_model(
        prepare_model_rows(sample_records(STROKE_RECORDS.read(spark, data_dir), seed))
    )
    return inline_table(
        spark, fit.coefficient_rows() if fit else [], COEFFICIENT_SCHEMA
    )


def stroke_score_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log loss and accuracy of the fixed risk formula on all complete cases."""
    log_odds = FORMULA_INTERCEPT + weighted_sum(
        FORMULA_WEIGHTS, FORMULA_WEIGHTS.values()
    )
    scored = (
        _load_model_rows(spark, data_dir)
        .withColumn("log_odds", log_odds)
        .withColumn("probability", sigmoid("log_odds"))
    )
    return scored.agg(
        count("*").alias("n"),
        log_loss("stroke", "probability").alias("log_loss"),
        accuracy("stroke", predicted_class("log_odds", FORMULA_THRESHOLD)).alias(
            "accuracy"
        ),
    )
