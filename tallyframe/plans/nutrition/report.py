"""End-to-end pipeline for the malnutrition report."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyframe.operators.ordering import RowIndex
from tallyframe.operators.reshaping import union_with_tag
from tallyframe.plans import DEFAULT_SEED
from tallyframe.plans.nutrition import distributions, resampling, samples, trends
from tallyframe.plans.nutrition.measures import TREND_MEASURES, UNDERNUTRITION_MEASURES
from tallyframe.session import run_concurrently
from tallyframe.sources.reports import Report
from tallyframe.sources.tables import DISTRICT_RATES, NUTRITION_SURVEYS
from tallyframe.storage import materialize, scratch_space

# Count-based sections share one frequency table; one-pass sections each scan an input table once.
COUNT_BASED_SECTIONS = {
    "density_curves": distributions.density_curves,
    "income_box_stats": distributions.income_boxes,
    "histograms": distributions.histograms,
}
ONE_PASS_SECTIONS = {
    "mean_sd": distributions.measure_mean_sd,
    "correlations": distributions.district_correlation_matrix,
    "scatter_matrix": distributions.measure_scatter_matrix,
    "yearly_trends": trends.yearly_trends_strict,
}


def nutrition_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write every section of the report and return its headline metrics.

    The metrics are global means, medians by income group, correlations between measures and means for
    the report years, each with its input row count. Undefined metrics are omitted.
    """
    for table in (DISTRICT_RATES, NUTRITION_SURVEYS):
        table.read_checked(spark, data_dir)
    report = Report(spark, "nutrition-report", output_dir)

    def write_sampling() -> dict[str, DataFrame]:
        index = RowIndex(
            materialize(samples.load_district_frame(spark, data_dir)), "district_id"
        )
        studies = {
            "design_comparison": samples.compare_designs,
            "sampling_distribution": resampling.describe_resamples,
        }
        return report.write_all(
            {
                name: partial(study, index, report, seed)
                for name, study in studies.items()
            }
        )

    def write_count_based() -> dict[str, DataFrame]:
        counts = materialize(distributions.load_rate_counts(spark, data_dir))
        return report.write_all(
            {
                name: partial(section, counts)
                for name, section in COUNT_BASED_SECTIONS.items()
            }
        )

    def write_one_pass() -> dict[str, DataFrame]:
        return report.write_all(
            {
                name: partial(query, spark, data_dir)
                for name, query in ONE_PASS_SECTIONS.items()
            }
        )

    with scratch_space(spark):
        results = run_concurrently(
            spark,
            {
                "drawn": write_sampling,
                "counted": write_count_based,
                "rest": write_one_pass,
            },
        )
    return report.write(
        "headline_figures",
        _build_headline_metrics(results["counted"] | results["rest"]),
    )


def _select_metrics(
    section: DataFrame, measure_col: str, item: Column, metric_col: str
) -> DataFrame:
    return section.select(
        col(measure_col).alias("measure"),
        item.cast("string").alias("item"),
        "n",
        col(metric_col).alias("figure"),
    )


def _build_headline_metrics(sections: dict[str, DataFrame]) -> DataFrame:
    global_stats = sections["mean_sd"].filter(
        col("measure").isin(*UNDERNUTRITION_MEASURES)
    )
    correlations = sections["correlations"]
    symmetric_correlations = _select_metrics(
        correlations, "measure_x", col("measure_y"), "r"
    ).unionByName(_select_metrics(correlations, "measure_y", col("measure_x"), "r"))
    mean_cols = [col(f"mean_{measure}").alias(measure) for measure in TREND_MEASURES]
    yearly_means = (
        sections["yearly_trends"]
        .filter("in_report")
        .unpivot(
            ["ref_year", col("n_surveys").alias("n")], mean_cols, "measure", "mean"
        )
    )
    metrics = {
        "world_mean": _select_metrics(global_stats, "measure", lit("all"), "mean"),
        "income_median": _select_metrics(
            sections["income_box_stats"], "measure", col("income_class"), "median"
        ),
        "correlation": symmetric_correlations,
        "year_mean": _select_metrics(yearly_means, "measure", col("ref_year"), "mean"),
    }
    return union_with_tag(metrics, "section").dropna(subset="figure")
