"""Child malnutrition: distributions, trends and sampling designs over district rates and national surveys.

Null, NaN and infinite measures are treated as missing. Duplicate records are counted separately.
"""

from tallyframe.plans.nutrition.deliveries import (
    district_sheet_ingest,
    survey_csv_ingest,
    survey_csv_type_inference,
    survey_delivery_merge,
)
from tallyframe.plans.nutrition.distributions import (
    country_box_stats,
    district_correlation_matrix,
    income_box_stats,
    income_outlier_districts,
    measure_correlation_matrix,
    measure_density_curves,
    measure_histograms,
    measure_mean_sd,
    measure_scatter_matrix,
    survey_approximate_quartiles,
)
from tallyframe.plans.nutrition.rankings import (
    country_lowest_stunting,
    district_nearest_poorer_match,
    district_stunting_order,
)
from tallyframe.plans.nutrition.report import nutrition_report
from tallyframe.plans.nutrition.resampling import (
    stunting_resampled_means,
    stunting_sampling_distribution,
)
from tallyframe.plans.nutrition.samples import (
    country_sample_allocation,
    district_inclusion_probabilities,
    district_sample_with_replacement,
    district_stratified_sample,
    district_systematic_sample,
    district_unequal_probability_sample,
    sampling_design_comparison,
    sampling_design_samples,
    survey_stratified_sample,
)
from tallyframe.plans.nutrition.trends import (
    country_yearly_change,
    yearly_trends_available,
    yearly_trends_strict,
)

__all__ = [
    "country_box_stats",
    "country_lowest_stunting",
    "country_sample_allocation",
    "country_yearly_change",
    "district_correlation_matrix",
    "district_inclusion_probabilities",
    "district_nearest_poorer_match",
    "district_sample_with_replacement",
    "district_sheet_ingest",
    "district_stratified_sample",
    "district_stunting_order",
    "district_systematic_sample",
    "district_unequal_probability_sample",
    "income_box_stats",
    "income_outlier_districts",
    "measure_correlation_matrix",
    "measure_density_curves",
    "measure_histograms",
    "measure_mean_sd",
    "measure_scatter_matrix",
    "nutrition_report",
    "sampling_design_comparison",
    "sampling_design_samples",
    "stunting_resampled_means",
    "stunting_sampling_distribution",
    "survey_approximate_quartiles",
    "survey_csv_ingest",
    "survey_csv_type_inference",
    "survey_delivery_merge",
    "survey_stratified_sample",
    "yearly_trends_available",
    "yearly_trends_strict",
]
