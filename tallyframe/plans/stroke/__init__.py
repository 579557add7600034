"""Stroke risk: associations with body mass index, glucose level, private employment and urban residence.

Records are not deduplicated, and categorical values are compared exactly, without normalisation.
"""

from tallyframe.plans.stroke.cleaning import stroke_clean_recode, stroke_sample_export
from tallyframe.plans.stroke.description import (
    bmi_glucose_correlation,
    bmi_glucose_scatter,
    stroke_five_number_summary,
    stroke_frequency_tables,
    stroke_glucose_roc_curve,
    stroke_marker_auc,
    stroke_outlier_records,
)
from tallyframe.plans.stroke.replication import stroke_study_replication
from tallyframe.plans.stroke.risk_model import (
    stroke_approximate_roc,
    stroke_coefficient_covariance,
    stroke_fitted_probabilities,
    stroke_joint_wald_tests,
    stroke_model_roc_curve,
    stroke_models_by_smoking_status,
    stroke_sample_model,
    stroke_score_log_loss,
    stroke_unadjusted_odds_ratios,
)
from tallyframe.plans.stroke.study import stroke_risk_study, stroke_sample_study

__all__ = [
    "bmi_glucose_correlation",
    "bmi_glucose_scatter",
    "stroke_approximate_roc",
    "stroke_clean_recode",
    "stroke_coefficient_covariance",
    "stroke_fitted_probabilities",
    "stroke_five_number_summary",
    "stroke_frequency_tables",
    "stroke_glucose_roc_curve",
    "stroke_joint_wald_tests",
    "stroke_marker_auc",
    "stroke_model_roc_curve",
    "stroke_models_by_smoking_status",
    "stroke_outlier_records",
    "stroke_risk_study",
    "stroke_sample_export",
    "stroke_sample_model",
    "stroke_sample_study",
    "stroke_score_log_loss",
    "stroke_study_replication",
    "stroke_unadjusted_odds_ratios",
]
