"""Arthritis prediction from telephone health interviews, using four feature selectors and six classifiers."""

from tallyframe.plans.arthritis.classifiers import (
    arthritis_decision_tree,
    arthritis_mixed_naive_bayes,
    arthritis_naive_bayes,
    arthritis_nearest_neighbors,
    arthritis_neural_network,
    arthritis_one_rule_classifier,
    arthritis_random_forest,
)
from tallyframe.plans.arthritis.cross_validation import arthritis_cross_validation
from tallyframe.plans.arthritis.grid import arthritis_selector_classifier_grid
from tallyframe.plans.arthritis.selectors import (
    arthritis_correlation_ranking,
    arthritis_gain_ratio_ranking,
    arthritis_one_rule_ranking,
    arthritis_subset_selection,
)

__all__ = [
    "arthritis_correlation_ranking",
    "arthritis_cross_validation",
    "arthritis_decision_tree",
    "arthritis_gain_ratio_ranking",
    "arthritis_mixed_naive_bayes",
    "arthritis_naive_bayes",
    "arthritis_nearest_neighbors",
    "arthritis_neural_network",
    "arthritis_one_rule_classifier",
    "arthritis_one_rule_ranking",
    "arthritis_random_forest",
    "arthritis_selector_classifier_grid",
    "arthritis_subset_selection",
]
