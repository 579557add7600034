"""House sales: predict above-median sale prices with a dense neural network and a cubic-kernel SVM."""

from tallyframe.plans.houses.classifiers import (
    house_network_accuracy_history,
    house_network_loss_history,
    house_price_kernel_svm,
    house_price_network,
)
from tallyframe.plans.houses.preparation import (
    house_approximate_neighbors,
    house_first_rows,
    house_holdout_split,
    house_min_max_scaling,
    house_table_profile,
)

__all__ = [
    "house_approximate_neighbors",
    "house_first_rows",
    "house_holdout_split",
    "house_min_max_scaling",
    "house_network_accuracy_history",
    "house_network_loss_history",
    "house_price_kernel_svm",
    "house_price_network",
    "house_table_profile",
]
