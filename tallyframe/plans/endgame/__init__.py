"""King-and-rook versus king chess endgames: how the triangle formed by the pieces changes as checkmate approaches.

Duplicate positions are counted separately. Squares and outcomes are matched exactly, without normalization.
"""

from tallyframe.plans.endgame.positions import (
    endgame_nearest_area_targets,
    endgame_outcome_order,
    endgame_target_agreement,
    endgame_target_scatter,
    endgame_triangle_features,
)
from tallyframe.plans.endgame.regressors import (
    endgame_family_leaderboard,
    endgame_forest_regression,
    endgame_neighbor_regression,
    endgame_polynomial_regression,
    endgame_position_prediction,
    endgame_regressor_comparison,
    endgame_repeated_holdout,
    endgame_svr_cubic,
    endgame_svr_gaussian,
    endgame_svr_linear,
    endgame_tree_regression,
)

__all__ = [
    "endgame_family_leaderboard",
    "endgame_forest_regression",
    "endgame_nearest_area_targets",
    "endgame_neighbor_regression",
    "endgame_outcome_order",
    "endgame_polynomial_regression",
    "endgame_position_prediction",
    "endgame_regressor_comparison",
    "endgame_repeated_holdout",
    "endgame_svr_cubic",
    "endgame_svr_gaussian",
    "endgame_svr_linear",
    "endgame_target_agreement",
    "endgame_target_scatter",
    "endgame_tree_regression",
    "endgame_triangle_features",
]
