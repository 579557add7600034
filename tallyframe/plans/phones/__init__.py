"""Phone prices: linear classifiers that use ten features to predict whether a phone is above the lowest price range."""

from tallyframe.plans.phones.scoring import phone_batch_scoring, phone_confusion_metrics
from tallyframe.plans.phones.specifications import (
    phone_labelled_points,
    phone_line_audit,
)
from tallyframe.plans.phones.stored_models import phone_stored_model_scoring
from tallyframe.plans.phones.training import (
    phone_penalty_sweep,
    phone_price_logistic,
    phone_price_svm,
)

__all__ = [
    "phone_batch_scoring",
    "phone_confusion_metrics",
    "phone_labelled_points",
    "phone_line_audit",
    "phone_penalty_sweep",
    "phone_price_logistic",
    "phone_price_svm",
    "phone_stored_model_scoring",
]
