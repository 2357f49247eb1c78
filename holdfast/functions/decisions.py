"""Thresholding of churn probabilities into predictions."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import rint, when

PROBABILITY_SCALE = 10_000


class Prediction(NamedTuple):
    """Probability rounded to four decimals, predicted class (0/1) and label; all null if the score is null."""

    probability: Column
    churn: Column
    label: Column


def apply_threshold(probability: Column, threshold: Column | float) -> Prediction:
    """Predict churn when the unrounded probability is at or above the threshold."""
    is_churn = probability >= threshold
    return Prediction(
        probability=rint(probability * PROBABILITY_SCALE) / PROBABILITY_SCALE,
        churn=is_churn.cast("int"),
        label=when(is_churn, "Churn").when(~is_churn, "No Churn"),
    )
