"""Result type for model scoring jobs."""

from typing import NamedTuple

from pyspark.sql import DataFrame


class ScoringResult(NamedTuple):
    """A model's predictions on held-out data and their evaluation metrics."""

    predictions: DataFrame
    metrics: dict[str, float | None]
