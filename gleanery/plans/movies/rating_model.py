"""Predict a film's rating from its release year, duration, vote count and genres."""

import logging

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.plans.movies import FILM_KEY
from gleanery.plans.scoring import ScoringResult
from gleanery.sources.scratch import materialize

_log = logging.getLogger(__name__)

_LOWEST_SCORE, _HIGHEST_SCORE = 0.0, 10.0

# Clip values to guard against scraping errors. A missing duration or vote count is imputed as 0, and an
# indicator feature lets the model compensate.
_NUMERIC_FEATURES = {
    "year": "double(greatest(least(release_year, 2100), 1880))",
    "length": "double(least(greatest(duration_in_min, 0), 400))",
    "lacks_length": "double(duration_in_min IS NULL)",
    "log_votes": "log1p(greatest(vote_count, 0))",
    "lacks_votes": "double(vote_count IS NULL)",
}


def with_features(films: DataFrame, num_genre_features: int = 256) -> DataFrame:
    """Add the ``features`` vector. Genres use feature hashing, so unseen genres need no vocabulary entry."""
    columns = {
        name: F.expr(feature_sql) for name, feature_sql in _NUMERIC_FEATURES.items()
    }
    prepared = films.withColumns(columns | {"genres": F.coalesce("genres", F.array())})
    hashed = HashingTF(
        inputCol="genres", outputCol="genre_flags", numFeatures=num_genre_features
    ).transform(prepared)
    return VectorAssembler(
        inputCols=[*_NUMERIC_FEATURES, "genre_flags"], outputCol="features"
    ).transform(hashed)


def predict_ratings(
    films: DataFrame, is_held_out: Column, model_path: str
) -> ScoringResult:
    """Fit a ridge regression on the rated films outside the holdout set, save it, and predict the remaining films.

    If the training set is empty, no model is fitted and every prediction is the midpoint of the rating scale.
    """
    films = films.withColumn("is_training", F.isnotnull("score") & ~is_held_out)
    films = with_features(materialize(films, "films"))
    train_df = films.filter("is_training")
    inference_df = films.filter("NOT is_training")
    mean_score = train_df.agg(F.avg("score")).first()[0]
    if mean_score is None:
        mean_score = (_LOWEST_SCORE + _HIGHEST_SCORE) / 2
        inference_df = inference_df.withColumn("prediction", F.lit(mean_score))
    else:
        labeled_df = train_df.withColumn("label", F.expr(_clamp_score("score")))
        LinearRegression(regParam=0.01).fit(labeled_df).save(model_path)
        inference_df = LinearRegressionModel.load(model_path).transform(inference_df)
    # Round to six decimals to mask run-to-run floating-point differences from summing across partitions.
    predictions = inference_df.selectExpr(
        *FILM_KEY,
        "score",
        f"{_clamp_score('bround(prediction, 6)')} AS predicted_score",
    )
    metrics_df = predictions.selectExpr(
        "sqrt(avg(pow(predicted_score - score, 2))) AS rmse",
        f"sqrt(avg(pow({mean_score!r}D - score, 2))) AS mean_rmse",
    )
    metrics = metrics_df.first().asDict()
    _log.info("Held-out error of the rating: %s", metrics)
    return ScoringResult(predictions, metrics)


def _clamp_score(score_sql: str) -> str:
    return f"greatest(least({score_sql}, {_HIGHEST_SCORE}), {_LOWEST_SCORE})"
