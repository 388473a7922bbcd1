"""Test the models against simple baselines on holdout data and check that they are deterministic."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gleanery.plans.movies import films, rating_model
from gleanery.plans.movies import queries as movies
from gleanery.plans.movies import sql as movies_sql
from gleanery.plans.prices import FEATURES, models
from gleanery.plans.prices import queries as prices
from gleanery.plans.prices import sql as prices_sql
from gleanery.plans.prices.series import build_daily_prices
from gleanery.sources.tables import MOVIES, PRICE_ROWS
from tests.support.awkward import make_timestamp, make_price_fields
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
)
from tests.support.datasets import Dataset

HOLDOUT_SQL = f"({prices_sql.NEXT_CLOSE_EXAMPLES}) WHERE NOT is_training"
MODELS = [
    prices.next_close_forecast,
    prices.price_direction_model,
    prices.symbol_clusters,
    movies.movie_rating_model,
]


def rms(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def area_under_roc(scores: pd.Series, is_positive: pd.Series) -> float:
    n_positive = is_positive.sum()
    return (scores.rank()[is_positive].mean() - (n_positive + 1) / 2) / (
        len(scores) - n_positive
    )


def test_next_close_rmse_is_comparable_to_linear_baseline(spark, data):
    forecast_df = prices.next_close_forecast(spark, data.path)
    assert_matches_sql(
        forecast_df.drop("predicted_close"),
        data,
        f"SELECT symbol, trade_date, close_price, next_close FROM {HOLDOUT_SQL}",
    )
    scored = forecast_df.toPandas()
    examples = data.sql(prices_sql.NEXT_CLOSE_EXAMPLES).df()
    assert scored.predicted_close.between(0, np.inf, inclusive="neither").all()
    if len(scored) >= 500:
        returns = examples.next_close / examples.close_price
        train_mask = examples.is_training
        coefficients = np.polyfit(
            examples.percent_change[train_mask], returns[train_mask], 1
        )
        baseline_rmse = rms(
            np.polyval(coefficients, examples.percent_change[~train_mask])
            - returns[~train_mask]
        )
        assert (
            rms((scored.predicted_close - scored.next_close) / scored.close_price)
            <= 1.03 * baseline_rmse
        )


def test_direction_auc_is_comparable_to_percent_change_baseline(spark, data):
    predictions_df = prices.price_direction_model(spark, data.path)
    labels_sql = f"SELECT symbol, trade_date, next_close > close_price AS went_up FROM {HOLDOUT_SQL}"
    assert_matches_sql(predictions_df.drop("p_up"), data, labels_sql)
    scored = predictions_df.toPandas()
    holdout = data.sql(f"SELECT * FROM {HOLDOUT_SQL}").df()
    assert scored.p_up.between(0, 1).all()
    if len(scored) >= 500:
        baseline_auc = area_under_roc(
            holdout.percent_change, holdout.next_close > holdout.close_price
        )
        assert area_under_roc(scored.p_up, scored.went_up) >= baseline_auc - 0.03


def test_models_predict_no_change_without_training_data(spark, awkward, tmp_path):
    daily_prices_df = build_daily_prices(
        PRICE_ROWS.load(spark, awkward.path), *FEATURES
    )
    cutoff = date(1990, 1, 1)
    forecast_df = models.forecast_next_close(
        daily_prices_df, cutoff, str(tmp_path / "close")
    ).predictions
    assert collect_sorted_rows(
        forecast_df.selectExpr("predicted_close = close_price").distinct()
    ) == [(True,)]
    direction_df = models.predict_direction(
        daily_prices_df, cutoff, str(tmp_path / "direction")
    ).predictions
    assert collect_sorted_rows(direction_df.select("p_up").distinct()) == [(0.5,)]


def test_reported_metrics_match_predictions(spark, sample, tmp_path):
    daily_prices_df = build_daily_prices(PRICE_ROWS.load(spark, sample.path), *FEATURES)
    cutoff = date(2024, 1, 1)
    predictions_df, metrics = models.forecast_next_close(
        daily_prices_df, cutoff, str(tmp_path / "close")
    )
    scored = predictions_df.toPandas()
    errors = [
        rms((predicted - scored.next_close) / scored.close_price)
        for predicted in (scored.predicted_close, scored.close_price)
    ]
    assert [
        metrics["relative_rmse"],
        metrics["no_change_relative_rmse"],
    ] == pytest.approx(errors)

    predictions_df, metrics = models.predict_direction(
        daily_prices_df, cutoff, str(tmp_path / "direction")
    )
    scored = predictions_df.toPandas()
    assert metrics["area_under_roc"] == pytest.approx(
        area_under_roc(scored.p_up, scored.went_up), abs=0.001
    )

    latest_films_df = films.get_latest_films(MOVIES.load(spark, sample.path))
    predictions_df, metrics = rating_model.predict_ratings(
        latest_films_df, F.expr("release_year % 5 = 0"), str(tmp_path / "rating")
    )
    scored = predictions_df.toPandas().dropna()
    assert metrics["rmse"] == pytest.approx(rms(scored.predicted_score - scored.score))
    assert metrics["rmse"] < metrics["mean_rmse"]


def test_stored_centroids_equal_cluster_means(spark, tmp_path):
    points = [
        ("a", 1.0, 1.0),
        ("b", 1.0, 2.0),
        ("c", 9.0, 20.0),
        ("d", 10.0, 20.0),
        ("e", 11.0, 23.0),
    ]
    features_df = spark.createDataFrame(
        points, "symbol string, mean_move double, mean_log_volume double"
    )
    models.cluster_styles(features_df, str(tmp_path), n_clusters=2)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)).drop("cluster_no"),
        [(1.0, 1.5, 2), (10.0, 21.0, 3)],
    )


def test_clusters_explain_most_variance(spark, data):
    clustered_df = prices.symbol_clusters(spark, data.path)
    assert_matches_sql(clustered_df.drop("cluster_no"), data, prices_sql.TRADING_STYLES)
    assignments = clustered_df.toPandas()
    assert set(assignments.cluster_no) <= {0, 1, 2, 3}
    if len(assignments) >= 50:
        scaled_features = assignments[["mean_move", "mean_log_volume"]].apply(
            lambda x: (x - x.mean()) / x.std()
        )
        residuals = scaled_features - scaled_features.groupby(
            assignments.cluster_no
        ).transform("mean")
        assert assignments.cluster_no.nunique() == 4
        assert (residuals**2).sum().sum() <= 0.3 * (scaled_features**2).sum().sum()


def test_rating_model_outperforms_mean_baseline(spark, data):
    predictions_df = movies.movie_rating_model(spark, data.path)
    films_sql = (
        f"SELECT movie_name, release_year, score FROM ({movies_sql.LATEST_FILMS})"
    )
    assert_matches_sql(
        predictions_df.drop("predicted_score"),
        data,
        f"{films_sql} WHERE score IS NULL OR release_year % 5 = 0",
    )
    scored = predictions_df.toPandas()
    assert scored.predicted_score.between(0, 10).all()
    scored = scored.dropna()
    if len(scored) >= 80:
        mean_score = (
            data.sql(f"{films_sql} WHERE release_year % 5 <> 0").df().score.mean()
        )
        assert rms(scored.predicted_score - scored.score) <= 0.8 * rms(
            mean_score - scored.score
        )


@pytest.mark.parametrize("query", MODELS)
def test_models_handle_minimal_training_data(spark, tmp_path, query):
    flat_prices = [make_price_fields(f"2024-01-{day}") for day in range(13, 24)]
    rising_prices = [
        make_price_fields(f"2024-01-{day}", str(day), volume="5")
        for day in range(13, 24)
    ]
    price_rows = [("A", *fields) for fields in flat_prices] + [
        ("B", *fields) for fields in rising_prices
    ]
    movie_rows = [
        (year, 1, "top", make_timestamp(), 1, "Film", year, None, None, "7", None)
        for year in (2000, 2001)
    ]
    data = Dataset.of(
        tmp_path,
        {
            PRICE_ROWS: [(row_id, *row) for row_id, row in enumerate(price_rows)],
            MOVIES: movie_rows,
        },
    )
    predictions = [row[-1] for row in query(spark, data.path).collect()]
    assert predictions and np.isfinite(predictions).all()


@pytest.mark.parametrize("query", MODELS)
def test_predictions_are_deterministic(spark, sample, query):
    assert collect_sorted_rows(query(spark, sample.path)) == collect_sorted_rows(
        query(spark, sample.path)
    )
