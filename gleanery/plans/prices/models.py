"""Models trained on the five cleaned price features.

Floating-point sums across partitions vary slightly between runs, so predictions are rounded to a fixed
number of decimal places to keep the output deterministic.
"""

import logging
import math
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.plans.prices import FEATURES
from gleanery.plans.prices.series import SYMBOL_DATE_WINDOW
from gleanery.plans.scoring import ScoringResult
from gleanery.sources.files import overwrite_parquet
from gleanery.sources.scratch import materialize

_log = logging.getLogger(__name__)

# Model features: daily percent change, relative range, position of the close within the range, and log volume.
# They are normalised to be comparable across price levels and clipped to limit outliers from scraping errors.
_FEATURES_EXPR = """array(
    greatest(least(percent_change, 50), -50),
    greatest(least((high_price - low_price) / close_price, 0.5), 0),
    greatest(least(coalesce(try_divide(close_price - low_price, high_price - low_price), 0.5), 1), 0),
    log1p(greatest(least(volume, 1e12), 0))
)"""

_SYMBOLS_PER_TASK = 1_000_000


def split_train_test(prices_df: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Add ``next_close`` and split daily prices into training and test sets.

    To prevent leakage, no training row uses data from ``cutoff`` or later.
    """
    examples_df = prices_df.selectExpr(
        "*",
        f"lead(close_price) OVER ({SYMBOL_DATE_WINDOW}) AS next_close",
        f"lead(trade_date) OVER ({SYMBOL_DATE_WINDOW}) < DATE'{cutoff.isoformat()}' AS is_training",
    ).dropna(subset=[*FEATURES, "next_close"])
    columns = [
        "symbol",
        "trade_date",
        "close_price",
        "next_close",
        "is_training",
        f"{_FEATURES_EXPR} AS signals",
    ]
    features_df = materialize(examples_df.selectExpr(*columns), "examples").withColumn(
        "features", array_to_vector("signals")
    )
    return features_df.filter("is_training"), features_df.filter("NOT is_training")


def forecast_next_close(
    prices_df: DataFrame, cutoff: date, model_path: str
) -> ScoringResult:
    """Fit a linear regression for the next-day return, save the model and score the test set.

    If the training set is empty, no model is fitted and the forecast falls back to no change.
    """
    train_df, test_df = split_train_test(prices_df, cutoff)
    if train_df.isEmpty():
        test_df = test_df.withColumn("prediction", F.lit(0.0))
    else:
        labelled_df = train_df.withColumn(
            "label", F.expr("least(next_close / close_price - 1, 1)")
        )
        LinearRegression(regParam=1e-9).fit(labelled_df).save(model_path)
        test_df = LinearRegressionModel.load(model_path).transform(test_df)
    predicted_close = (
        "close_price * greatest(1 + bround(prediction, 8), 0.01) AS predicted_close"
    )
    predictions_df = test_df.selectExpr(
        "symbol", "trade_date", "close_price", "next_close", predicted_close
    )
    rmse_df = predictions_df.selectExpr(
        "sqrt(avg(pow((predicted_close - next_close) / close_price, 2))) AS relative_rmse",
        "sqrt(avg(pow((close_price - next_close) / close_price, 2))) AS no_change_relative_rmse",
    )
    metrics = rmse_df.first().asDict()
    _log.info("Held-out error of the next close: %s", metrics)
    return ScoringResult(predictions_df, metrics)


def predict_direction(
    prices_df: DataFrame, cutoff: date, model_path: str
) -> ScoringResult:
    """Fit a logistic regression for the probability of a higher next close, save it and score the test set.

    If the training set does not contain both classes, no model is fitted and the probability defaults to 0.5.
    """
    label_cols = {
        "went_up": F.expr("next_close > close_price"),
        "label": F.expr("double(next_close > close_price)"),
    }
    train_df, test_df = (
        split_df.withColumns(label_cols)
        for split_df in split_train_test(prices_df, cutoff)
    )
    if train_df.selectExpr("min(label) < max(label)").first()[0]:
        LogisticRegression(regParam=1e-6, tol=1e-4).fit(train_df).save(model_path)
        scored_df = LogisticRegressionModel.load(model_path).transform(test_df)
        scored_df = scored_df.withColumn(
            "p_up", F.bround(vector_to_array("probability")[1], 6)
        )
    else:
        scored_df = test_df.withColumn("p_up", F.lit(0.5))
    metrics = {
        "area_under_roc": BinaryClassificationEvaluator(
            rawPredictionCol="p_up"
        ).evaluate(scored_df)
    }
    _log.info("Held-out quality of the direction: %s", metrics)
    return ScoringResult(
        scored_df.select("symbol", "trade_date", "went_up", "p_up"), metrics
    )


def compute_trading_styles(prices_df: DataFrame, min_days: int = 10) -> DataFrame:
    """Compute the mean absolute percent change and mean log volume per symbol.

    ``prices_df`` must include ``percent_change`` and ``volume``.
    """
    styles_df = (
        prices_df.filter("percent_change IS NOT NULL AND volume > 0")
        .groupBy("symbol")
        .agg(
            F.expr("avg(abs(percent_change)) AS mean_move"),
            F.expr("avg(ln(volume)) AS mean_log_volume"),
            F.expr("count(*) AS n_days"),
        )
    )
    return styles_df.filter(F.col("n_days") >= min_days).drop("n_days")


def cluster_styles(
    styles_df: DataFrame,
    centroids_path: str,
    n_clusters: int = 4,
    max_attempts: int = 5,
) -> DataFrame:
    """Add ``cluster_no`` using k-means on the standardised features, and write the centroids and cluster sizes.

    K-means can converge to a poor local optimum, so it is rerun with a new seed while more than 20% of the
    variance is unexplained, for at most ``max_attempts`` runs in total.
    """
    styles_df = materialize(styles_df, "styles")
    feature_cols = styles_df.columns[1:]
    stat_exprs = (
        f"(avg({name}) AS mean, stddev_pop({name}) AS deviation) AS {name}"
        for name in feature_cols
    )
    stats = styles_df.selectExpr("count(*) AS n_symbols", *stat_exprs).first()
    z_scores = [
        F.bround((F.col(name) - stats[name].mean) / stats[name].deviation, 6)
        for name in feature_cols
        if stats[name].deviation
    ]
    if not z_scores:
        clustered_df = styles_df.withColumn("cluster_no", F.lit(0))
    else:
        # K-means initialisation samples by partition and row order, so make both depend only on the data.
        n_partitions = max(4, math.ceil(stats.n_symbols / _SYMBOLS_PER_TASK))
        features_df = styles_df.withColumn(
            "features", array_to_vector(F.array(*z_scores))
        )
        partitioned_df = features_df.repartition(
            n_partitions, "symbol"
        ).sortWithinPartitions("symbol")
        models = []
        for seed in range(max_attempts):
            models.append(
                KMeans(k=n_clusters, seed=seed, predictionCol="cluster_no").fit(
                    partitioned_df
                )
            )
            if models[-1].summary.trainingCost <= 0.2 * len(z_scores) * stats.n_symbols:
                break
        clustered_df = (
            min(models, key=lambda model: model.summary.trainingCost)
            .transform(features_df)
            .drop("features")
        )
    centroid_exprs = (F.avg(name).alias(name) for name in feature_cols)
    overwrite_parquet(
        clustered_df.groupBy("cluster_no").agg(
            *centroid_exprs, F.expr("count(*) AS n_symbols")
        ),
        centroids_path,
    )
    return clustered_df
