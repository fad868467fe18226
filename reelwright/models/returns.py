"""Predict a film's revenue from features available before its release.

A ridge regression on log(revenue / budget) is trained on older films. Every genre, language, studio,
collection and person is target-encoded, with the encodings stored in a DataFrame. Each entity type contributes
one feature, the mean of the film's encodings, so no value is dropped regardless of cardinality.
"""

import logging
import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.catalog.films import load_films
from reelwright.functions.lists import distinct_names
from reelwright.functions.numbers import ROI_MIN_BUDGET_MUSD
from reelwright.models.trend import has_plausible_money
from reelwright.operators.skew import splittable_join
from reelwright.reports.franchises import is_franchise
from reelwright.workspace import Staged, materialize

log = logging.getLogger(__name__)

FIRST_TEST_YEAR = 2012
HIT_MULTIPLE = 2
DECISIVE_MULTIPLE = 20.0
INPUT_COLUMNS = (
    *(
        "release_year",
        "budget_musd",
        "revenue_musd",
        "runtime",
        "genres",
        "original_language",
    ),
    *(
        "belongs_to_collection",
        "collection_id",
        "company_ids",
        "director_ids",
        "actor_ids",
    ),
)

# Prior strength, as a pseudo-count of average films, that shrinks every weight and target encoding toward zero.
_PRIOR_FILMS = 10


@dataclass(frozen=True)
class Forecast:
    """Predictions for the test ``films``, and the model's training RMSE (``error``).

    Each film has a predicted log return (``expected``) and a ``baseline`` from a budget-only regression.
    """

    films: DataFrame
    error: float


def forecast_returns(
    films: DataFrame, log_return: Column, first_test_year: int
) -> Forecast:
    """Fit ``log_return`` on films released before ``first_test_year``, and predict it for the rest."""
    label = F.when(F.col("release_year") < first_test_year, log_return)
    dataset = Staged(
        films.dropna(subset="release_year").withColumns(
            {"known": label, "log_budget": F.log("budget_musd")}
        ),
        examples=F.count("known"),
        mean=F.avg("known"),
        slope=F.coalesce(F.regr_slope("known", "log_budget"), F.lit(0.0)),
        intercept=F.coalesce(
            F.regr_intercept("known", "log_budget"), F.avg("known"), F.lit(0.0)
        ),
    )
    if dataset.metrics["examples"]:
        features = materialize(_with_features(dataset.rows, dataset.metrics["mean"]))
        dataset.discard()
        prediction, rmse = _fit_ridge(features.filter(F.isnotnull("known")))
        predictions = features.filter(F.isnull("known")).withColumn(
            "expected", prediction
        )
    else:
        log.warning("No films to learn from: every film is expected to earn its budget")
        predictions = dataset.rows.withColumn("expected", F.lit(0.0))
        rmse = 1.0
    baseline = dataset.metrics["intercept"] + dataset.metrics["slope"] * F.col(
        "log_budget"
    )
    return Forecast(predictions.withColumn("baseline", baseline), rmse)


def _fit_ridge(training: DataFrame) -> tuple[Column, float]:
    """Fit a ridge regression of ``known`` on ``features``, and return the prediction column and training RMSE.

    The Gram matrix is computed in one pass. The weights have a closed-form solution, even with constant features.
    """
    values = training.select(
        F.concat(F.array(F.lit(1.0)), "features", F.array("known")).alias("values")
    )
    pairs = values.select(
        F.posexplode("values").alias("row", "x"),
        F.posexplode("values").alias("column", "y"),
    )
    sums = sorted(pairs.groupBy("row", "column").agg(F.expr("sum(x * y)")).collect())
    gram = np.array([total for *_, total in sums]).reshape(math.isqrt(len(sums)), -1)
    penalty = np.diag([0, *[_PRIOR_FILMS] * (len(gram) - 2)])
    intercept, *weights = np.linalg.solve(
        gram[:-1, :-1] + penalty, gram[:-1, -1]
    ).tolist()
    residual_coefs = np.array([intercept, *weights, -1])
    prediction = sum(
        (F.col("features")[index] * weight for index, weight in enumerate(weights)),
        F.lit(intercept),
    )
    return prediction, math.sqrt(
        max(residual_coefs @ gram @ residual_coefs, 0) / gram[0, 0]
    )


def _with_features(films: DataFrame, mean_return: float) -> DataFrame:
    target_encodings = _compute_participant_history(films, mean_return)
    log_hours = F.log(F.col("runtime") / 60)
    features = F.array(
        "log_budget",
        is_franchise().cast("double"),
        F.log1p(F.size("actor_ids")),
        log_hours.isNull().cast("double"),
        *(
            F.coalesce(value, F.lit(0.0))
            for value in (log_hours, *target_encodings.drop("id").columns)
        ),
    )
    passthrough_columns = ("id", "budget_musd", "revenue_musd", "log_budget", "known")
    return films.join(target_encodings, "id", "left").select(
        *passthrough_columns, features.alias("features")
    )


def _compute_participant_history(films: DataFrame, mean_return: float) -> DataFrame:
    """Compute the mean leave-one-out target encoding (smoothed excess return) per film and participant type."""
    id_columns = {
        "genre_record": F.transform(
            distinct_names("genres"), lambda genre: F.xxhash64(genre)
        ),
        "language_record": F.array(F.xxhash64("original_language")),
        "collection_record": F.array("collection_id"),
        "studio_record": F.col("company_ids").cast("array<long>"),
        "director_record": F.col("director_ids"),
        "cast_record": F.col("actor_ids"),
    }
    ids_by_kind = F.posexplode(F.array(*id_columns.values())).alias("kind", "ids")
    participants = (
        films.select("id", (F.col("known") - mean_return).alias("edge"), ids_by_kind)
        .select("id", "edge", "kind", F.explode("ids").alias("participant"))
        .dropna(subset="participant")
    )
    totals = participants.groupBy("kind", "participant").agg(
        F.sum("edge").alias("total"), F.count("edge").alias("films")
    )
    # Exclude each training film's own label to prevent target leakage.
    other_sum = F.coalesce("total", F.lit(0)) - F.coalesce("edge", F.lit(0))
    other_count = F.col("films") - F.isnotnull("edge").cast("int")
    encoding = other_sum / (other_count + _PRIOR_FILMS)
    means = [
        F.avg(F.when(F.col("kind") == index, encoding)).alias(name)
        for index, name in enumerate(id_columns)
    ]
    return (
        splittable_join(participants, totals, ["kind", "participant"])
        .groupBy("id")
        .agg(*means)
    )


def _test_rmse(prediction_col: str) -> Column:
    return F.coalesce(
        F.sqrt(F.avg((F.col(prediction_col) - F.col("log_revenue")) ** 2)),
        F.lit(math.nan),
    )


def predict_revenues(
    films: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Return actual and predicted ln(revenue) for test films. Logs the RMSE of the model and a budget-only baseline."""
    log_budget = F.log("budget_musd")
    log_revenue = F.log("revenue_musd")
    forecast = forecast_returns(
        films.filter(has_plausible_money()), log_revenue - log_budget, first_test_year
    )
    predictions = forecast.films.select(
        "id",
        log_revenue.alias("log_revenue"),
        (log_budget + F.col("expected")).alias("predicted_log_revenue"),
        (log_budget + F.col("baseline")).alias("baseline"),
    )
    scored = Staged(
        predictions,
        model=_test_rmse("predicted_log_revenue"),
        baseline=_test_rmse("baseline"),
    )
    log.info(
        "Root mean squared error on %(films)d test films: %(model).4f for the model, %(baseline).4f for the baseline",
        {"films": scored.count, **scored.metrics},
    )
    return scored.rows.drop("baseline")


def predict_hits(
    films: DataFrame,
    first_test_year: int = FIRST_TEST_YEAR,
    decisive_multiple: float = DECISIVE_MULTIPLE,
) -> DataFrame:
    """Predict each test film's probability of earning at least ``HIT_MULTIPLE`` times its budget. Logs the ROC AUC.

    The model is fitted to the log return, which is more informative than a binary label. The probability of
    exceeding the hit threshold assumes logistically distributed errors. The revenue-to-budget ratio is clipped
    to the range [1 / ``decisive_multiple``, ``decisive_multiple``] for training.
    """
    multiple = F.col("revenue_musd") / F.col("budget_musd")
    log_return = F.log(
        F.least(
            F.greatest(multiple, F.lit(1 / decisive_multiple)), F.lit(decisive_multiple)
        )
    )
    eligible_films = films.filter(
        (F.col("budget_musd") >= ROI_MIN_BUDGET_MUSD) & F.isnotnull("revenue_musd")
    )
    forecast = forecast_returns(eligible_films, log_return, first_test_year)
    scale = max(forecast.error, 0.1) * math.sqrt(3) / math.pi
    predictions = forecast.films.select(
        "id",
        (F.col("revenue_musd") >= HIT_MULTIPLE * F.col("budget_musd")).alias("is_hit"),
        (1 / (1 + F.exp((math.log(HIT_MULTIPLE) - F.col("expected")) / scale))).alias(
            "hit_probability"
        ),
    )
    scored = Staged(predictions, hits=F.count_if("is_hit"))
    if 0 < scored.metrics["hits"] < scored.count:
        labelled = scored.rows.withColumn("label", F.col("is_hit").cast("double"))
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="hit_probability"
        ).evaluate(labelled)
        log.info("Area under the ROC curve on %d test films: %.3f", scored.count, auc)
    else:
        log.warning(
            "The ranking can't be judged: %d of %d test films are hits",
            scored.metrics["hits"],
            scored.count,
        )
    return scored.rows


def revenue_forecast(
    spark: SparkSession, data_dir: str, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Predict newer films' revenue from pre-release features, using a model trained on older films."""
    return predict_revenues(
        load_films(spark, data_dir, *INPUT_COLUMNS), first_test_year
    )


def hit_prediction(
    spark: SparkSession,
    data_dir: str,
    first_test_year: int = FIRST_TEST_YEAR,
    decisive_multiple: float = DECISIVE_MULTIPLE,
) -> DataFrame:
    """Train on older films to estimate each newer film's probability of earning at least twice its budget."""
    return predict_hits(
        load_films(spark, data_dir, *INPUT_COLUMNS), first_test_year, decisive_multiple
    )
