"""Predict a genre from a film's overview, using a naive Bayes model stored as a DataFrame."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwright.catalog.films import load_films
from reelwright.functions.columns import alias_columns
from reelwright.functions.lists import distinct_names
from reelwright.functions.text import words
from reelwright.models.returns import FIRST_TEST_YEAR
from reelwright.operators.skew import splittable_join
from reelwright.workspace import Staged

log = logging.getLogger(__name__)

# Dirichlet smoothing: pseudo-counts per genre, distributed by overall word frequency, to avoid zero probabilities.
_PRIOR_WORDS = 2_000


def suggest_genres(
    films: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Train on older films that have genres, and predict a genre for every other film with an overview.

    Logs accuracy on the labelled test films. A prediction is correct if it matches any of the film's genres.
    """
    array_columns = {
        "genres": distinct_names("genres"),
        "words": F.array_distinct(words("overview")),
    }
    texts = Staged(
        films.filter(F.isnotnull("overview")).select(
            "id", "release_year", *alias_columns(array_columns)
        )
    )
    has_genres = F.size("genres") > 0
    is_training = F.coalesce(
        has_genres & (F.col("release_year") < first_test_year), F.lit(False)
    )
    predictions = _classify(
        texts.rows.filter(~is_training), training=texts.rows.filter(is_training)
    )

    is_correct = F.array_contains("genres", F.col("predicted_genre"))
    results = predictions.select(
        "id",
        has_genres.alias("has_genres"),
        "predicted_genre",
        is_correct.alias("is_right"),
    )
    scored = Staged(
        results, tested=F.count_if("has_genres"), right=F.count_if("is_right")
    )
    texts.discard()
    total = scored.metrics["tested"]
    correct = scored.metrics["right"]
    log.info(
        "The suggestion is right for %d of %d test films (%.1f%%)",
        correct,
        total,
        100 * correct / max(total, 1),
    )
    return scored.rows.drop("is_right")


def _classify(texts: DataFrame, training: DataFrame) -> DataFrame:
    """Add ``predicted_genre`` to ``texts``: the most probable genre among those sharing a word with the text.

    A training film with multiple genres has its weight split evenly between them.
    """
    labelled = training.select(
        "words",
        (1 / F.size("genres")).alias("weight"),
        F.explode("genres").alias("genre"),
    )
    genre_stats = Staged(
        labelled.groupBy("genre").agg(
            F.expr("sum(weight) AS films"), F.expr("sum(weight * size(words)) AS words")
        ),
        all_words=F.greatest(F.sum("words"), F.lit(1)),
        commonest=F.min_by("genre", F.struct(-F.col("films"), "genre")),
    )
    # Log ratio of a word's smoothed count in a genre to its prior count.
    log_ratio = F.log1p(
        F.col("share") * (genre_stats.metrics["all_words"] / _PRIOR_WORDS)
    )
    candidates = (
        splittable_join(
            texts.select("id", F.explode("words").alias("word")),
            _word_shares(labelled),
            ["word"],
        )
        .groupBy("id", "genre")
        .agg(F.sum(log_ratio).alias("evidence"), F.sum("share").alias("shares"))
    )
    # Each word's shares sum to 1, so the sum over a text is its number of in-vocabulary words.
    known_word_count = F.sum("shares").over(Window.partitionBy("id"))
    neg_log_posterior = (
        known_word_count * F.log(F.col("words") + _PRIOR_WORDS)
        - F.log("films")
        - F.col("evidence")
    )
    scored = candidates.join(genre_stats.rows, "genre").withColumn(
        "surprise", neg_log_posterior
    )
    best_genres = scored.groupBy("id").agg(
        F.min_by("genre", F.struct("surprise", "genre")).alias("best")
    )
    prediction = F.coalesce("best", F.lit(genre_stats.metrics["commonest"]))
    return texts.join(best_genres, "id", "left").withColumn(
        "predicted_genre", prediction
    )


def _word_shares(labelled: DataFrame) -> DataFrame:
    """Return each observed (``word``, ``genre``) pair with the genre's ``share`` of the word's weighted count."""
    occurrences = labelled.select("genre", "weight", F.explode("words").alias("word"))
    counts = occurrences.groupBy("word", "genre").agg(F.sum("weight").alias("uses"))
    return counts.selectExpr(
        "word", "genre", "uses / sum(uses) OVER (PARTITION BY word) AS share"
    )


def genre_from_overview(
    spark: SparkSession, data_dir: str, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Predict a genre from the overview for unlabelled films, and for newer films as a test set."""
    return suggest_genres(
        load_films(spark, data_dir, "overview", "genres", "release_year"),
        first_test_year,
    )
