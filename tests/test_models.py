import logging
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelwright.catalog.films import load_films
from reelwright.models.genre_text import genre_from_overview
from reelwright.models.rating_effects import people_rating_effects, rating_effects
from reelwright.models.returns import (
    INPUT_COLUMNS,
    hit_prediction,
    predict_revenues,
    revenue_forecast,
)
from reelwright.models.segments import film_segments
from reelwright.operators.skew import TASK_ROWS_SETTING
from tests.support import (
    credits,
    film_rows,
    movie,
    names,
    sample_dir,
    settings,
    table,
    collect_sorted_tuples,
    watching_jobs,
    write_tables,
)

OLD = {"release_date": "2011-12-31"}
NEW = {"release_date": "2012-01-01"}


@pytest.fixture(scope="module")
def large_dir() -> str:
    return sample_dir("sf0.1")


@pytest.fixture(scope="module")
def films(large_dir) -> list[dict]:
    return film_rows(large_dir)


@pytest.fixture(autouse=True)
def reports_logged(caplog):
    caplog.set_level(logging.INFO, "reelwright")


def filter_plausible_money(films: list[dict]) -> list[dict]:
    return [
        film
        for film in films
        if min(film["budget_musd"] or 0, film["revenue_musd"] or 0) >= 0.01
    ]


def log_values(films: list[dict], column: str) -> np.ndarray:
    return np.log([film[column] for film in films])


def test_forecast_beats_budget_only_linear_baseline(spark, large_dir, films, caplog):
    dated_films = [
        film for film in filter_plausible_money(films) if film["release_year"]
    ]
    train_films, test_films = (
        [film for film in dated_films if (film["release_year"] < 2012) == is_train]
        for is_train in (True, False)
    )
    baseline_coeffs = np.polyfit(
        log_values(train_films, "budget_musd"),
        log_values(train_films, "revenue_musd"),
        1,
    )
    predictions = dict(
        collect_sorted_tuples(
            revenue_forecast(spark, large_dir), "id", "predicted_log_revenue"
        )
    )
    assert set(predictions) == {film["id"] for film in test_films}

    forecasts = [predictions[film["id"]] for film in test_films], np.polyval(
        baseline_coeffs, log_values(test_films, "budget_musd")
    )
    model_rmse, baseline_rmse = (
        np.sqrt(np.mean((forecast - log_values(test_films, "revenue_musd")) ** 2))
        for forecast in forecasts
    )
    assert model_rmse <= 0.9 * baseline_rmse
    assert (
        f"{model_rmse:.4f} for the model, {baseline_rmse:.4f} for the baseline"
        in caplog.text
    )


def test_forecast_does_not_leak_test_set_revenue(spark):
    films_df = load_films(spark, sample_dir("sf0.01"), *INPUT_COLUMNS)
    perturbed_df = films_df.withColumn(
        "revenue_musd",
        F.expr("if(release_year >= 2012 AND revenue_musd >= 0.01, 1, revenue_musd)"),
    )
    before, after = (
        dict(collect_sorted_tuples(predict_revenues(df), "id", "predicted_log_revenue"))
        for df in (films_df, perturbed_df)
    )
    assert after == pytest.approx(before)


def test_hit_prediction_uses_director_history(spark, tmp_path):
    rng = Random(4)

    def make_film(film_id: int, director_id: int, **date_fields) -> dict:
        revenue = int(2e7 * rng.uniform(0.8, 1.2) * (6 if director_id % 2 else 0.5))
        return movie(
            film_id,
            film_id,
            budget=2e7,
            revenue=revenue,
            credits=credits(directors=[director_id]),
            **date_fields,
        )

    rows = [make_film(n, n % 10, **OLD) for n in range(200)] + [
        make_film(200 + n, n, **NEW) for n in range(10)
    ]
    predictions = hit_prediction(spark, write_tables(tmp_path, movies=rows)).collect()
    assert sorted(row.id for row in predictions if row.hit_probability > 0.5) == [
        201,
        203,
        205,
        207,
        209,
    ]


def test_hit_prediction_meets_auc_threshold(spark, large_dir, films, caplog):
    test_films = [
        f for f in films if (f["release_year"] or 0) >= 2012 and f["roi"] is not None
    ]
    predictions = hit_prediction(spark, large_dir).collect()
    assert {row.id: row.is_hit for row in predictions} == {
        f["id"]: f["revenue_musd"] >= 2 * f["budget_musd"] for f in test_films
    }
    positive_scores, negative_scores = (
        np.array([row.hit_probability for row in predictions if row.is_hit == label])
        for label in (True, False)
    )
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.7
    assert "Area under the ROC curve" in caplog.text


def test_genre_classifier_beats_majority_class_baseline(
    spark, large_dir, films, caplog
):
    films_with_overview = [film for film in films if film["overview"] is not None]
    train_films = {
        film["id"]: film
        for film in films_with_overview
        if film["genre_set"] and (film["release_year"] or 9999) < 2012
    }
    inference_films = [
        film for film in films_with_overview if film["id"] not in train_films
    ]
    predictions = {
        row.id: row for row in genre_from_overview(spark, large_dir).collect()
    }
    assert {film_id: row.has_genres for film_id, row in predictions.items()} == {
        film["id"]: bool(film["genre_set"]) for film in inference_films
    }

    genre_counts = Counter(
        genre for film in train_films.values() for genre in film["genre_set"]
    )
    test_films = [film for film in inference_films if film["genre_set"]]
    model_correct = sum(
        predictions[film["id"]].predicted_genre in film["genre_set"]
        for film in test_films
    )
    baseline_correct = sum(
        genre_counts.most_common(1)[0][0] in film["genre_set"] for film in test_films
    )
    assert {row.predicted_genre for row in predictions.values()} <= set(genre_counts)
    assert model_correct - baseline_correct >= 0.4 * len(test_films)
    assert f"right for {model_correct} of {len(test_films)}" in caplog.text


def test_genre_classifier_handles_high_cardinality_labels(spark, tmp_path):
    def make_film(film_id: int, **date_fields) -> dict:
        return movie(
            film_id,
            film_id,
            overview=f"a tale of {'x' * (1 + film_id % 200)}",
            genres=names(f"Genre {film_id % 200}"),
            **date_fields,
        )

    rows = [make_film(n, **OLD) for n in range(1000)] + [
        make_film(n, **NEW) for n in range(1000, 1200)
    ]
    predictions_df = genre_from_overview(spark, write_tables(tmp_path, movies=rows))
    assert collect_sorted_tuples(predictions_df, "id", "predicted_genre") == [
        (n, f"Genre {n % 200}") for n in range(1000, 1200)
    ]


def test_forecast_learns_rare_language_effect_at_high_cardinality(spark, tmp_path):
    def make_film(film_id: int, language: int, **date_fields) -> dict:
        revenue = 2e7 * (8 if language == 99 else 1 + language % 3)
        return movie(
            film_id,
            film_id,
            budget=2e7,
            revenue=revenue,
            original_language=f"l{language}",
            **date_fields,
        )

    rows = [make_film(n, n % 99, **OLD) for n in range(1980)] + [
        make_film(2000 + n, 99, **OLD) for n in range(10)
    ]
    rows += [make_film(3000 + language, language, **NEW) for language in (0, 1, 2, 99)]
    forecast = collect_sorted_tuples(
        revenue_forecast(spark, write_tables(tmp_path, movies=rows))
    )
    assert [predicted for _, _, predicted in forecast] == pytest.approx(
        [actual for _, actual, _ in forecast], abs=0.5
    )


def test_genre_classifier_does_not_truncate_long_overviews(spark, tmp_path):
    rows = [
        *(
            movie(n, n, overview="a quiet family", genres=names("Drama"), **OLD)
            for n in range(60)
        ),
        *(
            movie(n, n, overview="a laser rocket", genres=names(" Space "), **OLD)
            for n in range(60, 119)
        ),
        movie(200, 200, overview="unseen " * 10_000 + "ROCKET!"),
        movie(201, 201, overview="\t"),
        movie(202, 202, overview="No Overview"),
    ]
    predictions_df = genre_from_overview(spark, write_tables(tmp_path, movies=rows))
    assert collect_sorted_tuples(predictions_df) == [
        (200, False, "Space"),
        (201, False, "Drama"),
    ]


def test_segments_are_compact(spark, large_dir, films, caplog):
    eligible_films = [
        film
        for film in filter_plausible_money(films)
        if film["vote_average"] is not None and (film["popularity"] or 0) > 0
    ]
    segment_by_film = dict(collect_sorted_tuples(film_segments(spark, large_dir)))
    assert set(segment_by_film) == {film["id"] for film in eligible_films}
    assert set(segment_by_film.values()) == set(range(6))

    ratings = [film["vote_average"] for film in eligible_films]
    features = np.column_stack(
        [
            *(
                log_values(eligible_films, name)
                for name in ("budget_musd", "revenue_musd", "popularity")
            ),
            ratings,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([segment_by_film[film["id"]] for film in eligible_films])
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(6)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.97
    assert ((features - centroids[labels]) ** 2).sum() <= 0.35 * (features**2).sum()
    assert f"Segment 5: {(labels == 5).sum()} films" in caplog.text


def test_rating_effects_match_closed_form_ridge_solution(spark, any_dir):
    rated_films = [
        film
        for film in film_rows(any_dir)
        if film["vote_average"] is not None and (film["vote_count"] or 0) >= 10
    ]
    terms_per_film = [
        {
            (role, person)
            for role in ("actor", "director")
            for person in film[f"{role}_ids"] or []
        }
        for film in rated_films
    ]
    terms = sorted(set().union(*terms_per_film))
    indicators = [term in film_terms for film_terms in terms_per_film for term in terms]
    design_matrix = np.array(indicators, float).reshape(len(rated_films), len(terms))
    ratings = np.array([film["vote_average"] for film in rated_films])
    centered_ratings = ratings - ratings.sum() / max(len(rated_films), 1)
    expected_effects = design_matrix.T @ np.linalg.solve(
        design_matrix @ design_matrix.T + 10 * np.eye(len(rated_films)),
        centered_ratings,
    )

    actual = collect_sorted_tuples(people_rating_effects(spark, any_dir))
    assert [row[:3] for row in actual] == [
        (*term, count) for term, count in zip(terms, design_matrix.sum(axis=0))
    ]
    assert [row[3] for row in actual] == pytest.approx(list(expected_effects), abs=0.01)


def test_rating_effects_task_count_is_bounded_by_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    rating_offsets = {actor: (-1.0) ** actor for actor in range(60 * cores)}
    rows = [
        (2 * actor + n, 6 + offset, 50, [actor], [])
        for actor, offset in rating_offsets.items()
        for n in (0, 1)
    ]
    schema = "id long, vote_average double, vote_count long, actor_ids array<long>, director_ids array<long>"
    with settings(
        spark, {"spark.sql.shuffle.partitions": "200", TASK_ROWS_SETTING: "30"}
    ):
        with watching_jobs(spark) as jobs:
            actual = dict(
                collect_sorted_tuples(
                    rating_effects(table(spark, rows, schema)), "person_id", "effect"
                )
            )
    assert actual == pytest.approx(
        {actor: 2 * offset / 12 for actor, offset in rating_offsets.items()}
    )
    assert max(task_count for job in jobs for task_count in job) <= 2 * cores


@pytest.mark.parametrize("old_films", [0, 1, 3])
def test_models_handle_tiny_datasets_with_constant_features(spark, tmp_path, old_films):
    shared_fields = {
        "budget": 2e7,
        "revenue": 6e7,
        "vote_average": 5.0,
        "popularity": 1.0,
        "overview": "x",
        "genres": names("A"),
    }
    rows = [movie(n, n, **shared_fields, **OLD) for n in range(old_films)] + [
        movie(9, 9, **shared_fields, **NEW)
    ]
    data_dir = write_tables(tmp_path, movies=rows)
    assert np.isfinite(revenue_forecast(spark, data_dir).first().predicted_log_revenue)
    assert 0 <= hit_prediction(spark, data_dir).first().hit_probability <= 1
    assert collect_sorted_tuples(genre_from_overview(spark, data_dir)) == [
        (9, True, "A" if old_films else None)
    ]
    assert collect_sorted_tuples(film_segments(spark, data_dir), "segment") == [
        (0,)
    ] * len(rows)


@pytest.mark.parametrize(
    "job", [revenue_forecast, hit_prediction, genre_from_overview, film_segments]
)
def test_models_return_no_rows_for_empty_input(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
