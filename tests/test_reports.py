import logging
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from reelwright.catalog.build import catalog_build, catalog_with_lists
from reelwright.catalog.films import load_films
from reelwright.reports import charts
from reelwright.reports.estimates import (
    PERCENTILES,
    approx_metric_quantiles,
    approx_people_per_genre,
)
from reelwright.reports.franchises import compare_franchises, rank_franchises
from reelwright.reports.people import rank_directors
from reelwright.reports.rankings import (
    KPI_RANKINGS,
    Ranking,
    kpi_list,
    kpi_lists,
    rank_films,
)
from reelwright.reports.search import (
    SEARCHED_COLUMNS,
    Search,
    match_searches,
    search_films,
)
from reelwright.sources.tables import read_table
from tests.support import frame, run_sql, table, collect_sorted_tuples

FILM_SCHEMA = (
    "id long, budget_musd double, revenue_musd double, vote_average double, "
    "belongs_to_collection string, genres string, cast string, director string"
)


@pytest.fixture(scope="module")
def films(spark):
    rows = [
        (1, 356.0, 2799.4, 8.2, "Heroes", "Sci-Fi|Action", "Ann Lee|Bo", "Kim|Pat"),
        (
            2,
            300.0,
            2052.4,
            8.2,
            "Heroes",
            "Science Fiction|Live Action",
            "JOANN LEE",
            "Kim| Pat ",
        ),
        (3, 300.0, 1332.7, None, "Stars", "Science Fiction|Action", "ann lee", "Ray"),
        (4, 237.0, 2923.7, 7.5, "Blue", "science fiction|Action", "Ann Lee", "Jo"),
        (5, 200.0, 2264.2, 7.9, None, None, "Ann Lee", "Jo"),
        (6, 9.9999, 5000.0, 5.0, None, "Drama", None, ""),
        (7, 10.0, None, 5.0, None, "Drama", None, None),
    ]
    return table(spark, rows, FILM_SCHEMA)


def ids(df) -> list[int]:
    return [row.id for row in df.collect()]


def test_kpi_list_preserves_input_columns_and_adds_profit_and_roi(films):
    top_roi_df = kpi_list(films, "highest_roi", limit=2)
    assert top_roi_df.columns == [*films.columns, "profit", "roi"]
    metrics = [
        (row.id, round(row.profit, 1), round(row.roi, 2))
        for row in top_roi_df.collect()
    ]
    assert metrics == [(4, 2686.7, 12.34), (5, 2064.2, 11.32)]


def test_nulls_sort_last_unless_nulls_first_is_set(films):
    assert ids(kpi_list(films, "lowest_profit")) == [3, 2, 5, 1, 4, 6, 7]
    assert ids(kpi_list(films, "lowest_profit", nulls_first=True, limit=2)) == [7, 3]


def test_ties_are_broken_by_lowest_id_in_both_sort_orders(films):
    assert ids(rank_films(films, Ranking("vote_average", limit=2))) == [1, 2]
    assert ids(rank_films(films, Ranking("vote_average", ascending=True, limit=2))) == [
        6,
        7,
    ]


def test_lower_min_budget_also_applies_to_roi_calculation(films):
    assert 6 not in ids(kpi_list(films, "highest_roi"))
    assert ids(kpi_list(films, "highest_roi", min_budget=1, limit=1)) == [6]


def test_single_pass_kpi_lists_match_individual_lists(spark, dirty_dir):
    catalog_df = catalog_build(spark, dirty_dir)
    combined_rows = collect_sorted_tuples(
        kpi_lists(catalog_df), "ranking", "position", "id"
    )
    for name in KPI_RANKINGS:
        assert ids(kpi_list(catalog_df, name)) == [
            film_id for ranking, _, film_id in combined_rows if ranking == name
        ]


def test_search_matches_substrings_unless_whole_names_is_set(films, caplog):
    caplog.set_level(logging.INFO, "reelwright")
    search = Search(["Science Fiction", "Sci-Fi"], ["Action"], cast_text="Ann LEE")
    assert collect_sorted_tuples(search_films(films, search), "position", "id") == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    assert "3 matches found" in caplog.text
    assert collect_sorted_tuples(
        search_films(films, search, whole_names=True), "position", "id"
    ) == [(1, 1), (2, 3)]
    assert search_films(films, Search(cast_text="ann", director_text="%")).isEmpty()
    assert search_films(films, Search()).count() == 7


def test_joined_and_inlined_searches_return_same_matches(spark, dirty_dir):
    films_df = load_films(spark, dirty_dir, *SEARCHED_COLUMNS)
    searches_df = read_table(spark, dirty_dir, "saved_searches")
    joined, inlined = (
        collect_sorted_tuples(
            match_searches(films_df, searches_df, max_inline), "search_id", "id"
        )
        for max_inline in (0, 500)
    )
    assert joined == inlined != []


def test_match_all_search_is_distributed_across_partitions(spark, as_if_large):
    films_df = spark.range(4000).selectExpr(
        "id", "'Action' AS genres", "'' AS cast", "'' AS director"
    )
    searches_df = frame(
        spark,
        "saved_searches",
        [{"search_id": 1}, {"search_id": 2, "all_genres": ["Action"]}],
    )
    partition_counts_df = (
        match_searches(films_df, searches_df, max_inline=0)
        .groupBy(F.spark_partition_id())
        .count()
    )
    partition_sizes = [size for _, size in collect_sorted_tuples(partition_counts_df)]
    assert sum(partition_sizes) == 8000
    assert max(partition_sizes) < 3000


def test_search_results_match_for_arrays_and_delimited_strings(spark, dirty_dir):
    searches_df = read_table(spark, dirty_dir, "saved_searches")
    string_results, array_results = (
        (
            collect_sorted_tuples(
                match_searches(films_df, searches_df), "search_id", "id"
            ),
            collect_sorted_tuples(search_films(films_df, Search(["a"])), "id"),
        )
        for films_df in (
            catalog_build(spark, dirty_dir),
            catalog_with_lists(spark, dirty_dir),
        )
    )
    assert array_results == string_results
    assert all(array_results)


def test_co_directors_each_receive_full_film_credit(films):
    ranked = collect_sorted_tuples(
        rank_directors(films),
        "position",
        "director",
        "total_movies_directed",
        "total_revenue_musd",
    )
    assert ranked == [
        (1, "Jo", 2, 5187.9),
        (2, "Kim", 2, 4851.8),
        (3, "Pat", 2, 4851.8),
        (4, "Ray", 1, 1332.7),
    ]


def test_ranks_all_franchises_and_logs_count(films, caplog):
    caplog.set_level(logging.INFO, "reelwright")
    ranked = collect_sorted_tuples(
        rank_franchises(films), "position", "belongs_to_collection"
    )
    assert ranked == [(1, "Heroes"), (2, "Blue"), (3, "Stars")]
    assert "3 franchises ranked" in caplog.text


@pytest.mark.parametrize(
    ("exact", "allowed"), [(True, 0), (False, 1 + 200_000 / 10_000)]
)
def test_median_roi_of_large_group_is_within_tolerance(spark, exact, allowed):
    films_df = spark.range(1, 200_001).selectExpr(
        *(
            "10D AS budget_musd",
            "10D * id AS revenue_musd",
            "1D AS popularity",
            "1D AS vote_average",
        ),
        "string(NULL) AS belongs_to_collection",
    )
    median = compare_franchises(films_df, exact_median=exact).first().median_roi
    assert median.is_integer()
    assert abs(median - 100_000) <= allowed


def test_yearly_box_office_is_sorted_by_year(spark, as_if_large, dirty_dir):
    first_year, *years = [
        row.release_year for row in charts.yearly_box_office(spark, dirty_dir).collect()
    ]
    assert first_year is None
    assert years == sorted(years)


@pytest.mark.parametrize(
    "chart",
    [
        charts.revenue_budget_points,
        charts.popularity_rating_points,
        charts.roi_by_genre,
        charts.yearly_box_office,
        charts.franchise_mean_revenue,
    ],
)
def test_empty_chart_logs_warning(spark, empty_dir, caplog, chart):
    assert chart(spark, empty_dir).isEmpty()
    assert "Nothing to draw" in caplog.text


def test_approx_percentiles_are_within_rank_tolerance(spark, any_dir):
    values_by_group = {
        tuple(row.values())[:3]: row["sorted_values"]
        for row in run_sql("sorted_metric_values", any_dir).to_pylist()
    }
    rows = collect_sorted_tuples(approx_metric_quantiles(spark, any_dir))
    assert (
        len(rows)
        == len({row[:4] for row in rows})
        == len(values_by_group) * len(PERCENTILES)
    )
    for *group_key, percentile, count, value in rows:
        values = values_by_group[tuple(group_key)]
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        tolerance = 1 + count / 1000
        assert count == len(values)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_approx_people_counts_are_within_tolerance(spark, any_dir):
    expected_by_group = {
        (row["genre"], row["decade"]): row
        for row in run_sql("exact_people_per_genre", any_dir).to_pylist()
    }
    rows = collect_sorted_tuples(approx_people_per_genre(spark, any_dir))
    assert len(rows) == len(expected_by_group)
    for genre, decade, film_count, people_count in rows:
        expected = expected_by_group[genre, decade]
        assert film_count == expected["film_count"]
        assert people_count == pytest.approx(expected["people"], rel=0.03)
