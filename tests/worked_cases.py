"""Small synthetic test cases with hand-calculated results, covering ties, nulls, boundary values and duplicates."""

from datetime import date
from math import log, sqrt
from typing import NamedTuple

from tests.support import at, credits, movie, names

MILLION = 1_000_000


class JobTestCase(NamedTuple):
    """A job's input ``tables`` and ``expected`` output rows after filtering by ``where`` and selecting ``columns``."""

    tables: dict[str, list[dict]]
    expected: list[tuple]
    columns: str = "*"
    where: str = "true"


def film(
    film_id: int,
    budget: float | None = None,
    revenue: float | None = None,
    year: int | None = None,
    **values,
):
    """Build a film's single record, with ``budget`` and ``revenue`` given in millions of dollars."""
    amounts_usd = {
        name: value and round(value * MILLION)
        for name, value in (("budget", budget), ("revenue", revenue))
    }
    return movie(
        film_id,
        film_id,
        **{**amounts_usd, "release_date": year and f"{year}-01-01", **values},
    )


def films(*rows: dict) -> dict[str, list[dict]]:
    return {"movies": list(rows)}


def lines(*raw_lines: str | None) -> dict[str, list[dict]]:
    rows = [
        {"line_id": n, "file_name": "f", "fetched_at": at(), "line": line}
        for n, line in enumerate(raw_lines)
    ]
    return {"movie_lines": rows}


def make_sheet_row(title: str | None, **values: str) -> dict:
    return {"sheet_id": 1, "title": title, **values}


def collection_fields(name: str | None, collection_id: int = 1) -> dict:
    return {"belongs_to_collection": {"id": collection_id, "name": name}}


def production_company_fields(*company_ids: int | None) -> dict:
    return {"production_companies": [{"id": company_id} for company_id in company_ids]}


def people(cast: list[str], directors: list[str]) -> dict:
    return {
        "credits": {
            "cast": names(*cast),
            "crew": [{"name": name, "job": "Director"} for name in directors],
        }
    }


# Together with the two size columns, id, title and status, these meet the minimum of ten non-null values per record.
FIVE_NUMERIC_FIELDS = {
    "budget": 1,
    "revenue": 1,
    "runtime": 1,
    "popularity": 1.0,
    "vote_count": 1,
}
RECORDS_FOR_ALL_OUTCOMES = films(
    *[movie(1, 1, **FIVE_NUMERIC_FIELDS)] * 2,
    *(movie(2, None), movie(3, None)),
    *(movie(4, 2, **FIVE_NUMERIC_FIELDS), movie(5, 2, title=None)),
    movie(6, 3, **FIVE_NUMERIC_FIELDS | {"runtime": 0}),
    movie(7, 4, status="released", **FIVE_NUMERIC_FIELDS),
)
RELEASED_JSON_FIELDS = '"status": "Released", "popularity": 1, "runtime": 9'
RAW_JSON_LINES = lines(
    f'{{"id": 1, "title": "Older", {RELEASED_JSON_FIELDS}, "budget": 5, "revenue": 5, "vote_count": 5}}',
    f'{{"id": 1, "title": "Newer", {RELEASED_JSON_FIELDS}, "budget": "7", "revenue": 1500050, "vote_count": 0, "vote_average": 9,'
    ' "credits": {"crew": [{"job": "Director", "name": "D"}, "x"]}}',
    f'{{"id": 2, "title": "Thin", {RELEASED_JSON_FIELDS}}}',
    f'{{"id": 3.0, "title": "Fractional id", {RELEASED_JSON_FIELDS}}}',
    f'{{"id": 1, "title": "Cut off", {RELEASED_JSON_FIELDS}',
    "\f",
)

CATALOG_CASES = {
    "sheet_clean": JobTestCase(
        {
            "movie_sheets": [
                make_sheet_row(
                    "A",
                    budget="1.2e6",
                    revenue="1,000",
                    runtime="0",
                    release_date="2001-02-30",
                ),
                make_sheet_row(
                    "A",
                    budget=" +1200000 ",
                    revenue="$5",
                    runtime="NaN",
                    release_date="2001-2-3",
                ),
                make_sheet_row(
                    "a",
                    budget="50",
                    vote_count="0",
                    vote_average="7",
                    release_date="2000-02-29",
                ),
                make_sheet_row(None, budget="1"),
            ]
        },
        [
            ("A", None, 1.2, None, None, None, 2),
            ("a", date(2000, 2, 29), 0.0001, None, None, None, 1),
        ],
        "title, release_date, budget_musd, revenue_musd, runtime, vote_average, copies",
    ),
    "sheet_budget_fill": JobTestCase(
        {
            "movies": [
                film(1, 0, year=2001, title="Heat"),
                film(2, 5, year=2001, title="Heat"),
                film(3, title="Heat"),
            ],
            "movie_sheets": [
                *(
                    make_sheet_row(" HEAT", release_date="2001-01-01", budget=text)
                    for text in ("3e6", "3000000", "2e6", "2e6")
                ),
                *(
                    make_sheet_row("Heat", release_date="2001-01-01", budget=text)
                    for text in ("1e6", "-4", "$9", "0")
                ),
                make_sheet_row("Héat", release_date="2001-01-01", budget="3e6"),
            ],
        },
        [(1, "Heat", 3, 2.0)],
    ),
    "quality_funnel": JobTestCase(
        RECORDS_FOR_ALL_OUTCOMES,
        [
            (1, "raw", 8, 0),
            (2, "deduplicated", 5, 3),
            (3, "identified", 3, 2),
            (4, "dense", 2, 1),
        ]
        + [(5, "released", 1, 1)],
    ),
    "rejected_records": JobTestCase(
        RECORDS_FOR_ALL_OUTCOMES,
        [
            (2, None, "no_id", 4),
            (3, None, "no_id", 4),
            (4, 2, "superseded", 10),
            (5, 2, "no_title", 4),
        ]
        + [(6, 3, "sparse", 9), (7, 4, "not_released", 10)],
    ),
    "repair_audit": JobTestCase(
        films(
            *[
                movie(
                    1,
                    None,
                    budget=0,
                    tagline=" No Data ",
                    overview="\t",
                    vote_count=0,
                    vote_average=6.5,
                )
            ]
            * 2,
            movie(2, 2, release_date=" 2001-01-01", vote_average=6.5, revenue=1),
        ),
        [
            (1, "budget", None, "zero", None, 0.0),
            (1, "tagline", None, "placeholder", " No Data ", None),
        ]
        + [
            (1, "vote_average", None, "no_votes", None, 6.5),
            (2, "release_date", 2, "bad_date", " 2001-01-01", None),
        ],
    ),
    "column_profile": JobTestCase(
        films(
            *[movie(1, 0, title="", genres=[])] * 2,
            movie(2, None, title="a", genres=[None]),
            film(3, title="A"),
        ),
        [("genres", 4, 1, 2, None), ("id", 4, 1, 2, 2), ("title", 4, 0, 2, 3)],
        where="column_name IN ('id', 'title', 'genres')",
    ),
    "category_value_counts": JobTestCase(
        films(
            *[film(1, genres=names("b", None))] * 2,
            film(2, genres=[]),
            movie(3, None, genres=names("B")),
        ),
        [("genres", 1, "b|", 2), ("genres", 2, None, 1), ("genres", 3, "B", 1)],
        where="column_name = 'genres'",
    ),
    "film_change_history": JobTestCase(
        films(
            *(movie(1, 1, day=0), *[movie(2, 1, day=1, vote_count=3)] * 2),
            *(
                movie(3, 1, day=2, budget=9),
                movie(4, 1, day=2, budget=0),
                movie(5, 1, day=3),
                movie(6, None),
            ),
        ),
        [
            (1, 1, None, at(), at(days=2), 2),
            (1, 2, 0, at(days=2), at(days=3), 1),
            (1, 3, None, at(days=3), None, 1),
        ],
        "id, version, budget, valid_from, valid_to, fetches",
    ),
    "catalog_snapshot_diff": JobTestCase(
        films(
            *(movie(1, 1, day=31), movie(2, 2), movie(3, 2, day=40, status="Canceled")),
            *(movie(4, 3, budget=MILLION), movie(5, 3, day=40, budget=MILLION + 49)),
            *(movie(6, 4, budget=MILLION), movie(7, 4, day=40, budget=MILLION + 50)),
        ),
        [
            (1, "added", None, "Film 1", None, None),
            (2, "removed", "Film 2", None, None, None),
        ]
        + [(4, "changed", "Film 4", "Film 4", 1.0, 1.0001)],
        "id, change, old_title, new_title, old_budget_musd, new_budget_musd",
    ),
    "vote_momentum": JobTestCase(
        films(
            *(
                movie(1, 1, vote_count=0),
                movie(2, 1, day=2.5, vote_count=25, title=None),
                movie(3, 1, day=9),
            ),
            *(movie(4, 2, vote_count=5), movie(5, 2, day=1, vote_count=15)),
            *(movie(6, 3, vote_count=0), movie(7, 3, day=0.999, vote_count=99)),
            *(movie(8, 4, vote_count=8), movie(9, 4, day=2, vote_count=4)),
        ),
        [
            (1, 1, None, 25, 10.0),
            (2, 2, "Film 2", 10, 10.0),
            (4, 3, "Film 4", -4, -2.0),
        ],
    ),
    "credits_table": JobTestCase(
        films(
            film(
                1,
                credits={
                    "cast": [None, {"name": "A|B", "character": "Hero", "order": 3}],
                    "crew": [],
                },
            ),
            film(2, credits=credits(directors=[7, 7])),
            film(3, credits=credits(cast=[1]), title=None),
        ),
        [(1, "cast", 1, None, "A|B", None, "Hero", 3)]
        + [
            (2, "crew", position, 7, "Person 7", None, "Director", None)
            for position in (0, 1)
        ],
    ),
    "attribute_bridge": JobTestCase(
        films(
            film(
                1,
                genres=names(" ", None, " a|b ", "a|b", "A|b"),
                origin_country=[None, "NA"],
            ),
            film(2, genres=[]),
        ),
        [
            (1, "genres", "A|b", 4),
            (1, "genres", "a|b", 2),
            (1, "origin_country", "NA", 1),
        ],
    ),
    "people_directory": JobTestCase(
        films(
            film(1, year=1999, credits=credits(cast=[1, 1], directors=[1])),
            film(
                2,
                year=2005,
                credits={"crew": [{"id": 1, "name": "Alias"}, {"name": "Nobody"}]},
            ),
            film(
                3,
                credits={
                    "cast": [{"id": 2, "name": "b"}, {"id": 2, "name": "C"}, {"id": 3}]
                },
            ),
        ),
        [
            (1, "Person 1", 1, 2, 1, 1999, 2005),
            (2, "C", 1, 0, 0, None, None),
            (3, None, 1, 0, 0, None, None),
        ],
    ),
    "stream_daily_most_popular": JobTestCase(
        films(
            *(
                *[movie(1, 2, popularity=5.0)] * 2,
                movie(2, 2, day=0.99, popularity=1.0),
                movie(3, 1, popularity=5.0),
            ),
            *(movie(4, 3), movie(5, 2, day=1, popularity=9.0)),
        ),
        [
            (date(2024, 3, 1), 1, 1, 5.0, 1),
            (date(2024, 3, 1), 2, 2, 5.0, 2),
            (date(2024, 3, 2), 1, 2, 9.0, 1),
        ],
    ),
}

MONEY_CASES = {
    "film_financials": JobTestCase(
        films(
            film(1, 237, 2923.7),
            film(2, 9.99995, 20),
            film(3, 9.9999, 20),
            film(4, 0.00003, 0),
        ),
        [
            (1, 237.0, 2923.7, 2686.7, 2923.7 / 237),
            (2, 10.0, 20.0, 10.0, 2.0),
            (3, 9.9999, 20.0, 10.0001, None),
        ]
        + [(4, 0.0, None, None, None)],
        "id, budget_musd, revenue_musd, profit, roi",
    ),
    "box_office_trend": JobTestCase(
        films(
            film(1, 1, 10, 2000),
            film(2, 1, 30, 2001),
            film(3, 1, 0, 2001),
            film(4, 1, 20, 2005),
            film(5, 1, 9),
        ),
        [
            (2000, 1, 10.0, None, 10.0),
            (2001, 2, 30.0, 2.0, 20.0),
            (2002, 0, 0.0, -1.0, 40 / 3),
        ]
        + [
            (2003, 0, 0.0, None, 10.0),
            (2004, 0, 0.0, None, 8.0),
            (2005, 1, 20.0, None, 10.0),
        ],
    ),
    "yearly_box_office": JobTestCase(
        films(
            film(1, None, 0.1, 2000),
            film(2, None, 0.2, 2000),
            film(3, None, 0, 2002),
            film(4, None, 7),
        ),
        [(None, 7.0), (2000, 0.3), (2002, None)],
    ),
    "budget_band_returns": JobTestCase(
        films(
            film(1, 10, 10),
            film(2, 40, 15),
            film(3, 50, 200, **collection_fields("")),
            film(4, 0.5, 1),
            film(5, 20, 0),
        ),
        [(0, False, 1, 1.0, 0.5, 2.0, 1.0), (10, False, 2, 12.5, -25.0, 0.5, 0.5)]
        + [(50, True, 1, 200.0, 150.0, 4.0, 1.0)],
    ),
    "revenue_concentration": JobTestCase(
        films(
            *(
                film(n, None, revenue)
                for n, revenue in enumerate([20, 50, 20, 10, 0.00001])
            )
        ),
        [
            (0, 20.0, 2, 0.75, 0.9),
            (1, 50.0, 1, 0.25, 0.5),
            (2, 20.0, 2, 0.75, 0.9),
            (3, 10.0, 4, 1.0, 1.0),
        ],
    ),
    "studio_market_share": JobTestCase(
        films(
            *(
                film(1, None, 60, 2000, **production_company_fields(1, 1, 2, None)),
                film(2, None, 40, 2000, **production_company_fields(2)),
            ),
            *(
                film(3, None, 99, 2000, **production_company_fields(None)),
                film(4, None, 99, **production_company_fields(1)),
            ),
        ),
        [(2000, 1, 1, 30.0, 0.3), (2000, 2, 2, 70.0, 0.7)],
    ),
    "revenue_outliers": JobTestCase(
        films(
            *(
                film(n, 1, 2.0**power, 1990 + n)
                for n, power in enumerate([-4, 1, 1, 2, 2, 3, 5, 7])
            )
        ),
        [
            (0, "Film 0", 1990, "low", -4 * log(2), -2 * log(2)),
            (7, "Film 7", 1990, "high", 7 * log(2), 6 * log(2)),
        ],
    ),
    "metric_correlations": JobTestCase(
        films(
            film(1, 1, 2, runtime=90),
            film(2, 2, 2, runtime=90),
            film(3, 6, 5, runtime=0),
            film(4, 9, 0),
        ),
        [("revenue_musd", 3, 9 / sqrt(84), sqrt(3) / 2), ("runtime", 2, None, None)],
        "metric_b, film_count, pearson, spearman",
        "metric_a = 'budget_musd' AND metric_b LIKE 'r%'",
    ),
    "scatter_density_grid": JobTestCase(
        films(
            film(1, 5, 25),
            film(2, 9, 49),
            film(3, 4.9999, 25),
            film(4, vote_average=7.25, popularity=1.9),
        ),
        [
            ("popularity_rating", 29, 0, 1, 7.25, 1.9),
            ("revenue_budget", 0, 1, 1, 4.9999, 25.0),
        ]
        + [("revenue_budget", 1, 1, 2, 7.0, 37.0)],
    ),
}

GENRE_FILMS = films(
    film(1, 10, 40, 1999, genres=names("A", " A |B"), vote_average=8.0),
    film(2, 10, 10, 1999, genres=names("A"), vote_average=2.0, vote_count=0),
    film(3, 9, 40, 1999, genres=names("B", "A")),
    film(4, 20, 10, 1999, genres=names("A")),
    film(5, genres=names("a"), vote_average=4.0),
    film(6, None, 5, 2000, genres=[]),
)
FRANCHISE_FILMS = films(
    film(
        1,
        10,
        0.00001,
        release_date="2000-01-01",
        vote_average=6.0,
        **collection_fields("Saga"),
    ),
    film(
        2,
        10,
        30,
        release_date="2000-03-01",
        vote_average=7.5,
        **collection_fields("Saga"),
    ),
    film(3, 20, 15, release_date="2000-03-01", **collection_fields("")),
    film(4, 10, 100, **collection_fields(None)),
)
SHARED_CAST_FILMS = films(
    film(1, None, 10, 2000, vote_average=8.0, credits=credits([1, 2, 1, 3], [9, 9])),
    film(
        2,
        None,
        0,
        2000,
        vote_average=5.0,
        vote_count=0,
        credits=credits([2, 1, 3, 9], [9]),
    ),
    film(3, None, 20, 2001, vote_average=6.0, credits=credits([1, 2, 4], [9])),
    film(4, credits=credits([2, 5], [9])),
)
SEARCH_FILMS = films(
    film(
        1,
        genres=names("Sci-Fi", "Action"),
        **people(["DORVATH Kelzimorson"], ["Quovrin Thaxelby"]),
    ),
    film(
        2,
        genres=names("Science Fiction|Live Action"),
        vote_average=1.0,
        **people(["Dorvath Kelzimor"], []),
    ),
    film(
        3,
        genres=names("sci-fi", "Action"),
        **people(["Dorvath Kelzimor", "Ysolme Vrandith"], ["QUOVRIN THAXELBY"]),
    ),
)

REPORT_CASES = {
    "roi_by_genre": JobTestCase(GENRE_FILMS, [("A", 1, 2.375), ("B", 2, 4.0)]),
    "genre_decade_rollup": JobTestCase(
        GENRE_FILMS,
        [("all", None, None, 6, 105.0, 6.0)]
        + [("decade", None, None, 1, None, 4.0), ("decade", None, 1990, 4, 100.0, 8.0)]
        + [("decade", None, 2000, 1, 5.0, None), ("genre", "A", None, 4, 100.0, 8.0)]
        + [("genre", "B", None, 2, 80.0, 8.0), ("genre", "a", None, 1, None, 4.0)]
        + [
            ("genre_decade", "A", 1990, 4, 100.0, 8.0),
            ("genre_decade", "B", 1990, 2, 80.0, 8.0),
        ]
        + [("genre_decade", "a", None, 1, None, 4.0)],
    ),
    "genre_pair_roi": JobTestCase(GENRE_FILMS, [("A", "B", 2, 1.25, 1, 4.0)]),
    "roi_quartiles_by_genre": JobTestCase(
        GENRE_FILMS,
        [
            ("A", 3, 0.5, 0.5, 1.0, 4.0, 4.0, 1 / 3),
            ("B", 1, 4.0, 4.0, 4.0, 4.0, 4.0, 0.0),
        ],
    ),
    "top_films_per_genre_year": JobTestCase(
        GENRE_FILMS,
        [
            ("A", 1, 1, 4),
            ("A", 2, 3, 4),
            ("A", 3, 2, 4),
            ("B", 1, 1, 2),
            ("B", 2, 3, 2),
        ],
        "genre, position, id, contenders",
    ),
    "franchise_vs_standalone": JobTestCase(
        FRANCHISE_FILMS,
        [
            (False, 100.0, 10.0, 10.0, None, None),
            (True, 15.0, 0.75, 40 / 3, None, 6.75),
        ],
    ),
    "franchise_mean_revenue": JobTestCase(
        FRANCHISE_FILMS, [("Franchise", 15.0), ("Standalone", 100.0)]
    ),
    "sequel_performance": JobTestCase(
        FRANCHISE_FILMS,
        [
            (1, 1, 1, None, None, None, 0.0),
            (2, 1, 2, 60, None, 1.5, 30.0),
            (3, 1, 3, 0, 0.5, None, 45.0),
        ],
    ),
    "actor_success": JobTestCase(
        SHARED_CAST_FILMS,
        [
            (1, 1, 3, 2, 30.0, 7.0),
            (2, 2, 4, 2, 30.0, 7.0),
            (3, 4, 2, 0, 10.0, 8.0),
            (4, 3, 1, 0, 20.0, 6.0),
        ]
        + [(5, 5, 1, 0, None, None), (9, 6, 1, 0, None, None)],
        "person_id, position, film_count, lead_count, total_revenue_musd, mean_rating",
    ),
    "director_track_record": JobTestCase(
        SHARED_CAST_FILMS,
        [(9, 1, 0, None, None), (9, 2, 0, None, None), (9, 3, 2, 10.0, 8.0)],
        "director_id, id, prior_films, prior_mean_revenue_musd, prior_mean_rating",
    ),
    "actor_director_pairs": JobTestCase(
        SHARED_CAST_FILMS,
        [(1, 9, 3, 30.0, 7.0), (2, 9, 4, 30.0, 7.0), (3, 9, 2, 10.0, 8.0)],
    ),
    "costar_pairs": JobTestCase(SHARED_CAST_FILMS, [(1, 2, 3, 0.75)]),
    "similar_films_by_cast": JobTestCase(
        SHARED_CAST_FILMS, [(1, 2, 3, 0.75), (1, 3, 2, 0.5)]
    ),
    "approx_frequent_cast": JobTestCase(
        SHARED_CAST_FILMS,
        [(1, 3, 12), (2, 4, 12), (3, 2, 12), (4, 1, 12), (5, 1, 12), (9, 1, 12)],
    ),
    "search_genre_cast": JobTestCase(SEARCH_FILMS, [(1, 2), (2, 1)], "id, position"),
    "search_cast_director": JobTestCase(
        SEARCH_FILMS, [(3, 1, "QUOVRIN THAXELBY")], "id, position, director"
    ),
    "saved_search_results": JobTestCase(
        {
            **SEARCH_FILMS,
            "saved_searches": [
                {"search_id": 1, "any_genres": [None, ""], "cast_text": ""},
                {
                    "search_id": 2,
                    "all_genres": ["Action", "sci"],
                    "cast_text": "MOR|ys",
                },
                {"search_id": 3, "director_text": "%"},
            ],
        },
        [(1, 1, 2), (1, 2, 1), (1, 3, 3), (2, 3, 1)],
        "search_id, id, position",
    ),
    "rank_by_metric": JobTestCase(
        films(
            film(1, 50, 0, runtime=0, vote_count=1000),
            film(2, 300, 1332.7, runtime=90, vote_count=999, vote_average=1.0),
            film(3, 49.9999, 49.9999, runtime=90, vote_count=1000, vote_average=6.537),
        ),
        [("big_budget_roi", 1, 2, 1332.7 / 300), ("big_budget_roi", 2, 1, None)]
        + [("profit_unknown_first", 1, 1, None), ("profit_unknown_first", 2, 3, 0.0)]
        + [("profit_unknown_first", 3, 2, 1032.7)]
        + [("shortest", 1, 2, 90.0), ("shortest", 2, 3, 90.0), ("shortest", 3, 1, None)]
        + [("well_voted_worst", 1, 3, 6.537), ("well_voted_worst", 2, 1, None)],
        "setting, position, id, metric_value",
    ),
    "weighted_rating_chart": JobTestCase(
        films(
            *(
                film(1, vote_count=10, vote_average=10.0),
                film(2, vote_count=300, vote_average=9.0),
            ),
            *(
                film(3, vote_count=100, vote_average=2.5),
                film(4, vote_count=100, vote_average=2.5),
            ),
            *(film(5, vote_count=9, vote_average=10.0), film(6, vote_count=50)),
        ),
        [(1, 2, 700 / 110), (2, 1, 8.25), (3, 3, 4.25), (4, 4, 4.25)],
        "id, position, weighted_rating",
    ),
}
