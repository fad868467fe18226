"""Small synthetic input tables with frequent data quality issues of every kind and many tied values."""

import json
from datetime import datetime
from random import Random

from tests.support import at, credits

HOT_FILM = 7
HOT_ACTOR = 1

GENRES = [
    "Drama",
    "Drama",
    "Action",
    "Action",
    "Science Fiction",
    "Sci-Fi",
    " Drama ",
    "drama",
    "War|Western",
    "",
    None,
]
NAMES = [
    "Dorvath Kelzimor",
    "YSOLME VRANDITH",
    "Quovrin Thaxelby Jr",
    " Ann Lee ",
    "Ann|Bo",
    "Zoë 😀",
    "Ｚed",
    "",
    " ",
    None,
]
TITLES = [
    "Heat",
    " heat ",
    "Héat",
    "",
    "  ",
    'Say "hi"\\',
    "Line\nbreak",
    *(f"Film {n}" for n in range(30)),
    None,
]
DATES = [
    *(
        f"{year}-06-{day:02d}"
        for year in (1994, 1999, 2003, 2011, 2012, 2020)
        for day in (1, 2, 15)
    ),
    *(
        "2020-02-29",
        "2019-02-29",
        "2020-1-5",
        " 2020-01-05",
        "2020-01-05\n",
        "2020-01-05T00",
        "",
        None,
    ),
]
AMOUNTS = [
    None,
    0,
    30,
    50,
    9_999_949,
    9_999_950,
    17_044_150,
    50_000_000,
    200_000_000,
    100_000_000,
    -2_500_050,
]
TEXTS = [
    None,
    "",
    "  No Tagline ",
    "NO DATA",
    "no overview\t",
    "\t",
    " kept ",
    "Ünï 😀   words",
    "a war of words",
]
SHEET_NUMBERS = [
    None,
    "",
    "0",
    "-0",
    "1200000",
    " 1.2e6 ",
    "+35e5",
    ".5",
    "7.",
    "1,000",
    "$5",
    "NaN",
    "1d",
    "1e999",
    "-3",
]
# Deliberately malformed or unusual payloads used in place of a record.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \t\r\n",
        "{}",
        " { } ",
        "[]",
        '[{"id": 1}]',
        "7",
        "null",
        '"text"',
        "<html>",
        '{"id": 5',
    ),
    *(
        '{"id": 5} junk',
        '{"id": 5}{"id": 6}',
        '{"id": 5},{"id": 6}',
        "{'id': 5}",
        '{"ID": 5, "Title": "x"}',
    ),
    *(
        '{"success": false, "status_code": 34}',
        '{"success": false, "status_code": "34"}',
        '{"status_code": 34.0}',
    ),
    *(
        '{"success": "false", "id": 3}',
        '{"id": "4"}',
        '{"id": 4.0}',
        '{"id": 9223372036854775808}',
        '{"id": null}',
    ),
]
WRONG_TYPES = {
    "budget": ["12", 1.5, 2**63, True, [1]],
    "runtime": [2**31, "90", 90.0],
    "popularity": ["3.5", "NaN", "Infinity", {}, 12],
    "genres": ["Drama", 3],
    "belongs_to_collection": ["Saga", 4],
    "credits": ["none", {"cast": 5, "crew": None}],
    "title": [1984, False],
    "extra key": [{"status_code": 34}],
}


def _random_list(rng: Random, make_item, max_length: int) -> list | None:
    if rng.random() < 0.1:
        return None
    return [
        None if rng.random() < 0.05 else make_item()
        for _ in range(rng.randint(0, max_length))
    ]


def _record(rng: Random) -> dict:
    pick = rng.choice

    def random_person() -> dict:
        return {
            "id": pick([HOT_ACTOR, rng.randint(2, 9), rng.randint(10, 150), None]),
            "name": pick(NAMES),
        }

    def random_amount() -> int | None:
        return pick([pick(AMOUNTS), rng.randrange(10**6, 10**9)])

    record = {
        "id": pick([HOT_FILM, rng.randint(0, 150), pick([None, rng.randint(-5, 150)])]),
        "title": pick(TITLES),
        "status": pick(["Released"] * 12 + ["released", "Released ", "Planned", None]),
        "imdb_id": pick(
            [None, "", " ", f"k{rng.randint(0, 60)}", f" k{rng.randint(0, 60)}"]
        ),
        "release_date": pick(DATES),
        "original_language": pick(["en", "en", "EN", "", None]),
        "tagline": pick(TEXTS),
        "overview": pick(TEXTS),
        "poster_path": pick([None, "", "/p.jpg"]),
        "adult": pick([None, False, True]),
        "budget": random_amount(),
        "revenue": random_amount(),
        "runtime": pick([None, 0, 90, 91, 150, -1]),
        "vote_count": pick([None, 0, 9, 10, 1000, rng.randint(10, 5000)]),
        "vote_average": pick([None, 0.0, 5.25, 7.5, rng.randint(0, 80) / 8]),
        "popularity": pick([None, 0.0, -0.5, 2.0, rng.randint(0, 400) / 4]),
        "belongs_to_collection": pick(
            [
                None,
                {
                    "id": pick([None, 1, 1, 2]),
                    "name": pick([None, "", "Saga", "saga "]),
                },
            ]
        ),
        "genres": _random_list(rng, lambda: {"name": pick(GENRES)}, 4),
        "origin_country": _random_list(rng, lambda: pick(["US", "NA", " ", None]), 2),
        "production_companies": _random_list(
            rng, lambda: {"id": pick([None, 1, 2, 3]), "name": pick(NAMES)}, 3
        ),
        "production_countries": _random_list(
            rng, lambda: {"name": pick(["Chile", "", None])}, 2
        ),
        "spoken_languages": _random_list(
            rng, lambda: {"english_name": pick(["Welsh", None]), "name": "x"}, 2
        ),
        "credits": {
            "cast": _random_list(
                rng,
                lambda: {
                    **random_person(),
                    "order": pick([None, 0, 1]),
                    "character": pick(NAMES),
                },
                8,
            ),
            "crew": _random_list(
                rng,
                lambda: {
                    **random_person(),
                    "job": pick(["Director", "Director", "director", None]),
                },
                4,
            ),
        },
    }
    keep_prob = pick([1, 1, 1, 1, 0.9, 0.3])
    return {
        key: value
        for key, value in record.items()
        if key in ("id", "title", "status") or rng.random() < keep_prob
    }


def _random_json_text(rng: Random, indent: int | None = None) -> str | None:
    if rng.random() < 0.3:
        return rng.choice(EDGE_CASE_TEXTS)
    record = _record(rng)
    for key, values in WRONG_TYPES.items():
        if rng.random() < 0.06:
            record[key] = rng.choice(values)
    return json.dumps(record, ensure_ascii=rng.random() < 0.5, indent=indent)


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 30
    return rng.sample(rows, len(rows))


def _random_attempts(rng: Random, request: dict) -> list[dict]:
    return [
        {
            "request_id": request["request_id"],
            "attempt": attempt_num,
            "movie_id": request["movie_id"],
            "started_at": request["requested_at"]
            + (at(seconds=rng.choice([-1, 0, 0, 2, 60, 60.000001, 120])) - at()),
            "elapsed_ms": rng.choice([None, 0, 100, rng.randint(1, 10_000)]),
            "http_status": rng.choice([None, None, 200, 200, 399, 400, 404, 500, 503]),
            "error_kind": rng.choice([None, "timeout", "Timeout", "connection"]),
            "body": _random_json_text(rng, indent=rng.choice([None, 1])),
        }
        for attempt_num in rng.sample(range(-1, 7), rng.randint(0, 7))
    ]


def dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, skewed so that one film accounts for about a third of them."""
    rng = Random(seed)
    pick = rng.choice

    def random_timestamp():
        return at(hours=12 * rng.randrange(120) + 2.5)

    movies = [
        {
            "record_id": i,
            "fetched_at": random_timestamp(),
            **pick([_record(rng)] * 30 + [{}]),
        }
        for i in range(400)
    ]
    requests = [
        {
            "request_id": i,
            "run_id": i // 50,
            "movie_id": _record(rng)["id"],
            "requested_at": random_timestamp(),
        }
        for i in range(200)
    ]
    numeric_cols = (
        "budget",
        "revenue",
        "runtime",
        "vote_count",
        "vote_average",
        "popularity",
    )
    sheets = [
        {
            "sheet_id": pick([1, 2]),
            "title": pick([row.get("title"), f" {row.get('title')}".upper()]),
            "release_date": row.get("release_date"),
            "genres": pick(GENRES),
            **{name: pick(SHEET_NUMBERS) for name in numeric_cols},
        }
        for row in rng.choices(movies, k=600)
    ]
    searches = [
        {
            "search_id": i,
            "any_genres": _random_list(rng, lambda: pick(GENRES), 2),
            "all_genres": _random_list(rng, lambda: pick([*GENRES, "a|A"]), 1),
            "cast_text": pick([None, "", "KELZ", "ann", "%", "ë 😀", " ", "|"]),
            "director_text": pick([None, None, "", "thaxelby", "_", "n|b"]),
        }
        for i in range(30)
    ]
    return {
        "movies": _with_duplicates(rng, movies),
        "movie_lines": [
            {
                "line_id": i,
                "file_name": f"part-{i // 100}",
                "fetched_at": random_timestamp(),
                "line": _random_json_text(rng),
            }
            for i in range(400)
        ],
        "fetch_requests": requests[:-10],
        "fetch_attempts": _with_duplicates(
            rng, [row for request in requests for row in _random_attempts(rng, request)]
        ),
        "movie_sheets": _with_duplicates(rng, sheets),
        "saved_searches": searches,
    }


def extreme_tables(seed: int) -> dict[str, list[dict]]:
    """Generate ``dirty_tables`` with boundary values of each type injected at random."""
    rng, tables = Random(seed), dirty_tables(seed)
    longs = [2**63 - 1, -(2**63)]
    ints = [2**31 - 1, -(2**31)]
    timestamps = [
        datetime(1, 1, 2),
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(9999, 12, 30),
    ]
    extremes = {
        **dict.fromkeys(("id", "movie_id", "budget", "revenue", "vote_count"), longs),
        **dict.fromkeys(("runtime", "elapsed_ms", "http_status"), ints),
        **dict.fromkeys(
            ("vote_average", "popularity"), (1.7e308, -1.7e308, 5e-324, -0.0)
        ),
        **dict.fromkeys(("fetched_at", "requested_at", "started_at"), timestamps),
        "release_date": ["0001-01-01", "1582-10-10", "9999-12-31"],
        "credits": [credits(cast=[*longs, HOT_ACTOR], directors=longs)],
    }
    for name in ("movies", "fetch_requests", "fetch_attempts"):
        for row in tables[name]:
            row.update(
                {
                    key: rng.choice(extremes[key])
                    for key in row
                    if key in extremes and rng.random() < 0.1
                }
            )
    return tables
