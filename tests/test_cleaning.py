import logging
from datetime import date

import pytest

from reelwright.catalog.audit import get_rejected_records, rejected_records
from reelwright.catalog.build import (
    CATALOG_COLUMNS,
    build_catalog,
    catalog_build,
    order_columns,
)
from reelwright.catalog.films import get_current_films
from reelwright.catalog.flatten import (
    drop_unused_columns,
    extract_names,
    flatten_records,
    cast_date_columns,
    cast_numeric_columns,
)
from reelwright.catalog.profile import preview, value_counts
from reelwright.catalog.quality import (
    ARCHIVE_ORDER,
    deduplicate,
    drop_sparse_rows,
    filter_released,
    select_films,
)
from reelwright.catalog.repair import repair_values
from reelwright.catalog.upsert import (
    FilmTable,
    archive_to_entries,
    catalog_upsert,
    lines_to_entries,
    merge_lines,
)
from reelwright.sources.published import read_published
from reelwright.sources.tables import read_table
from tests.support import (
    at,
    credits,
    frame,
    movie,
    names,
    collect_sorted_tuples,
    write_tables,
)

COMPLETE_RECORD = {
    "budget": 2e7,
    "revenue": 5e7,
    "runtime": 90,
    "popularity": 1.5,
    "vote_count": 3,
    "release_date": "2001-02-03",
}


def collect_flattened(spark, *records: dict, separator: str | None = "|") -> list:
    rows = [movie(index, index, **record) for index, record in enumerate(records)]
    return (
        flatten_records(frame(spark, "movies", rows), separator).orderBy("id").collect()
    )


def test_drops_unused_columns_if_present(spark):
    df = spark.sql("SELECT 1 AS id, true AS adult, 34 AS status_code")
    assert drop_unused_columns(df).columns == ["id"]


def test_flatten_extracts_names_from_nested_columns(spark):
    (row,) = collect_flattened(
        spark,
        {
            "belongs_to_collection": {"name": "Saga"},
            "genres": [*names("A", None), None, *names("A")],
            "production_countries": names("Chile", None, "Peru"),
            "origin_country": [None],
            "spoken_languages": [{"english_name": "Welsh", "name": "Cymraeg"}],
            "production_companies": [],
        },
    )
    assert (row.belongs_to_collection, row.genres, row.production_countries) == (
        "Saga",
        "A|||A",
        "Chile|Peru",
    )
    assert (row.origin_country, row.spoken_languages, row.production_companies) == (
        "",
        "Welsh",
        None,
    )


def test_flatten_distinguishes_missing_crew_from_missing_director(spark):
    partial_credits = {
        "crew": [
            {"job": "Director"},
            {"job": "director", "name": "X"},
            None,
            {"job": "Director", "name": "B"},
        ]
    }
    rows = collect_flattened(
        spark,
        {},
        {"credits": credits(cast=[1, 1], crew=[2])},
        {"credits": partial_credits},
    )
    assert [(row.cast, row.cast_size, row.director, row.crew_size) for row in rows] == [
        (None, 0, None, 0),
        ("Person 1|Person 1", 2, "", 1),
        (None, 0, "|B", 4),
    ]


def test_array_output_preserves_names_containing_separator(spark):
    (row,) = collect_flattened(
        spark,
        {"genres": names("A|B", "C"), "credits": credits(directors=[4])},
        separator=None,
    )
    assert (row.genres, row.director, row.cast) == (["A|B", "C"], ["Person 4"], None)


def test_flatten_is_idempotent(spark, dirty_dir):
    flattened_df = flatten_records(read_table(spark, dirty_dir, "movies"))
    assert collect_sorted_tuples(
        flatten_records(flattened_df)
    ) == collect_sorted_tuples(flattened_df)


def test_extract_names_raises_or_returns_null_for_unsupported_type(spark):
    df = spark.sql("SELECT 5 AS genres")
    with pytest.raises(TypeError, match="genres"):
        extract_names(df)
    assert collect_sorted_tuples(extract_names(df, on_unsupported="null")) == [(None,)]


def test_invalid_numbers_and_dates_are_cast_to_null(spark):
    df = spark.sql(
        "SELECT * FROM VALUES ('12', '2020-01-05'), ('abc', '2020-13-45') AS t(budget, release_date)"
    )
    assert collect_sorted_tuples(cast_date_columns(cast_numeric_columns(df))) == [
        (None, None),
        (12.0, date(2020, 1, 5)),
    ]


def test_repairs_apply_only_to_existing_columns(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (0, 0, 7.5D), (30, NULL, 6.5D) AS t(budget, vote_count, vote_average)"
    )
    repaired_df = repair_values(df)
    assert repaired_df.columns == ["budget_musd", "vote_count", "vote_average"]
    assert set(collect_sorted_tuples(repaired_df)) == {
        (None, 0, None),
        (0.0, None, 6.5),
    }


def test_keeps_all_distinct_rows_when_id_and_status_columns_are_missing(spark):
    df = spark.sql(
        "SELECT * FROM VALUES ('A', NULL), ('A', NULL), ('A', 1) AS t(title, runtime)"
    )
    assert collect_sorted_tuples(filter_released(deduplicate(df))) == [
        ("A", None),
        ("A", 1),
    ]


def test_nan_and_empty_strings_count_as_non_null(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (1, double('NaN'), ''), (2, NULL, '') AS t(id, score, title)"
    )
    assert collect_sorted_tuples(drop_sparse_rows(df, min_values=3), "id") == [(1,)]


def test_selects_latest_record_without_falling_back_to_older_versions(spark):
    rows = [
        *(movie(1, 1, day=1), movie(2, 1, day=2, title=None)),
        *(movie(4, 2, title="Second"), movie(3, 2, title="First")),
        *(movie(5, 3, day=2, title="Newer"), movie(6, 3, day=1, status="Planned")),
        movie(7, None),
    ]
    records_df = frame(spark, "movies", rows)
    expected = [(2, "Second"), (3, "Newer")]
    assert (
        collect_sorted_tuples(
            select_films(records_df, ARCHIVE_ORDER, min_values=3), "id", "title"
        )
        == expected
    )
    assert collect_sorted_tuples(get_current_films(records_df, "title")) == expected


def test_catalog_requires_nine_values_and_preserves_large_ids(spark):
    nine_values = {**COMPLETE_RECORD, "runtime": 0}
    eight_values = {**COMPLETE_RECORD, "runtime": 0, "release_date": ""}
    records_df = frame(
        spark,
        "movies",
        [movie(1, 2**53 + 1, **nine_values), movie(2, 2, **eight_values)],
    )
    catalog_df = build_catalog(records_df, ARCHIVE_ORDER)
    assert tuple(catalog_df.columns) == CATALOG_COLUMNS
    assert len(CATALOG_COLUMNS) == 24
    assert collect_sorted_tuples(catalog_df, "id") == [(2**53 + 1,)]


def test_catalog_rows_are_a_subset_of_current_films(spark, dirty_dir):
    records_df = read_table(spark, dirty_dir, "movies")
    catalog_rows = set(collect_sorted_tuples(build_catalog(records_df, ARCHIVE_ORDER)))
    assert catalog_rows
    assert catalog_rows <= set(
        collect_sorted_tuples(get_current_films(records_df, *CATALOG_COLUMNS[1:]))
    )


def test_order_columns_puts_catalog_columns_first(spark):
    df = spark.sql("SELECT 1 AS z, 2 AS title, 3 AS a, 4 AS id")
    assert order_columns(df).columns == ["id", "title", "z", "a"]


def test_rerun_overwrites_catalog_and_logs_its_size(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "reelwright")
    output_dir = str(tmp_path / "catalog")
    catalog_build(
        spark,
        write_tables(
            tmp_path / "a",
            movies=[movie(1, 1, **COMPLETE_RECORD), movie(2, 2, **COMPLETE_RECORD)],
        ),
        output_dir,
    )
    catalog_build(
        spark,
        write_tables(tmp_path / "b", movies=[movie(3, 3, **COMPLETE_RECORD)]),
        output_dir,
    )
    assert collect_sorted_tuples(read_published(spark, output_dir), "id") == [(3,)]
    assert "1 rows and 24 columns" in caplog.text


def test_preview_limits_rows_and_selects_columns(spark):
    df = spark.range(50).selectExpr("id", "id * 2 AS twice")
    assert preview(df).count() == 10
    assert preview(df, ["twice"]).columns == ["twice"]


def test_value_counts_logs_missing_columns(spark, caplog):
    df = spark.sql("SELECT * FROM VALUES ('b'), ('b'), ('a'), (NULL) AS t(genres)")
    counts_df = value_counts(df, ["genres", "mood"], limit=2)
    assert collect_sorted_tuples(counts_df) == [
        ("genres", 1, "b", 2),
        ("genres", 2, None, 1),
    ]
    assert "mood" in caplog.text
    assert value_counts(df, ["mood"]).count() == 0


def test_every_record_is_in_catalog_or_quarantined_unchanged(
    spark, dirty_dir, tmp_path
):
    records_df = read_table(spark, dirty_dir, "movies").distinct()
    rejected_records(spark, dirty_dir, str(tmp_path))
    quarantined_df = read_published(spark, str(tmp_path)).select(*records_df.columns)
    assert quarantined_df.exceptAll(records_df).isEmpty()
    assert collect_sorted_tuples(
        records_df.exceptAll(quarantined_df), "id"
    ) == collect_sorted_tuples(build_catalog(records_df, ARCHIVE_ORDER), "id")


def test_duplicates_and_null_key_records_are_each_rejected_once(spark):
    rows = [
        *(
            movie(1, 7, **COMPLETE_RECORD),
            movie(2, 7, **COMPLETE_RECORD),
            movie(3, 7, fetched_at=None, **COMPLETE_RECORD),
        ),
        *(movie(4, None, **COMPLETE_RECORD), movie(5, None, title=None, status=None)),
        *(
            movie(6, 8, **COMPLETE_RECORD),
            movie(7, 8, day=1, title=None, **COMPLETE_RECORD),
        ),
        *(
            movie(8, 9),
            movie(9, 10, status=None, **COMPLETE_RECORD),
            movie(None, 11, **COMPLETE_RECORD),
        ),
    ]
    records_df = frame(spark, "movies", rows * 2)
    rejected_df = get_rejected_records(records_df)
    assert rejected_df.columns == [*records_df.columns, "value_count", "reason"]
    assert collect_sorted_tuples(rejected_df, "record_id", "reason") == [
        *(
            (None, "superseded"),
            (1, "superseded"),
            (3, "superseded"),
            (4, "no_id"),
            (5, "no_id"),
        ),
        *((6, "superseded"), (7, "no_title"), (8, "sparse"), (9, "not_released")),
    ]
    assert get_rejected_records(frame(spark, "movies", [])).isEmpty()


def line(film_id: int, day: int, status: str = "Released") -> dict:
    payload = f'{{"id": {film_id}, "title": "New", "status": "{status}"}}'
    return {
        "line_id": film_id,
        "file_name": "f",
        "fetched_at": at(days=day),
        "line": payload,
    }


def test_upsert_job_preserves_rows_from_previous_runs(spark, tmp_path):
    def run_upsert(input_name: str, lines: list[dict], output_name: str) -> list[tuple]:
        data_dir = write_tables(
            tmp_path / input_name, movies=[movie(1, 1), movie(3, 3)], movie_lines=lines
        )
        return collect_sorted_tuples(
            catalog_upsert(spark, data_dir, str(tmp_path / output_name)), "id", "action"
        )

    first_batch = [line(10, 1), line(3, 1, "Canceled")]
    second_batch = [line(11, 2)]
    assert run_upsert("first", first_batch, "in_turn") == [
        (1, "keep"),
        (3, "delete"),
        (10, "insert"),
    ]
    assert run_upsert("second", second_batch, "in_turn") == run_upsert(
        "both", first_batch + second_batch, "at_once"
    )
    incremental_df, single_batch_df = (
        FilmTable(spark, str(tmp_path / name)).films()
        for name in ("in_turn", "at_once")
    )
    assert collect_sorted_tuples(incremental_df) == collect_sorted_tuples(
        single_batch_df
    )
    assert collect_sorted_tuples(incremental_df, "id") == [(1,), (10,), (11,)]


def test_merge_inserts_updates_deletes_and_ignores_stale_lines(spark, tmp_path):
    table = FilmTable(spark, str(tmp_path))
    table.merge(
        archive_to_entries(
            frame(spark, "movies", [movie(100 + n, n, day=5) for n in (1, 2, 3)])
        )
    )
    lines_df = frame(
        spark,
        "movie_lines",
        [line(1, 4), line(2, 5), line(3, 6, "Canceled"), line(4, 0)],
    )
    assert collect_sorted_tuples(merge_lines(table, lines_df), "id", "action") == [
        (1, "keep"),
        (2, "update"),
        (3, "delete"),
        (4, "insert"),
    ]
    table.merge(lines_to_entries(frame(spark, "movie_lines", [line(3, 5)])))
    assert collect_sorted_tuples(table.films(), "id", "title") == [
        (1, "Film 1"),
        (2, "New"),
        (4, "New"),
    ]


def test_merging_overlapping_batches_matches_single_merge(spark, dirty_dir, tmp_path):
    lines_df = read_table(spark, dirty_dir, "movie_lines")
    single_batch_table = FilmTable(spark, str(tmp_path / "a"))
    incremental_table = FilmTable(spark, str(tmp_path / "b"))
    single_batch_table.merge(lines_to_entries(lines_df))
    for batch_filter in ("line_id >= 150", "line_id < 250"):
        incremental_table.merge(lines_to_entries(lines_df.filter(batch_filter)))
    assert collect_sorted_tuples(incremental_table.films()) == collect_sorted_tuples(
        single_batch_table.films()
    )
