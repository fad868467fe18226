"""Check the physical plan properties that job performance on large tables depends on."""

import re

import pytest

from reelwright.catalog.audit import get_rejected_records
from reelwright.catalog.build import build_catalog, build_catalog_from_lines
from reelwright.catalog.quality import ARCHIVE_ORDER
from reelwright.jobs import discover_jobs
from reelwright.sources.tables import read_table
from tests.support import executed_plan, settings

JOBS = discover_jobs()


@pytest.fixture(autouse=True)
def whole_plans(spark, as_if_large):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


def read_schema(plan: str) -> str:
    (schema,) = re.findall(r"ReadSchema: (\S+)", plan)
    return schema


def count_shuffles(plan: str) -> int:
    """Count the shuffle exchanges in a plan. A reused exchange counts once."""
    return len(re.findall(r"- Exchange ", plan))


def test_catalog_prunes_nested_credits_fields_and_shuffles_once(spark, dirty_dir):
    plan = executed_plan(
        build_catalog(read_table(spark, dirty_dir, "movies"), ARCHIVE_ORDER)
    )
    assert (
        "<cast:array<struct<name:string>>,crew:array<struct<name:string,job:string>>>"
        in read_schema(plan)
    )
    assert "homepage" not in read_schema(plan)
    assert "PushedFilters: [IsNotNull(id)]" in plan
    assert "partial_max" in plan
    assert count_shuffles(plan) == 1


def test_rejections_shuffle_full_records_once(spark, dirty_dir):
    plan = executed_plan(get_rejected_records(read_table(spark, dirty_dir, "movies")))
    # Two of the three shuffles carry only the IDs and timestamps that identify each film's latest record.
    assert count_shuffles(plan) == 3
    assert (
        "ReadSchema: struct<record_id:bigint,fetched_at:timestamp_ntz,id:bigint>"
        in plan
    )
    assert "Broadcast" not in plan


def test_filters_do_not_reparse_json(spark, dirty_dir):
    plan = executed_plan(
        build_catalog_from_lines(read_table(spark, dirty_dir, "movie_lines"))
    )
    assert sum("from_json" in line for line in plan.splitlines()) == 1


@pytest.mark.parametrize(
    ("name", "most_shuffles", "unread"),
    [
        ("film_financials", 1, "credits"),
        ("kpi_rankings", 2, "credits"),
        ("director_success", 2, "cast"),
        ("franchise_vs_standalone", 2, "poster_path"),
        ("category_value_counts", 2, "overview"),
        ("quality_funnel", 2, "character"),
        ("catalog_snapshot_diff", 1, "genres"),
        ("actor_success", 2, "character"),
        ("people_directory", 3, "profile_path"),
        ("column_profile", 2, "profile_path"),
        ("genre_decade_rollup", 2, "credits"),
    ],
)
def test_report_uses_single_pruned_scan_without_python_udfs(
    spark, dirty_dir, name, most_shuffles, unread
):
    plan = executed_plan(JOBS[name](spark, dirty_dir))
    assert unread not in read_schema(plan)
    assert count_shuffles(plan) <= most_shuffles
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_top_n_limit_is_applied_before_shuffle(spark, dirty_dir):
    assert "TakeOrderedAndProject" in executed_plan(
        JOBS["director_success"](spark, dirty_dir)
    )
    plan = executed_plan(JOBS["kpi_rankings"](spark, dirty_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)
    assert re.search(
        r"Generate posexplode.*, \[id#\w+\], false, \[list#\d+, sort_key#\d+\]", plan
    )
