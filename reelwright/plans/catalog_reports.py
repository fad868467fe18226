"""Clean the data once, then build all rankings, searches, aggregate reports and charts from the stored catalog."""

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from reelwright.catalog.build import catalog_build
from reelwright.catalog.profile import value_counts
from reelwright.functions.columns import make_struct
from reelwright.functions.numbers import money_total
from reelwright.reports.charts import (
    franchise_revenue_bars,
    genre_roi_bars,
    scatter_points,
    yearly_revenue_line,
)
from reelwright.reports.franchises import compare_franchises, rank_franchises
from reelwright.reports.people import rank_directors
from reelwright.reports.rankings import Ranking, kpi_lists, rank_many
from reelwright.reports.search import (
    ACTOR_WITH_DIRECTOR,
    SCIENCE_FICTION_ACTION,
    search_films,
)
from reelwright.sources.published import Published, publish, read_stored
from reelwright.workspace import output_folder

log = logging.getLogger(__name__)

# Columns whose values are approximated with a sketch.
ESTIMATED_COLUMNS = ("median_roi",)


class Report(NamedTuple):
    """The definition of a report computed from the catalog.

    ``key`` uniquely identifies each row and is empty for samples. ``revenue_column`` is summed as a control total.
    """

    compute: Callable[[DataFrame], DataFrame]
    key: Sequence[str] = ()
    revenue_column: str | None = None


REPORTS = {
    "kpi_rankings": Report(kpi_lists, ["ranking", "position"]),
    "search_genre_cast": Report(
        lambda films: search_films(
            films,
            SCIENCE_FICTION_ACTION,
            "title",
            "genres",
            "vote_average",
            "revenue_musd",
        ),
        ["id"],
        "revenue_musd",
    ),
    "search_cast_director": Report(
        lambda films: search_films(
            films,
            ACTOR_WITH_DIRECTOR,
            "title",
            "director",
            "vote_average",
            "revenue_musd",
        ),
        ["id"],
        "revenue_musd",
    ),
    "franchise_vs_standalone": Report(compare_franchises, ["is_franchise"]),
    "franchise_success": Report(
        rank_franchises, ["belongs_to_collection"], "total_revenue_musd"
    ),
    "director_success": Report(rank_directors, ["director"], "total_revenue_musd"),
    "revenue_budget_points": Report(
        lambda films: scatter_points(films, "budget_musd", "revenue_musd")
    ),
    "roi_by_genre": Report(genre_roi_bars, ["genre"]),
    "popularity_rating_points": Report(
        lambda films: scatter_points(films, "vote_average", "popularity")
    ),
    "yearly_box_office": Report(
        yearly_revenue_line, ["release_year"], "total_revenue_musd"
    ),
    "franchise_mean_revenue": Report(franchise_revenue_bars, ["is_franchise"]),
}


def write_output(
    name: str, df: DataFrame, revenue_column: str | None, output: str
) -> Published:
    """Publish ``df`` to ``<output>/<name>``, recording the sum of ``revenue_column`` as the ``revenue`` metric."""
    metrics = {"revenue": money_total(revenue_column)} if revenue_column else None
    published = publish(df, f"{output}/{name}", metrics=metrics)
    log.info(
        "%s: %d rows and %d columns written to %s",
        name,
        published.count,
        len(df.columns),
        published.location,
    )
    if not published.count:
        log.warning("%s is empty", name)
    return published


def write_reports(
    films: DataFrame, output: str, reports: Mapping[str, Report] = REPORTS
) -> dict[str, Published]:
    """Compute each report from the ``films`` catalog and write it to ``<output>/<name>``."""

    @inheritable_thread_target(films.sparkSession)
    def write_report(name: str) -> Published:
        return write_output(
            name, reports[name].compute(films), reports[name].revenue_column, output
        )

    # The reports are independent and end in small stages, so running them concurrently improves cluster utilization.
    with ThreadPoolExecutor(max(len(reports), 1)) as pool:
        return dict(zip(reports, pool.map(write_report, reports)))


def unpivot_report(name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Unpivot a report's numeric measures to long format. ``item`` is the source row's key as a string."""

    def build_measure_struct(column: str) -> Column:
        number = F.col(column).cast("double")
        null_value = F.lit(None).cast("double")
        value, estimate = (
            (null_value, number)
            if column in ESTIMATED_COLUMNS
            else (number, null_value)
        )
        return make_struct(measure=F.lit(column), value=value, estimate=estimate)

    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return df.select(
        F.lit(name).alias("report"),
        F.concat_ws(
            "|",
            *(
                F.coalesce(F.col(column).cast("string"), F.lit("unknown"))
                for column in key
            ),
        ).alias("item"),
        (F.col("id") if "id" in df.columns else F.lit(None).cast("long")).alias(
            "movie_id"
        ),
        F.inline(
            F.array(
                *(
                    build_measure_struct(column)
                    for column in numeric_columns
                    if column not in (*key, "id")
                )
            )
        ),
    ).select("report", "item", "measure", "movie_id", "value", "estimate")


def stored_catalog_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    catalog: str | None = None,
    metric: str | None = None,
    ascending: bool = False,
    limit: int = 10,
    min_budget: float | None = None,
    min_votes: int | None = None,
    counted: Sequence[str] = (),
) -> DataFrame:
    """Store the catalog, write all reports from that table alone, and return the keyed reports in long format.

    If ``catalog`` is set, reuse that stored catalog without reading raw records. If ``metric`` is set, also write a
    ``ranking`` using the options that follow it. If ``counted`` is set, also write ``value_counts`` for those columns.
    """
    output = output_folder(spark, output)
    extra_reports = {}
    films = (
        read_stored(spark, catalog)
        if catalog
        else catalog_build(spark, data_dir, f"{output}/catalog")
    )
    if metric:
        ranking = Ranking(metric, ascending, limit, min_budget, min_votes)
        extra_reports["ranking"] = Report(
            lambda df: rank_many(df, {metric: ranking}, "title")
        )
    if counted:
        extra_reports["value_counts"] = Report(lambda df: value_counts(df, counted))
    published = write_reports(films, output, REPORTS | extra_reports)
    unpivoted_dfs = (
        unpivot_report(name, published[name].read(), report.key)
        for name, report in REPORTS.items()
        if report.key
    )
    return reduce(DataFrame.union, unpivoted_dfs)
