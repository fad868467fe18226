"""End-to-end pipeline from the fetch log to landed files, the catalog and all reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.catalog.build import CATALOG_INPUT_SCHEMA, clean_records, order_columns
from reelwright.catalog.quality import select_films
from reelwright.functions.columns import make_struct
from reelwright.ingest.landing import (
    LandingOutput,
    land_records,
    resolve_request_outcomes,
)
from reelwright.operators.skew import splittable_join, task_rows
from reelwright.plans.catalog_reports import (
    REPORTS,
    Report,
    write_output,
    write_reports,
)
from reelwright.sources.json_lines import parse_records
from reelwright.sources.tables import read_table
from reelwright.workspace import output_folder


def landed_catalog(landing: LandingOutput) -> DataFrame:
    """Build the catalog from landed records, deduplicating by ID and keeping the latest request's record."""
    cleaned_df = clean_records(
        parse_records(landing.lines(), CATALOG_INPUT_SCHEMA).drop("parsed")
    )
    latest_requests_df = landing.latest_requests()
    if landing.saved <= task_rows(cleaned_df.sparkSession):
        latest_requests_df = F.broadcast(latest_requests_df)
    joined_df = splittable_join(cleaned_df, latest_requests_df, ["digest"]).drop(
        "digest"
    )
    return order_columns(select_films(joined_df, ["request_id"]))


def run_analysis(
    requests: DataFrame,
    attempts: DataFrame,
    output: str,
    reports: Mapping[str, Report] = REPORTS,
) -> DataFrame:
    """Write ``landed``, ``catalog`` and each report to ``<output>/<name>``.

    Returns each output's row count and revenue total, collected during the write. Every output is
    published atomically and depends only on the input, so an interrupted run is safe to rerun.
    """
    spark = requests.sparkSession
    landing = land_records(
        resolve_request_outcomes(requests, attempts), f"{output}/landed"
    )
    catalog = write_output("catalog", landed_catalog(landing), "revenue_musd", output)
    published = {"catalog": catalog, **write_reports(catalog.read(), output, reports)}

    output_stats = [("landed", landing.saved, None)]
    output_stats += [
        (name, version.count, version.metrics.get("revenue"))
        for name, version in published.items()
    ]
    summary_rows = [
        make_struct(
            output=F.lit(name),
            row_count=F.lit(count).cast("long"),
            revenue_musd=F.lit(revenue).cast("double"),
        )
        for name, count, revenue in output_stats
    ]
    return spark.tvf.inline(F.array(*summary_rows))


def full_analysis_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline, from the fetch log to reports and chart data, and return a summary of the outputs."""
    requests, attempts = (
        read_table(spark, data_dir, name)
        for name in ("fetch_requests", "fetch_attempts")
    )
    return run_analysis(requests, attempts, output_folder(spark, output))
