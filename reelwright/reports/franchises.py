"""Franchise reports: comparison with standalone films, rankings and sequel performance."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.catalog.films import load_films
from reelwright.functions.numbers import (
    from_money_units,
    money_mean,
    money_total,
    to_money_units,
    roi,
)
from reelwright.operators.quantiles import exact_quantiles
from reelwright.operators.ranking import rank_all
from reelwright.operators.running import (
    max_preceding,
    row_position,
    cumulative_sum,
    with_running,
)

log = logging.getLogger(__name__)

# The relative rank error of the approximate median is at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 50_000


def is_franchise() -> Column:
    """Return whether the film's collection name is non-null. An empty name counts as a franchise."""
    return F.isnotnull("belongs_to_collection")


def compare_franchises(films: DataFrame, exact_median: bool = False) -> DataFrame:
    """Compare franchise and standalone films on median ROI and mean revenue, budget, popularity and rating.

    The median is never interpolated. It is approximate unless ``exact_median`` is set, which requires a sort.
    """
    labelled_df = films.withColumns({"is_franchise": is_franchise(), "roi": roi()})
    summary_df = labelled_df.groupBy("is_franchise").agg(
        money_mean("revenue_musd").alias("mean_revenue"),
        F.percentile_approx("roi", 0.5, MEDIAN_ACCURACY).alias("median_roi"),
        money_mean("budget_musd").alias("mean_budget"),
        F.avg("popularity").alias("mean_popularity"),
        F.avg("vote_average").alias("mean_rating"),
    )
    if not exact_median:
        return summary_df
    medians_df = exact_quantiles(
        labelled_df, ["is_franchise"], "roi", {"median_roi": 50}
    )
    return (
        summary_df.drop("median_roi")
        .join(medians_df, "is_franchise", "left")
        .select(*summary_df.columns)
    )


def rank_franchises(films: DataFrame) -> DataFrame:
    """Aggregate film count, budget, revenue and rating by collection name, and rank by total revenue."""
    money_aggs = [
        aggregate(column).alias(f"{prefix}_{column}")
        for column in ("budget_musd", "revenue_musd")
        for prefix, aggregate in (("total", money_total), ("mean", money_mean))
    ]
    totals_df = (
        films.filter(is_franchise())
        .groupBy("belongs_to_collection")
        .agg(
            F.count("*").alias("count_movies"),
            *money_aggs,
            F.avg("vote_average").alias("mean_rating"),
        )
    )
    ranked_df, count = rank_all(
        totals_df, [F.desc_nulls_last("total_revenue_musd"), "belongs_to_collection"]
    )
    log.info("%d franchises ranked", count)
    name_column, *metric_columns = totals_df.columns
    return ranked_df.select(name_column, "position", *metric_columns)


def compare_sequels(films: DataFrame) -> DataFrame:
    """Compare each dated film with the previous release in its collection, and add cumulative collection revenue."""
    entries_df = with_running(
        films.dropna(subset=["collection_id", "release_date"]),
        order=["release_date", "id"],
        group=["collection_id"],
        entry_number=row_position(),
        previous=max_preceding(
            F.struct("release_date", "id", "revenue_musd", "vote_average")
        ),
        earned=cumulative_sum(to_money_units("revenue_musd")),
    )
    return entries_df.select(
        "id",
        "collection_id",
        F.col("entry_number").cast("int"),
        F.datediff("release_date", "previous.release_date").alias(
            "days_since_previous"
        ),
        F.try_divide("revenue_musd", "previous.revenue_musd").alias("revenue_ratio"),
        (F.col("vote_average") - F.col("previous.vote_average")).alias("rating_change"),
        from_money_units("earned").alias("running_revenue_musd"),
    )


def franchise_vs_standalone(
    spark: SparkSession, data_dir: str, catalog: str | None = None
) -> DataFrame:
    """Compare franchise and standalone films on revenue, ROI, budget, popularity and rating."""
    columns = (
        "belongs_to_collection",
        "budget_musd",
        "revenue_musd",
        "popularity",
        "vote_average",
    )
    return compare_franchises(load_films(spark, data_dir, *columns, catalog=catalog))


def franchise_success(
    spark: SparkSession, data_dir: str, catalog: str | None = None
) -> DataFrame:
    """Rank all franchises by total revenue."""
    columns = ("belongs_to_collection", "budget_musd", "revenue_musd", "vote_average")
    return rank_franchises(load_films(spark, data_dir, *columns, catalog=catalog))


def sequel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each franchise film's revenue and rating with those of the previous release."""
    return compare_sequels(
        load_films(
            spark,
            data_dir,
            "collection_id",
            "release_date",
            "revenue_musd",
            "vote_average",
        )
    )
