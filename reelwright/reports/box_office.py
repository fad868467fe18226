"""Box office reports by film, studio, year and budget band."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwright.catalog.films import load_films
from reelwright.functions.numbers import (
    ROI_MIN_BUDGET_MUSD,
    money_mean,
    money_total,
    to_money_units,
    profit,
    roi,
    fraction_where,
)
from reelwright.operators.running import group_sum, cumulative_sum, with_running
from reelwright.reports.franchises import is_franchise
from reelwright.workspace import materialize

# Lower bounds of the budget bands, in millions of USD.
BUDGET_BANDS = (0, 1, 10, 50, 100, 200)


def with_financials(
    films: DataFrame, min_budget: float = ROI_MIN_BUDGET_MUSD
) -> DataFrame:
    """Add ``profit``, and ``roi`` for budgets of at least ``min_budget``."""
    return films.withColumns({"profit": profit(), "roi": roi(min_budget)})


def studio_shares(films: DataFrame) -> DataFrame:
    """Compute each company's revenue and market share per year, splitting revenue equally among co-producers."""
    eligible_df = films.filter(
        F.isnotnull("release_year")
        & (F.col("revenue_musd") > 0)
        & (F.size("company_ids") > 0)
    )
    allocated_revenue = F.try_divide("revenue_musd", F.size("company_ids"))
    studios_df = (
        eligible_df.select(
            "release_year",
            allocated_revenue.alias("portion"),
            F.explode("company_ids").alias("company_id"),
        )
        .groupBy("release_year", "company_id")
        .agg(F.count("*").alias("film_count"), F.sum("portion").alias("revenue_musd"))
    )
    # Safe to broadcast: years have four digits, so there are fewer than 10,000 totals.
    totals_df = F.broadcast(
        eligible_df.groupBy("release_year").agg(
            money_total("revenue_musd").alias("market")
        )
    )
    return studios_df.join(totals_df, "release_year").selectExpr(
        *studios_df.columns, "revenue_musd / market AS share"
    )


def concentration(films: DataFrame) -> DataFrame:
    """Rank films with positive revenue and compute the cumulative share of films and revenue at each rank.

    Running totals are computed over distinct revenues, so tied films get equal values.
    """
    eligible_df = materialize(
        films.filter(F.col("revenue_musd") > 0).select("id", "revenue_musd")
    )
    revenue_counts_df = eligible_df.groupBy("revenue_musd").agg(
        F.count("*").alias("films")
    )
    revenue_subtotal = to_money_units("revenue_musd") * F.col("films")
    cumulative_df = with_running(
        revenue_counts_df,
        [F.desc("revenue_musd")],
        films_so_far=cumulative_sum("films"),
        all_films=group_sum("films"),
        earned_so_far=cumulative_sum(revenue_subtotal),
        all_earned=group_sum(revenue_subtotal),
    )
    return eligible_df.join(cumulative_df, "revenue_musd").select(
        "id",
        "revenue_musd",
        (F.col("films_so_far") - F.col("films") + 1).alias("revenue_rank"),
        (F.col("films_so_far") / F.col("all_films")).alias("film_share"),
        (F.col("earned_so_far") / F.col("all_earned")).alias("revenue_share"),
    )


def yearly_trend(films: DataFrame, window_years: int = 5) -> DataFrame:
    """Compute yearly revenue with year-over-year growth and a moving average, filling missing years with zero.

    The unpartitioned windows run over the yearly totals, which have fewer than 10,000 rows.
    """
    totals_df = (
        films.filter(F.isnotnull("release_year"))
        .groupBy(F.col("release_year").alias("year"))
        .agg(F.count("*").alias("films"), money_total("revenue_musd").alias("revenue"))
    )
    fill_end_year = F.coalesce(F.lead("year").over(Window.orderBy("year")) - 1, "year")
    has_films = F.col("release_year") == F.col("year")
    gap_filled_df = (
        totals_df.withColumn("until", fill_end_year)
        .withColumn("release_year", F.explode(F.sequence("year", "until")))
        .select(
            "release_year",
            F.when(has_films, F.col("films")).alias("film_count"),
            F.when(has_films, F.col("revenue")).alias("total_revenue_musd"),
        )
        .fillna(0)
    )
    year_window = Window.orderBy("release_year")
    return gap_filled_df.withColumns(
        {
            "growth": F.try_divide(
                "total_revenue_musd", F.lag("total_revenue_musd").over(year_window)
            )
            - 1,
            "moving_mean_musd": F.avg("total_revenue_musd").over(
                year_window.rowsBetween(1 - window_years, 0)
            ),
        }
    )


def returns_by_budget_band(
    films: DataFrame, bands: Sequence[int] = BUDGET_BANDS
) -> DataFrame:
    """Compute revenue, profit and break-even rate per budget band, for franchise and standalone films."""
    budget = F.col("budget_musd")
    revenue = F.col("revenue_musd")
    band = F.coalesce(
        *(
            F.when(budget >= lower_bound, lower_bound)
            for lower_bound in sorted(bands, reverse=True)
        )
    )
    return (
        films.filter((budget > 0) & revenue.isNotNull())
        .groupBy(band.alias("band_from"), is_franchise().alias("is_franchise"))
        .agg(
            F.count("*").alias("film_count"),
            money_mean(revenue).alias("mean_revenue_musd"),
            money_total(profit()).alias("total_profit_musd"),
            (money_total(revenue) / money_total(budget)).alias("pooled_roi"),
            fraction_where(revenue >= budget).alias("break_even_share"),
        )
    )


def film_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report profit and return on investment for every film."""
    return with_financials(
        load_films(spark, data_dir, "title", "budget_musd", "revenue_musd")
    )


def studio_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each studio's share of the yearly box office, with co-productions split equally."""
    return studio_shares(
        load_films(spark, data_dir, "release_year", "revenue_musd", "company_ids")
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank films by revenue and report the cumulative box office share at each rank."""
    return concentration(load_films(spark, data_dir, "revenue_musd"))


def box_office_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the yearly box office as a gap-filled time series, with growth and a five-year moving average."""
    return yearly_trend(load_films(spark, data_dir, "release_year", "revenue_musd"))


def budget_band_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report returns per budget band, for franchise and standalone films."""
    return returns_by_budget_band(
        load_films(
            spark, data_dir, "budget_musd", "revenue_musd", "belongs_to_collection"
        )
    )
