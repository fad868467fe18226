"""Trend line fitting for the revenue vs. budget chart."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.catalog.films import load_films
from reelwright.functions.numbers import correlation, has_multiple_values
from reelwright.reports.genres import explode_genres

# Smaller amounts were most likely entered in millions instead of dollars.
MIN_PLAUSIBLE_MUSD = 0.01
MIN_FILMS_FOR_LINE = 3


def has_plausible_money() -> Column:
    return (F.col("budget_musd") >= MIN_PLAUSIBLE_MUSD) & (
        F.col("revenue_musd") >= MIN_PLAUSIBLE_MUSD
    )


def fit_trend_lines(films: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ln(revenue) on ln(budget) per genre. The null-genre row covers all films."""
    log_amounts = films.filter(has_plausible_money()).select(
        "genres", F.log("budget_musd").alias("x"), F.log("revenue_musd").alias("y")
    )
    can_fit = (F.count("*") >= MIN_FILMS_FOR_LINE) & has_multiple_values("x")
    slope = F.when(can_fit, F.try_divide(F.covar_pop("x", "y"), F.var_pop("x")))
    return (
        explode_genres(log_amounts, with_total=True)
        .groupBy("genre")
        .agg(
            F.count("*").alias("film_count"),
            slope.alias("slope"),
            (F.avg("y") - slope * F.avg("x")).alias("intercept"),
            F.when(can_fit, correlation("x", "y") ** 2).alias("r_squared"),
        )
    )


def revenue_budget_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the trend line of revenue on budget, overall and per genre."""
    return fit_trend_lines(
        load_films(spark, data_dir, "genres", "budget_musd", "revenue_musd")
    )
