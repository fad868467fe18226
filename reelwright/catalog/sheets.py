"""Clean manually maintained film spreadsheets and use them to fill missing values in the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.catalog.build import clean_records
from reelwright.catalog.films import load_films
from reelwright.catalog.quality import (
    deduplicate,
    filter_released,
    drop_missing_required,
)
from reelwright.functions.dates import strict_date
from reelwright.functions.numbers import parse_number, to_millions
from reelwright.functions.text import title_key
from reelwright.operators.skew import splittable_join
from reelwright.sources.tables import read_table

_JOIN_KEYS = ["title_key", "release_date"]


def clean_sheets(sheets: DataFrame) -> DataFrame:
    """Apply catalogue cleaning to sheet rows with a title and deduplicate them, counting occurrences in ``copies``."""
    cleaned = clean_records(sheets.drop("sheet_id"))
    return filter_released(
        deduplicate(drop_missing_required(cleaned), count_as="copies")
    )


def propose_budgets(films: DataFrame, sheets: DataFrame) -> DataFrame:
    """For each film missing a budget, return the most frequent amount in sheet rows matching its title and date.

    Ties go to the smaller amount, and ``offers`` counts the distinct amounts. The sheets are aggregated to
    one row per join key first, so the join can't fan out.
    """
    amounts = sheets.select(
        title_key("title").alias("title_key"),
        strict_date("release_date").alias("release_date"),
        parse_number("budget").alias("amount"),
    )
    amount_counts = (
        amounts.dropna()
        .filter(F.col("amount") > 0)
        .groupBy(*_JOIN_KEYS, "amount")
        .count()
    )
    most_frequent_amount = F.min_by("amount", F.struct(-F.col("count"), "amount"))
    proposals = amount_counts.groupBy(*_JOIN_KEYS).agg(
        F.count("*").alias("offers"),
        to_millions(most_frequent_amount).alias("budget_musd"),
    )
    missing_budget = films.filter(F.isnull("budget_musd")).select(
        "id", "title", title_key("title").alias("title_key"), "release_date"
    )
    return splittable_join(missing_budget.dropna(), proposals, _JOIN_KEYS).select(
        "id", "title", "offers", "budget_musd"
    )


def sheet_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the string-typed sheet rows: safely cast numbers and dates, repair values and deduplicate."""
    return clean_sheets(read_table(spark, data_dir, "movie_sheets"))


def sheet_budget_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose values from the sheets for films with a missing budget."""
    films = load_films(spark, data_dir, "title", "release_date", "budget_musd")
    return propose_budgets(films, read_table(spark, data_dir, "movie_sheets"))
