"""Streaming jobs for daily popularity rankings and saved search alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwright.catalog.films import film_columns
from reelwright.catalog.quality import is_listed
from reelwright.operators.latest import latest_per_key
from reelwright.operators.ranking import top_per_group
from reelwright.reports.search import SEARCHED_COLUMNS, match_searches
from reelwright.sources.tables import read_table, stream_table
from reelwright.sources.upsert_table import UpsertTable
from reelwright.streaming.runner import (
    append_to_table,
    for_each_batch,
    deduplicate_locally,
)
from reelwright.workspace import output_folder

_DAILY_LIST_SCHEMA = (
    "fetch_day date, position int, id bigint, peak_popularity double, fetches bigint"
)


def daily_peaks(records: DataFrame) -> DataFrame:
    """Aggregate a stream of records into peak popularity and distinct record count per UTC day and film."""
    listed_records = records.filter(is_listed()).select(
        "record_id", F.to_date("fetched_at").alias("fetch_day"), "id", "popularity"
    )
    return (
        listed_records.dropna()
        .dropDuplicates(["record_id"])
        .groupBy("fetch_day", "id")
        .agg(
            F.max("popularity").alias("peak_popularity"), F.count("*").alias("fetches")
        )
    )


class DailyRankings:
    """The top ``limit`` films by popularity for each day."""

    def __init__(self, spark: SparkSession, output: str, limit: int):
        self.table = UpsertTable(
            spark,
            f"{output}/lists",
            StructType.fromDDL(_DAILY_LIST_SCHEMA),
            ["fetch_day", "position"],
        )
        self.limit = limit

    def add(self, changed_peaks: DataFrame) -> None:
        """Update the rankings. Peaks never decrease, so only already ranked or changed films are candidates."""
        candidates = (
            self.table.read().unionByName(self._leaders(changed_peaks)).drop("position")
        )
        self.table.replace(
            self._leaders(latest_per_key(candidates, ["fetch_day", "id"], ["fetches"]))
        )

    def _leaders(self, peaks: DataFrame) -> DataFrame:
        return top_per_group(
            peaks, ["fetch_day"], [F.desc("peak_popularity"), "id"], self.limit
        )


def first_matches(records: DataFrame, searches: DataFrame) -> DataFrame:
    """Emit one alert per search and film, from the first batch of ``records`` in which the film matches."""
    films = records.filter(F.isnotnull("id") & is_listed()).select(
        "id", "record_id", *film_columns(*SEARCHED_COLUMNS)
    )
    keys = ["search_id", "id"]
    return deduplicate_locally(
        match_searches(films, searches).select(*keys, "record_id"), keys
    ).dropDuplicates(keys)


def stream_daily_most_popular(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    limit: int = 10,
) -> DataFrame:
    """Maintain daily rankings of the most popular films from the stream of fetched records."""
    output = output_folder(spark, output)
    rankings = DailyRankings(spark, output, limit)
    peaks = daily_peaks(stream_table(spark, data_dir, "movies"))
    for_each_batch(
        peaks, lambda batch_df, _: rankings.add(batch_df), output, every, mode="update"
    )
    return rankings.table.read()


def stream_search_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Alert once per saved search and film when an incoming record matches the search."""
    alerts = first_matches(
        stream_table(spark, data_dir, "movies"),
        read_table(spark, data_dir, "saved_searches"),
    )
    return append_to_table(alerts, output_folder(spark, output), every)
