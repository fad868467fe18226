"""Derive version history, snapshot diffs and vote growth from repeated fetches of each film."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.catalog.films import film_columns
from reelwright.catalog.quality import ARCHIVE_ORDER, is_listed
from reelwright.functions.dates import (
    SECONDS_PER_DAY,
    seconds_between,
    parse_utc_timestamp,
)
from reelwright.operators.latest import latest_per_key
from reelwright.operators.ranking import top_rows
from reelwright.operators.running import (
    SortedSlices,
    group_sum,
    max_preceding,
    row_position,
)
from reelwright.sources.published import publish
from reelwright.sources.tables import read_table
from reelwright.workspace import output_folder

TRACKED_COLUMNS = ("title", "status", "budget", "revenue")
COMPARED_COLUMNS = ("title", "budget_musd", "revenue_musd")


def build_version_history(
    records: DataFrame, columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 history: one row per run of an id's consecutive fetches with equal raw ``columns`` values.

    A version is valid from its first fetch until the next version's first fetch. Among records with the same
    id and fetch timestamp, the highest ``record_id`` is used.
    """
    states = records.filter(F.isnotnull("id")).select(
        "id", *ARCHIVE_ORDER, F.struct(*columns).alias("state")
    )
    fetches = latest_per_key(states, ["id", "fetched_at"], ["record_id"]).drop(
        "record_id"
    )
    numbered = SortedSlices.of(fetches, ["fetched_at"], ["id"]).with_running(
        number=row_position(),
        total=group_sum(F.lit(1)),
        previous=max_preceding(F.struct("fetched_at", "state")),
    )
    version_starts = numbered.then(
        lambda df: df.filter(~F.col("state").eqNullSafe(F.col("previous.state")))
    )
    versions = version_starts.reversed().with_running(
        from_end=row_position(),
        versions=group_sum(F.lit(1)),
        following=max_preceding(F.struct(-F.col("number"), "number", "fetched_at")),
    )
    return versions.rows.select(
        "id",
        (F.col("versions") - F.col("from_end") + 1).cast("int").alias("version"),
        "state.*",
        F.col("fetched_at").alias("valid_from"),
        F.col("following.fetched_at").alias("valid_to"),
        (F.coalesce("following.number", F.col("total") + 1) - F.col("number")).alias(
            "fetches"
        ),
    )


def diff_snapshots(
    records: DataFrame, since: str, columns: Sequence[str] = COMPARED_COLUMNS
) -> DataFrame:
    """Return the films added, removed or changed by records fetched at or after the UTC timestamp ``since``.

    Both snapshots are computed in one aggregation, so the archive is scanned once and no join is needed.
    """
    version = F.struct(
        *ARCHIVE_ORDER,
        F.when(is_listed(), F.struct(*film_columns(*columns))).alias("film"),
    )
    before_cutoff = F.col("version.fetched_at") < parse_utc_timestamp(since)
    snapshots = (
        records.filter(F.isnotnull("id"))
        .select("id", version.alias("version"))
        .groupBy("id")
        .agg(
            F.max(F.when(before_cutoff, F.col("version")))["film"].alias("old"),
            F.max("version")["film"].alias("new"),
        )
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    values = [
        F.col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in columns
        for side in ("old", "new")
    ]
    return snapshots.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        "id", change_type.alias("change"), *values
    )


def rank_by_vote_growth(records: DataFrame, limit: int = 100) -> DataFrame:
    """Rank ids by votes gained per day between their first and last fetches, which must be at least a day apart."""
    first_and_last = (
        records.filter(F.isnotnull("id") & F.isnotnull("vote_count"))
        .groupBy("id")
        .agg(
            F.min(F.struct(*ARCHIVE_ORDER, "vote_count")).alias("first"),
            F.max(F.struct(*ARCHIVE_ORDER, "vote_count", "title")).alias("last"),
        )
    )
    elapsed_seconds = seconds_between("first.fetched_at", "last.fetched_at")
    votes_gained = F.col("last.vote_count").cast("decimal(20,0)") - F.col(
        "first.vote_count"
    )
    votes_per_day = votes_gained / (elapsed_seconds.cast("double") / SECONDS_PER_DAY)
    vote_growth = first_and_last.filter(elapsed_seconds >= SECONDS_PER_DAY).select(
        "id",
        "last.title",
        votes_gained.try_cast("long").alias("votes_gained"),
        votes_per_day.alias("votes_per_day"),
    )
    ranked = top_rows(vote_growth, [F.desc("votes_per_day"), "id"], limit)
    return ranked.select("id", "position", "title", "votes_gained", "votes_per_day")


def film_change_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the history of each film's title, status, budget and revenue as an SCD Type 2 table."""
    return publish(
        build_version_history(read_table(spark, data_dir, "movies")),
        output_folder(spark, output),
    ).read()


def catalog_snapshot_diff(
    spark: SparkSession, data_dir: str, since: str = "2024-04-01 00:00:00"
) -> DataFrame:
    """Compare a point-in-time snapshot of the films with the current snapshot."""
    return diff_snapshots(read_table(spark, data_dir, "movies"), since)


def vote_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 films by votes gained per day."""
    return rank_by_vote_growth(read_table(spark, data_dir, "movies"))
