"""Incrementally update the cleaned rows, the film table and the yearly box office as records arrive."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from reelwright.catalog.build import (
    CATALOG_COLUMNS,
    CATALOG_INPUT_SCHEMA,
    LINE_ORDER,
    clean_records,
)
from reelwright.catalog.films import film_columns
from reelwright.catalog.quality import (
    ARCHIVE_ORDER,
    is_listed,
    filter_released,
    drop_missing_required,
)
from reelwright.catalog.upsert import FilmTable, archive_to_entries
from reelwright.functions.columns import alias_columns
from reelwright.functions.dates import seconds_between, parse_utc_timestamp
from reelwright.functions.numbers import money_total
from reelwright.session import register_pickle_by_value
from reelwright.sources.json_lines import parse_records
from reelwright.sources.tables import stream_table
from reelwright.sources.upsert_table import UpsertTable
from reelwright.streaming.runner import (
    append_to_table,
    for_each_batch,
    deduplicate_locally,
)
from reelwright.workspace import Staged, output_folder

register_pickle_by_value(__name__)

_TOTALS_SCHEMA = "release_year int, film_count bigint, earner_count bigint, total_revenue_musd double"
# A record's contribution to the totals. The version fields come first to set the sort order. Year 0 means unknown.
_VERSION_FIELDS = {"id": "<i8", "fetched_micros": "<i8", "record_id": "<i8"}
_METRIC_FIELDS = {
    "film_count": "<i1",
    "earner_count": "<i1",
    "total_revenue_musd": "<f8",
}
_CONTRIBUTION_DTYPE = np.dtype(
    [*_VERSION_FIELDS.items(), ("release_year", "<i4"), *_METRIC_FIELDS.items()]
)
# Consecutive ids share a state entry to amortize the overhead of each Python call.
_IDS_PER_STATE_ENTRY = 256


def clean_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into catalogue columns, keeping released films with a title. Ids are not deduplicated."""
    records = parse_records(lines.select(*LINE_ORDER, "line"), CATALOG_INPUT_SCHEMA)
    return clean_records(filter_released(drop_missing_required(records))).select(
        *LINE_ORDER, *CATALOG_COLUMNS
    )


def compute_box_office_deltas(records: DataFrame) -> DataFrame:
    """Convert a stream of records into a stream of deltas to the yearly totals.

    Spark's state store holds each id's current contribution. A newer record retracts it and emits its own,
    so the cost of a batch depends on its size, not on the number of films already processed.
    """
    films = records.where(F.isnotnull("id")).select(
        "id",
        *ARCHIVE_ORDER,
        is_listed().alias("listed"),
        *film_columns("release_year", "revenue_musd"),
    )
    revenue = F.when(F.col("listed"), F.col("revenue_musd"))
    contribution_cols = {
        "id": "id",
        "fetched_micros": (
            seconds_between(parse_utc_timestamp("1970-01-01"), "fetched_at") * 1_000_000
        ).cast("long"),
        "record_id": "record_id",
        "release_year": F.coalesce("release_year", F.lit(0)),
        "film_count": F.col("listed").cast("byte"),
        "earner_count": revenue.isNotNull().cast("byte"),
        "total_revenue_musd": F.coalesce(revenue, F.lit(0.0)),
    }
    updates = deduplicate_locally(
        films.select(*alias_columns(contribution_cols)),
        ["id"],
        ["fetched_micros", "record_id"],
    )
    grouped = updates.withColumn(
        "entry", F.expr(f"id div {_IDS_PER_STATE_ENTRY}")
    ).groupBy("entry")
    deltas = grouped.applyInPandasWithState(
        _update_state_and_emit_deltas,
        _TOTALS_SCHEMA,
        "shares binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return deltas.withColumn("release_year", F.nullif("release_year", F.lit(0)))


def _update_state_and_emit_deltas(
    _: tuple, offers: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    previous = latest = np.frombuffer(
        state.get[0] if state.exists else b"", _CONTRIBUTION_DTYPE
    )
    for pdf in offers:
        versions = np.sort(
            np.concatenate(
                [
                    latest,
                    np.rec.fromarrays(
                        [pdf[name] for name in _CONTRIBUTION_DTYPE.names],
                        _CONTRIBUTION_DTYPE,
                    ),
                ]
            )
        )
        latest = versions[np.append(versions["id"][1:] != versions["id"][:-1], True)]
    state.update((latest.tobytes(),))
    added = latest[~np.isin(latest["record_id"], previous["record_id"])]
    retracted = previous[~np.isin(previous["record_id"], latest["record_id"])]
    changes = np.concatenate([added, retracted])
    signs = np.repeat([1, -1], [len(added), len(retracted)])
    yield pd.DataFrame(
        {"release_year": changes["release_year"]}
        | {name: signs * changes[name] for name in _METRIC_FIELDS}
    )


class YearlyBoxOffice:
    """Film counts and revenue per release year, updated incrementally from each batch's deltas."""

    def __init__(self, spark: SparkSession, output: str):
        self.totals = UpsertTable(
            spark,
            f"{output}/totals",
            StructType.fromDDL(_TOTALS_SCHEMA),
            ["release_year"],
        )

    def add(self, deltas: DataFrame, batch_id: int) -> None:
        # State only advances when the batch is computed, so materialize it even if the totals already include it.
        yearly_deltas = Staged(_sum_by_year(deltas))
        updated_totals = _sum_by_year(
            yearly_deltas.rows.unionByName(self.totals.read())
        ).where("film_count > 0")
        known_revenue = F.when(F.col("earner_count") > 0, F.col("total_revenue_musd"))
        self.totals.replace(
            updated_totals.withColumn("total_revenue_musd", known_revenue), batch_id
        )
        yearly_deltas.discard()


def _sum_by_year(df: DataFrame) -> DataFrame:
    return df.groupBy("release_year").agg(
        F.sum("film_count").alias("film_count"),
        F.sum("earner_count").alias("earner_count"),
        money_total("total_revenue_musd").alias("total_revenue_musd"),
    )


def stream_clean_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Flatten, clean and filter raw lines as they arrive, and append them to a table."""
    cleaned = clean_lines(stream_table(spark, data_dir, "movie_lines"))
    return append_to_table(cleaned, output_folder(spark, output), every).select(
        *(
            "line_id",
            "id",
            "title",
            "tagline",
            "release_date",
            "genres",
            "director",
            "cast_size",
        ),
        *("budget_musd", "revenue_musd", "vote_average"),
    )


def stream_catalog_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert a stream of records into the current film table, handling late and duplicate records."""
    output = output_folder(spark, output)
    table = FilmTable(spark, f"{output}/films")
    for_each_batch(
        archive_to_entries(stream_table(spark, data_dir, "movies")),
        table.merge,
        output,
        every,
    )
    output_cols = (
        "title",
        "budget_musd",
        "revenue_musd",
        "vote_count",
        "vote_average",
        "popularity",
    )
    return table.films(*output_cols).select(
        "id", F.col("serial").alias("record_id"), "fetched_at", *output_cols
    )


def stream_yearly_box_office(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain yearly box office totals from a stream that includes corrections, retractions and late records."""
    output = output_folder(spark, output)
    box_office = YearlyBoxOffice(spark, output)
    for_each_batch(
        compute_box_office_deltas(stream_table(spark, data_dir, "movies")),
        box_office.add,
        output,
        every,
    )
    return box_office.totals.read().drop("earner_count")
