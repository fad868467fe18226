"""Audit the cleaning steps: which values are set to null, and which rows are dropped and why."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.catalog.build import CATALOG_COLUMNS
from reelwright.catalog.films import film_columns
from reelwright.catalog.quality import ARCHIVE_ORDER, MIN_VALUES, is_released
from reelwright.catalog.repair import FREE_TEXT_COLUMNS, ZERO_AS_NULL_COLUMNS
from reelwright.functions.columns import count_non_null, alias_columns, make_struct
from reelwright.functions.dates import strict_date
from reelwright.functions.numbers import rating, zero_to_null
from reelwright.functions.text import real_text
from reelwright.operators.latest import deduplicate_by_key, latest_per_key
from reelwright.sources.published import publish
from reelwright.sources.tables import read_table
from reelwright.workspace import output_folder

log = logging.getLogger(__name__)

# Maps each column that cleaning can nullify to its rule name and the same expression that cleaning applies.
_REPAIRS = {
    **dict.fromkeys(ZERO_AS_NULL_COLUMNS, ("zero", zero_to_null)),
    **dict.fromkeys(FREE_TEXT_COLUMNS, ("placeholder", real_text)),
    "vote_average": ("no_votes", rating),
    "release_date": ("bad_date", strict_date),
}


def get_nullified_values(records: DataFrame) -> DataFrame:
    """Return one row per distinct record and column that cleaning nullifies, with the rule and original value."""
    dtypes = dict(records.dtypes)

    def build_audit_entry(name: str) -> Column:
        rule, repair = _REPAIRS[name]
        text, number = (
            (F.col(name), F.lit(None))
            if dtypes[name] == "string"
            else (F.lit(None), F.col(name))
        )
        details = make_struct(
            column_name=F.lit(name),
            rule=F.lit(rule),
            old_text=text.cast("string"),
            old_number=number.cast("double"),
        )
        return F.when(F.isnotnull(name) & repair(name).isNull(), details)

    audit_entries = records.select(
        "record_id", "id", F.inline(F.array(*map(build_audit_entry, _REPAIRS)))
    )
    columns = ["record_id", "column_name", "id", "rule", "old_text", "old_number"]
    return audit_entries.filter(F.isnotnull("rule")).select(*columns).distinct()


def _with_value_count(records: DataFrame) -> DataFrame:
    """Add ``value_count``, each raw record's non-null count after cleaning, for the completeness check."""
    return records.withColumn(
        "value_count", count_non_null(film_columns(*CATALOG_COLUMNS, "status"))
    )


def count_rows_by_stage(records: DataFrame, min_values: int = MIN_VALUES) -> DataFrame:
    """Count the rows that each row-quality rule keeps and removes, in a single pass over ``records``."""
    has_required = F.isnotnull("id") & F.isnotnull("title")
    has_min_values = has_required & (F.col("value_count") >= min_values)
    stage_filters = {
        "identified": has_required,
        "dense": has_min_values,
        "released": has_min_values & is_released(),
    }
    per_id = (
        _with_value_count(records)
        .select(
            "id",
            F.struct(*ARCHIVE_ORDER, *alias_columns(stage_filters)).alias("version"),
        )
        .groupBy("id")
        .agg(F.count("*").alias("deliveries"), F.max("version").alias("latest"))
    )
    stage_counts = {
        "raw": F.coalesce(F.sum("deliveries"), F.lit(0)),
        "deduplicated": F.count("*"),
        **{stage: F.count_if(f"latest.{stage}") for stage in stage_filters},
    }
    steps = [
        make_struct(
            step=F.lit(step),
            stage=F.lit(stage),
            rows_kept=stage,
            rows_removed=F.col(previous) - F.col(stage),
        )
        for step, (previous, stage) in enumerate(
            zip(["raw", *stage_counts], stage_counts), start=1
        )
    ]
    return per_id.agg(*alias_columns(stage_counts)).select(F.inline(F.array(*steps)))


def get_rejected_records(records: DataFrame, min_values: int = MIN_VALUES) -> DataFrame:
    """Return each distinct record excluded from the catalogue in full, with its ``reason`` and ``value_count``."""
    # Join on record_id rather than the film id to avoid skew from frequently fetched films.
    latest_records = latest_per_key(
        records.select("id", *ARCHIVE_ORDER), ["id"], ARCHIVE_ORDER
    )
    flagged = deduplicate_by_key(records, ["record_id"]).join(
        latest_records.select("record_id", F.lit(True).alias("is_latest")),
        "record_id",
        "left",
    )
    reason = (
        F.when(F.isnull("id"), "no_id")
        .when(F.isnull("is_latest"), "superseded")
        .when(F.isnull("title"), "no_title")
        .when(F.col("value_count") < min_values, "sparse")
        .when(~is_released(), "not_released")
    )
    return (
        _with_value_count(flagged)
        .withColumn("reason", reason)
        .filter(F.isnotnull("reason"))
        .drop("is_latest")
    )


def repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every archive value that cleaning nullifies, with the rule responsible."""
    return get_nullified_values(read_table(spark, data_dir, "movies"))


def quality_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archive rows that each row-quality rule keeps and removes."""
    return count_rows_by_stage(read_table(spark, data_dir, "movies"))


def rejected_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the records excluded from the catalogue to a quarantine table and return their rejection reasons."""
    published = publish(
        get_rejected_records(read_table(spark, data_dir, "movies")),
        output_folder(spark, output),
    )
    log.info("%d rejected records written to %s", published.count, published.location)
    return published.read().select("record_id", "id", "reason", "value_count")
