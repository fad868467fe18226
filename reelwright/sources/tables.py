"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or directory in the data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType, TimestampNTZType

from reelwright.sources.schema import (
    INT,
    LONG,
    RECORD_SCHEMA,
    TEXT,
    prune_schema,
    struct_of,
)
from reelwright.workspace import file_system

BATCH_BYTES_SETTING = "spark.reelwright.batchBytes"

_BATCH_BYTES_PER_CORE = 512 * 2**20
_UTC_TIME = TimestampNTZType()
_SHEET_COLUMNS = (
    "title",
    "release_date",
    "genres",
    "director",
    "budget",
    "revenue",
    "runtime",
    "vote_count",
    "vote_average",
    "popularity",
)

TABLE_SCHEMAS = {
    # The archive: one row per delivery of a fetched record.
    "movies": StructType(
        [*struct_of(record_id=LONG, fetched_at=_UTC_TIME), *RECORD_SCHEMA]
    ),
    # Landed JSON lines that haven't been ingested into the archive yet.
    "movie_lines": struct_of(
        line_id=LONG, file_name=TEXT, fetched_at=_UTC_TIME, line=TEXT
    ),
    # Film ids submitted to the fetcher.
    "fetch_requests": struct_of(
        request_id=LONG, run_id=LONG, movie_id=LONG, requested_at=_UTC_TIME
    ),
    # The fetcher's log: one row per delivery of an HTTP attempt.
    "fetch_attempts": struct_of(
        request_id=LONG,
        attempt=INT,
        movie_id=LONG,
        started_at=_UTC_TIME,
        elapsed_ms=INT,
        http_status=INT,
        error_kind=TEXT,
        body=TEXT,
    ),
    # Mock web service responses per film and attempt number, for simulating a run offline.
    "service_answers": struct_of(
        movie_id=LONG, attempt=INT, delay_ms=INT, http_status=INT, body=TEXT
    ),
    # Manually maintained spreadsheets: flat string columns, with no film id or status.
    "movie_sheets": struct_of(sheet_id=LONG, **dict.fromkeys(_SHEET_COLUMNS, TEXT)),
    # Searches saved by users.
    "saved_searches": struct_of(
        search_id=LONG,
        any_genres=ArrayType(TEXT),
        all_genres=ArrayType(TEXT),
        cast_text=TEXT,
        director_text=TEXT,
    ),
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, fields: Sequence[str] = ()
) -> DataFrame:
    """Read the input table ``name`` with its declared schema.

    Pass nested ``fields`` when a job operates on whole array elements, as Spark can't prune those automatically.
    """
    schema = (
        prune_schema(TABLE_SCHEMAS[name], fields) if fields else TABLE_SCHEMAS[name]
    )
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .limit(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` as a file stream. Any backlog is split into size-limited micro-batches."""
    fs, path = file_system(spark, f"{data_dir}/{name}.parquet")
    if not fs.exists(path):
        raise FileNotFoundError(f"There is no table {name} in {data_dir}")
    batch_bytes = spark.conf.get(
        BATCH_BYTES_SETTING,
        str(spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE),
    )
    # With the default maxFileAge, Spark would skip files more than a week older than the newest one.
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    # The file stream source only accepts a single file if its path is a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
