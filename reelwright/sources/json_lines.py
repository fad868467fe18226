"""Read, parse and write film records as JSON Lines."""

import json
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwright.functions.columns import all_of, with_stored
from reelwright.functions.dates import parse_utc_timestamp
from reelwright.functions.json_text import parse_object
from reelwright.sources.published import Published, publish
from reelwright.sources.schema import RECORD_COLUMNS, RECORD_SCHEMA


@cache
def _line_parser(schema_json: str) -> Column:
    """Build the expression that parses ``line``. Cached per schema, as building it takes hundreds of JVM calls."""
    return parse_object("line", StructType.fromJson(json.loads(schema_json)))


def parse_records(lines: DataFrame, schema: StructType = RECORD_SCHEMA) -> DataFrame:
    """Replace the ``line`` column with a ``parsed`` flag and the columns of ``schema``. Supports streaming.

    Malformed lines are not dropped and don't fail the job: a line that isn't a single JSON object yields nulls,
    with ``parsed`` set to false. Unknown keys are ignored, and missing or wrongly typed values become null.
    """
    other_cols = [name for name in lines.columns if name != "line"]
    records = with_stored(lines, "_record", _line_parser(schema.json()))
    return records.selectExpr(
        *other_cols,
        "_record IS NOT NULL AS parsed",
        *(f"_record.{name}" for name in schema.names),
    )


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read the text files under ``input_dir`` into the ``movie_lines`` table schema.

    ``fetched_at`` is the file modification time. ``line_id`` is only unique within a single read.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(input_dir)
    since_epoch = F.col("_metadata.file_modification_time") - F.timestamp_seconds(
        F.lit(0)
    )
    return lines.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        (parse_utc_timestamp("1970-01-01") + since_epoch).alias("fetched_at"),
        F.col("value").alias("line"),
    )


def write_records(records: DataFrame, output: str) -> Published:
    """Publish ``records`` as UTF-8 JSON Lines, dropping rows whose record columns are all null."""
    is_empty = all_of(
        F.isnull(name) for name in records.columns if name in RECORD_COLUMNS
    )
    return publish(records.filter(~is_empty), output, file_format="json")
