"""Synthetic text and table helpers for the corpus tests."""

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwright.llm.tables import CORPUS_SCHEMAS
from tests.support import table

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]
# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "node",
        "component",
        "document",
        "words",
        "lines",
        "line",
        "place",
        "position",
        "hit_words",
    ),
    *(
        "statistics",
        "count",
        "size",
        "digest",
        "bucket",
        "task",
        "slot",
        "block",
        "start",
        "kept",
        "depth",
        "a.b",
    ),
)


def words(rng: Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng: Random, num_sentences: int) -> str:
    return " ".join(
        " ".join(words(rng, rng.randint(5, 12))).capitalize() + "."
        for _ in range(num_sentences)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns to test for name collisions."""
    return with_conflicting_columns(
        table(spark, list(rows), "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_extra_columns_kept(result_df: DataFrame, input_df: DataFrame) -> None:
    assert result_df.columns == input_df.columns
    assert tuple(result_df.first())[-len(CONFLICTING_COLUMNS) :] == CONFLICTING_COLUMNS


def labels(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    return with_conflicting_columns(table(spark, list(rows), "doc_id long, label int"))


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def write_corpus(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are written empty."""
    for table_name, ddl in CORPUS_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(table_name, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)
