"""Shared test helpers for building synthetic records, writing tables and comparing results with DuckDB."""

import math
import os
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from threading import Event, Thread

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwright.operators.skew import TASK_ROWS_SETTING
from reelwright.sources.published import current_location
from reelwright.sources.tables import TABLE_SCHEMAS
from reelwright.sql_library import load_sql

START = datetime(2024, 3, 1)
# Force small inputs through the large-table code paths: many partitions, no automatic broadcasts, tiny tasks.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    TASK_ROWS_SETTING: "40",
}


def sample_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def losing_executors(
    spark: SparkSession, times: int = 8, every_seconds: float = 0.5
) -> Iterator[None]:
    """Simulate executor loss by periodically discarding shuffle outputs and cached blocks."""
    jsc, stop_event = spark.sparkContext._jsc, Event()
    spark_env = jsc.sc().env()

    def simulate_executor_loss() -> None:
        for _ in range(times):
            if stop_event.wait(every_seconds):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(jsc.getPersistentRDDs()):
                spark_env.blockManager().removeRdd(rdd_id)

    thread = Thread(target=simulate_executor_loss)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@contextmanager
def watching_jobs(spark: SparkSession) -> Iterator[list[list[int]]]:
    """Yield a list that is filled on exit with per-stage completed task counts for each job run in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    for job_id in tracker.getJobIdsForGroup(group_id):
        stages = filter(
            None, map(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds)
        )
        task_counts.append([stage.numCompletedTasks for stage in stages])


def at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def movie(record_id: int, film_id: int | None, day: float = 0, **values) -> dict:
    """Build an archive record that defaults to a released film with a title."""
    defaults = {
        "fetched_at": at(days=day),
        "title": f"Film {film_id}",
        "status": "Released",
    }
    return {"record_id": record_id, "id": film_id, **defaults, **values}


def names(*texts: str | None) -> list[dict]:
    return [{"name": text} for text in texts]


def credits(cast=(), directors=(), crew=()) -> dict:
    """Build a credits struct from person IDs, deriving each name from its ID."""

    def make_person(person_id, **role):
        return {"id": person_id, "name": f"Person {person_id}", **role}

    return {
        "cast": [
            make_person(person_id, order=position)
            for position, person_id in enumerate(cast)
        ],
        "crew": [make_person(person_id, job="Director") for person_id in directors]
        + [make_person(person_id, job="Editor") for person_id in crew],
    }


def requests_for(*movie_ids: int | None) -> list[dict]:
    return [
        {"request_id": n, "run_id": 1, "movie_id": movie_id, "requested_at": at()}
        for n, movie_id in enumerate(movie_ids)
    ]


def attempt(
    request_id: int, attempt_number: int, status: int | None, body: str | None = None
) -> dict:
    return {
        "request_id": request_id,
        "attempt": attempt_number,
        "started_at": at(),
        "http_status": status,
        "body": body,
    }


def read_output_lines(
    spark: SparkSession, output_dir: Path, subdir: str = ""
) -> list[str]:
    files = Path(current_location(spark, str(output_dir)), subdir).glob("part-*")
    return sorted(
        line
        for file in files
        for line in file.read_text(encoding="utf-8").split("\n")
        if line
    )


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def frame(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of input table ``table_name``. Omitted fields are null."""
    return spark.createDataFrame(
        arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def table(spark: SparkSession, rows: Sequence[tuple], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def apply_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Sequence,
    data_type="string",
) -> list:
    """Apply ``function`` to a column of ``values`` and return the results in input order."""
    df = table(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(df["value"])).collect()]


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def add_file(data_dir: Path, table_name: str, rows: list[dict] | pa.Table) -> None:
    """Append ``rows`` to an input table as a new Parquet part file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else arrow_table(table_name, rows)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        add_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, nulls first."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def run_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run the SQL library query ``query_name`` in DuckDB against the tables in ``data_dir``."""
    statement = load_sql(query_name)
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def film_rows(data_dir: str) -> list[dict]:
    """Return the current films computed by DuckDB, excluding raw nested columns."""
    films = run_sql("films", data_dir)
    return films.drop_columns(
        [name for name in films.column_names if name.startswith(("raw_", "credits"))]
    ).to_pylist()


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error can't change the order."""
    null_safe_keys = [
        (value is not None, repr(value) if isinstance(value, list) else value)
        for value in row
    ]
    return [
        (True, 0) if isinstance(value, float) else key
        for key, value in zip(null_safe_keys, row)
    ], null_safe_keys


def _same(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that ``result_df`` has the same columns, types and rows as the SQL query ``query_name``."""
    actual = result_df.toArrow()
    expected = run_sql(query_name, data_dir)
    assert actual.column_names == expected.column_names
    assert [column.type.id for column in actual.schema] == [
        column.type.id for column in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual_rows, expected_rows = (
        sorted(zip(*table.to_pydict().values()), key=_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
