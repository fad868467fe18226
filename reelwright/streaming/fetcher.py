"""Monitor the fetcher's log stream for failure rates, outages and unanswered requests."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwright.functions.columns import make_struct
from reelwright.functions.dates import duration, period_number, seconds_between
from reelwright.ingest.fetch_reports import ATTEMPT_KEY
from reelwright.operators.skew import splittable_join
from reelwright.sources.tables import stream_table
from reelwright.sources.upsert_table import UpsertTable
from reelwright.sources.web_service import FIRST_HTTP_ERROR, FIRST_SERVER_ERROR
from reelwright.streaming.runner import for_each_batch
from reelwright.workspace import output_folder

# An outage is at least OUTAGE_MIN_ATTEMPTS failures, each within OUTAGE_GAP_SECONDS of the previous one.
OUTAGE_MIN_ATTEMPTS = 5
OUTAGE_GAP_SECONDS = 60
ANSWER_WITHIN_SECONDS = 60

_FAILURE_SCHEMA = (
    "request_id bigint, attempt int, started_at timestamp_ntz, period bigint"
)
_OUTAGE_SCHEMA = (
    "first_at timestamp_ntz, last_at timestamp_ntz, attempts bigint, requests bigint"
)
# Maximum number of time ranges to recompute per batch. Beyond that, the closest ranges are merged.
_MAX_PERIOD_RANGES = 16


def failure_windows(
    attempts: DataFrame, window_size: str = "1 hour", slide: str = "15 minutes"
) -> DataFrame:
    """Compute distinct attempts, failures (no response or an HTTP error) and the failure rate per sliding window."""
    failed = F.isnull("http_status") | (F.col("http_status") >= FIRST_HTTP_ERROR)
    return (
        attempts.select(*ATTEMPT_KEY, "started_at", failed.alias("failed"))
        .dropDuplicates(ATTEMPT_KEY)
        .groupBy(
            F.window("started_at", window_size, slide)["start"].alias("window_start")
        )
        .agg(F.count("*").alias("attempts"), F.count_if("failed").alias("failures"))
        .withColumn("failure_rate", F.col("failures") / F.col("attempts"))
    )


def failure_runs(
    failures: DataFrame, gap_seconds: int = OUTAGE_GAP_SECONDS
) -> DataFrame:
    """Sessionize failed attempts into runs and count the distinct attempts and requests in each.

    Failures in the same ``gap_seconds`` period always belong to the same run, so sessionization needs only
    each period's min and max timestamps. The aggregation stays distributed regardless of run length.
    """
    bucketed = failures.withColumn("period", period_number("started_at", gap_seconds))
    period_bounds = bucketed.groupBy("period").agg(
        F.array(F.min("started_at"), F.max("started_at")).alias("ends")
    )
    runs = (
        period_bounds.select(F.explode("ends").alias("at"))
        .groupBy(F.session_window("at", f"{gap_seconds} seconds"))
        .agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"))
    )
    run_periods = F.sequence(
        period_number("first_at", gap_seconds), period_number("last_at", gap_seconds)
    )
    runs_by_period = runs.select(
        "first_at", "last_at", F.explode(run_periods).alias("period")
    )
    return (
        splittable_join(bucketed.distinct(), runs_by_period, ["period"])
        .groupBy("first_at", "last_at")
        .agg(
            F.count("*").alias("attempts"),
            F.count_distinct("request_id").alias("requests"),
        )
    )


class OutageLog:
    """Tracks outages incrementally. All failures are retained, because a late one can start, extend or merge outages."""

    def __init__(self, spark: SparkSession, output: str):
        failure_schema = StructType.fromDDL(_FAILURE_SCHEMA)
        self.failures = UpsertTable(
            spark, f"{output}/failures", failure_schema, ATTEMPT_KEY, sorted_by="period"
        )
        self.outages = UpsertTable(
            spark, f"{output}/outages", StructType.fromDDL(_OUTAGE_SCHEMA), ["first_at"]
        )

    def add(self, failures: DataFrame, batch_id: int) -> None:
        """Upsert ``failures`` and recompute outages only for the affected time ranges."""
        added = self.failures.merge(
            failures.withColumn("period", _period("started_at")), batch_id
        )
        # A failure can merge runs that extend into the previous or next period.
        ranges = [(first - 1, last + 1) for first, last in _find_period_ranges(added)]
        if not ranges:
            return
        overlaps = [
            f"last_period >= {first} AND first_period <= {last}"
            for first, last in ranges
        ]
        is_affected = F.expr(" OR ".join(overlaps))
        existing = _with_periods(self.outages.read())
        # Recompute stored outages in full. A run that was too short to store extends only a few periods further.
        bound_exprs = [
            f"array(least(min(first_period) FILTER (WHERE {overlap}), {first - OUTAGE_MIN_ATTEMPTS}),"
            f" greatest(max(last_period) FILTER (WHERE {overlap}), {last + OUTAGE_MIN_ATTEMPTS}))"
            for overlap, (first, last) in zip(overlaps, ranges)
        ]
        bounds = existing.selectExpr(*bound_exprs).first()
        period_filter = " OR ".join(
            f"period >= {first} AND period <= {last}" for first, last in bounds
        )
        runs = _with_periods(
            failure_runs(self.failures.candidates().filter(period_filter))
        )
        recomputed = runs.filter(
            is_affected & (F.col("attempts") >= OUTAGE_MIN_ATTEMPTS)
        )
        self.outages.replace(
            existing.filter(~is_affected).unionByName(recomputed), batch_id
        )


def _period(timestamp_col: str) -> Column:
    return period_number(timestamp_col, OUTAGE_GAP_SECONDS)


def _with_periods(runs: DataFrame) -> DataFrame:
    return runs.withColumns(
        {"first_period": _period("first_at"), "last_period": _period("last_at")}
    )


def _find_period_ranges(failures: DataFrame) -> list[tuple[int, int]]:
    """Return inclusive ``period`` ranges that cover all ``failures``, split at the largest gaps."""
    # Collect only one row per hour with failures, regardless of the failure count.
    hourly_bounds = failures.groupBy(F.floor(F.col("period") / 60)).agg(
        F.min("period"), F.max("period")
    )
    spans = sorted(row[1:] for row in hourly_bounds.collect())
    indices_by_gap = sorted(
        range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0]
    )
    split_points = sorted({0, *indices_by_gap[: _MAX_PERIOD_RANGES - 1], len(spans)})
    return [
        (spans[start][0], spans[stop - 1][1]) for start, stop in pairwise(split_points)
    ]


def request_results(
    requests: DataFrame,
    attempts: DataFrame,
    within_seconds: int = ANSWER_WITHIN_SECONDS,
) -> DataFrame:
    """Join two streams, emitting each request as unanswered on arrival and again per success within the deadline.

    For each request, the row with the highest ``precedence`` (the earliest successful attempt) wins. A duplicate
    delivery only duplicates a row, so the join is the only state, and it stores each request and response once.
    """
    deadline = F.col("requested_at") + duration(within_seconds)
    responses = attempts.filter(F.col("http_status") < FIRST_HTTP_ERROR).select(
        *ATTEMPT_KEY, F.col("started_at").alias("answered_at")
    )
    precedence = make_struct(
        sooner=seconds_between("answered_at", "requested_at"),
        lower=-F.col("attempt").cast("long"),
    )
    answered = (
        requests.join(responses, "request_id")
        .filter(F.col("answered_at").between(F.col("requested_at"), deadline))
        .select(
            "request_id",
            "movie_id",
            "attempt",
            "answered_at",
            precedence.alias("precedence"),
        )
    )
    results = answered.unionByName(
        requests.select("request_id", "movie_id"), allowMissingColumns=True
    )
    return results.select(
        "request_id",
        "movie_id",
        F.isnotnull("attempt").alias("answered"),
        "attempt",
        "answered_at",
        "precedence",
    )


def stream_fetch_error_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Monitor the fetcher's failure rate in one-hour windows that slide every 15 minutes."""
    output = output_folder(spark, output)
    windows = failure_windows(stream_table(spark, data_dir, "fetch_attempts"))
    # A window's count only increases, so its row with the most attempts is the latest.
    table = UpsertTable(
        spark, f"{output}/windows", windows.schema, ["window_start"], ["attempts"]
    )
    for_each_batch(
        windows, lambda batch_df, _: table.merge(batch_df), output, every, mode="update"
    )
    return table.read()


def stream_fetch_outages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Detect source outages as continuous runs of timeouts, connection errors and server errors."""
    output = output_folder(spark, output)
    outage_log = OutageLog(spark, output)
    source_down = F.isnull("http_status") | (F.col("http_status") >= FIRST_SERVER_ERROR)
    failures = (
        stream_table(spark, data_dir, "fetch_attempts")
        .filter(source_down)
        .select(*ATTEMPT_KEY, "started_at")
    )
    for_each_batch(failures, outage_log.add, output, every)
    return outage_log.outages.read()


def stream_request_answers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join the request and attempt streams to flag requests with no successful response within a minute."""
    output = output_folder(spark, output)
    results = request_results(
        *(
            stream_table(spark, data_dir, name)
            for name in ("fetch_requests", "fetch_attempts")
        )
    )
    table = UpsertTable(
        spark, f"{output}/results", results.schema, ["request_id"], ["precedence"]
    )
    for_each_batch(results, lambda batch_df, _: table.merge(batch_df), output, every)
    return table.read().drop("precedence")
