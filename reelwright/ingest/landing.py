"""Resolve request outcomes from the fetcher's log and land the fetched records as JSON lines."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.columns import alias_columns, make_struct, with_stored
from reelwright.functions.json_text import (
    is_empty_object,
    literals_of,
    number_literal,
    single_line,
    string_literal,
)
from reelwright.sources.published import Published, publish
from reelwright.sources.schema import INT, LONG, NOT_FOUND_CODE, TEXT, struct_of
from reelwright.sources.tables import empty_table, read_table
from reelwright.sources.web_service import FIRST_HTTP_ERROR, MAX_RETRIES
from reelwright.workspace import output_folder

log = logging.getLogger(__name__)

LANDED = "landed"
SKIPPED_OUTCOMES = ("not_found", "empty", "failed", "pending")

_MAX_LOGGED_IDS = 20
_RECEIPT_SCHEMA = struct_of(
    request_id=LONG, movie_id=LONG, outcome=TEXT, attempts=INT, title=TEXT
)


def resolve_request_outcomes(
    requests: DataFrame,
    attempts: DataFrame,
    retries: int = MAX_RETRIES,
    keep_bodies: bool = True,
) -> DataFrame:
    """Return one row per request with its ``outcome``, ``attempts`` and, if it landed, ``title`` and ``body``.

    The first attempt that returned a JSON object without an HTTP error determines the outcome: ``not_found``,
    ``empty`` or ``landed``. If there is none, the outcome is ``failed`` once the last retry was made, otherwise
    ``pending``. If ``keep_bodies`` is false, ``body`` is null and response bodies aren't shuffled.
    """
    if not 0 <= retries < 62:
        raise ValueError("retries must be from 0 to 61")
    success_body = F.when(F.col("http_status") < FIRST_HTTP_ERROR, F.col("body"))
    literals = F.col("literals")
    outcome = (
        F.when(number_literal(literals["status_code"]) == NOT_FOUND_CODE, "not_found")
        .when(is_empty_object("body"), "empty")
        .otherwise(LANDED)
    )
    body = F.when(F.lit(keep_bodies), F.col("body"))
    attempt_result = make_struct(
        attempt="attempt",
        outcome=outcome,
        title=string_literal(literals["title"]),
        body=body,
    )
    # Track attempt numbers in a bitmask so that duplicate rows are counted once.
    per_request = (
        attempts.filter(F.col("attempt").between(0, retries))
        .transform(
            with_stored, "literals", literals_of(success_body, ["status_code", "title"])
        )
        .select(
            "request_id",
            "attempt",
            F.when(literals.isNotNull(), attempt_result).alias("decision"),
        )
        .groupBy("request_id")
        .agg(
            F.min("decision").alias("decision"),
            F.expr("bit_or(shiftleft(1L, attempt))").alias("tried"),
        )
    )
    attempt_count = F.expr(
        f"bit_count(tried & (shiftleft(2L, coalesce(decision.attempt, {retries})) - 1))"
    )
    fallback_outcome = F.when(
        F.bit_get("tried", F.lit(retries)) == 1, "failed"
    ).otherwise("pending")
    landed_result = F.when(F.col("decision.outcome") == LANDED, F.col("decision"))
    return requests.join(per_request, "request_id", "left").select(
        *requests.columns,
        F.coalesce("decision.outcome", fallback_outcome).alias("outcome"),
        F.coalesce(attempt_count, F.lit(0)).alias("attempts"),
        landed_result["title"].alias("title"),
        landed_result["body"].alias("body"),
    )


@dataclass(frozen=True)
class LandingOutput:
    """A published landing: the folders ``part=records``, ``part=saved`` and ``part=skipped`` of JSON lines."""

    written: Published
    outcome_counts: dict[str, int]

    @property
    def saved(self) -> int:
        return self.outcome_counts[LANDED]

    def lines(self) -> DataFrame:
        """Return each landed record as a ``line`` with its ``digest``."""
        return self._parts("records").select(
            "line", _line_digest("line").alias("digest")
        )

    def latest_requests(self) -> DataFrame:
        """Return the highest ``request_id`` for each landed line ``digest``."""
        receipts = self._parts("saved").select(
            F.from_json("line", "digest string, request_id bigint").alias("receipt")
        )
        return receipts.groupBy("receipt.digest").agg(
            F.max("receipt.request_id").alias("request_id")
        )

    def receipts(self, only_skipped: bool = False) -> DataFrame:
        """Return the outcome of every request, or with ``only_skipped``, of those that landed no record."""
        lines = (
            self._parts("skipped") if only_skipped else self._parts("saved", "skipped")
        )
        return lines.select(
            F.from_json("line", _RECEIPT_SCHEMA).alias("receipt")
        ).select("receipt.*")

    def report(self) -> None:
        """Log the counts of saved records and skipped requests, and the first skipped ids."""
        location = self.written.location
        counts = self.outcome_counts
        log.info("%d records saved in %s/part=records", self.saved, location)
        skipped = [
            f"{counts[name]} skipped as {name}"
            for name in SKIPPED_OUTCOMES
            if counts[name]
        ]
        if skipped:
            sample = self.receipts(only_skipped=True).take(_MAX_LOGGED_IDS)
            log.warning(
                "Of the requests, %s. All are listed in %s/part=skipped",
                ", ".join(skipped),
                location,
            )
            log.warning(
                "Skipped ids include %s",
                ", ".join(f"{row.movie_id} ({row.outcome})" for row in sample),
            )

    def _parts(self, *partitions: str) -> DataFrame:
        published = self.written
        # Empty output has no partition directories, so Spark can't discover the part column.
        lines = (
            published.read()
            if published.count
            else empty_table(published.spark, published.schema)
        )
        return lines.filter(F.col("part").isin(*partitions))


def _line_digest(line_col: str) -> Column:
    """Compute a 96-bit hash used as the join key between a receipt and its line, which holds only the response."""
    return F.concat(F.hex(F.xxhash64(line_col)), F.lit("-"), F.hex(F.crc32(line_col)))


def land_records(outcomes: DataFrame, output: str) -> LandingOutput:
    """Publish one line per landed record and one receipt per request in a single write.

    Records and receipts are published atomically and replace any previous output, so a restart
    doesn't create duplicates.
    """
    outcome = F.col("outcome")
    observation = Observation()
    counts = {name: F.count_if(outcome == name) for name in (LANDED, *SKIPPED_OUTCOMES)}
    observed = with_stored(
        outcomes.observe(observation, *alias_columns(counts)),
        "body",
        single_line("body"),
    )
    receipt = F.to_json(
        F.struct(*_RECEIPT_SCHEMA.names, _line_digest("body").alias("digest"))
    )
    output_rows = F.array(
        make_struct(line="body", part=F.lit("records")),
        make_struct(
            line=receipt, part=F.when(outcome == LANDED, "saved").otherwise("skipped")
        ),
    )
    lines = observed.select(F.inline(output_rows)).filter(F.isnotnull("line"))
    landing = LandingOutput(
        publish(lines, output, file_format="text", partition_by="part"), observation.get
    )
    landing.report()
    return landing


def fetch_and_land(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land the records in the fetcher's log as JSON lines, and return each request's outcome."""
    requests, attempts = (
        read_table(spark, data_dir, name)
        for name in ("fetch_requests", "fetch_attempts")
    )
    return land_records(
        resolve_request_outcomes(requests, attempts), output_folder(spark, output)
    ).receipts()
