"""Mix sources to target weights using proportionate-fair (Pfair) scheduling (Baruah et al., 1996).

Each source's documents are shuffled and split into blocks, and the mix is a sequence of one-block slots. Block j
(zero-based) of a source with weight w is released at slot floor(j / w) and is due before slot ceil((j + 1) / w). Each
slot is assigned to the released block with the earliest deadline. This meets every deadline, so after any t slots a
source is less than one block from its target share w * t.

With integer weights the schedule is periodic. One period, regardless of length, is computed once in slot ranges, and
each block's slot is derived by arithmetic and a join with that period. No Python runs on the executors.
"""

from collections.abc import Mapping
from fractions import Fraction
from math import fsum, gcd, lcm

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from reelwright.llm.deadlines import schedule_earliest_deadline_first
from reelwright.llm.staging import broadcast_if_small, stage
from reelwright.operators.ranking import rank_all
from reelwright.operators.skew import shuffle_partitions

# A mapping, or a DataFrame with one row per ``source`` and an integer ``weight``.
# All unlisted sources share the weight of the null source.
Weights = Mapping[str | None, float] | DataFrame

BLOCK_ROWS = 8

_PLACED_ROW_BYTES = 48
_TURN_BYTES = 32
_RUN_TURNS = 1024


def compute_tempered_weights(
    docs: DataFrame, exponent: float = 0.5, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Downweight large sources using weights proportional to size ** ``exponent``, capped at each source's size.

    Every ``source``, including null, gets its own ``weight``, measured in blocks.
    """
    sizes = (
        _distinct_documents(docs)
        .groupBy("source")
        .agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    )
    block_counts = stage(sizes, blocks=F.sum("blocks"))
    # Safe to collect: n blocks yield fewer than sqrt(2 * n) distinct sizes, regardless of the number of sources.
    tempered_total = fsum(
        num_sources * blocks**exponent
        for blocks, num_sources in block_counts.rows.groupBy("blocks").count().collect()
    )
    scale = (block_counts.metrics["blocks"] or 0) / (tempered_total or 1)
    return block_counts.rows.select(
        "source",
        F.least("blocks", F.ceil(scale * F.pow("blocks", exponent))).alias("weight"),
    )


def schedule_sources(
    docs: DataFrame, weights: Weights, block_rows: int = BLOCK_ROWS, seed: int = 0
) -> DataFrame:
    """Assign each ``doc_id`` and ``source`` to a ``block``, with that block's ``release``, ``deadline`` and ``slot``.

    ``position`` gives the document order. The mix ends at the first slot whose source is exhausted, since the weights
    can't be maintained after that; ``selected`` flags the documents before it. A source's last block may be partial.

    Sources with no weight are not selected and have null schedule columns. Deadline ties are broken by source name.
    Rows with the same ID and source (null-safe) count as one document. Text and other columns are not read, and
    empty input returns an empty DataFrame.
    """
    ranked_weights, _ = rank_all(
        _to_integer_weights(docs.sparkSession, weights), [F.asc_nulls_last("source")]
    )
    tasks = stage(
        ranked_weights.selectExpr(
            "source",
            "position as task",
            "nullif(cast(weight as decimal(38)), 0) as share",
        ),
        period=F.sum("share"),
        least=F.min("share"),
        unnamed=F.max(F.when(F.isnull("source"), F.col("task"))),
        bytes=F.sum(_PLACED_ROW_BYTES + F.coalesce(F.octet_length("source"), F.lit(0))),
    )
    if (tasks.metrics["least"] or 0) < 0:
        raise ValueError("Weights can't be negative")
    period = int(tasks.metrics["period"] or 0)
    task_bytes = tasks.metrics["bytes"] or 0
    shares = tasks.rows.select("task", "share").dropna()
    joined_docs = _distinct_documents(docs).join(
        broadcast_if_small(tasks.rows.drop("share"), task_bytes), "source", "left"
    )
    assigned_docs = joined_docs.withColumn(
        "task", F.coalesce("task", F.lit(tasks.metrics["unnamed"] or -1))
    )
    # Sources may be heavily skewed, so rank rows in slices instead of using one Spark task per source.
    ranked_docs, _ = rank_all(
        assigned_docs, [F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "source"], ["task"]
    )

    sizes = shares.join(ranked_docs.groupBy("task").count(), "task", "left")
    first_missing = stage(
        sizes.selectExpr(
            "task", "share", f"ceil(coalesce(count, 0) / {block_rows}) as block"
        )
    )
    turns = schedule_earliest_deadline_first(
        _get_required_turns(first_missing.rows, period), first_missing.count
    )

    def with_slot(blocks: DataFrame) -> DataFrame:
        block_turns = blocks.withColumn("turn", F.expr("bigint(block % share)"))
        scheduled = block_turns.join(
            broadcast_if_small(turns.rows, turns.count * _TURN_BYTES),
            ["task", "turn"],
            "left",
        )
        return scheduled.withColumn(
            "slot", F.expr(f"bigint(block div share * {period}BD) + slot")
        )

    (end_slot,) = with_slot(first_missing.rows).agg(F.min("slot")).first()
    first_missing.discard()
    weighted_docs = ranked_docs.join(
        broadcast_if_small(shares, task_bytes), "task", "left"
    )
    return with_slot(
        weighted_docs.withColumn("block", F.expr(f"(position - 1) div {block_rows}"))
    ).select(
        "doc_id",
        "source",
        F.when(F.col("slot").isNotNull(), F.col("block")).alias("block"),
        *_scheduling_window("block", period),
        "slot",
        (F.col("slot") * block_rows + (F.col("position") - 1) % block_rows).alias(
            "position"
        ),
        F.coalesce(F.col("slot") < F.lit(end_slot), F.lit(False)).alias("selected"),
    )


def mix_sources(
    docs: DataFrame, weights: Weights, block_rows: int = BLOCK_ROWS, seed: int = 0
) -> DataFrame:
    """Return the rows selected by ``schedule_sources``, unchanged and in schedule order. Duplicates stay adjacent."""
    schedule = schedule_sources(docs, weights, block_rows, seed=seed).filter("selected")
    positions = stage(
        schedule.select(F.struct("doc_id", "source").alias("key"), "position"),
        bytes=F.sum(
            _PLACED_ROW_BYTES + F.coalesce(F.octet_length("key.source"), F.lit(0))
        ),
    )
    keyed_docs = docs.select(
        F.struct("doc_id", "source").alias("key"), F.struct("*").alias("row")
    )
    return (
        keyed_docs.join(
            broadcast_if_small(positions.rows, positions.metrics["bytes"] or 0), "key"
        )
        .orderBy("position")
        .select("row.*")
    )


def _distinct_documents(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source").distinct()


def _to_integer_weights(spark: SparkSession, weights: Weights) -> DataFrame:
    """Return each ``source`` with an integer ``weight``, preserving the given proportions."""
    if isinstance(weights, DataFrame):
        if not isinstance(weights.schema["weight"].dataType, IntegralType):
            raise TypeError("A table of weights must hold whole numbers")
        return weights
    exact_weights = {source: _as_fraction(weight) for source, weight in weights.items()}
    ratios = exact_weights.values()
    unit = Fraction(
        gcd(*(ratio.numerator for ratio in ratios)) or 1,
        lcm(*(ratio.denominator for ratio in ratios)),
    )
    sources = F.lit(list(exact_weights)).cast("array<string>").alias("source")
    integer_weights = (
        F.lit([str(weight / unit) for weight in ratios])
        .cast("array<decimal(38)>")
        .alias("weight")
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.arrays_zip(sources, integer_weights))
    )


def _as_fraction(weight: float) -> Fraction:
    """Convert a float to a simple fraction such as 1/3 if it round-trips, otherwise use its decimal representation."""
    approximation = Fraction(weight).limit_denominator()
    return approximation if float(approximation) == weight else Fraction(str(weight))


def _scheduling_window(block_col: str, period: int) -> list[Column]:
    """Return the ``release`` and ``deadline`` columns for a block whose task gets ``share`` slots per period."""
    return [
        F.expr(f"{block_col} * {period}BD div share as release"),
        F.expr(f"(({block_col} + 1) * {period}BD + share - 1) div share as deadline"),
    ]


def _get_required_turns(first_missing: DataFrame, period: int) -> DataFrame:
    """Return the turns in one period, excluding those released after every task's first missing block is due."""
    (max_deadline,) = (
        first_missing.select(*_scheduling_window("block", period))
        .agg(F.max("deadline"))
        .first()
    )
    turn_count = F.expr(
        f"({min(max_deadline or 0, period)}BD * share + {period}BD - 1) div {period}BD"
    )
    # One task may have most of the turns, so split them into ranges and repartition before exploding to avoid skew.
    range_starts = F.explode(F.expr(f"sequence(0L, count - 1, {_RUN_TURNS}L)"))
    ranges = first_missing.withColumn("count", turn_count).withColumn(
        "first", range_starts
    )
    repartitioned = ranges.repartition(
        shuffle_partitions(ranges.sparkSession), "task", "first"
    )
    turns = repartitioned.withColumn(
        "turn",
        F.explode(F.expr(f"sequence(first, least(first + {_RUN_TURNS}, count) - 1)")),
    )
    return turns.select("task", "turn", *_scheduling_window("turn", period))
