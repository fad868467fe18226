"""A static bipartite graph for iterative message-passing algorithms."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.operators.skew import Blocks, shuffle_partitions, task_rows
from reelwright.workspace import Staged

_MIN_EDGES_PER_TASK = 25_000
_MAX_EDGES_PER_TASK = 2_000_000
_ITERATION_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.broadcastTimeout": "-1",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.constraintPropagation.enabled": "false",
}


class AdjacencyList:
    """Cached lists of ``target`` nodes per ``source`` node, partitioned and sorted by the join keys.

    The first ``source`` column is the node id; the rest are node attributes. A high-degree node's list is
    salted into blocks spread across tasks. Lost cache partitions are recomputed from the edge table.
    """

    def __init__(
        self, edges: DataFrame, source: Sequence[str], target: str, blocks: Blocks
    ):
        self._target, self._blocks = target, blocks
        self.lists = (
            blocks.deal(edges, target)
            .repartition(*blocks.keys)
            .groupBy(*blocks.keys, *source[1:])
            .agg(F.collect_list(target).alias("_targets"))
            .sortWithinPartitions(*blocks.keys)
            .persist()
        )

    def send(self, values: DataFrame) -> DataFrame:
        """Return one row per edge of the nodes in ``values``, with the source's columns and values and the target."""
        joined = self.lists.join(self._blocks.visit(values), self._blocks.keys)
        return joined.withColumn(self._target, F.explode("_targets")).drop(
            "_targets", "_block"
        )

    def attach(self, edges: DataFrame, values: DataFrame) -> DataFrame:
        """Join ``edges``, a subset of the graph's edges, to ``values`` on the source node."""
        return (
            self._blocks.deal(edges, self._target)
            .join(self._blocks.visit(values), self._blocks.keys)
            .drop("_block")
        )


@contextmanager
def bipartite(
    edges: Staged, left: Sequence[str], right: Sequence[str]
) -> Iterator[tuple[AdjacencyList, AdjacencyList]]:
    """Yield the adjacency lists of the ``left`` and ``right`` nodes. Materialize results before the context exits."""
    spark = edges.rows.sparkSession
    df = edges.rows_in(_create_iteration_session(spark, edges.count))
    max_list_size = task_rows(spark)

    def blocks_for(node: str) -> Blocks:
        return (
            Blocks.of(edges.rows, node, max_list_size)
            if edges.count > max_list_size
            else Blocks(node)
        )

    sides = AdjacencyList(df, left, right[0], blocks_for(left[0])), AdjacencyList(
        df, right, left[0], blocks_for(right[0])
    )
    try:
        yield sides
    finally:
        for side in sides:
            side.lists.unpersist()


def _create_iteration_session(spark: SparkSession, edge_count: int) -> SparkSession:
    """Clone the session so that every iteration gets the same plan and reuses cached partitioning and generated code.

    Adaptive query execution is disabled because sizes are known and high-degree nodes are already split.
    A shuffle creates one block per pair of map and reduce tasks, and an iterative job runs hundreds of shuffles.
    Once every core has a task, task size therefore grows to its limit before another wave of tasks is added.
    """
    tasks_per_wave = min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    max_tasks = tasks_per_wave * max(
        1, ceil(edge_count / (tasks_per_wave * _MAX_EDGES_PER_TASK))
    )
    num_tasks = min(
        max_tasks, 1 + edge_count // min(_MIN_EDGES_PER_TASK, task_rows(spark))
    )
    # Also copy settings outside the spark.* namespace, such as file system options.
    inherited_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if not key.startswith("spark.") or spark.conf.isModifiable(key)
    }
    session = spark.newSession()
    for key, value in {
        **inherited_conf,
        **_ITERATION_SETTINGS,
        "spark.sql.shuffle.partitions": str(num_tasks),
    }.items():
        session.conf.set(key, value)
    return session
