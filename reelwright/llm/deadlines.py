"""Earliest-deadline-first (EDF) scheduling of single-slot jobs, computed in parallel over ranges of slots.

The backlog size at any slot depends only on release counts, not on which jobs ran. The jobs carried over into a range
are those with the latest deadlines that have fit within the backlog size at every slot since their release.
This assigns every job to a range, and each range is then scheduled independently. No Python runs on the executors.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwright.llm.staging import stage
from reelwright.operators.ranking import rank_all
from reelwright.operators.skew import shuffle_partitions
from reelwright.workspace import Staged

_RANGE_SLOTS = 512
_BACKLOG_SQL = """
aggregate(
    groups,
    slice(groups[0].jobs, 1, 0),
    (waiting, next) -> slice(sort_array(concat(waiting, next.jobs), false), 1, int(next.room)))
"""
# Fold over the releases. Jobs scheduled before a release's slot are final; the rest are re-sorted with the new jobs.
_SCHEDULED_JOBS_SQL = """
aggregate(
    groups,
    slice(groups[0].jobs, 1, 0),
    (jobs, next) -> concat(
        slice(jobs, 1, next.offset), sort_array(concat(slice(jobs, next.offset + 1, size(jobs)), next.jobs))))
"""


def schedule_earliest_deadline_first(jobs: DataFrame, num_tasks: int) -> Staged:
    """Assign a ``slot`` to each (``task``, ``turn``) from its ``release`` and ``deadline``, breaking ties by task.

    ``jobs`` must contain every job released before some cutoff slot by ``num_tasks`` tasks whose rates sum to 1.
    """
    # This width gives every range a release and keeps boundary crossings to roughly the number of slots at most.
    width = max(_RANGE_SLOTS, num_tasks)
    ranked, _ = rank_all(jobs, ["release", "task"])
    released = ranked.selectExpr(
        "struct(deadline, task, turn) as job",
        "release",
        "position",
        f"release div {width} as range",
    )
    # "room" is the backlog capacity: how many of the jobs up to this one can stay queued until the end of its range.
    reverse_window = Window.partitionBy("range").orderBy(F.desc("position"))
    next_release = F.coalesce(
        F.lag("release").over(reverse_window), (F.col("range") + 1) * width
    )
    backlogs = released.withColumn(
        "room", F.greatest(F.col("position") - next_release, F.lit(0))
    )
    queued = stage(backlogs.withColumn("room", F.min("room").over(reverse_window)))
    min_capacities = queued.rows.groupBy("range").agg(
        F.expr("min(least(room, position - 1 - release)) as narrowest")
    )

    crossings = queued.rows.filter(f"job.deadline > (range + 1) * {width}").selectExpr(
        "job",
        "room",
        f"posexplode(sequence(range, (job.deadline - 1) div {width} - 1)) as (waited, range)",
    )
    capacity = F.min(F.expr("if(waited = 0, room, narrowest)")).over(
        Window.partitionBy("job").orderBy("range")
    )
    candidates = _group_by_range(
        crossings.join(min_capacities, "range").withColumn("room", capacity), "room"
    )
    carried_over = candidates.selectExpr("range", f"explode({_BACKLOG_SQL}) as job")
    deferred = carried_over.groupBy("job").agg(F.expr("max(range) + 1 as later"))

    assigned = queued.rows.join(deferred, "job", "left").withColumn(
        "range", F.coalesce("later", "range")
    )
    arrivals = assigned.withColumn(
        "offset", F.expr(f"int(greatest(release - range * {width}, 0))")
    )
    scheduled = _group_by_range(arrivals, "offset").selectExpr(
        "range", f"posexplode({_SCHEDULED_JOBS_SQL}) as (slot, job)"
    )
    return stage(
        scheduled.selectExpr("job.task", "job.turn", f"range * {width} + slot as slot")
    ).replacing(queued)


def _group_by_range(jobs: DataFrame, key: str) -> DataFrame:
    """Collect the ``jobs`` of each ``range`` into a ``groups`` array, grouped and sorted by ``key``."""
    repartitioned = jobs.repartition(shuffle_partitions(jobs.sparkSession), "range")
    groups = repartitioned.groupBy("range", key).agg(
        F.collect_list("job").alias("jobs")
    )
    return groups.groupBy("range").agg(
        F.sort_array(F.collect_list(F.struct(key, "jobs"))).alias("groups")
    )
