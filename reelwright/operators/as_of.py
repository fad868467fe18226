"""As-of join: match each row to the other table's latest row at or before its timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.operators.running import max_preceding, with_running


def as_of_join(
    left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str
) -> DataFrame:
    """Left join each ``left`` row to the latest ``right`` row with the same key at or before its timestamp.

    Among right rows with the same timestamp, the greatest by the remaining columns is used. Null keys never match.
    Both sides are unioned into one timeline and the latest right row is forward-filled, so the cost is
    linear and a hot key is spread across many tasks.
    """
    right_cols = [
        right_time,
        *(name for name in right.columns if name not in (key, right_time)),
    ]
    right_events = (
        right.dropna(subset=[key, right_time])
        .select(
            key, F.col(right_time).alias("_at"), F.struct(*right_cols).alias("_right")
        )
        .distinct()
    )
    left_events = left.select(
        key, F.col(left_time).alias("_at"), F.struct(*left.columns).alias("_left")
    )
    timeline = right_events.unionByName(left_events, allowMissingColumns=True)
    # Nulls sort first, so right rows precede left rows with the same timestamp.
    filled = with_running(
        timeline, ["_at", "_left", "_right"], [key], _match=max_preceding("_right")
    )
    return filled.filter(F.isnotnull("_left")).select("_left.*", "_match.*")
