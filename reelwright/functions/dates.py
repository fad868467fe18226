"""Date and duration expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwright.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400

_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strict_date(text: ColumnOrName) -> Column:
    """Parse a date in exact yyyy-MM-dd format. Returns null for invalid dates and other formats."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def decade(date: ColumnOrName) -> Column:
    """Return the year of ``date``, rounded down to the decade."""
    return (F.floor(F.year(date) / 10) * 10).cast("int")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def parse_utc_timestamp(text: str | None) -> Column:
    """Parse ``text`` as a ``timestamp_ntz`` literal, matching the tables' timestamp type."""
    return F.lit(text).cast("timestamp_ntz")


def duration(seconds: int) -> Column:
    return F.make_dt_interval(secs=F.lit(seconds))


def period_number(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return the index of the ``seconds``-long time bucket containing ``timestamp``, counted from the Unix epoch."""
    return F.floor(
        F.floor(seconds_between(parse_utc_timestamp("1970-01-01"), timestamp)).cast(
            "long"
        )
        / seconds
    )
