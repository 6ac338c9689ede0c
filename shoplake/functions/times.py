"""Column expressions for ``timestamp_ntz`` values.

``date_format`` and ``date_trunc`` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These helpers avoid that conversion, so their results do not
depend on the session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_moment(text: Column | str) -> Column:
    """Parse a producer's ``yyyy-MM-ddTHH:mm:ss[.ffffff]`` timestamp. Return null if invalid.

    A space is accepted in place of the ``T``.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_timestamp(moment: Column, separator: str = "T") -> Column:
    """Format a timestamp as producers do, omitting fractional seconds when they are zero."""
    return F.translate(moment.cast("string"), " ", separator)


def moment_literal(moment: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal; plain ``lit`` would apply the system time zone."""
    return F.lit(moment and moment.isoformat()).cast("timestamp_ntz")


def format_hour(moment: Column) -> Column:
    """Format a timestamp as ``yyyyMMddHH``."""
    return F.translate(F.substring(moment.cast("string"), 1, 13), "- ", "")


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return moment.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(moment)
    )


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def interval(duration: timedelta) -> Column:
    """Convert ``duration`` to an interval literal for timestamp arithmetic and comparisons."""
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(18, 6)") * 1_000_000).cast("bigint")


def time_bucket(moment: Column, width: timedelta) -> Column:
    """Return the index of the tumbling window of size ``width`` that contains the timestamp."""
    seconds = (moment - F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast("bigint")
    return F.floor(seconds / width.total_seconds())


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return F.expr(_EPOCH) + F.unix_micros(timestamp) * interval(
        timedelta(microseconds=1)
    )
