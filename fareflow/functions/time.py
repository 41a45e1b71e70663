"""Date and time column expressions.

All are built-in Spark expressions, so they run inside whole-stage codegen.
Timestamps are zone-less (``timestamp_ntz``): wall-clock values with no
time-zone shift.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareflow.schemas import GREEN_TIME_FORMAT


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


# Text accepted by the default format ``yyyy-MM-dd HH:mm:ss``, field widths exact.
_DEFAULT_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_time(col, fmt: str = GREEN_TIME_FORMAT) -> Column:
    """Text to zone-less timestamp with the same digits; null when the text does not parse.

    The default format is parsed straight into ``timestamp_ntz`` (a strict shape
    check, then a cast that also rejects impossible dates), so the session time
    zone never takes part: a wall-clock time inside a daylight-saving gap keeps
    its digits.  Other formats go through Spark's pattern parser.
    """
    text = _c(col)
    if fmt == GREEN_TIME_FORMAT:
        return F.when(text.rlike(_DEFAULT_TIME_TEXT), text.try_cast("timestamp_ntz"))
    return F.try_to_timestamp(text, F.lit(fmt)).cast("timestamp_ntz")


def iso_week(ts) -> Column:
    """ISO-8601 week number (1-53) of a timestamp, as a long."""
    return F.weekofyear(_c(ts)).cast("long")


def week_range(ts) -> Column:
    """The Monday-to-Sunday week holding ``ts``, as ``yyyy-MM-dd/yyyy-MM-dd``."""
    monday = F.date_trunc("week", _c(ts)).cast("date")
    return F.concat(monday.cast("string"), F.lit("/"), F.date_add(monday, 6).cast("string"))


def duration_minutes(start, end) -> Column:
    """Elapsed whole minutes from ``start`` to ``end``, truncated toward zero (may be negative).

    Computed on the zone-less values, so a trip across a daylight-saving change
    keeps its wall-clock length whatever the session time zone.
    """
    return (_c(end) - _c(start)).cast("interval minute").cast("long")


def morning_flag(ts) -> Column:
    """1 when the hour is 0-11, else 0."""
    return (F.hour(_c(ts)) < 12).cast("long")


def weekend_flag(ts) -> Column:
    """1 on Saturday and Sunday, else 0 (``weekday`` numbers Monday 0)."""
    return (F.weekday(_c(ts)) >= 5).cast("long")


def duration_text(start, end) -> Column:
    """Day-time interval text such as ``INTERVAL '0 00:01:20' DAY TO SECOND``."""
    return (_c(end) - _c(start)).cast("string")


def day_of_week(ts) -> Column:
    """Day of week with Sunday 1 to Saturday 7."""
    return F.dayofweek(_c(ts))


def day_flag(day_col, days=(6, 7)) -> Column:
    """1 when ``day_col`` (Sunday 1 numbering) is one of ``days``."""
    return _c(day_col).isin(list(days)).cast("int")


def week_bucket(ts) -> Column:
    """ISO week divided by 4, truncated, plus 1: the yellow job's week number."""
    return (F.floor(F.weekofyear(_c(ts)) / 4) + 1).cast("int")


def year_month(ts) -> Column:
    """``yyyy-MM`` of a timestamp, from its calendar fields (no time-zone conversion)."""
    return F.format_string("%04d-%02d", F.year(_c(ts)), F.month(_c(ts)))


def week_of_month(ts) -> Column:
    """Week within the month as ``ceil(day / 7)``: the intended meaning of the week bucket."""
    return F.ceil(F.dayofmonth(_c(ts)) / 7).cast("int")


def truncate_seconds(ts) -> Column:
    """Timestamp truncated to whole seconds, kept zone-less."""
    whole = _c(ts).cast("timestamp_ntz")
    return whole - F.make_dt_interval(secs=F.date_part(F.lit("SECOND"), whole) % 1)


def route_key(pickup, dropoff, sep: str = "+") -> Column:
    """``pickup + sep + dropoff``; null when either side is null."""
    return F.concat(_c(pickup), F.lit(sep), _c(dropoff))
