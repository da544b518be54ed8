"""Arithmetic on zone-less timestamps without any time zone conversion.

Seconds are computed from calendar fields (date, hour, minute, second), which
never pass through the session time zone, so results do not move with
``spark.sql.session.timeZone`` or daylight-saving changes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a zone-less timestamp (BIGINT)."""
    t = _col(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def hour_start(ts) -> Column:
    """The calendar hour of a zone-less timestamp."""
    t = _col(ts)
    return t - F.make_dt_interval(mins=F.minute(t), secs=F.date_part(F.lit("SECOND"), t))


def second_start(ts) -> Column:
    """A zone-less timestamp without its fraction of a second."""
    t = _col(ts)
    return t - F.make_dt_interval(secs=F.date_part(F.lit("SECOND"), t) - F.second(t))


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier)."""
    return epoch_seconds(end) - epoch_seconds(start)
