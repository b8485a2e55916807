"""Report day as written by the logger."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A timestamp counts as dated when it starts with yyyy-MM-dd followed by nothing, a space or 'T'.
DATED_PREFIX_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|\z)"


def written_day(timestamp: Column | str) -> Column:
    """The calendar date written in the first ten characters of ``timestamp``.

    The logger writes its local date, so no offset (``Z``, ``+02:00`` ...) is applied: parsing
    through a timestamp would move ``23:30-05:00`` onto the next day. Anything that is not a
    valid ``yyyy-MM-dd`` date followed by nothing, a space or ``T`` gives NULL: epoch seconds,
    ``dd/MM/yyyy``, empty strings, junk and impossible dates such as 30 February.
    """
    ts = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    return F.when(ts.rlike(DATED_PREFIX_PATTERN), F.substring(ts, 1, 10).try_cast("date"))


# A written time of day is needed; an offset may follow.
ISO_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
OFFSET_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"


def event_time(timestamp: Column) -> Column:
    """The instant that ``timestamp`` writes; NULL where it writes none.

    Read are ``yyyy-MM-dd HH:mm:ss`` (or with ``T``, fractions and an offset),
    ``dd/MM/yyyy HH:mm:ss`` and epoch seconds. Times without an offset are UTC, whatever the
    session's time zone. A date alone is no instant.
    """
    return F.coalesce(
        F.when(timestamp.rlike(ISO_TIME_PATTERN + OFFSET_PATTERN), timestamp.try_cast("timestamp")),
        F.when(timestamp.rlike(ISO_TIME_PATTERN + r"\z"), F.concat(timestamp, F.lit("Z")).try_cast("timestamp")),
        F.try_to_timestamp(F.concat(timestamp, F.lit(" Z")), F.lit("dd/MM/yyyy HH:mm:ss XXX")),
        F.when(timestamp.rlike(r"\A[0-9]{9,10}\z"), F.timestamp_seconds(timestamp.try_cast("long"))),
    )
