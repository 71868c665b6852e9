"""Instant and date parsing, and calendar arithmetic, all in UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instants as the feeds send them: date 'T' time, optional fraction,
# then 'Z' or a numeric offset.  Anything else (e.g. 2026/01/02 10:00) is
# treated as unparseable.
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def parse_instant(c: Column) -> Column:
    """ISO-8601 instant text to a timestamp; other text gives NULL."""
    return F.when(c.rlike(INSTANT_PATTERN), c.try_cast("timestamp"))


def parse_date(c: Column) -> Column:
    """``YYYY-MM-DD`` text to a date; other text gives NULL."""
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant (session zone is pinned to UTC)."""
    return F.to_date(ts)


def month_start(d: Column) -> Column:
    """First instant (00:00 UTC on day 1) of the month of a date or instant."""
    return F.date_trunc("month", d.cast("timestamp"))


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of an instant, rounded down."""
    return F.unix_seconds(ts)


def instant(at: dt.datetime) -> Column:
    """A given clock value; one without a zone is in UTC, wherever the code runs."""
    return F.lit(at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)).cast("timestamp")


def after_record_time(ts: Column, updated: Column, ingested: Column) -> Column:
    """The event is later than its own record (its update time, else its ingest time)."""
    return ts > F.coalesce(updated, ingested)


def after_clock(ts: Column, now: dt.datetime | None = None) -> Column:
    """The event is later than a given instant, or than the current time."""
    clock = F.current_timestamp() if now is None else instant(now)
    return ts > clock
