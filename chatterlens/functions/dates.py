"""Tweet creation times and the date texts of responses and charts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The collector's creation-time layout, e.g. 'Wed Aug 27 13:08:45 +0200 2008':
# English weekday and month abbreviations, two-digit day, HH:mm:ss, a zone
# offset, a four-digit year, single spaces and no outer white space.
CREATED_AT_LAYOUT = (
    r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
    r"(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    r"[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}$"
)
# Spark does not parse weekday names, so the checked weekday is skipped.
CREATED_AT_PATTERN = "MMM dd HH:mm:ss Z yyyy"

# Response date text, as java.util.Date prints it, and the chart label.
RESPONSE_DATE_PATTERN = "EEE MMM dd HH:mm:ss zzz yyyy"
LABEL_PATTERN = "HH:mm"

UTC = dt.timezone.utc


def parse_created_at(text: Column) -> Column:
    """UTC timestamp of a creation-time text; NULL for any other layout or an
    impossible date such as Feb 30. The weekday is not checked."""
    return F.when(
        text.rlike(CREATED_AT_LAYOUT),
        F.try_to_timestamp(F.substring(text, 5, 64), F.lit(CREATED_AT_PATTERN)),
    )


def response_date(ts: Column) -> Column:
    """'Tue May 05 11:29:58 UTC 2026' in the session zone (UTC)."""
    return F.date_format(ts, RESPONSE_DATE_PATTERN)


def chart_label(ts: Column) -> Column:
    return F.date_format(ts, LABEL_PATTERN)


def instant(value) -> dt.datetime:
    """A timezone-aware UTC datetime from a datetime or an ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def ts_literal(value) -> Column:
    """A timestamp literal, so that comparisons with it fold and push down."""
    return F.lit(instant(value))
