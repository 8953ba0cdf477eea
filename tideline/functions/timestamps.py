"""Parsing of occurrence text and calendar parts.

Accepted text, after removing surrounding white space, is an ISO date
`yyyy-MM-dd`, alone or followed by a space or `T` and `HH:mm`, `HH:mm:ss` or
`HH:mm:ss.fraction`. Everything else is null. The result is a
TIMESTAMP_NTZ, so no session time zone can shift a wall-clock time, not even
inside a daylight-saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ACCEPTED = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?\s*$"


def strip(text) -> Column:
    """Text without leading and trailing white space."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_occurred(text) -> Column:
    """TIMESTAMP_NTZ of accepted text, null otherwise; never raises."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(ACCEPTED), text.try_cast("timestamp_ntz"))  # the cast ignores white space around it


def date_parts(ts) -> list[Column]:
    """Hour, month and year of a timestamp, as INT columns."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return [F.hour(ts).alias("hour"), F.month(ts).alias("month"), F.year(ts).alias("year")]
