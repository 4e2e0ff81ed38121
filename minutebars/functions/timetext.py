"""Parsing bar-time text into wall-clock timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layout of a bar time: a date, a space or 'T', then HH:MM or HH:MM:SS.
VALID_TIME_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2})?\z"


def parse_minute(text: Column | str) -> Column:
    """Bar-time text to a timestamp, or null when the text is not valid time.

    Valid text has the layout of :data:`VALID_TIME_TEXT` and names a real
    calendar date and clock time; ``2024-02-30``, hour 24 or second 60 give
    null.  The value is the wall-clock time read in the session zone (UTC).
    """
    col = F.col(text) if isinstance(text, str) else text
    # Past the layout check, Spark's own string-to-timestamp cast accepts
    # exactly these forms and rejects impossible dates and times; it is much
    # faster than a pattern-based parser.
    return F.when(col.rlike(VALID_TIME_TEXT), col.try_cast("timestamp"))
