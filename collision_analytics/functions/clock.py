"""Times of day and timestamps held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLOCK_PATTERN = r"^[ \t]*([0-9]{1,2}):([0-5][0-9])[ \t]*\z"


def clock_hour(c: Column | str) -> Column:
    """Hour 0-23 of ``H:MM`` / ``HH:MM`` text after trimming blanks, else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    hour = F.regexp_extract(c, CLOCK_PATTERN, 1).try_cast("int")
    return F.when(hour.between(0, 23), hour)


def text_timestamp(c: Column | str, fmt: str) -> Column:
    """Timestamp parsed from the whole text with ``fmt``; anything else gives NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_to_timestamp(c, F.lit(fmt))
