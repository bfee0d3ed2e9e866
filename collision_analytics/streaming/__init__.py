"""Structured Streaming versions of the ingest, count and report jobs.

Sources are folders that receive extract files over time (Parquet, one or
more files per arrival).  Every job keeps its progress and state in a
checkpoint folder, so a stopped job restarted with the same folders
resumes where it stopped without losing or repeating rows.  Jobs run with
``trigger(availableNow=True)`` by default, processing what has arrived
and stopping; pass a processing-time trigger to keep them running.
"""

from collision_analytics.streaming.jobs import (
    charges_ingest,
    colour_counts,
    male_fatality_crash_count,
    report_refresh,
    units_quarantine,
)
from collision_analytics.streaming.sources import arrivals, raw_schema
from collision_analytics.streaming.totals import live_crash_totals, overall_totals

__all__ = [
    "arrivals",
    "charges_ingest",
    "colour_counts",
    "live_crash_totals",
    "male_fatality_crash_count",
    "overall_totals",
    "raw_schema",
    "report_refresh",
    "units_quarantine",
]
