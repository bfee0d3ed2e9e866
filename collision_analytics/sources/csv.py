"""CSV in and out, RFC 4180 style.

Fields holding a comma, a double quote or a line break are quoted and inner
quotes are doubled; NULL is an empty field.  Blanks at the edges of values
are kept on write (Spark trims them by default).  Reads take every field
as text and bind columns by header name, so a file whose columns come in
another order loads the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from collision_analytics.sources.owned import replace_output
from collision_analytics.sources.tables import LOAD_UNITS_SQL

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Files of one folder must agree on their columns' order, or Spark fails.
    "enforceSchema": "false",
}

ROWS_PER_FILE = 500_000
"""A file whose values may hold line breaks is read by one task, so larger tables get more files."""


def read_csv_text(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Every field as text; header names become column names.

    ``multiLine="false"`` lets many tasks share a large file, if no value
    holds a line break.
    """
    opts = {**CSV_OPTIONS, "inferSchema": "false", **options}
    return spark.read.options(**opts).csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", **options: str) -> None:
    """Write ``df`` as headed CSV part files (one or more per partition) under ``path``.

    Overwriting replaces only a folder this library wrote (see ``owned``).
    """
    writer = df.write.mode(mode).options(**{**CSV_OPTIONS, "maxRecordsPerFile": str(ROWS_PER_FILE), **options})
    if mode == "overwrite":
        replace_output(df.sparkSession, path, writer.csv)
    else:
        writer.csv(path)


def write_single_csv(
    df: DataFrame, path: str, order_by: list[str] | None = None, mode: str = "overwrite"
) -> None:
    """Write a small result as one headed CSV file in the folder ``path``.

    Only for results of bounded size (a report of a few rows): everything
    passes through one writer task.  ``order_by`` columns fix the row order
    and are not written.
    """
    one = df.repartition(1)
    if order_by:
        keep = [c for c in df.columns if c not in order_by]
        one = one.sortWithinPartitions(*order_by).select(*keep)
    write_csv(one, path, mode)


def csv_round_trip(df: DataFrame, path: str, load) -> DataFrame:
    """Write ``df`` as headed CSV under ``path`` and read it back through ``load``
    (a typed loader binding columns by header name)."""
    write_csv(df, path)
    return load(read_csv_text(df.sparkSession, path))


# The round trip of the units table reads back exactly the typed load of the original.
CSV_ROUND_TRIP_SQL = LOAD_UNITS_SQL
