"""Building small raw extracts from a few named columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from collision_analytics.sources.tables import LOADERS
from collision_analytics.streaming.sources import raw_schema


def raw(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """A raw extract: given columns from ``rows``, every other column NULL."""
    schema = raw_schema(table)
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def typed(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return LOADERS[table](raw(spark, table, rows))
