"""Streaming reads of extract files arriving in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from collision_analytics import schemas

_KEY_TYPES = {
    "CRASH_ID": T.LongType(),
    "UNIT_NBR": T.IntegerType(),
    "PRSN_NBR": T.IntegerType(),
    "DELIVERY_NBR": T.LongType(),
}


def raw_schema(table: str) -> T.StructType:
    """The extract as delivered: integer keys, every other column text."""
    names = schemas.column_names("units" if table == "unit_deliveries" else table)
    if table == "unit_deliveries":
        names = ["DELIVERY_NBR", *names]
    return T.StructType([T.StructField(name, _KEY_TYPES.get(name, T.StringType()), True) for name in names])


def arrivals(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """A stream of ``table`` rows from Parquet files arriving in ``folder``.

    A batch takes all files that have arrived, or at most ``files_per_batch``.
    """
    stream = spark.readStream.schema(raw_schema(table))
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(folder)
