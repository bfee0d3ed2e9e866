"""Typed loading of the six crash extracts.

Extracts arrive with integer keys and every other column as raw text (or,
from CSV, everything as text).  ``typed_load`` binds columns by name, fails
on a missing declared column, and casts text by the declared layout:
whole numbers and decimals from numeric text (anything else becomes NULL),
timestamps from full ``yyyy-MM-dd HH:mm:ss`` text, strings untouched.
The result is a lazy projection, so Catalyst prunes unread columns and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from collision_analytics import schemas
from collision_analytics.functions.clock import text_timestamp
from collision_analytics.functions.text import decimal_number, whole_number
from collision_analytics.sources.owned import hadoop_path


class MissingColumnError(ValueError):
    """A declared column is absent from an extract."""


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read one extract as delivered: Parquet, or headed CSV, whose keys are read as whole numbers.

    So both forms have the same column types. Where ``NAME.parquet`` is missing but ``NAME.csv`` is there, the latter is read.
    """
    if path.endswith(".parquet"):
        fs, file, jvm = hadoop_path(spark, path)
        delivered = path.removesuffix(".parquet") + ".csv"
        if not fs.exists(file) and fs.exists(jvm.org.apache.hadoop.fs.Path(delivered)):
            path = delivered
    if path.rstrip("/").lower().endswith(".csv"):
        from collision_analytics.sources.csv import read_csv_text

        text = read_csv_text(spark, path)
        keys = {c: whole_number(c, kind) for c, kind in schemas.KEY_TYPES.items() if c in text.columns}
        return text.withColumns(keys)
    return spark.read.parquet(path)


def table_path(tables_dir: str, table: str, suffix: str = ".parquet") -> str:
    return f"{tables_dir.rstrip('/')}/{table}{suffix}"


def typed_load(
    raw: DataFrame,
    layout: Iterable[tuple[str, str]],
    death_time_format: str = schemas.DEATH_TIME_FORMAT,
) -> DataFrame:
    """Bind ``raw`` by column name and give each column its declared type."""
    layout = list(layout)
    present = set(raw.columns)
    missing = [name for name, _ in layout if name not in present]
    if missing:
        raise MissingColumnError("declared column missing from extract: " + ", ".join(missing))
    source_types = {f.name: f.dataType for f in raw.schema.fields}
    return raw.select(
        *[
            _typed(raw[name], source_types[name], kind, death_time_format).alias(name)
            for name, kind in layout
        ]
    )


def _typed(column, source_type, kind: str, death_time_format: str):
    is_text = isinstance(source_type, T.StringType)
    if kind in (schemas.BIGINT, schemas.INT):
        return whole_number(column, kind) if is_text else column.cast(kind)
    if kind == schemas.DOUBLE:
        return decimal_number(column) if is_text else column.cast(kind)
    if kind == schemas.TIMESTAMP:
        return text_timestamp(column, death_time_format) if is_text else column.cast(kind)
    return column if is_text else column.cast("string")


def _loader(table: str):
    layout = schemas.LAYOUTS[table]

    def load(raw: DataFrame, death_time_format: str = schemas.DEATH_TIME_FORMAT) -> DataFrame:
        return typed_load(raw, layout, death_time_format)

    load.__name__ = f"load_{table}"
    load.__doc__ = (
        f"Type a raw {table} extract by its declared layout: every row kept, "
        "columns bound by name and output in declared order."
    )
    return load


load_persons = _loader("persons")
load_units = _loader("units")
load_charges = _loader("charges")
load_damages = _loader("damages")
load_restrictions = _loader("restrictions")
load_endorsements = _loader("endorsements")

LOADERS = {
    "persons": load_persons,
    "units": load_units,
    "charges": load_charges,
    "damages": load_damages,
    "restrictions": load_restrictions,
    "endorsements": load_endorsements,
}


def read_raw_tables(
    spark: SparkSession,
    tables_dir: str,
    names: Iterable[str] = schemas.TABLE_NAMES,
    suffix: str = ".parquet",
) -> dict[str, DataFrame]:
    """The raw extracts ``<tables_dir>/<name><suffix>`` as delivered (``.parquet`` or ``.csv``)."""
    return {name: read_extract(spark, table_path(tables_dir, name, suffix)) for name in names}


def load_tables(
    spark: SparkSession,
    tables_dir: str,
    names: Iterable[str] = schemas.TABLE_NAMES,
    suffix: str = ".parquet",
) -> dict[str, DataFrame]:
    """The extracts under ``tables_dir``, typed.  Each file listing is taken once here."""
    raw = read_raw_tables(spark, tables_dir, names, suffix)
    return {name: LOADERS[name](df) for name, df in raw.items()}


def load_table_paths(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    """Typed tables from one path per table name (Parquet, or CSV when the path ends in .csv)."""
    return {name: LOADERS[name](read_extract(spark, path)) for name, path in paths.items()}


def _load_sql(table: str) -> str:
    """Reference SQL of a typed load over the raw extract (DuckDB)."""
    from collision_analytics.plans.sql_text import dec, num

    cols = []
    for name, kind in schemas.LAYOUTS[table]:
        if name in schemas.KEY_COLUMNS or kind == schemas.STRING:
            cols.append(name)
        elif kind == schemas.INT:
            cols.append(f"{num(name)} AS {name}")
        elif kind == schemas.DOUBLE:
            cols.append(f"{dec(name)} AS {name}")
        else:
            cols.append(f"try_strptime({name}, '%Y-%m-%d %H:%M:%S') AS {name}")
    return f"SELECT {', '.join(cols)} FROM {table}"


LOAD_PERSONS_SQL = _load_sql("persons")
LOAD_UNITS_SQL = _load_sql("units")
LOAD_CHARGES_SQL = _load_sql("charges")
LOAD_DAMAGES_SQL = _load_sql("damages")
LOAD_RESTRICTIONS_SQL = _load_sql("restrictions")
LOAD_ENDORSEMENTS_SQL = _load_sql("endorsements")
