"""Counting rows, distinct keys and joined pairs without building the pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collision_analytics.operators.joins import shuffled


def distinct_count(df: DataFrame, key: str, alias: str) -> DataFrame:
    """One row: the number of distinct ``key`` values, NULL counting as one value.

    Planned as a two-stage distinct (partial per partition, then per key
    after the shuffle) followed by a global count, so a hot key costs one
    row per partition.
    """
    return df.select(key).distinct().agg(F.count(F.lit(1)).alias(alias))


def row_digest(df: DataFrame) -> Column:
    """A SHA-256 digest of all columns of a row of ``df``; equal for exact repeats only.

    Grouping on it moves 32 bytes a row instead of the whole row.  JSON text
    leaves NULL fields out, which keeps NULL apart from every text.
    """
    row = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "true"})
    return F.unhex(F.sha2(row, 256))


def _side_counts(
    df: DataFrame, on: Sequence[str], keys: Sequence[str], weight: str
) -> DataFrame:
    not_null = None
    for k in on:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    return (
        df.where(not_null)
        .groupBy(*on, *keys)
        .agg(F.count(F.lit(1)).alias(weight))
    )


def grouped_pair_count(
    sides: Sequence[tuple[DataFrame, Sequence[str]]],
    on: Sequence[str],
    alias: str,
) -> DataFrame:
    """Count the combinations of rows, one from each side, that agree on ``on``.

    ``sides`` pairs each (already filtered) table with the columns it
    contributes to the grouping.  The result has one row per combination
    of grouping values with at least one combination of rows, and the
    count in ``alias``.

    Instead of forming the cross product per key, each side is first
    reduced to a row count per join key and grouping value; the reduced
    sides are joined and the products of their counts summed.  A crash
    with hundreds of units therefore contributes one row per distinct
    grouping value, not one row per pair, and hot keys stop being skewed.
    NULL join keys never pair, as in an inner join.
    """
    reduced = []
    product: Column | None = None
    keys_out: list[str] = []
    for i, (df, keys) in enumerate(sides):
        weight = f"_n{i}"
        reduced.append(_side_counts(df, on, keys, weight))
        keys_out.extend(keys)
        term = F.col(weight)
        product = term if product is None else product * term
    joined = reduced[0]
    for other in reduced[1:]:
        joined = joined.join(shuffled(other), list(on), "inner")
    return joined.groupBy(*keys_out).agg(F.sum(product).cast("bigint").alias(alias))
