"""Existence joins and membership in a computed top list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collision_analytics.operators.skew import hot_keys


def shuffled(rows: DataFrame) -> DataFrame:
    """``rows`` as a side of a join that grows with the tables: it is dealt out by key, never broadcast.

    Spark guesses a side's size from its compressed files.  Keys compress so well that a side of many
    million rows can look small enough to be sent whole to the driver and to every task.
    """
    return rows.hint("merge")


def having_match(
    left: DataFrame, right: DataFrame, on: Sequence[str], negate: bool = False
) -> DataFrame:
    """Rows of ``left`` with (or, with ``negate``, without) a row of ``right`` agreeing on ``on``.

    The right side is first reduced to its distinct non-NULL keys; the
    reduction and the join share one hash partitioning on ``on``.  NULL
    keys never match, so with ``negate`` they are kept.
    """
    on = list(on)
    cond = None
    for k in on:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    keys = right.select(*on).where(cond).distinct()
    return left.join(shuffled(keys), on, "left_anti" if negate else "left_semi")


def having_match_split(
    left: DataFrame, right: DataFrame, on: Sequence[str], negate: bool = False
) -> DataFrame:
    """``having_match`` for a left side that keeps all its rows and may hold hot keys.

    Left rows whose key holds a large share of the left side (at most a
    few thousand such keys, see ``operators.skew``) are matched against a
    broadcast of the right side's matching keys, locally in every task;
    all other rows take the shuffle join.  Results equal ``having_match``.
    """
    on = list(on)
    key = F.struct(*on) if len(on) > 1 else F.col(on[0])
    cond = None
    for k in on:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    how = "left_anti" if negate else "left_semi"
    keyed = left.withColumn("_key", key)
    right_keys = right.select(*on).where(cond).distinct().select(key.alias("_key"))
    hot = F.broadcast(hot_keys(keyed, "_key"))
    hot_right = F.broadcast(right_keys.join(hot, ["_key"], "left_semi"))
    hot_rows = keyed.join(hot, ["_key"], "left_semi").join(hot_right, ["_key"], how)
    cold_rows = keyed.join(hot, ["_key"], "left_anti").join(shuffled(right_keys), ["_key"], how)
    return hot_rows.unionByName(cold_rows).drop("_key")


def in_top_values(df: DataFrame, column: str, top: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` equals a value of the one-column list ``top``.

    ``top`` is a top-k result (bounded by its limit), so it is broadcast.
    A NULL in the list matches nothing.
    """
    values = top.select(F.col(top.columns[0]).alias(column)).where(F.col(column).isNotNull())
    return df.join(F.broadcast(values), [column], "left_semi")
