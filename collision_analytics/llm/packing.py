"""Packing pieces of documents into training sequences, planned on the histogram of their lengths.

Lengths are placed longest first, each into the shortest packs that still have room. A pack is kept
as a pattern of lengths with a count, so the plan's size depends on the longest sequence alone, not
on the number of documents. Pieces then find their places by their rank among those of equal length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANK_GROUPS = 512
"""Pieces of one length are ranked in so many groups, so a common length isn't one task's work."""


def plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """(count, lengths) patterns that hold every piece; `histogram` counts the pieces by length."""
    packs: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)  # by free room
    for length in sorted(histogram, reverse=True):
        left, filled = histogram[length], []
        for room in sorted((r for r in packs if r >= length), reverse=True):
            while left and packs[room]:
                count, lengths = packs[room].pop()
                used = min(left, count)
                if count > used:
                    packs[room].append((count - used, lengths))
                filled.append((room - length, (used, (*lengths, length))))
                left -= used
            if not left:
                break
        for room, pack in filled:
            packs[room].append(pack)
        while left:  # new packs hold several pieces of this length, if they fit
            each = min(capacity // length, left)
            packs[capacity - each * length].append((left // each, (length,) * each))
            left -= left // each * each
    return [pack for room in sorted(packs) for pack in packs[room]]


def pack(pieces: DataFrame, capacity: int, key: str = "doc_id") -> DataFrame:
    """`pieces` with `sequence_id` and `offset`, where each stands in a sequence of up to `capacity`.

    `pieces` has key, start and length, from 1 to `capacity`; together the first two name a piece.
    It should be a written table, as it is read several times. Columns of the two names are replaced.
    """
    kept = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset", "group", "rank", "before")]
    grouped = pieces.select(*kept, F.pmod(F.xxhash64(key, "start"), F.lit(RANK_GROUPS)).alias("group"))
    counts = grouped.groupBy("length", "group").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    histogram = {row.length: row.n for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    slots, sequences, taken = [], 0, defaultdict(int)
    for count, lengths in plan(histogram, capacity):
        offset = 0
        for length in lengths:
            slots.append((length, taken[length], sequences, offset))
            taken[length] += count
            offset += length
        sequences += count
    slots.sort()
    length_at, rank_at, sequence_at, offset_at = np.array(slots, dtype=np.int64).reshape(-1, 4).T
    order = (length_at << 44) + rank_at

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = np.asarray(batch.column("length")), np.asarray(batch.column("rank"))
            at = np.searchsorted(order, (length << 44) + rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(sequence_at[at] + rank - rank_at[at]), pa.array(offset_at[at])],
                names=[*kept, "sequence_id", "offset"],
            )

    within = Window.partitionBy("length", "group").orderBy(key, "start")
    ranked = grouped.withColumn("rank", F.row_number().over(within).cast("long") - 1).join(before, ["length", "group"])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(*kept).schema)
    return ranked.select(*kept, (F.col("rank") + F.col("before")).alias("rank")).mapInArrow(
        place, f"{schema}, sequence_id long, offset long"
    )
