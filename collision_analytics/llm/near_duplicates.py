"""Near-duplicate documents: linked where their sets of word shingles have a Jaccard similarity of 3/4.

One hash function gives each document a sketch, its smallest shingle hashes. Documents that retained
the same value meet in that value's inverted list. Two steps find every link that joins groups,
without comparing all members of a list with each other:

1. In each list everybody is compared with one member, the one whose values are the commonest. That
   joins a document and its many copies at once.
2. Documents that still share much of their sketch with another group are compared by their whole
   sets: each set's rarest shingles are indexed, as many as two similar sets can't avoid sharing.
   Again each list's central member goes first, and then all members that are still in different
   groups meet.

In all of them the similarity estimated from the union of two sketches decides whether the whole sets
are compared, and only those confirm a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collision_analytics.llm.text import BLANK_SEPARATED, Words, mixed, slices

SHINGLE_WORDS = 5
SKETCH = 64
LISTED = 32
"""Only the smallest values of a sketch have inverted lists; they are a smaller sketch themselves."""
LEAST_ESTIMATE = 0.45
"""An estimate from 64 values lies within 0.3 of a similarity of 3/4 but for one pair in 10 million."""
LEAST_LISTED = 11
"""Of 32 listed values fewer are in a similar document's set for at most one pair in a million."""
LEAST_OF_ALL_LISTED = 22
"""A set of 32 shares at least 32 with a similar one of 42, which doesn't list 10 of its own."""
BROADCAST_ROWS = 1_000_000


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)])
    values = np.concatenate(rows) if rows else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64)))


def shingle_sets(documents: DataFrame, key: str, text: str, smallest: int | None = None) -> DataFrame:
    """(id, n, shingles, a, b): each document's sorted shingle hashes, all or the `smallest`.

    `n` counts all of them; `a` and `b` together are a digest of the whole set.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                hashes, first = Words(batch.column(1).slice(start, stop - start), BLANK_SEPARATED).runs(SHINGLE_WORDS)
                sets = [np.unique(hashes[a:b]) for a, b in zip(first, first[1:])]
                digests = [[s.sum(dtype=np.uint64), mixed(s).sum(dtype=np.uint64)] for s in sets]
                digests = np.array(digests, dtype=np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, stop - start),
                        pa.array([len(s) for s in sets], pa.int64()),
                        _lists([s[:smallest] for s in sets]),
                        pa.array(digests[:, 0]),
                        pa.array(digests[:, 1]),
                    ],
                    names=["id", "n", "shingles", "a", "b"],
                )

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(run, f"id {kind}, n long, shingles array<long>, a long, b long")


def _only(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose key is among `ids`, a written table: sent to all tasks if it is small."""
    ids = ids.select(F.col("id").alias(key))
    return rows.join(F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids, key, "left_semi")


def _ids(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("x").alias("id")).union(pairs.select(F.col("y")))


def _both(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The written `pairs` (x, y) with the sizes and shingles of both."""
    wanted = _only(sets, _ids(pairs), "id")
    side = lambda name: wanted.select(
        F.col("id").alias(name), F.col("n").alias(f"n_{name}"), F.col("shingles").alias(f"s_{name}")
    )
    return pairs.join(side("x"), "x").join(side("y"), "y")


def _likely(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (x, y) whose estimated similarity is high enough to look closer."""
    union = F.slice(F.array_sort(F.array_union("s_x", "s_y")), 1, SKETCH)
    shared = F.size(F.array_intersect(F.array_intersect("s_x", "s_y"), union))
    met = _both(pairs.checkpoint(), sketches)
    return met.where(shared >= LEAST_ESTIMATE * F.size(union)).select("x", "y").checkpoint()


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    shared = F.size(F.array_intersect("s_x", "s_y"))
    similar = 100 * shared >= 75 * (F.col("n_x") + F.col("n_y") - shared)
    return _both(pairs, sets).where(similar).select("x", "y").checkpoint()


def _groups(links: DataFrame) -> DataFrame:
    """(id, group): the smallest id that links lead to, for every linked id.

    Each round everybody takes the smallest label among its neighbours and itself. Links mostly join
    copies to one central member, so a few rounds do.
    """
    edge = lambda end, other: F.struct(F.col(end).alias("id"), F.col(other).alias("at"))
    edges = links.select(F.explode(F.array(*(edge(a, b) for a in "xy" for b in "xy"))).alias("e")).select("e.*").distinct().checkpoint()
    labels = edges.groupBy("id").agg(F.min("at").alias("group")).checkpoint()
    while True:
        before = F.max(F.when(F.col("id") == F.col("at"), F.col("group")))
        spread = edges.join(labels.withColumnRenamed("id", "at"), "at").groupBy("id")
        labels = spread.agg(F.min("group").alias("group"), before.alias("before")).checkpoint()
        if labels.where("group < before").isEmpty():
            return labels.drop("before")


def _central_pairs(sketches: DataFrame) -> DataFrame:
    """(x, y): each document with the central members of its lists."""
    listed = sketches.select("id", F.explode(F.slice("shingles", 1, LISTED)).alias("value"))
    shared = listed.groupBy("value").agg(F.count("*").alias("members")).where("members > 1")
    listed = listed.join(shared, "value")
    weights = listed.groupBy("id").agg(F.sum(F.log("members")).alias("weight"))
    central = listed.join(weights, "id").groupBy("value").agg(F.max(F.struct("weight", "id"))["id"].alias("y"))
    met = listed.join(central, "value").where("id <> y").groupBy(F.col("id").alias("x"), "y").agg(F.count("*").alias("met"))
    return met.where(F.col("met") >= LEAST_LISTED // 2).select("x", "y")


def _contested(sketches: DataFrame, groups: DataFrame) -> DataFrame:
    """(id) of documents that share enough listed values with other groups to belong to one."""
    own = F.coalesce("group", "id").alias("group")
    grouped = sketches.join(groups, "id", "left").select("id", own, "n", F.slice("shingles", 1, LISTED).alias("s"))
    listed = grouped.select("id", "group", "n", F.explode("s").alias("value"))
    mixed_lists = (
        listed.groupBy("value").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
    )
    all_listed = F.least(F.ceil(F.col("n") * 0.75), F.lit(LEAST_OF_ALL_LISTED))
    least = F.when(F.col("n") <= LISTED, all_listed).otherwise(LEAST_LISTED)
    met = listed.join(mixed_lists.select("value"), "value").groupBy("id", "n").agg(F.count("*").alias("met"))
    return met.where(F.col("met") >= least).select("id").checkpoint()


def _index(sets: DataFrame) -> DataFrame:
    """(id, n, room, weight, value): the rarest shingles of each set, with how many may follow each.

    Similar sets of n and m shingles share at least 3/7 (n + m). With all sets in the same order, rarest
    first, the first shingle that two of them share leaves room for as many in both. `weight` is
    largest for the sets with the commonest shingles.
    """
    each = sets.select("id", F.explode("shingles").alias("value"))
    shared = each.groupBy("value").agg(F.count("*").alias("members")).where("members > 1")
    ordered = (
        each.join(shared, "value")
        .groupBy("id")
        .agg(
            F.array_sort(F.collect_list(F.struct("members", "value"))).alias("common"),
            F.sum(F.log("members")).alias("weight"),
        )
        .join(sets.select("id", "n"), "id")
    )
    return (
        ordered.select("id", "n", "weight", F.size("common").alias("shared"), F.posexplode("common").alias("k", "c"))
        .select("id", "n", (F.col("shared") - F.col("k")).alias("room"), "weight", F.col("c.value").alias("value"))
        .where(F.col("room") >= F.ceil(F.col("n") * 0.75))
        .checkpoint()
    )


def _may_be_similar() -> Column:
    """Whether enough shingles can follow the one that two sets share."""
    return F.least("room_x", "room_y") >= F.ceil((F.col("n_x") + F.col("n_y")) * 3 / 7 - 1e-6)


def _central_crossing(index: DataFrame, groups: DataFrame) -> DataFrame:
    """(x, y): each indexed set with the central members of its lists, if in another group."""
    grouped = index.join(groups, "id")
    central = grouped.groupBy("value").agg(F.max(F.struct("weight", "id", "group")).alias("c"))
    met = grouped.join(central, "value").where(F.col("group") != F.col("c.group"))
    return met.select(F.col("id").alias("x"), F.col("c.id").alias("y")).distinct()


def _all_crossing(index: DataFrame, groups: DataFrame) -> DataFrame:
    """(x, y): all indexed sets of different groups that share a value and may be similar."""
    grouped = index.drop("weight").join(groups, "id")
    # In each list only those outside its largest group look for partners.
    largest = (
        grouped.groupBy("value", "group")
        .agg(F.count("*").alias("members"))
        .groupBy("value")
        .agg(F.max(F.struct("members", "group"))["group"].alias("largest"), F.count("*").alias("groups"))
        .where("groups > 1")
        .select("value", "largest")
    )
    met = grouped.join(largest, "value")
    side = lambda name: met.select(
        "value", "largest", *(F.col(c).alias(f"{c}_{name}") for c in ("id", "group", "n", "room"))
    )
    return (
        side("x")
        .where("group_x <> largest")
        .join(side("y").drop("largest"), "value")
        .where("group_x <> group_y and (id_x < id_y or group_y = largest)")
        .where(_may_be_similar())
        .select(F.col("id_x").alias("x"), F.col("id_y").alias("y"))
        .distinct()
    )


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id, kept): the group of near-duplicates of each document.

    Words end at ASCII white space, A-Z are lower-cased, and a shingle is five words in a row; fewer
    words are one shingle. A group is named by its smallest key, and that document alone is `kept`.
    Texts that are null or without words are in no group but their own, as are rows without a key.
    """
    everything = shingle_sets(documents, key, text, SKETCH).checkpoint()
    classes = (
        everything.where("n > 0 and id is not null").groupBy("a", "b").agg(F.min("id").alias("first")).checkpoint()
    )
    firsts = classes.select(F.col("first").alias("id"))
    sketches = everything.join(firsts, "id", "left_semi").checkpoint()

    pairs = _likely(_central_pairs(sketches), sketches)
    links = _links(pairs, _sets_of(documents, _ids(pairs), key, text))
    groups = _groups(links)
    contested = _contested(sketches, groups)
    sets = _sets_of(documents, contested, key, text)
    index = _index(sets)
    for crossing in (_central_crossing, _all_crossing):
        current = contested.join(groups, "id", "left").select("id", F.coalesce("group", "id").alias("group"))
        pairs = _likely(crossing(index, current), sketches)
        if pairs.isEmpty():
            continue
        found = _links(pairs, sets)
        # Without new links the groups stay, and looking for them again would cost several shuffles.
        if not found.isEmpty():
            links = links.union(found)
            groups = _groups(links)

    named = classes.join(groups, F.col("first") == F.col("id"), "left").select(
        "a", "b", F.coalesce("group", "first").alias("component")
    )
    component = F.when(F.col("n") > 0, F.coalesce("component", "id")).otherwise(F.col("id"))
    return (
        everything.select("id", "n", "a", "b")
        .join(named, ["a", "b"], "left")
        .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True)))
    )


def _sets_of(documents: DataFrame, ids: DataFrame, key: str, text: str) -> DataFrame:
    sets = shingle_sets(_only(documents.select(key, text), ids, key), key, text)
    return sets.select("id", "n", "shingles").checkpoint()
