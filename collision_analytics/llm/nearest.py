"""Nearest vectors by inner product, found with a forest of hash prefixes.

A tree gives each vector a long string of bits, the sides of random planes it lies on, and keeps the
strings sorted. A query descends each tree to the vectors that share its longest prefix, then ascends
all trees together, one bit at a time, until enough vectors share a prefix with it. Those that do so in
several trees are its candidates, and only they are compared with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import dataset, fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from collision_analytics.workspace import run_dir

BITS = 24
SHARD_ROWS = 65_536
QUERY_ROWS = 4_096


class PrefixForest:
    """The sorted bit strings of some vectors in several trees."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 11):
        random = np.random.default_rng(seed)
        self.planes = random.standard_normal((trees, vectors.shape[1], BITS)).astype(np.float32)
        strings = self._strings(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.strings = np.take_along_axis(strings, self.order, 1)

    def _strings(self, vectors: np.ndarray) -> np.ndarray:
        weights = 1 << np.arange(BITS, dtype=np.int64)[::-1]
        return np.stack([(vectors @ planes > 0) @ weights for planes in self.planes])

    def candidates(self, queries: np.ndarray, enough: int, votes: int, least: int) -> Iterator[np.ndarray]:
        """For each query, the vectors that share its prefix in at least `votes` trees.

        Prefixes shorten until `enough` vectors share them, counted in each tree. If fewer than `least`
        vectors have the votes, those with the most are taken.
        """
        wanted = self._strings(queries)
        low, high = (np.zeros((len(self.order), len(queries)), np.int64) for _ in range(2))
        open_ = np.arange(len(queries))
        for lost in range(BITS + 1):
            prefix = wanted[:, open_] >> lost << lost
            for tree, strings in enumerate(self.strings):
                low[tree, open_] = np.searchsorted(strings, prefix[tree])
                high[tree, open_] = np.searchsorted(strings, prefix[tree] + (1 << lost))
            open_ = open_[(high - low)[:, open_].sum(axis=0) < enough]
            if not len(open_):
                break
        met = np.zeros(self.order.shape[1], np.int16)
        least = min(least, len(met))
        for k in range(len(queries)):
            met[:] = 0
            for order, a, b in zip(self.order, low[:, k], high[:, k]):
                met[order[a:b]] += 1
            near = np.flatnonzero(met >= votes)
            yield near if len(near) >= least else np.flatnonzero(met >= np.partition(met, -least)[-least])


def _matrix(batches: list[pa.RecordBatch], length: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and vectors of (id, vector) rows."""
    ids = np.concatenate([np.asarray(b.column(0)) for b in batches])
    return ids, np.concatenate([np.asarray(b.column(1).flatten()) for b in batches]).reshape(len(ids), length)


def _shards(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count >= SHARD_ROWS:
            yield _matrix(held, length)
            held, count = [], 0
    if count:
        yield _matrix(held, length)


def _best(ids: np.ndarray, query_id: int, near: np.ndarray, exact: np.ndarray, rough: np.ndarray, query: np.ndarray, k: int):
    """(query, vector, score) columns: the best of the vectors `near` one query."""
    near = near[ids[near] != query_id]
    if len(near) > 4 * k:
        scores = rough[near] @ query.astype(np.float32)
        least = np.partition(scores, -k)[-k]
        near = near[scores >= least - 1e-4 * (np.abs(least) + 1)]
    scores = (exact[near] * query).sum(axis=1)
    top = np.lexsort((ids[near], -scores))[:k]
    return np.full(len(top), query_id), ids[near[top]], scores[top]


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
    trees: int = 64,
    share: float = 4.0,
    votes: int = 6,
) -> DataFrame:
    """(query_id, rank, key, score): for each row of `queries` its `k` nearest rows of `vectors`.

    The largest inner products, in double precision, come first and ties go to the smaller key; a row
    is no neighbour of its own. Null and zero vectors, those with null or non-finite components and
    those of another than the commonest length take no part. The keys are whole numbers.

    Every shard of about `SHARD_ROWS` vectors has a forest of its own and answers all queries, which
    its task reads from a table in the shared folder, `QUERY_ROWS` at a time. A query ascends until the
    vectors that share its prefix, counted in each of the `trees`, are `share` times the shard's, and is
    compared with those met in `votes` trees. More trees or fewer votes find more neighbours.
    """
    spark = vectors.sparkSession

    def usable(rows: DataFrame) -> DataFrame:
        values = F.col(vector).cast("array<double>")
        odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
        return rows.select(F.col(key).cast("long").alias("id"), values.alias("v")).where(
            F.col("id").isNotNull() & ~F.exists("v", odd) & F.exists("v", lambda x: x != 0)
        )

    candidates, folder = usable(vectors), run_dir(spark, "vector_queries")
    length, count = candidates.agg(F.mode(F.size("v"), True), F.count("*")).first()
    length = length or 0
    usable(queries).where(F.size("v") == length).write.parquet(folder)
    # A forest over few vectors costs each query as much as one over many.
    shards = max(-(-count // SHARD_ROWS), spark.sparkContext.defaultParallelism)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for ids, exact in _shards(batches, length):
            rough = exact.astype(np.float32)
            forest, enough = PrefixForest(rough, trees), int(share * len(ids)) + 4 * k * trees
            for asked in dataset.dataset(root, filesystem=store, format="parquet").to_batches(batch_size=QUERY_ROWS):
                query_ids, wanted = _matrix([asked], length)
                near = forest.candidates(wanted.astype(np.float32), enough, votes, 4 * k + 1)
                found = [_best(ids, i, n, exact, rough, q, k) for i, q, n in zip(query_ids, wanted, near)]
                if found:
                    columns = [pa.array(np.concatenate(x)) for x in zip(*found)]
                    yield pa.RecordBatch.from_arrays(columns, names=["query_id", key, "score"])

    own = candidates.where(F.size("v") == length).coalesce(shards)
    found = own.mapInArrow(run, f"query_id long, `{key}` long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return found.select("query_id", F.row_number().over(order).alias("rank"), key, "score").where(F.col("rank") <= k)
