"""Document quality: gradient-boosted trees over statistics of a document's text.

Spark ML grows the trees from histograms of the binned statistics. The grown trees are then laid
out as flat arrays, and every task scores its documents by walking all of them down a tree at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collision_analytics.llm.text import LETTERS_AND_DIGITS, Words, slices

_SENTENCE_MARKS = b".,;:'\"?-()"
_OTHER_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and b not in _SENTENCE_MARKS)
_KINDS = np.zeros((256, 6))
"""Which bytes are upper case, digits, sentence marks, other marks, line ends or outside ASCII."""
for _kind, _bytes in enumerate((range(65, 91), range(48, 58), _SENTENCE_MARKS, _OTHER_MARKS, b"\n", range(128, 256))):
    _KINDS[list(_bytes), _kind] = 1


def _measure(texts: pa.Array) -> np.ndarray:
    """Log counts of bytes and words, bytes a word, the share of distinct words and of each kind of byte."""
    words = Words(texts, LETTERS_AND_DIGITS)
    raw, at = words.texts.raw, words.texts.offsets
    size, count = np.diff(at), words.counts
    bytes_seen = np.array([np.bincount(raw[a:b], minlength=256) for a, b in zip(at, at[1:])])
    distinct = [len(np.unique(words.hashes[a:b])) for a, b in zip(words.first, words.first[1:])]
    return np.column_stack(
        [np.log1p(size), np.log1p(count), size / np.maximum(count, 1), distinct / np.maximum(count, 1)]
        + [bytes_seen @ _KINDS / np.maximum(size, 1)[:, None]]
    )


def text_statistics(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, statistics): one row per document. A null text counts as an empty one: all zeros."""
    kind = documents.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                rows = _measure(batch.column(1).slice(start, stop - start))
                values = pa.ListArray.from_arrays(
                    np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel())
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, stop - start), values], names=[key, "statistics"]
                )

    return documents.select(key, text).mapInArrow(run, f"`{key}` {kind}, statistics array<double>")


@dataclass
class FlatTrees:
    """Trees as arrays over all nodes: where a node splits, its two children, and a leaf's value."""

    roots: np.ndarray
    weights: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    depth: int

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """For each row, the chance of label 1; one half from no trees."""
        margin, every = np.zeros(len(rows)), np.arange(len(rows))
        for root, weight in zip(self.roots, self.weights):
            node = np.full(len(rows), root)
            for _ in range(self.depth):  # a leaf is its own child
                node = self.children[node, (rows[every, self.feature[node]] > self.threshold[node]).astype(int)]
            margin += weight * self.value[node]
        return 1 / (1 + np.exp(-2 * margin))


def fit(labelled: DataFrame, rows: int = 100_000, trees: int = 20, depth: int = 4) -> FlatTrees:
    """Learn from (statistics, label) rows with label 0 or 1; other labels are left out.

    About `rows` of them are used, drawn by a hash of their statistics. Without both labels there
    is nothing to learn: the result has no trees.
    """
    known = labelled.select("statistics", F.col("label").cast("double").alias("label")).where(
        "label in (0, 1) and statistics is not null"
    )
    counts = {row.label: row["count"] for row in known.groupBy("label").count().collect()}
    flat = FlatTrees(*(np.array([]) for _ in range(6)), depth=depth)
    if len(counts) < 2:
        return flat
    share = min(1.0, rows / sum(counts.values()))
    drawn = known.where(F.pmod(F.xxhash64("statistics"), F.lit(1_000_000)) < share * 1_000_000)
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, maxBins=64, seed=7).fit(
        drawn.select("label", array_to_vector("statistics").alias("features"))
    )
    nodes: list[tuple[int, float, int, int, float]] = []

    def add(node) -> int:
        at = len(nodes)
        nodes.append((0, 0.0, at, at, node.prediction()))
        if node.subtreeDepth():
            split, left, right = node.split(), add(node.leftChild()), add(node.rightChild())
            nodes[at] = (split.featureIndex(), split.threshold(), left, right, 0.0)
        return at

    flat.roots = np.array([add(tree._java_obj.rootNode()) for tree in model.trees])
    flat.weights = np.array(model.treeWeights)
    feature, threshold, left, right, value = map(np.array, zip(*nodes))
    flat.feature, flat.threshold, flat.value = feature, threshold, value
    flat.children = np.column_stack([left, right])
    return flat


def score(statistics: DataFrame, trees: FlatTrees, key: str = "doc_id") -> DataFrame:
    """(key, score): the chance, from 0 to 1, that a document has label 1."""
    kind = statistics.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = np.asarray(batch.column(1).flatten()).reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(trees.scores(rows))], names=[key, "score"]
                )

    return statistics.select(key, "statistics").mapInArrow(run, f"`{key}` {kind}, score double")
