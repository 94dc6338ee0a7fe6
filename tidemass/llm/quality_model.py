"""Quality scores by gradient-boosted trees over statistics of each document.

The trees split on histograms of binned statistics and all have the same depth, so they
fit into three arrays (statistic, limit, leaf value) and a whole batch of documents walks
down a tree with a few numpy operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemass.llm.text_arrays import Block, blocks
from tidemass.llm.text_statistics import class_counts, distinct_words, repeated_lines, repeated_words

#: Labelled rows that the trees are fitted to, about; which ones depends on doc_id alone.
SAMPLE_ROWS = 20_000


@dataclass(frozen=True)
class Trees:
    """``statistic`` and ``limit`` by tree and inner node, ``leaf`` by tree and leaf."""

    statistic: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray
    start: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        inner = self.statistic.shape[1]
        for statistic, limit, leaf in zip(self.statistic, self.limit, self.leaf, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            while len(node) and node[0] < inner:  # all rows are on one level
                node = 2 * node + 1 + (x[rows, statistic[node]] > limit[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def statistics(block: Block) -> np.ndarray:
    """A row for each text: its length, and shares of characters, words and lines."""
    words, classes = block.words(), class_counts(block)
    n, chars = words.counts(), classes.sum(axis=1)
    lines = block.per_text(block.data == 0x0A) + 1
    per_word, per_char = 1 / np.maximum(n, 1), 1 / np.maximum(chars, 1)
    columns = [
        np.log1p(n),
        chars * per_word,
        lines * per_word,
        repeated_words(block, words) * per_word,
        repeated_lines(block, words) / lines,
        distinct_words(block, words) * per_word,
        *(classes * per_char[:, None]).T,
    ]
    return np.stack(columns, axis=1)


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, ridge: float = 5.0) -> Trees:
    """Trees for the logistic loss. With one class only, or without rows, scores are constant."""
    share = (y.sum() + 1) / (len(y) + 2)
    start, inner = float(np.log(share / (1 - share))), 2**depth - 1
    statistic, limit = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if len(np.unique(y)) < 2:
        return Trees(statistic, limit, leaf, start)
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T, strict=True)])
    total = np.full(len(y), start)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            place = node - first
            best = np.full(width, 1e-6)
            for k, column in enumerate(binned):
                g, h = (np.bincount(place * bins + column, w, width * bins).reshape(width, bins).cumsum(axis=1) for w in (slope, weight))
                left, right = g**2 / (h + ridge), (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + ridge)
                gain = (left + right - g[:, -1:] ** 2 / (h[:, -1:] + ridge))[:, :-1]
                at = gain.argmax(axis=1)
                better = np.flatnonzero(gain.max(axis=1) > best)
                best[better] = gain.max(axis=1)[better]
                statistic[tree, first + better], limit[tree, first + better] = k, edges[k][at[better]]
            node = 2 * node + 1 + (x[np.arange(len(x)), statistic[tree, node]] > limit[tree, node])
        at = node - inner
        leaf[tree] = rate * np.bincount(at, slope, inner + 1) / (np.bincount(at, weight, inner + 1) + ridge)
        total += leaf[tree][at]
    return Trees(statistic, limit, leaf, start)


def learn(docs: DataFrame, labels: DataFrame, learnable: Column, rows: int = SAMPLE_ROWS) -> Trees:
    """Trees fitted to about ``rows`` labelled documents for which ``learnable`` holds.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows with a null in either are left
    out. If there are more, those with the smallest hashes of ``doc_id`` are taken.
    """
    known = labels.select("doc_id", "quality").dropna().filter(learnable)
    many = known.count()
    steps = 1_000_000
    taken = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) < min(steps, steps * rows // max(many, 1)))
    both = docs.select("doc_id", "text").join(F.broadcast(taken.distinct()), "doc_id").select("quality", "text")
    found = both.mapInArrow(_described, "quality int, statistics array<double>").toArrow()
    x = np.array(found.column("statistics").to_pylist(), dtype=float)
    y = found.column("quality").to_numpy().astype(float)
    order = np.lexsort((*x.T, y)) if len(x) else slice(0)  # the sums don't depend on the order of arrival
    return fit(x[order], y[order])


def score(docs: DataFrame, trees: Trees, limit: float = 0.7) -> DataFrame:
    """``doc_id, score, predicted``: 1 if the score reaches ``limit``. Null texts are scored as empty."""
    columns = "doc_id long, score double, predicted int"
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _scored(batches, trees, limit), columns)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            quality = batch.column("quality").slice(block.first, block.count)
            yield pa.RecordBatch.from_pydict({"quality": quality, "statistics": pa.array(list(statistics(block)), pa.list_(pa.float64()))})


def _scored(batches: Iterator[pa.RecordBatch], trees: Trees, limit: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            scores = trees.scores(statistics(block))
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id").slice(block.first, block.count), "score": scores, "predicted": (scores >= limit).astype(np.int32)}
            )
