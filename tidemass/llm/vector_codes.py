"""Short codes for vectors, by codebooks that are searched through trees of distance ranges.

Components become integers, and every vector is cut into equal consecutive parts. Each part
position has a codebook; a part's code is the number of its nearest entry. Codebooks are
learned in a few turns: all parts are assigned, then each entry moves to the mean of its parts.

The nearest entry is found through a geometric near-neighbour access tree (GNAT) over the
entries. A node has some split points that lie far apart, and hands every other entry to the
nearest of them. It keeps, for each split point and each such family, the least and largest
distance from the point to the family's members. The distance from a query to a split point
then rules out whole families. Only families that are farther for certain are skipped:
limits are rounded to the safe side, and what is left is compared as whole numbers, so that
ties go to the lower entry.

Tasks read vectors in batches and give sums for each entry. Only these sums, which are as many
as the codebooks have components, meet on the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemass.session import stage

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Split points of a node; smaller families are compared one by one.
SPLITS = 16
#: Distances in floating point may be off by this part.
SLACK = 1e-9
#: Scaled components beyond this would make sums of squares inexact.
LARGEST = 1 << 26


@dataclass
class Node:
    """Entries ``splits``; ``near[i, k]`` and ``far[i, k]`` are the least and largest distance
    from split point i to the members of family k, its own split point left out."""

    splits: np.ndarray
    near: np.ndarray
    far: np.ndarray
    families: list[Node | None]


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all rows of ``b``, exact for whole numbers.

    Small numbers take the fast way: 64-bit floating point holds their sums exactly.
    """
    top = max(np.abs(a).max(initial=0), np.abs(b).max(initial=0))
    kind = np.float64 if 4 * a.shape[1] * float(top) ** 2 < 1 << 53 else np.int64
    a, b = a.astype(kind), b.astype(kind)
    return ((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)).astype(np.int64)


def build(entries: np.ndarray, members: np.ndarray | None = None) -> Node | None:
    """The tree over the entries with the numbers ``members``."""
    members = np.arange(len(entries)) if members is None else members
    if not len(members):
        return None
    chosen = [0]
    nearest = squared(entries[members], entries[members[:1]])[:, 0]
    while len(chosen) < min(SPLITS, len(members)):
        nearest[chosen[-1]] = -1
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squared(entries[members], entries[members[chosen[-1:]]])[:, 0])
        nearest[chosen] = -1
    splits, rest = members[chosen], np.delete(members, chosen)
    apart = squared(entries[splits], entries[rest])
    owner = apart.argmin(0) if len(rest) else np.zeros(0, int)
    own = [apart[:, owner == k] for k in range(len(splits))]
    near = np.stack([np.sqrt(x.min(1, initial=np.iinfo(np.int64).max)) for x in own], 1)
    far = np.stack([np.sqrt(x.max(1, initial=0)) for x in own], 1)
    return Node(splits, near, far, [build(entries, rest[owner == k]) for k in range(len(splits))])


def nearest(tree: Node, entries: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each query, and the squared distance to it. Ties: the lower entry."""
    best = np.full(len(queries), np.iinfo(np.int64).max)
    found = np.full(len(queries), len(entries))
    _search(tree, entries, queries, np.arange(len(queries)), best, found)
    return found, best


def _search(node: Node, entries: np.ndarray, queries: np.ndarray, asked: np.ndarray, best: np.ndarray, found: np.ndarray) -> None:
    apart = squared(queries[asked], entries[node.splits])
    least = apart.min(1)
    entry = np.where(apart == least[:, None], node.splits, len(entries)).min(1)
    closer = (least < best[asked]) | ((least == best[asked]) & (entry < found[asked]))
    best[asked[closer]], found[asked[closer]] = least[closer], entry[closer]
    roots = np.sqrt(apart)
    for k, family in enumerate(node.families):
        if family is None:
            continue
        reach = np.sqrt(best[asked])[:, None]
        slack = SLACK * (roots + reach + node.far[:, k]) + SLACK
        apart_for_certain = (roots - reach > node.far[:, k] + slack) | (roots + reach + slack < node.near[:, k])
        left = asked[~apart_for_certain.any(1)]
        if len(left):
            _search(family, entries, queries, left, best, found)


def usable(vector: Column) -> Column:
    """Whether a vector is there, with finite components that sums of squares can hold."""
    return vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < LARGEST / SCALE, F.lit(False)))


def _whole(column: pa.Array) -> np.ndarray:
    """Vectors as rows of whole numbers."""
    values = np.asarray(column.flatten(), dtype=np.float64)
    return np.floor(values * SCALE).astype(np.int64).reshape(len(column), -1)


def _parts(vectors: np.ndarray) -> list[np.ndarray]:
    return np.split(vectors, PARTS, axis=1)


def learn_codebooks(vectors: DataFrame, rounds: int = ROUNDS) -> list[np.ndarray]:
    """One codebook for each part position: rows of whole numbers.

    ``vectors`` needs ``vec_id, vector`` with usable vectors of one length. Codebooks start as
    the parts of the ``ENTRIES`` smallest ``vec_id``, or of all vectors if there are fewer. Entries
    that no part is nearest to stay as they are.
    """
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").toArrow().column("vector")
    if not len(first):
        return []
    books = _parts(_whole(first.combine_chunks()))
    width = books[0].shape[1]
    for _ in range(rounds):

        def summed(batches: Iterator[pa.RecordBatch], books: list[np.ndarray] = books) -> Iterator[pa.RecordBatch]:
            trees = [build(book) for book in books]
            sums = np.zeros((PARTS, len(books[0]), width + 1), dtype=np.int64)
            for batch in batches:
                for total, part, tree, book in zip(sums, _parts(_whole(batch.column(0))), trees, books, strict=True):
                    entry, _ = nearest(tree, book, part)
                    np.add.at(total, entry, np.column_stack([part, np.ones(len(part), np.int64)]))
            place = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place])], ["place", "total"])

        found = vectors.select("vector").mapInArrow(summed, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
        sums = np.zeros(PARTS * len(books[0]) * (width + 1), dtype=np.int64)
        sums[found.column("place").to_numpy()] = found.column("total").to_numpy()
        moved = sums.reshape(PARTS, -1, width + 1)
        books = [np.where(x[:, -1:] > 0, x[:, :-1] // np.maximum(x[:, -1:], 1), book) for x, book in zip(moved, books, strict=True)]
    return books


def encode(vectors: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """``vec_id, label, code, error`` of every row of ``vectors`` (``vec_id, label, vector``).

    ``code`` has two hexadecimal digits for each part, ``error`` is the squared distance between
    the vector and what its code stands for.
    """

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [build(book) for book in books]
        for batch in batches:
            if not batch.num_rows:
                continue
            found = [nearest(tree, book, part) for tree, book, part in zip(trees, books, _parts(_whole(batch.column("vector"))), strict=True)]
            digits = np.column_stack([entry for entry, _ in found]).astype(np.uint8).tobytes().hex()
            size = 2 * PARTS
            codes = pa.array([digits[i : i + size] for i in range(0, len(digits), size)], pa.string())
            error = pa.array(sum(distance for _, distance in found))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), codes, error], ["vec_id", "label", "code", "error"])

    kinds = dict(vectors.dtypes)
    return vectors.mapInArrow(coded, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")


def digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components of the codebooks, by part, entry and position."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def compress(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` of every usable vector.

    ``embeddings`` needs ``vec_id``, ``label`` and vectors in ``column``; other columns are
    ignored. Rows are dropped whose vector is null or empty, has null, infinite or undefined
    components or some beyond +-65536, or has another length than most (ties: the longer one), or
    a length that is no multiple of ``PARTS``. Repeated rows and numbers are coded one by one.
    ``label_error`` sums the errors of a label; rows without a label count as one.
    """
    named = embeddings.select("vec_id", "label", F.col(column).alias("vector"))
    kept = named.filter(usable(F.col("vector")) & (F.size("vector") > 0) & (F.size("vector") % PARTS == 0))
    length = kept.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    kept = kept.filter(F.size("vector") == (length.length if length else 0))
    books = learn_codebooks(kept)
    coded = stage(encode(kept, books), "codes")
    labels = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256")
    )
