"""Benchmark passages in training documents, found through a positional index.

The index has postings (term, document, position) of the corpus. A *window* is a run of
words of a benchmark item. Of each window the terms that are rarest in the corpus are
looked up, and their postings, moved back by the terms' places in the item, are
intersected: where they agree, a part of the item may stand. Only such places are then
compared word by word. Terms that no window looks up are not stored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemass.llm.row_numbers import numbered
from tidemass.llm.text_arrays import NOT_ALPHANUMERIC, blocks
from tidemass.session import bounded_broadcast, stage

WINDOW = 10
#: Terms of a window that are looked up.
RAREST = 2
#: Different benchmark terms that one pass over the corpus looks for; more take more passes.
PASS_TERMS = 1_000_000


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, unique_ids: bool = False) -> DataFrame:
    """Which words of which documents belong to a passage of the benchmark.

    ``docs`` needs ``doc_id, text``; ``benchmark`` needs ``item_id, text``. A-Z count as
    lower case; words are runs of letters and digits, and of all characters beyond ASCII. A
    window has ``window`` words, or all words of a shorter item. Every word inside an
    occurrence counts as hit. Null and empty texts have no words: such items are never found,
    such documents never hit. ``n_items`` counts the different numbers of the items found, and
    ``items_sha256`` is the digest of these numbers, in the order of text, with commas between
    them. Items without a number count for the hits only. Documents are told apart by row, so
    they may share a number or have none; ``unique_ids`` says that they don't.
    """
    given = "doc_id"
    docs = docs.select("doc_id", "text")
    if not unique_ids:
        given = "given_id"
        docs = numbered(docs, "row").withColumnsRenamed({"doc_id": given, "row": "doc_id"})
    windows = stage(_windows(benchmark, window), "windows")
    terms = windows.select(F.explode("words").alias("term")).distinct()
    passes = -(-terms.count() // PASS_TERMS)
    places = None
    for turn in range(passes):
        part = terms.filter(F.pmod(F.xxhash64("term"), F.lit(passes)) == turn)
        found = term_counts(docs, part)
        places = found if places is None else places.unionByName(found)
    empty = docs.sparkSession.createDataFrame([], "term long, n long")
    seeds = stage(rarest_terms(windows, empty if places is None else places), "seeds")
    starts = phrase_starts(build_index(docs, seeds), seeds)
    found = F.struct((F.col("start") + F.col("first")).alias("start"), "length", "hash", "item_id").alias("found")
    by_doc = stage(starts.join(windows.drop("words"), "item").groupBy("doc_id").agg(F.collect_set(found).alias("found")), "found")
    columns = "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"
    marked = docs.join(bounded_broadcast(by_doc), "doc_id", "left").select(F.col(given).alias("doc_id"), "text", "found")
    return marked.mapInArrow(_marked, columns)


def _windows(benchmark: DataFrame, window: int) -> DataFrame:
    """``item, item_id, first, length, hash, words``: every window of every item.

    ``item`` tells items apart by number and text: numbers may be missing, or shared by texts.
    """
    texts = benchmark.select(F.xxhash64("item_id", "text").alias("item"), F.col("item_id").cast("string"), "text").distinct()
    columns = "item long, item_id string, first long, length int, hash long, words array<long>"
    return texts.mapInArrow(partial(_cut, window=window), columns)


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for block in blocks(batch.column("text")):
            words = block.lower().words(NOT_ALPHANUMERIC)
            values = words.hashes.view(np.int64)
            at, hashes = words.sequences(window)
            rows += [(block.first + words.text[i], i - words.first[words.text[i]], window, h, values[i : i + window]) for i, h in zip(at, hashes.view(np.int64), strict=True)]
            n, wholes = words.counts(), words.wholes().view(np.int64)
            short = np.flatnonzero((n > 0) & (n < window))
            rows += [(block.first + i, 0, n[i], wholes[i], values[words.first[i] : words.first[i + 1]]) for i in short]
        at = pa.array([x[0] for x in rows], pa.int64())
        items = [batch.column(name).take(at) for name in ("item", "item_id")]
        rest = [pa.array([x[k] for x in rows], kind) for k, kind in enumerate((pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64())), 1)]
        yield pa.RecordBatch.from_arrays([*items, *rest], ["item", "item_id", "first", "length", "hash", "words"])


def _sorted_terms(terms: DataFrame) -> np.ndarray:
    return np.sort(terms.toArrow().column("term").to_numpy().view(np.uint64))


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``term, n``: how often each term (no more than PASS_TERMS) occurs in the corpus."""
    known = _sorted_terms(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known) + 1, dtype=np.int64)
        for batch in batches:
            for block in blocks(batch.column("text")):
                total += np.bincount(_numbers(block.lower().words(NOT_ALPHANUMERIC).hashes, known), minlength=len(total))
        seen = np.flatnonzero(total[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(known[seen].view(np.int64)), pa.array(total[seen])], ["term", "n"])

    return docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def _numbers(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Places of the hashes among the known ones, or the number of these for others."""
    place = np.searchsorted(known, hashes)
    return np.where(known[np.minimum(place, len(known) - 1)] == hashes, place, len(known)) if len(known) else place


def rarest_terms(windows: DataFrame, counts: DataFrame, rarest: int = RAREST) -> DataFrame:
    """``item, term, place, needed``: the rarest terms of the windows whose terms all occur.

    ``needed`` is how many of an item's terms any of its windows has at least.
    """
    placed = windows.select("item", "first", "hash", F.posexplode("words").alias("place", "term")).join(counts, "term", "left")
    window = Window.partitionBy("item", "first", "hash")
    rank = F.row_number().over(window.orderBy("n", "place"))
    ranked = placed.withColumn("rank", rank).withColumn("missing", F.max(F.col("n").isNull()).over(window))
    chosen = ranked.filter(f"not missing and rank <= {rarest}").withColumn("terms", F.count("*").over(window))
    needed = F.min("terms").over(Window.partitionBy("item"))
    return chosen.select("item", "term", (F.col("first") + F.col("place")).alias("place"), needed.alias("needed")).distinct()


def build_index(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Postings ``term, doc_id, position`` of the terms that ``seeds`` looks up."""
    known = _sorted_terms(seeds.select("term").distinct())

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for block in blocks(batch.column("text")):
                words = block.lower().words(NOT_ALPHANUMERIC)
                at = np.flatnonzero(_numbers(words.hashes, known) < len(known))
                columns = [pa.array(words.hashes[at].view(np.int64)), ids.take(pa.array(block.first + words.text[at])), pa.array(at - words.first[words.text[at]])]
                yield pa.RecordBatch.from_arrays(columns, ["term", "doc_id", "position"])

    return stage(docs.select("doc_id", "text").mapInArrow(post, "term long, doc_id long, position long"), "postings")


def phrase_starts(index: DataFrame, seeds: DataFrame, slop: int = 0) -> DataFrame:
    """``doc_id, item, start``: where an item would start if looked-up terms that stand
    together in a document are part of it.

    With ``slop`` 0 their distances must be those of the item. Otherwise each term may be out
    of its place by up to ``slop`` words, and ``start`` is exact to twice that.
    """
    start = F.col("position") - F.col("place")
    placed = index.join(bounded_broadcast(seeds), "term").select("doc_id", "item", "place", "needed", start.alias("start"))
    if slop:
        width = 2 * slop + 1
        cell = F.floor(F.col("start") / width) * width
        placed = placed.withColumn("start", F.explode(F.array(cell, cell + width)))
    met = placed.groupBy("doc_id", "item", "start").agg(F.count("*").alias("met"), F.min("needed").alias("needed"))
    return met.filter("met >= needed").select("doc_id", "item", "start")


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare every place found with the window's words, and count what is covered."""
    for batch in batches:
        found = batch.column("found")
        for block in blocks(batch.column("text")):
            words = block.lower().words(NOT_ALPHANUMERIC)
            n = words.counts()
            hits, items = np.zeros(block.count, dtype=np.int64), [[] for _ in n]
            for i in np.flatnonzero(np.asarray(found.slice(block.first, block.count).is_valid())):
                covered = np.zeros(n[i], dtype=bool)
                real: dict[int, np.ndarray] = {}
                for place in found[block.first + i].as_py():
                    start, length = place["start"], place["length"]
                    if length not in real:
                        at, hashes = words.sequences(length)
                        mine = words.text[at] == i
                        real[length] = hashes[mine].view(np.int64)
                    if 0 <= start < len(real[length]) and real[length][start] == place["hash"]:
                        covered[start : start + length] = True
                        items[i].append(place["item_id"])
                hits[i] = covered.sum()
            items = [sorted(set(x) - {None}) for x in items]
            columns = {
                "doc_id": batch.column("doc_id").slice(block.first, block.count),
                "n_words": n,
                "n_hit": hits,
                "n_items": pa.array([len(x) for x in items], pa.int64()),
                "items_sha256": [hashlib.sha256(",".join(x).encode()).hexdigest() for x in items],
                "contaminated": hits > 0,
            }
            yield pa.RecordBatch.from_pydict(columns)
