"""Removal of passages that a corpus holds more than once.

A window is a run of ``window`` words of one document. Every word that lies in a
window whose words also occur in the same order anywhere else is removed.

1. *Find recurring phrases.* Of each window the phrase (``phrase`` words) with the
   smallest hash is noted. Equal windows have equal phrases, so a window can only
   recur if its phrase does; about one phrase in fifteen words is counted.
2. *Locate them.* Documents are dealt into slices of bounded size. For each slice
   the recurring phrases of its documents are compiled into an Aho-Corasick
   automaton, and the slice's documents stream through it. The windows around the
   hits are the only ones that can recur.
3. *Confirm.* The hashes of these windows are counted over the whole corpus, and the
   words under confirmed windows are removed.

Counts are kept per slice before they are shuffled: a passage that a third of all
documents share gives one row for each slice and task, not one for each document.
No step compares documents with one another.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemass.llm.row_numbers import numbered
from tidemass.llm.text_arrays import Words, blocks, mix, sliding
from tidemass.session import stage

WINDOW = 35
PHRASE = 8
SLICE_BYTES = 4 << 20
LEAST_SLICES = 32
#: Hashes that a task gathers before it passes their counts on.
HELD = 1 << 20

RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string"


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, phrase: int = PHRASE) -> DataFrame:
    """Words of every text outside repeated passages: ``doc_id, n_words, n_removed,
    kept_sha256, kept_text``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null text has
    no words. Repeated rows count as documents of their own, so their texts repeat.
    ``kept_text`` has the kept words with one space between them, and is null where
    nothing was removed. ``kept_sha256`` is its hexadecimal digest in either case.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = max(LEAST_SLICES, -(-size // SLICE_BYTES))
    # by row, since documents may share a number or have none
    rows = numbered(docs.select("doc_id", "text"), "row")
    dealt = rows.select("doc_id", "text", F.pmod(F.xxhash64("row", F.lit(7)), F.lit(slices)).alias("slice"))

    phrases = dealt.select("slice", "text").mapInArrow(
        lambda batches: _counted(batches, lambda words, _: _noted_phrases(words, window, phrase)), "slice long, hash long, n long"
    )
    marked = stage(
        dealt.groupBy("slice")
        .cogroup(_recurring(phrases).groupBy("slice"))
        .applyInArrow(
            lambda texts, hashes: _locate(texts, hashes, window, phrase),
            "slice long, doc_id long, n_words long, kept_sha256 string, text string, places array<int>",
        ),
        "located",
    )
    suspect = marked.filter("text is not null")
    windows = suspect.select("slice", "text", "places").mapInArrow(
        lambda batches: _counted(batches, lambda words, places: _placed_windows(words, places, window)), "slice long, hash long, n long"
    )
    cut = (
        suspect.select("slice", "doc_id", "text")
        .groupBy("slice")
        .cogroup(_recurring(windows).groupBy("slice"))
        .applyInArrow(lambda texts, hashes: _remove(texts, hashes, window), RESULT + ", kept_text string")
    )
    whole = marked.filter("text is null").select(
        "doc_id", "n_words", F.lit(0).cast("long").alias("n_removed"), "kept_sha256", F.lit(None).cast("string").alias("kept_text")
    )
    return whole.unionByName(cut)


def _recurring(counts: DataFrame) -> DataFrame:
    """The slices of every hash that was counted twice or more, over all slices."""
    total = F.sum("n").over(Window.partitionBy("hash"))
    return counts.withColumn("total", total).filter("total > 1").select("slice", "hash")


def _counted(batches: Iterator[pa.RecordBatch], find) -> Iterator[pa.RecordBatch]:
    """Counts by slice of the hashes that ``find`` gives for each block of texts."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0
    for batch in batches:
        slices = batch.column("slice").to_numpy()
        places = batch.column("places") if "places" in batch.schema.names else None
        for block in blocks(batch.column("text")):
            words = block.words()
            number, hashes = find(words, places)
            held.append((slices[block.first + words.text[number]], hashes))
            size += len(hashes)
            if size > HELD:
                yield _counts(held)
                held, size = [], 0
    if size:
        yield _counts(held)


def _counts(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    slices, hashes = (np.concatenate(x) for x in zip(*held, strict=True))
    _, at, n = np.unique(hashes ^ mix(slices.astype(np.uint64)), return_index=True, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(slices[at]), pa.array(hashes[at].view(np.int64)), pa.array(n)], ["slice", "hash", "n"])


def _noted_phrases(words: Words, window: int, phrase: int) -> tuple[np.ndarray, np.ndarray]:
    """Words at which a phrase starts that has the smallest hash in some window."""
    at, hashes = words.sequences(phrase)
    width = window - phrase + 1
    if len(at) < width:
        return at[:0], hashes[:0]
    least = sliding(hashes, width, np.minimum)
    one_text = words.text[at[: len(least)]] == words.text[at[width - 1 :]]
    padded = np.zeros(len(least) + 2 * (width - 1), dtype=np.uint64)
    padded[width - 1 : width - 1 + len(least)] = np.where(one_text, least, 0)
    noted = hashes == sliding(padded, width, np.maximum)
    return at[noted], hashes[noted]


def _placed_windows(words: Words, places: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that start in the given places: pairs of first and last start in a text."""
    at, hashes = words.sequences(window)
    spans = places.slice(words.block.first, words.block.count)
    ends = np.asarray(spans.flatten()).reshape(-1, 2)
    texts = np.repeat(np.arange(len(spans)), np.diff(np.asarray(spans.offsets)) // 2)
    edge = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edge, words.first[texts] + ends[:, 0], 1)
    np.add.at(edge, words.first[texts] + ends[:, 1] + 1, -1)
    chosen = np.cumsum(edge)[at] > 0
    return at[chosen], hashes[chosen]


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are among the sorted known ones."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _hashes(table: pa.Table) -> np.ndarray:
    return np.sort(table.column("hash").to_numpy().view(np.uint64))


def _locate(texts: pa.Table, recurring: pa.Table, window: int, phrase: int) -> pa.Table:
    """Digest of each text without recurring phrases; the others' words, and the places
    (first and last start) of their windows around such phrases."""
    known = _hashes(recurring)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    held = [block.words() for block in blocks(texts.column("text"))]
    for words in held:
        at, hashes = words.sequences(phrase)
        found = np.flatnonzero(_among(hashes, known))
        _, once = np.unique(hashes[found], return_index=True)
        for i in at[found[once]]:
            raw = words.block.data[words.start[i] : words.end[i + phrase - 1]].tobytes()
            automaton.add_word(f" {b' '.join(raw.split()).decode()} ")
    automaton.make_automaton()

    columns: dict[str, list] = {"n_words": [], "kept_sha256": [], "text": [], "places": []}
    for words in held:
        for i, n in enumerate(words.counts().tolist()):
            raw = words.joined(i)
            places = _places(f" {raw.decode()} ", automaton, n, window, phrase) if n >= window and len(automaton) else None
            columns["n_words"].append(n)
            columns["kept_sha256"].append(hashlib.sha256(raw).hexdigest() if places is None else None)
            columns["text"].append(None if places is None else raw.decode())
            columns["places"].append(places)
    kinds = {"n_words": pa.int64(), "kept_sha256": pa.string(), "text": pa.string(), "places": pa.list_(pa.int32())}
    return pa.table({"slice": texts.column("slice"), "doc_id": texts.column("doc_id")} | {k: pa.array(v, kinds[k]) for k, v in columns.items()})


def _places(text: str, automaton: ahocorasick.Automaton, n: int, window: int, phrase: int) -> np.ndarray | None:
    ends = np.fromiter((end for end, _ in automaton.iter(text)), dtype=np.int64)
    if not len(ends):
        return None
    spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32) == 0x20)
    starts = np.searchsorted(spaces, ends) - phrase
    low = np.maximum(starts + phrase - window, 0)
    high = np.minimum(starts, n - window)
    low, high = low[low <= high], high[low <= high]
    new = np.flatnonzero(np.concatenate([[True], low[1:] > high[:-1] + 1]))
    return np.stack([low[new], np.concatenate([high[new[1:] - 1], high[-1:]])], axis=1).ravel().astype(np.int32)


def _remove(texts: pa.Table, repeated: pa.Table, window: int) -> pa.Table:
    known = _hashes(repeated)
    columns: dict[str, list] = {"n_words": [], "n_removed": [], "kept_sha256": [], "kept_text": []}
    for block in blocks(texts.column("text")):
        words = block.words()
        at, hashes = words.sequences(window)
        at = at[_among(hashes, known)]
        edge = np.zeros(len(words) + 1, dtype=np.int64)
        edge[at] += 1
        edge[at + window] -= 1
        keep = np.cumsum(edge[:-1]) == 0
        kept = np.concatenate([[0], np.cumsum(keep)])
        kept = kept[words.first[1:]] - kept[words.first[:-1]]
        for i, n in enumerate(words.counts().tolist()):
            raw = words.joined(i, keep)
            columns["n_words"].append(n)
            columns["n_removed"].append(n - int(kept[i]))
            columns["kept_sha256"].append(hashlib.sha256(raw).hexdigest())
            columns["kept_text"].append(raw.decode() if kept[i] < n else None)
    kinds = {"n_words": pa.int64(), "n_removed": pa.int64(), "kept_sha256": pa.string(), "kept_text": pa.string()}
    return pa.table({"doc_id": texts.column("doc_id")} | {k: pa.array(v, kinds[k]) for k, v in columns.items()})
