"""Quality rules: fixed limits on length and repetition, and distance from ordinary text.

For each language the corpus gives two reference histograms: how often each class of
characters occurs, and how often each of the language's common words does. A document
is kept if both of its own histograms are close to those of some language, by
Jensen-Shannon distance. Short texts have noisy histograms, so that the distance is
only asked for from a least number of words on, and may be larger the shorter a text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemass.llm.text_arrays import blocks
from tidemass.llm.text_statistics import CLASSES, SYMBOLS, class_counts, repeated_lines, repeated_words
from tidemass.session import stage

#: Words of one language that a task counts together.
HELD = 1 << 20

RESULT = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, class_distance double, word_distance double"
)


@dataclass(frozen=True)
class Rules:
    least_words: int = 50
    repeated_percent: int = 50
    common_words: int = 64
    common_share: float = 1 / 500
    class_distance: float = 0.2
    word_distance: float = 0.3
    #: What is added to both distances, divided by the square root of the number of words.
    allowance: float = 1.5


def apply_rules(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The figures and the verdict of every document.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; the references are taken from rows
    with a language. A null text has no words and fails, as every text below
    ``least_words`` does. Without references (no row has a language) only the fixed limits
    count. Repeated rows get the same verdict each.
    """
    references = learn_references(docs, rules)
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _judge(batches, references, rules), RESULT)


def learn_references(docs: DataFrame, rules: Rules = Rules()) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each language: shares of the classes, hashes of the common words (ascending),
    and their shares followed by that of all other words.

    Every row with a language is counted, in two turns. The first one finds words that may be
    common: each task leaves out what is rare in its own rows, and a word that is common in all
    rows can lose so much by that, but no more. The second turn counts these words exactly, so
    the references don't depend on how rows are spread. What comes back has a few hundred
    numbers for each language.
    """
    rare = rules.common_share / 4
    known = docs.filter("lang is not null").select("lang", "text")
    columns = "lang string, item long, kind int, n long"
    summed = lambda counted: counted.groupBy("lang", "kind", "item").agg(F.sum("n").alias("n"))
    first = stage(summed(known.mapInArrow(lambda batches: _count(batches, rare), columns)), "word-counts")
    sizes = first.filter("kind = 1").select("lang", F.col("n").alias("all"))
    maybe = first.filter("kind = 2").join(sizes, "lang").filter(F.col("n") >= (rules.common_share - rare) * F.col("all"))
    candidates: dict[str, list[int]] = {}
    for row in maybe.select("lang", "item").collect():
        candidates.setdefault(row.lang, []).append(row.item)
    exact = summed(known.mapInArrow(lambda batches: _recount(batches, candidates), columns)).collect() if candidates else []
    rows = first.filter("kind < 2").collect() + exact
    found = []
    for lang in sorted({x.lang for x in rows}):
        own = [x for x in rows if x.lang == lang]
        classes = np.zeros(CLASSES)
        for x in own:
            if x.kind == 0:
                classes[x.item] = x.n
        n = sum(x.n for x in own if x.kind == 1)
        common = sorted((x for x in own if x.kind == 2 and x.n >= rules.common_share * n), key=lambda x: (-x.n, x.item))[: rules.common_words]
        pairs = sorted((int(np.int64(x.item).view(np.uint64)), x.n / n) for x in common)
        if n and classes.sum():
            shares = np.array([share for _, share in pairs])
            found.append((classes / classes.sum(), np.array([word for word, _ in pairs], np.uint64), np.append(shares, max(0, 1 - shares.sum()))))
    return found


def _count(batches: Iterator[pa.RecordBatch], rare: float) -> Iterator[pa.RecordBatch]:
    """Counts by language: of classes (kind 0), of all words (1), of words that aren't rare (2)."""
    held: dict[str, list[np.ndarray]] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), dtype=object)
        for block in blocks(batch.column("text")):
            words, classes, own = block.lower().words(), class_counts(block), langs[block.first : block.first + block.count]
            for lang in set(own):
                mine = own == lang
                yield _rows(lang, 0, np.arange(CLASSES), classes[mine].sum(axis=0))
                kept = held.setdefault(lang, [])
                kept.append(words.hashes[mine[words.text]])
                if sum(map(len, kept)) > HELD:
                    yield from _frequent(lang, held.pop(lang), rare)
    for lang, kept in held.items():
        yield from _frequent(lang, kept, rare)


def _frequent(lang: str, held: list[np.ndarray], rare: float) -> Iterator[pa.RecordBatch]:
    words, n = np.unique(np.concatenate(held), return_counts=True)
    many = n >= max(1, rare * n.sum())
    yield _rows(lang, 1, np.zeros(1, np.int64), n.sum(keepdims=True))
    yield _rows(lang, 2, words[many].view(np.int64), n[many])


def _recount(batches: Iterator[pa.RecordBatch], candidates: dict[str, list[int]]) -> Iterator[pa.RecordBatch]:
    """How often each language's candidates occur in a task's rows."""
    known = {lang: np.sort(np.array(items, dtype=np.int64).view(np.uint64)) for lang, items in candidates.items()}
    totals = {lang: np.zeros(len(items), dtype=np.int64) for lang, items in known.items()}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), dtype=object)
        for block in blocks(batch.column("text")):
            words, own = block.lower().words(), langs[block.first : block.first + block.count]
            for lang in set(own) & known.keys():
                hashes, items = words.hashes[(own == lang)[words.text]], known[lang]
                place = np.minimum(np.searchsorted(items, hashes), len(items) - 1)
                totals[lang] += np.bincount(place[items[place] == hashes], minlength=len(items))
    for lang, n in totals.items():
        yield _rows(lang, 2, known[lang].view(np.int64), n)


def _rows(lang: str, kind: int, items: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array([lang] * len(items), pa.string()), pa.array(items, pa.int64()), pa.array(np.full(len(items), kind), pa.int32())]
    return pa.RecordBatch.from_arrays([*columns, pa.array(n, pa.int64())], ["lang", "item", "kind", "n"])


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of ``p`` from ``q``."""
    mean = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        terms = np.where(p > 0, p * np.log2(p / mean), 0) + np.where(q > 0, q * np.log2(q / mean), 0)
    return np.sqrt(np.clip(terms.sum(axis=1) / 2, 0, 1))


def _judge(batches: Iterator[pa.RecordBatch], references: list, rules: Rules) -> Iterator[pa.RecordBatch]:
    symbol = np.isin(np.arange(256), list(SYMBOLS))
    for batch in batches:
        for block in blocks(batch.column("text")):
            words, classes = block.words(), class_counts(block)
            n = words.counts()
            repeated = repeated_words(block, words)
            failed = (n < rules.least_words) | (100 * repeated > rules.repeated_percent * n)

            own = classes / np.maximum(classes.sum(axis=1, keepdims=True), 1)
            lower = block.lower().words()
            best = np.full((2, block.count), np.inf)
            for shares, common, word_shares in references:
                by_class = distance(own, shares)
                place = np.minimum(np.searchsorted(common, lower.hashes), max(0, len(common) - 1))
                place = np.where(common[place] == lower.hashes, place, len(common)) if len(common) else place * 0
                width = len(common) + 1
                seen = np.bincount(lower.text * width + place, minlength=block.count * width).reshape(-1, width)
                by_word = distance(seen / np.maximum(n[:, None], 1), word_shares)
                best = np.where(by_class + by_word < best.sum(axis=0), [by_class, by_word], best)
            allowance = rules.allowance / np.sqrt(np.maximum(n, 1))
            near = (best[0] <= rules.class_distance + allowance) & (best[1] <= rules.word_distance + allowance)
            columns = {
                "doc_id": batch.column("doc_id").slice(block.first, block.count),
                "n_words": n,
                "word_chars": classes[:, 1:].sum(axis=1),
                "n_symbols": block.per_text(symbol[block.data]),
                "n_dup_lines": repeated_lines(block, words),
                "n_repeat_words": repeated,
                "base_failed": failed,
                "kept": ~failed & (near | (not references)),
                "class_distance": pa.array(best[0], from_pandas=True) if references else pa.nulls(block.count, pa.float64()),
                "word_distance": pa.array(best[1], from_pandas=True) if references else pa.nulls(block.count, pa.float64()),
            }
            yield pa.RecordBatch.from_pydict(columns)
