"""Licences and rights statements in texts, found by ordered signatures.

Words of whole batches are hashed by numpy. A signature is only tried on texts that hold its
keyword, so most texts meet no regular expression at all. Of matches that overlap, one goes if
it lies inside another of the same or a surer level: "version 2 of the GNU General Public
License" is one detection, not three.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemass.llm.license_rules import LEVELS, PHRASE_SCORE, PHRASES
from tidemass.llm.text_arrays import NOT_ALPHANUMERIC, Words, blocks

DETECTION = pa.struct(
    [("label", pa.string()), ("phrase", pa.bool_()), ("score", pa.float64()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("text", pa.string())]
)
FOUND = "array<struct<label string, phrase boolean, score double, first_word long, last_word long, text string>>"
_SPACED = bytes(0x20 if b in NOT_ALPHANUMERIC else b for b in range(256))


class Signature(NamedTuple):
    label: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    level: int


def _signature(label: str, keywords: str, pattern: str, level: int) -> Signature:
    # a keyword may be written as a small pattern of one letter's choice
    forms = [re.sub(r"\[(\w)\w\]", r"\1", keywords), re.sub(r"\[\w(\w)\]", r"\1", keywords)]
    words = dict.fromkeys(word for form in forms for word in form.split("/"))
    return Signature(label, tuple(words), re.compile(rf"(?<!\S)(?:{pattern})(?!\S)"), level)


@cache
def signatures() -> tuple[Signature, ...]:
    """All signatures in order: those written down, and an identifier tag for each label."""
    written = [
        _signature(*(part.strip() for part in line.split(" | ", 2)), level) for level, (lines, _) in enumerate(LEVELS) for line in lines.strip().splitlines()
    ]
    labels = dict.fromkeys(rule.label for rule in written if rule.level < 3)
    tags = [_signature(label, "identifier", rf"(?:spdx )?license identifier {re.sub('[^a-z0-9]', ' ', label)}", 0) for label in labels]
    return tuple(sorted([*written, *tags], key=lambda rule: rule.level))


@cache
def _hashes(words: tuple[str, ...]) -> np.ndarray:
    column = pa.array([" ".join(words)])
    return next(iter(blocks(column))).words(NOT_ALPHANUMERIC).hashes


@cache
def _keywords() -> tuple[np.ndarray, tuple[str, ...]]:
    """Hashes of all keywords in ascending order, and the keywords in the same order."""
    words = tuple(dict.fromkeys(word for rule in signatures() for word in rule.keywords))
    order = np.argsort(_hashes(words))
    return _hashes(words)[order], tuple(words[i] for i in order)


def _phrases(words: Words) -> Iterator[tuple[int, int, str]]:
    """Number of the first word, length and label of each phrase that stands in a text."""
    for phrase, label in PHRASES.items():
        own = _hashes(tuple(phrase.split()))
        starts = np.flatnonzero(words.hashes[: len(words) - len(own) + 1] == own[0]) if len(words) >= len(own) else np.zeros(0, int)
        for k in range(1, len(own)):
            starts = starts[words.hashes[starts + k] == own[k]]
        starts = starts[words.text[starts] == words.text[starts + len(own) - 1]]
        for i in starts.tolist():
            yield i, len(own), label


def _matches(text: str, present: set[str]) -> list[tuple[int, int, int]]:
    """First word, last word and signature of every match that no other one covers."""
    found = []
    spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32) == 0x20)
    for number, rule in enumerate(signatures()):
        if not present.isdisjoint(rule.keywords):
            spans = np.array([match.span() for match in rule.pattern.finditer(text)], dtype=np.int64).reshape(-1, 2)
            first, last = np.searchsorted(spaces, spans[:, 0]), np.searchsorted(spaces, spans[:, 1])
            found += [(a, b, number) for a, b in zip(first.tolist(), last.tolist(), strict=True)]
    return uncovered(found)


def uncovered(found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Matches outside all others of their own or a surer level. Of equal ones the first signature's stays."""
    rules, kept = signatures(), []
    for level in range(len(LEVELS)):
        kept += [x for x in found if rules[x[2]].level == level]
        reach, outside = -1, []
        for first, last, number in sorted(kept, key=lambda x: (x[0], -x[1], x[2])):
            # a surer match stays although a weaker one covers it
            if last > reach or rules[number].level < level:
                outside.append((first, last, number))
            reach = max(reach, last)
        kept = outside
    return sorted(kept)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes, keywords = _keywords()
    rules = signatures()
    for batch in batches:
        counts: list[np.ndarray] = [np.zeros(0, np.int64)]
        detections: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        for block in blocks(batch.column("text")):
            words = block.lower().words(NOT_ALPHANUMERIC)
            counts.append(words.counts())
            place = np.minimum(np.searchsorted(hashes, words.hashes), len(hashes) - 1)
            at = np.flatnonzero(hashes[place] == words.hashes)
            present: dict[int, set[str]] = {}
            for i, k in zip(words.text[at].tolist(), place[at].tolist(), strict=True):
                present.setdefault(i, set()).add(keywords[k])
            spaced = {i: words.block.data[block.offsets[i] : block.offsets[i + 1]].tobytes().translate(_SPACED).split() for i in present}
            for i, own in spaced.items():
                for first, last, number in _matches(b" ".join(own).decode(), present[i]):
                    rule = rules[number]
                    matched = b" ".join(own[first : last + 1]).decode()
                    detections[block.first + i].append(dict(zip(DETECTION.names, (rule.label, False, LEVELS[rule.level][1], first, last, matched), strict=True)))
            for start, length, label in _phrases(words):
                i = int(words.text[start])
                first = start - int(words.first[i])
                matched = next(phrase for phrase, name in PHRASES.items() if name == label)
                detections[block.first + i].append(dict(zip(DETECTION.names, (label, True, PHRASE_SCORE, first, first + length - 1, matched), strict=True)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.concatenate(counts).astype(np.int64)), pa.array(detections, pa.list_(DETECTION))], ["doc_id", "n_words", "detections"]
        )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, detections`` of every row of ``docs`` (``doc_id, text``).

    A detection has its label, whether it is one of the fixed phrases, how sure it is (0 to 1),
    the numbers of its first and last word in the text, from 0, and these words in lower case.
    Fixed phrases count at every place; other matches only outside surer ones. Null and empty
    texts have no words and no detections, repeated rows are scanned one by one, other columns
    are ignored, and very long texts are read whole.
    """
    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(_scan, f"doc_id {kind}, n_words long, detections {FOUND}")


def label_summary(scanned: DataFrame) -> DataFrame:
    """One row of figures for each scanned text: places and labels of the fixed phrases, all labels,
    and the score of the surest detection (0 without any)."""
    phrases = F.filter("detections", lambda x: x.phrase)
    joined = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x.label))), ",")
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda x: x.first_word)).alias("first_word"),
        F.array_max(F.transform(phrases, lambda x: x.first_word)).alias("last_word"),
        joined(phrases).alias("base_labels"),
        joined(F.col("detections")).alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda x: x.score)), F.lit(0.0)).alias("score"),
    )
