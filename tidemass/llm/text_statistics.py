"""Counts that describe the form of each text of a block."""

from __future__ import annotations

import numpy as np

from tidemass.llm.text_arrays import LINE_BREAK, Block, Words, mix

SYMBOLS = b"#*$%&|<>"
#: Classes of characters: spaces, lower case, upper case, digits, full stops and commas,
#: symbols, exclamation marks, other ASCII, characters outside ASCII.
CLASSES = 9


def _classes() -> np.ndarray:
    table = np.full(256, 7)
    for number, members in enumerate((b" \t\n\x0b\x0c\r", bytes(range(0x61, 0x7B)), bytes(range(0x41, 0x5B)), b"0123456789", b".,", SYMBOLS, b"!")):
        table[list(members)] = number
    table[0x80:0xC0] = CLASSES  # the later bytes of a character don't count
    table[0xC0:] = 8
    return table


def class_counts(block: Block) -> np.ndarray:
    """Characters of each class: a row for each text."""
    kinds = _classes()[block.data]
    texts = np.repeat(np.arange(block.count), np.diff(block.offsets))
    counts = np.bincount(texts * (CLASSES + 1) + kinds, minlength=block.count * (CLASSES + 1))
    return counts.reshape(block.count, CLASSES + 1)[:, :CLASSES]


def repeated_lines(block: Block, words: Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of the text."""
    lines = block.words(LINE_BREAK)
    filled = np.searchsorted(words.start, lines.start) < np.searchsorted(words.start, lines.end)
    texts, hashes = lines.text[filled], lines.hashes[filled]
    return np.bincount(texts, minlength=block.count) - _distinct(texts, hashes, block.count)


def repeated_words(block: Block, words: Words, width: int = 3) -> np.ndarray:
    """Words that lie in a run of ``width`` words found twice or more in the text."""
    at, hashes = words.sequences(width)
    keys = hashes ^ (words.text[at].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(at), dtype=bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    edge = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edge, at[again], 1)
    np.add.at(edge, at[again] + width, -1)
    return np.bincount(words.text[np.cumsum(edge[:-1]) > 0], minlength=block.count)


def distinct_words(block: Block, words: Words) -> np.ndarray:
    return _distinct(words.text, words.hashes, block.count)


def _distinct(texts: np.ndarray, hashes: np.ndarray, count: int) -> np.ndarray:
    """Different hashes by text."""
    _, first = np.unique(hashes ^ mix(texts.astype(np.uint64) + np.uint64(1)), return_index=True)
    return np.bincount(texts[first], minlength=count)
