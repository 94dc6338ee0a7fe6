"""Words, lines and word sequences of many texts at once, as numpy arrays.

A block of texts is one buffer of UTF-8 bytes. Word classes that are defined by
ASCII separators can be decided byte by byte, so words are found, hashed and
joined into word sequences with a few array operations for the whole block and
no Python step per word. Hashes have 64 bits and depend on the content alone:
equal words (or equal sequences of words) have equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

#: Space and the control characters from tab to carriage return.
SPACES = frozenset([0x20, *range(0x09, 0x0E)])
LINE_BREAK = frozenset([0x0A])
#: Every ASCII character but digits and lower-case letters.
NOT_ALPHANUMERIC = frozenset(b for b in range(0x80) if not (0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A))

_BASE = 0x9E3779B97F4A7C15
_ALL = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


_powers: dict[str, np.ndarray] = {}


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2**64."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, _ALL + 1))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"][:n], _powers["down"][:n]


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end) of a sequence of 64-bit values."""
    up, down = _power(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


class Block:
    """Texts number ``first`` to ``first + count`` of a column, as bytes.

    ``offsets`` has the position in ``data`` where each text starts, and the end.
    """

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray) -> None:
        self.first, self.data, self.offsets = first, data, offsets
        self.count = len(offsets) - 1

    def lower(self) -> Block:
        """The same texts with A-Z in lower case."""
        table = np.arange(256, dtype=np.uint8)
        table[0x41:0x5B] += 0x20
        return Block(self.first, table[self.data], self.offsets)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of the bytes are flagged, by text."""
        return _between(flags, self.offsets)

    def word_counts(self, separators: frozenset[int] = SPACES) -> np.ndarray:
        """Words by text, without finding where each ends."""
        inside = self._inside(separators)
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        first = self.offsets[self.offsets < len(inside)]
        begins[first] = inside[first]
        return self.per_text(begins)

    def _inside(self, separators: frozenset[int]) -> np.ndarray:
        table = np.ones(256, dtype=bool)
        table[list(separators)] = False
        return table[self.data]

    def words(self, separators: frozenset[int] = SPACES) -> Words:
        """The longest runs of other bytes than the separators; no run crosses texts."""
        inside = self._inside(separators)
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        cut = self.offsets[(self.offsets > 0) & (self.offsets < len(inside))]
        begins[cut] |= inside[cut]
        ends[cut - 1] |= inside[cut - 1]
        return Words(self, np.flatnonzero(begins), np.flatnonzero(ends) + 1)


class Words:
    """Words in the order of the texts: ``start`` and ``end`` in the block's bytes,
    ``text`` (number in the block), ``first`` (number of each text's first word, and
    the number of all words) and ``hashes``."""

    def __init__(self, block: Block, start: np.ndarray, end: np.ndarray) -> None:
        self.block, self.start, self.end = block, start, end
        self.first = np.searchsorted(start, block.offsets)
        self.text = np.repeat(np.arange(block.count), np.diff(self.first))
        self.hashes = _span_hashes(_byte_values()[block.data], start, end)

    def __len__(self) -> int:
        return len(self.start)

    def counts(self) -> np.ndarray:
        """Words by text."""
        return np.diff(self.first)

    def sequences(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the words at which k words of one text start, and the hashes of these k words."""
        at = np.arange(max(0, len(self) - k + 1))
        at = at[self.text[at] == self.text[at + k - 1]] if len(at) else at
        return at, _span_hashes(self.hashes, at, at + k)

    def wholes(self) -> np.ndarray:
        """The hash of each text's whole sequence of words."""
        return _span_hashes(self.hashes, self.first[:-1], self.first[1:])

    def joined(self, i: int, keep: np.ndarray | None = None) -> bytes:
        """The words of text i (those marked in ``keep``) with one space between them."""
        low, high = self.first[i], self.first[i + 1]
        raw = self.block.data[self.block.offsets[i] : self.block.offsets[i + 1]]
        if keep is not None and not keep[low:high].all():
            edge = np.zeros(len(raw) + 1, dtype=np.int8)
            chosen = np.flatnonzero(keep[low:high]) + low
            np.add.at(edge, self.start[chosen] - self.block.offsets[i], 1)
            np.add.at(edge, self.end[chosen] - self.block.offsets[i], -1)
            raw = np.where(np.cumsum(edge[:-1], dtype=np.int8) > 0, raw, np.uint8(0x20))
        return b" ".join(raw.tobytes().split())


def _between(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[offsets])


def blocks(column: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks of about ``size`` bytes over a column of texts; null counts as empty.

    A longer text makes a block of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, side="right")) - 1)
        high = min(high, len(column))
        yield Block(low, buffer[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
        low = high
    # workers live on after a task, and would keep what earlier columns took
    pa.default_memory_pool().release_unused()


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over every ``width`` neighbours."""
    done, out = 1, values
    while done * 2 <= width:
        out = pick(out[:-done], out[done:])
        done *= 2
    return pick(out[: len(out) - (width - done)], out[width - done :]) if width > done else out
