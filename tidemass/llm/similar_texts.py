"""Groups of documents whose word shingles overlap almost entirely.

Two documents link when their sets of ``k``-word shingles have a Jaccard similarity of
``percent`` / 100 or more. Links are found with parity sketches:

* Sets of similar size fall into one *size band*. In a band, two linked sets differ in
  ``d`` shingles at most.
* A set's sketch has more than ``d`` blocks of bits, and each shingle flips one bit of
  one block. A shingle that only one of two sets holds changes one block at most, so the
  number of blocks that differ never exceeds the number of shingles that differ, and two
  linked sets have at least one block in common. A block is wide and nearly empty; it is
  kept as the XOR of its shingles' hashes, which is equal for equal blocks.
* A set offers its fullest blocks only, one more than ``d``; equally full ones are taken
  in the order of their hashes. That still leaves one in common, and no block that holds
  merely a widespread phrase is ever joined on. Offers are far more than the texts' own
  bytes if kept, so they go straight into the search for common ones.
* Sets that share blocks, directly or through others, form a *family*. A family is dealt
  into shares of bounded size and compared share by share: first the Hamming distance of
  short parity sketches, which never exceeds the number of shingles that differ, then the
  shingles themselves. Sets that links already join are not compared again.

Texts with equal sets are one node throughout. A group of copies thus costs one row for
each task, and a family of near copies gives fewer links than it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemass.llm.components import components
from tidemass.llm.row_numbers import numbered
from tidemass.llm.text_arrays import Block, blocks, mix
from tidemass.session import bounded_broadcast, stage

SHINGLE = 4
PERCENT = 85
#: Blocks of a sketch for each shingle in which linked sets can differ.
SPARE = 1.3
#: Sets of a family in one share; a task compares two shares at most.
SHARE = 1024
#: Bits of the sketches that are compared within a family.
BITS = 2048
#: Wanted texts up to which their numbers are broadcast.
BROADCAST_ROWS = 1_000_000
#: Wanted texts for which the documents are read once; further families wait for the next turn.
TURN_ROWS = 750_000


def similar_texts(docs: DataFrame, k: int = SHINGLE, percent: int = PERCENT, unique_ids: bool = False) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the smallest ``doc_id`` that links lead to.

    ``docs`` needs ``doc_id`` and ``text``. A-Z count as lower case. A text of fewer than
    ``k`` words has one shingle, all its words. A text without words (or null) has none and
    is alone in its component. Repeated rows are equal texts and share a component. Documents
    are told apart by row, so they may share a number or have none (``unique_ids`` says that they
    don't): those without one still link others, and have no ``component_id`` if all they link
    to lack one too.
    """
    if not unique_ids:
        rows = numbered(docs.select("doc_id", "text"), "row").withColumnsRenamed({"doc_id": "given_id", "row": "doc_id"})
        found = stage(similar_texts(rows, k, percent, unique_ids=True).join(rows.select("doc_id", "given_id"), "doc_id"), "groups")
        smallest = found.groupBy("component_id").agg(F.min("given_id").alias("smallest"))
        return found.join(smallest, "component_id").select(F.col("given_id").alias("doc_id"), "n_shingles", F.col("smallest").alias("component_id"))
    texts = docs.select("doc_id", "text")
    columns = "doc_id long, n_shingles long, node long, own long, below long"
    sketched = stage(texts.mapInArrow(partial(_nodes, k=k, percent=percent), columns), "sketches")
    offers = texts.mapInArrow(partial(_offers, k=k, percent=percent), "member long, block long")
    firsts = sketched.filter("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    links = _links(texts, firsts, _families(sketched, offers), k, percent)

    named = firsts.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "component").select("node", "component_id")
    result = sketched.select("doc_id", "n_shingles", "node").join(named, "node", "left")
    return result.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _families(sketched: DataFrame, offers: DataFrame) -> DataFrame:
    """``family, node`` for the sets of each band that shared blocks connect."""
    least = F.min("member").over(Window.partitionBy("block"))
    shared = offers.select(F.col("member").alias("a"), least.alias("b")).filter("a > b").distinct()
    joined = components(shared).withColumnsRenamed({"node": "member", "component": "family"})
    members = sketched.select("node", F.explode(F.array("own", "below")).alias("member")).filter("member is not null").distinct()
    return members.join(joined, "member").select("family", "node").distinct()


def _links(texts: DataFrame, firsts: DataFrame, families: DataFrame, k: int, percent: int) -> DataFrame:
    """Links ``a, b`` that join every two sets of a family which links can join.

    Only the texts of families move. Many families are compared in turns, so that the numbers of
    the texts wanted in a turn can be broadcast and the other texts stay where they are.
    """
    shares = families.groupBy("family").agg(F.ceil(F.count("*") / SHARE).alias("shares"))
    dealt = families.join(shares, "family").withColumn("share", F.pmod("node", "shares"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0L, shares - 1)")))
    wanted = stage(
        dealt.join(firsts, "node").select("doc_id", "node", "family", "share", F.least("share", "other").alias("low"), F.greatest("share", "other").alias("high")),
        "families",
    )
    turns = wanted.count() // TURN_ROWS + 1
    found = []
    for turn in range(turns):
        now = wanted.filter(F.pmod("family", F.lit(turns)) == turn)
        together = (
            texts.join(bounded_broadcast(now, BROADCAST_ROWS), "doc_id")
            .repartition("family", "low", "high")
            .sortWithinPartitions("family", "low", "high")
            .select("family", "low", "high", "share", "node", "text")
        )
        found.append(stage(together.mapInArrow(partial(_compared, k=k, percent=percent), "a long, b long"), "links"))
    return reduce(DataFrame.unionByName, found)


def _shingles(block: Block, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and hashes of each text's distinct shingles, in order of both."""
    words = block.lower().words()
    at, hashes = words.sequences(k)
    texts = words.text[at]
    short = np.flatnonzero((words.counts() > 0) & (words.counts() < k))
    if len(short):
        texts, hashes = np.concatenate([texts, short]), np.concatenate([hashes, words.wholes()[short]])
    order = np.argsort(hashes)
    narrow = np.uint16 if block.count < 1 << 16 else np.int64  # few values sort faster
    order = order[np.argsort(texts[order].astype(narrow), kind="stable")]
    texts, hashes = texts[order], hashes[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (texts[1:] != texts[:-1]) | (hashes[1:] != hashes[:-1])
    return texts[new], hashes[new]


def _bands(largest: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest size of each band; in how many shingles two linked sets differ at most
    if the smaller is in the band. The larger is then in the same band or the next."""
    starts = [1, 2]
    while starts[-1] <= largest:
        starts.append(max(starts[-1] + 1, (starts[-1] - 1) * 100 // percent + 1))
    sizes = np.array(starts)
    return sizes, np.append((sizes[1:] - 1) * (100 - percent) // percent, 0)


def _sets(column: pa.Array, k: int) -> Iterator[tuple[Block, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of texts with their shingles, and each text's number of shingles and hash of them all."""
    for block in blocks(column):
        texts, hashes = _shingles(block, k)
        size = np.bincount(texts, minlength=block.count)
        ends = np.concatenate([[0], np.cumsum(size)])
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(1)))])
        yield block, texts, hashes, size, mix(sums[ends[1:]] - sums[ends[:-1]] + size.astype(np.uint64))


def _places(size: np.ndarray, node: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each set's own band, then (as the larger of two sets) for the band below: the band, in how
    many shingles linked sets differ there at most, and the set's number as a member of the band."""
    starts, differ = _bands(int(size.max(initial=1)), percent)
    own = np.searchsorted(starts, size, side="right") - 1
    for band in (own, own - 1):
        yield band, np.where(band >= 0, differ[band], 0), _short(mix(node ^ mix((band + 2).astype(np.uint64))))


def _short(hashes: np.ndarray) -> np.ndarray:
    """48 bits of each hash: less to move, and sets that meet by chance are compared anyway."""
    return (hashes >> np.uint64(16)).view(np.int64)


def _nodes(batches: Iterator[pa.RecordBatch], k: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, _, _, size, node in _sets(batch.column("text"), k):
            members = [pa.array(member, mask=most == 0) for _, most, member in _places(size, node, percent)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(block.first, block.count), pa.array(size), pa.array(node.view(np.int64)), *members],
                ["doc_id", "n_shingles", "node", "own", "below"],
            )


def _offers(batches: Iterator[pa.RecordBatch], k: int, percent: int) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()  # of equal sets in a task, one offers its blocks
    for batch in batches:
        for _, texts, hashes, size, node in _sets(batch.column("text"), k):
            fresh = size > 0
            for i, x in enumerate(node.tolist()):
                if x in seen:
                    fresh[i] = False
                elif size[i]:
                    seen.add(x)
            for band, most, member in _places(size, node, percent):
                owner, offered = _offered(texts, hashes, fresh, band, most)
                yield pa.RecordBatch.from_arrays([pa.array(member[owner]), pa.array(_short(offered))], ["member", "block"])


def _offered(
    texts: np.ndarray, hashes: np.ndarray, fresh: np.ndarray, band: np.ndarray, most: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and hashes of the fullest blocks of each fresh set, one more than ``most``."""
    fresh = fresh & (most > 0)  # linked sets that can't differ are one node
    use = fresh[texts]
    texts, hashes = texts[use], hashes[use]
    if not len(texts):
        return texts, hashes
    count = np.ceil(SPARE * (most + 1)).astype(np.uint64)
    place = ((hashes >> np.uint64(32)) * count[texts]) >> np.uint64(32)  # rises with the hash
    first = np.flatnonzero(np.concatenate([[True], (texts[1:] != texts[:-1]) | (place[1:] != place[:-1])]))
    bits = np.bitwise_xor.reduceat(mix(hashes), first)
    held = np.diff(np.append(first, len(hashes)))
    owner, place = texts[first], place[first]
    filled = np.bincount(owner, minlength=len(most))
    for i in np.flatnonzero(fresh & (filled <= most)):  # too few blocks hold anything: empty ones count too
        empty = np.setdiff1d(np.arange(count[i], dtype=np.uint64), place[owner == i])
        owner = np.concatenate([owner, np.full(len(empty), i)])
        place, bits = np.concatenate([place, empty]), np.concatenate([bits, np.zeros(len(empty), np.uint64)])
        held = np.concatenate([held, np.zeros(len(empty), held.dtype)])
    offered = mix(bits ^ mix((band[owner].astype(np.uint64) << np.uint64(32)) + place))

    # equal blocks have equal ranks in all sets, so of two sets' first blocks a common one is in both
    order = np.lexsort((offered, -held, owner))
    owner, offered = owner[order], offered[order]
    rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
    chosen = rank <= most[owner]
    return owner[chosen], offered[chosen]


def _compared(batches: Iterator[pa.RecordBatch], k: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links within each family, or between two shares of one; their rows come together."""
    key, held = None, []
    for batch in batches:
        keys = list(zip(*(batch.column(x).to_pylist() for x in ("family", "low", "high")), strict=True))
        share, node = (batch.column(x).to_pylist() for x in ("share", "node"))
        found = []
        for block in blocks(batch.column("text")):
            texts, hashes = _shingles(block, k)
            ends = np.searchsorted(texts, np.arange(block.count + 1))
            for i in range(block.count):
                row = block.first + i
                if keys[row] != key:
                    found += _spanning(held, percent)
                    key, held = keys[row], []
                held.append((node[row], share[row] if key[1] < key[2] else None, hashes[ends[i] : ends[i + 1]].copy()))
        yield _pairs(found)
    yield _pairs(_spanning(held, percent))


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*found, strict=True) if found else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _spanning(held: list[tuple[int, int | None, np.ndarray]], percent: int) -> list[tuple[int, int]]:
    """Links that join all sets which any links join. Sets of one share are not compared
    with each other if a share is given."""
    if len(held) < 2:
        return []
    size = np.array([len(x) for *_, x in held])
    share = np.array([-1 - i if x is None else x for i, (_, x, _) in enumerate(held)])
    bits = np.stack([np.bincount((x >> np.uint64(20)) % np.uint64(BITS), minlength=BITS) & 1 for *_, x in held])
    sketch = np.packbits(bits.astype(np.uint8), axis=1).view(np.uint64)
    group, found = np.arange(len(held)), []
    for i in range(len(held) - 1):
        later = np.arange(i + 1, len(held))
        later = later[(group[later] != group[i]) & (share[later] != share[i])]
        differ = np.bitwise_count(sketch[later] ^ sketch[i]).sum(axis=1, dtype=np.int64)
        # of two linked sets, 100 times the shingles that differ are 100 - percent per cent of all at most
        near = differ * (100 + percent) <= (size[later] + size[i]) * (100 - percent)
        for j in later[near][np.argsort(differ[near])]:
            if group[j] != group[i] and _alike(held[i][2], held[j][2], percent):
                group[group == group[j]] = group[i]
                found.append((held[i][0], held[j][0]))
    return found


def _alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return 100 * both >= percent * (len(a) + len(b) - both)
