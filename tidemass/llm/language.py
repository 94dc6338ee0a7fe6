"""Language identification by compression.

Each language has a dictionary of sample texts. A text is compressed with every
dictionary in turn, and the language whose dictionary makes it smallest is chosen. If
the second best is hardly larger, the choice is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Texts sampled for each language, and characters taken of each.
SAMPLES = 256
EXCERPT = 400
#: Texts are compressed in pieces, so that the dictionary counts more than a long text's own words.
PIECE = 4096
#: The second best must be larger by this share.
MARGIN = 0.002
LEVEL = 6
#: Stands before every dictionary and every piece. Its match makes sure that even a very
#: short text is stored in compressed form, so that sizes tell dictionaries apart.
OPENING = b"0123456789 abcdefghijklmnopqrstuvwxyz 9876543210 zyxwvutsrqponmlkjihgfedcba"


def _letters(text: Column) -> Column:
    """Lower-case letters, with one space for whatever lies between them."""
    return F.regexp_replace(F.lower(text), r"\P{L}+", " ")


def learn_dictionaries(docs: DataFrame, samples: int = SAMPLES, excerpt: int = EXCERPT) -> dict[str, bytes]:
    """Raw dictionaries by language, from the rows of ``text, lang`` without nulls.

    For each language texts are dealt into ``samples`` slots and one of each slot is taken,
    by hash, so that the choice doesn't depend on the order of rows. The hash also chooses
    where in the text the excerpt starts, as many texts may open with the same lines. Only
    these excerpts come to the driver.
    """
    known = docs.select("lang", "text").dropna().filter("text rlike '\\\\p{L}'").withColumn("hash", F.xxhash64("text"))
    chosen = known.groupBy("lang", F.pmod("hash", F.lit(samples))).agg(F.min("hash").alias("hash")).select("lang", "hash")
    start = F.pmod(F.xxhash64("hash"), F.greatest(F.length("text") - excerpt + 1, F.lit(1))).cast("int") + 1
    texts = known.join(F.broadcast(chosen), ["lang", "hash"]).select("lang", "hash", _letters(F.substring("text", start, F.lit(excerpt))).alias("text"))
    found: dict[str, str] = {}
    for row in sorted(texts.distinct().collect()):
        found[row.lang] = found.get(row.lang, "") + row.text + "\n"
    return {lang: text.encode() for lang, text in found.items()}


def identify(docs: DataFrame, dictionaries: dict[str, bytes], margin: float = MARGIN) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` of every text.

    ``score`` is four times the share by which the smallest size is below the second
    smallest, 1 at most. A text that is null or has no letter is ``und``, has score 0 and is
    rejected. Without dictionaries all texts are ``und`` with score 0, but only those without a
    letter are rejected: nothing speaks against the others. Equal sizes go to the language
    that is first in the alphabet, and are rejected.
    """
    texts = docs.select("doc_id", F.when(F.col("text").rlike(r"\p{L}"), _letters(F.col("text"))).alias("text"))
    columns = "doc_id long, lang_pred string, score double, rejected boolean"
    return texts.mapInArrow(lambda batches: _identified(batches, dictionaries, margin), columns)


def _identified(batches: Iterator[pa.RecordBatch], dictionaries: dict[str, bytes], margin: float) -> Iterator[pa.RecordBatch]:
    coders = {}
    for lang, raw in sorted(dictionaries.items()):
        data = zstandard.ZstdCompressionDict(OPENING + raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(level=LEVEL)
        coders[lang] = zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False).compress
    for batch in batches:
        best, scores, rejected = [], [], []
        for text in batch.column("text"):
            raw = (text.as_py() or "").encode()
            pieces = [OPENING + raw[i : i + PIECE] for i in range(0, len(raw), PIECE)]
            sizes = sorted((sum(len(coder(x)) for x in pieces), lang) for lang, coder in coders.items()) if raw else []
            lead = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else float(bool(sizes))
            best.append(sizes[0][1] if sizes else UNKNOWN)
            scores.append(min(1.0, lead * 4))
            rejected.append(not raw or (bool(sizes) and lead < margin))
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "lang_pred": pa.array(best, pa.string()), "score": pa.array(scores, pa.float64()), "rejected": pa.array(rejected, pa.bool_())})
