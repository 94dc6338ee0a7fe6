"""Sampling a corpus so that its sources, languages and topics get wanted shares of tokens.

The corpus is summed into cells, one for each combination of source, language and topic.
Iterative proportional fitting rakes the cells' token weights to the wanted shares of each
margin in turn until all hold. Every document of a cell is then kept with the same
probability, such that the kept tokens have the wanted shares of every margin.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemass.llm.text_arrays import blocks
from tidemass.session import bounded_broadcast, stage

MARGINS = ("source", "lang", "topic")
#: Wanted shares are the present ones to this power, made to sum to 1: below 1, small
#: sources, languages and topics gain.
FLATTENING = 0.7
#: Share of all tokens to keep, if the cells have enough.
BUDGET = 0.6
TURNS = 200
CLOSE = 1e-6
#: Factors of cells that can't give what is wanted grow no further than this.
LARGEST = 1e12


#: A text's topic is the first whose signs are more than this share of its characters.
TOPICS = (("tables", b"|;{}=", 0.02), ("figures", b"0123456789", 0.02), ("talk", b"?!", 0.01))
OTHER_TOPIC = "prose"


FORM = T.StructType([T.StructField("topic", T.StringType()), T.StructField("tokens", T.LongType())])


@F.arrow_udf(FORM)
def form_of(text: pa.Array) -> pa.Array:
    """A coarse topic by the form of each text, and its number of words."""
    topics, tokens = [np.zeros(0, object)], [np.zeros(0, np.int64)]
    for block in blocks(text):
        chars = np.maximum(block.per_text((block.data & 0xC0) != 0x80), 1)
        topic = np.full(block.count, OTHER_TOPIC, dtype=object)
        for name, signs, least in reversed(TOPICS):
            sign = np.isin(np.arange(256), list(signs))
            topic[block.per_text(sign[block.data]) / chars > least] = name
        topics.append(topic)
        tokens.append(block.word_counts())
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(topics), pa.string()), pa.array(np.concatenate(tokens), pa.int64())], ["topic", "tokens"]
    )


def rake(cells: pd.DataFrame, flattening: float = FLATTENING, budget: float = BUDGET) -> pd.DataFrame:
    """``cells`` with the raked ``weight`` (a share of all) and the ``probability`` to keep a document.

    No document is kept twice, so a source, language or topic gives no more tokens than it has.
    One that has too few for its wanted share is kept whole, and the others share the rest of
    the budget in the wanted proportions. So scarce ones never make the sample smaller.
    """
    tokens = cells["tokens"].to_numpy(float)
    total = tokens.sum()
    if not total:
        return cells.assign(weight=0.0, probability=1.0)
    share = tokens / total
    groups = [pd.factorize(cells[margin], use_na_sentinel=False)[0] for margin in MARGINS]
    there = [np.bincount(group, share) for group in groups]
    wanted = [own**flattening * (own > 0) for own in there]
    wanted = [x / x.sum() for x in wanted]
    pull = _pulls(share, groups, wanted)
    fitted = _pulls(share, groups, [portions(own, want, budget) for own, want in zip(there, wanted, strict=True)], limit=1.0)
    return cells.assign(weight=share * pull, probability=np.where(tokens > 0, fitted, 1.0))


def portions(there: np.ndarray, wanted: np.ndarray, budget: float) -> np.ndarray:
    """What each group gives to a sample of ``budget``: all it has, or its part of what is left."""
    whole = np.zeros(len(there), dtype=bool)
    while True:
        rest = wanted[~whole].sum()
        part = np.where(whole, there, wanted * max(0.0, budget - there[whole].sum()) / (rest or 1))
        short = ~whole & (part > there)
        if not short.any():
            return part
        whole |= short


def _pulls(share: np.ndarray, groups: list[np.ndarray], wanted: list[np.ndarray], limit: float = np.inf) -> np.ndarray:
    """Factors, ``limit`` at most, that bring the cells' shares to the wanted sums of every margin.

    A cell's factor is the product of one for each of its margins. Cells whose product is
    beyond the limit are held there, and the rest of their margin is scaled to what is left.
    """
    pull = np.ones(len(share))
    for _ in range(TURNS):
        off = 0.0
        for group, want in zip(groups, wanted, strict=True):
            now = np.bincount(group, share * np.minimum(limit, pull))
            full = np.bincount(group, share * np.where(pull >= limit, limit, 0.0)) if limit < np.inf else np.zeros_like(now)
            some = now > 0
            off = max(off, np.abs(want[some] / now[some] - 1).max())
            free = some & (want > full) & (now - full > CLOSE * now)
            factor = np.divide(want, now, out=np.zeros_like(now), where=some)
            factor[free] = (want - full)[free] / (now - full)[free]
            pull = np.minimum(pull * factor[group], LARGEST)
        if off < CLOSE:
            break
    return np.minimum(limit, pull)


def mix(docs: DataFrame, flattening: float = FLATTENING, budget: float = BUDGET, seed: int = 0) -> DataFrame:
    """All columns of ``docs`` and ``topic, tokens, weight, probability, sampled``.

    ``docs`` needs ``doc_id, text, source, lang``, and may have a ``topic``; without one,
    ``form_of`` gives it. Other columns with the names of the new ones are replaced. Null is
    a source, language or topic like any other. Texts without words have no weight of their
    own; they share their cell's probability, 1 if the whole cell has no words. Whether a
    document is sampled depends on its number and ``seed`` alone, so repeated rows stay or go
    together. Documents without a number go by their text.
    """
    docs = docs.drop("tokens", "weight", "probability", "sampled")
    form = form_of("text")
    new = ["tokens"] if "topic" in docs.columns else ["topic", "tokens"]
    counted = docs.withColumns({name: form[name] for name in new})
    cells = counted.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens"))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = list(batches)
        if found:
            yield rake(pd.concat(found).sort_values(list(MARGINS), ignore_index=True), flattening, budget)

    # one row for each combination of margins: sums, not documents, meet in this task
    raked = cells.coalesce(1).mapInPandas(fit, cells.schema.simpleString()[7:-1].replace(":", " ") + ", weight double, probability double")
    raked = bounded_broadcast(stage(raked.drop("tokens"), "cells"))
    same = [F.col(f"doc.{margin}").eqNullSafe(F.col(f"cell.{margin}")) for margin in MARGINS]
    steps = 1 << 40
    number = F.when(F.col("doc_id").isNull(), F.xxhash64("text", F.lit(seed))).otherwise(F.xxhash64("doc_id", F.lit(seed)))
    chance = F.pmod(number, F.lit(steps)) / steps
    found = counted.alias("doc").join(raked.alias("cell"), same).select("doc.*", "cell.weight", "cell.probability")
    return found.withColumn("sampled", chance < F.col("probability"))
