"""Interval joins planned as binned equi-joins.

A bare ``lo <= x <= hi`` join plans as a nested-loop join. Instead every
closed window is expanded over the fixed-width bins it touches (usually one or
two per dimension), every point gets exactly one bin per dimension, and the
two sides meet on ``(keys..., bins...)`` through an ordinary hash/sort-merge
join; the exact bounds are then re-applied. A point lies in one bin only, so
no pair is produced twice.

Scale notes
- The join key includes the bins, so a hot file (one raw file with a large
  share of all points) spreads over many keys instead of landing in one task.
- Only the window side is expanded; the point side (the big one) is not.
- Bin widths trade window expansion against candidate pairs per key; they are
  parameters, correctness does not depend on them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Range:
    """One closed-interval condition ``lo <= point <= hi`` with its bin width."""

    point: str
    lo: str
    hi: str
    width: float


# Default bin widths: m/z windows are ppm-narrow, retention windows ~tens of seconds.
MZ_BIN = 0.01
RT_BIN = 30.0


def _bin(c: str, width: float):
    return F.floor(F.col(c) / F.lit(width)).cast("bigint")


def interval_join(windows: DataFrame, points: DataFrame, ranges: list[Range], keys: list[str] | None = None) -> DataFrame:
    """All (window, point) pairs with equal ``keys`` and every range satisfied.

    Windows without any point are absent; callers that need them left-join
    their aggregates back to the window table. The two frames must not share
    column names other than ``keys``.
    """
    keys = list(keys or [])
    w = windows
    for i, r in enumerate(ranges):
        valid = F.col(r.lo).isNotNull() & F.col(r.hi).isNotNull() & (F.col(r.lo) <= F.col(r.hi))
        w = w.filter(valid).withColumn(f"_b{i}", F.explode(F.sequence(_bin(r.lo, r.width), _bin(r.hi, r.width))))
    p = points
    for i, r in enumerate(ranges):
        p = p.filter(F.col(r.point).isNotNull()).withColumn(f"_b{i}", _bin(r.point, r.width))
    bins = [f"_b{i}" for i in range(len(ranges))]
    w, p = w.alias("_w"), p.alias("_p")
    cond = [F.col(f"_w.{k}") == F.col(f"_p.{k}") for k in keys + bins]
    for r in ranges:
        cond.append(F.col(f"_p.{r.point}").between(F.col(f"_w.{r.lo}"), F.col(f"_w.{r.hi}")))
    joined = w.join(p, cond, "inner")
    out = [F.col(f"_w.{c}").alias(c) for c in windows.columns]
    out += [F.col(f"_p.{c}").alias(c) for c in points.columns if c not in keys]
    return joined.select(*out)
