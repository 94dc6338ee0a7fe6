"""Retention-time alignment of every file to a centre sample.

Anchor-based, piecewise-linear alignment built from joins and aggregates:

1. Anchors are picked peaks (see :mod:`tidemass.operators.picking`).
2. The centre sample is the file with the most anchors (ties: smallest name).
3. Every anchor of another file is paired with the centre anchors of the same
   m/z (within ``ppm``) and within ``max_shift`` seconds; a pair counts only
   when it is the unique candidate for its file anchor.
4. Per file and ``knot_width`` rt slice, the median shift (centre rt minus
   file rt) and median file rt form a knot; slices with fewer than
   ``min_pairs`` pairs give no knot.
5. Each MS1 scan gets ``rt_adj = rt_raw + shift``, with the shift linearly
   interpolated between the knots around it and held constant beyond the
   first and last knot. Files without knots and the centre keep their rt.

A file's knots are at most (run length / ``knot_width``) rows, so they are
gathered into one small array per file; everything else stays distributed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemass.operators.intervals import Range, interval_join


@dataclass(frozen=True)
class AlignParams:
    ppm: float = 5.0
    max_shift: float = 60.0
    knot_width: float = 60.0
    min_pairs: int = 3


def centre_file(anchors: DataFrame) -> DataFrame:
    """One row (centre) naming the file with the most anchors."""
    counts = anchors.groupBy("filename").agg(F.count("*").alias("_n"))
    return counts.agg(F.min_by("filename", F.struct((-F.col("_n")).alias("n"), F.col("filename").alias("f"))).alias("centre"))


def alignment_knots(anchors: DataFrame, params: AlignParams = AlignParams()) -> DataFrame:
    """(filename, knot_rt, shift): the fitted piecewise-linear knots per file."""
    row = centre_file(anchors).first()
    if row is None or row["centre"] is None:
        return anchors.sparkSession.createDataFrame([], "filename string, knot_rt double, shift double")
    centre = F.lit(row["centre"])
    ref = anchors.filter(F.col("filename") == centre).select(F.col("mz").alias("c_mz"), F.col("rt").alias("c_rt"))
    other = anchors.filter(F.col("filename") != centre).select(
        "filename", "peak_id", "mz", "rt",
        (F.col("mz") * (1 - params.ppm * 1e-6)).alias("lo_mz"),
        (F.col("mz") * (1 + params.ppm * 1e-6)).alias("hi_mz"),
        (F.col("rt") - params.max_shift).alias("lo_rt"),
        (F.col("rt") + params.max_shift).alias("hi_rt"),
    )
    pairs = interval_join(other, ref, [Range("c_mz", "lo_mz", "hi_mz", 0.01), Range("c_rt", "lo_rt", "hi_rt", 120.0)])
    unique = (
        pairs.groupBy("filename", "peak_id", "rt")
        .agg(F.count("*").alias("_n"), F.first("c_rt").alias("c_rt"))
        .filter(F.col("_n") == 1)
        .withColumn("_shift", F.col("c_rt") - F.col("rt"))
        .withColumn("_slice", F.floor(F.col("rt") / params.knot_width))
    )
    return (
        unique.groupBy("filename", "_slice")
        .agg(
            F.count("*").alias("_n"),
            F.percentile_approx("rt", 0.5).alias("knot_rt"),
            F.percentile_approx("_shift", 0.5).alias("shift"),
        )
        .filter(F.col("_n") >= params.min_pairs)
        .select("filename", "knot_rt", "shift")
    )


def apply_knots(scans: DataFrame, knots: DataFrame) -> DataFrame:
    """(filename, scan_num, rt_raw, rt_adj) for every scan, interpolating the knots."""
    per_file = knots.groupBy("filename").agg(
        F.array_sort(F.collect_list(F.struct(F.col("knot_rt").alias("r"), F.col("shift").alias("s")))).alias("_k")
    )
    rt = F.col("rt")
    below = F.filter("_k", lambda k: k["r"] <= rt)
    above = F.filter("_k", lambda k: k["r"] > rt)
    lo = F.element_at(below, -1)
    hi = F.element_at(above, 1)
    frac = (rt - lo["r"]) / (hi["r"] - lo["r"])
    shift = (
        F.when(F.col("_k").isNull(), F.lit(0.0))
        .when(F.size(below) == 0, hi["s"])
        .when(F.size(above) == 0, lo["s"])
        .otherwise(lo["s"] + frac * (hi["s"] - lo["s"]))
    )
    return scans.join(per_file, "filename", "left").select(
        "filename", "scan_num", rt.alias("rt_raw"), (rt + shift).alias("rt_adj")
    )


def fit_alignment(anchors: DataFrame, scans: DataFrame, params: AlignParams = AlignParams()) -> DataFrame:
    """Aligned retention time of every MS1 scan (``scans``: filename, scan_num, rt)."""
    return apply_knots(scans, alignment_knots(anchors, params))

