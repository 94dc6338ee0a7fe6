"""Chromatographic peak picking over flattened MS1 points.

A region-of-interest picker expressed as Spark grouping and windows:

1. Noise level per file: the median intensity of its points (one
   approximate-percentile aggregate per file).
2. Points above ``noise_factor`` times the noise level are kept.
3. Mass traces: within a file, points whose m/z (on a ppm scale) lies within
   ``ppm`` of the previous point form one trace (gap sessions over log m/z).
4. Chromatographic segments: within a trace, points closer than ``rt_gap``
   seconds in retention time form one segment (gap sessions over rt).
5. One peak per segment with at least ``min_scans`` distinct scans and a
   signal-to-noise ratio (apex / file noise) of at least ``min_sn``.

Both sessionisations range-partition their input, so a long run that holds a
large share of all points is spread over many tasks; every aggregation is
keyed by (file, trace, segment) and combines map-side.

This is not the wavelet (centWave) detector: segments are not split at
inner minima, so co-eluting isomers of one m/z trace become one peak.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemass.operators.sessions import gap_sessions, sequence_numbers
from tidemass.session import bounded_broadcast, stage


@dataclass(frozen=True)
class PickParams:
    ppm: float = 5.0
    rt_gap: float = 10.0  # seconds without signal that end a segment
    noise_factor: float = 3.0
    min_scans: int = 5
    min_sn: float = 10.0


def pick_peaks(points: DataFrame, params: PickParams = PickParams()) -> DataFrame:
    """Peaks of MS1 ``points`` (filename, scan_num, rt, mz, intensity).

    Output: peak_id, filename, mz (intensity-weighted), mzmin, mzmax, rt (apex;
    ties to the earlier scan), rtmin, rtmax, into_area (trapezoid over the
    segment's per-scan intensities), maxo, sn, n_scans.
    """
    noise = points.groupBy("filename").agg(F.percentile_approx("intensity", 0.5).alias("_noise"))
    # one row per file, written first: points of a long run then stay where they are read
    strong = (
        points.join(bounded_broadcast(stage(noise, "noise")), "filename")
        .filter(F.col("intensity") > F.col("_noise") * params.noise_factor)
        .withColumn("_lmz", F.log(F.col("mz")) * F.lit(1e6))
        .withColumn("_tb", F.struct("scan_num", "idx"))
    )
    traced = gap_sessions(strong, ["filename"], "_lmz", "_tb", ppm_to_log_gap(params.ppm), "_trace")
    segmented = gap_sessions(traced, ["filename", "_trace"], "rt", "_tb", params.rt_gap, "_seg")

    # one intensity per scan and segment (two points of one scan in a trace are summed)
    key = ["filename", "_trace", "_seg"]
    per_scan = segmented.groupBy(*key, "scan_num", "rt").agg(
        F.sum("intensity").alias("_int"),
        F.sum(F.col("intensity") * F.col("mz")).alias("_wmz"),
        F.min("mz").alias("_mzmin"),
        F.max("mz").alias("_mzmax"),
        F.first("_noise").alias("_noise"),
    )
    w = Window.partitionBy(*key).orderBy("rt", "scan_num")
    trap = (F.col("rt") - F.lag("rt").over(w)) * (F.col("_int") + F.lag("_int").over(w)) / 2
    per_scan = per_scan.withColumn("_trap", trap)
    peaks = per_scan.groupBy(*key).agg(
        F.count("*").alias("n_scans"),
        (F.sum("_wmz") / F.sum("_int")).alias("mz"),
        F.min("_mzmin").alias("mzmin"),
        F.max("_mzmax").alias("mzmax"),
        F.min_by("rt", F.struct((-F.col("_int")).alias("i"), F.col("rt").alias("r"))).alias("rt"),
        F.min("rt").alias("rtmin"),
        F.max("rt").alias("rtmax"),
        F.coalesce(F.sum("_trap"), F.lit(0.0)).alias("into_area"),
        F.max("_int").alias("maxo"),
        F.first("_noise").alias("_noise"),
    )
    peaks = peaks.withColumn("sn", F.col("maxo") / F.col("_noise")).filter(
        (F.col("n_scans") >= params.min_scans) & (F.col("sn") >= params.min_sn)
    )
    peaks = sequence_numbers(peaks, [], ["filename", "_trace", "_seg"], "peak_id")
    return peaks.select(
        "peak_id", "filename", "mz", "mzmin", "mzmax", "rt", "rtmin", "rtmax",
        "into_area", "maxo", "sn", "n_scans",
    )


def ppm_to_log_gap(ppm: float) -> float:
    """The gap in ``log(mz) * 1e6`` units that corresponds to ``ppm`` (for small ppm, equal)."""
    return math.log1p(ppm * 1e-6) * 1e6
