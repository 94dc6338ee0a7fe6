"""Removal of isotope and adduct features, except for ions that the user wants to keep."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemass.operators.intervals import MZ_BIN, Range, interval_join
from tidemass.operators.sessions import exact_medians
from tidemass.params import KeepParams


def judge_features(peaks: DataFrame, flagged: DataFrame, kept: DataFrame, params: KeepParams = KeepParams()) -> DataFrame:
    """One row for each feature of ``peaks``, with what it is an isotope or adduct by, and its fate.

    ``flagged``: (feature, shift_name, med_match, area_cor); ``kept``: (compound_name, mz, rt).
    A flagged feature is removed unless a kept ion is near its median m/z and retention
    time: of several the nearest in m/z counts, then the smallest name.
    """
    medians = exact_medians(peaks, ["feature"], {"mz": "mzmed", "rt": "rtmed"})
    features = peaks.groupBy("feature").agg(F.count(F.lit(1)).alias("n_peaks")).join(medians, "feature", "left")
    windows = features.select(
        "feature", "mzmed", "rtmed",
        (F.col("mzmed") * (1 - params.ppm * 1e-6)).alias("_lo"), (F.col("mzmed") * (1 + params.ppm * 1e-6)).alias("_hi"),
    )
    near = interval_join(windows, kept.select("compound_name", "mz", "rt"), [Range("mz", "_lo", "_hi", MZ_BIN)])
    names = (
        near.filter(F.abs(F.col("rt") - F.col("rtmed")) <= params.rt_tolerance)
        .groupBy("feature")
        .agg(F.min_by("compound_name", F.struct(F.abs(F.col("mz") - F.col("mzmed")), "compound_name")).alias("kept_as"))
    )
    return (
        features.join(flagged, "feature", "left")
        .join(names, "feature", "left")
        .select(
            "feature", "n_peaks", "mzmed", "rtmed", "shift_name", "med_match", "area_cor", "kept_as",
            (F.col("shift_name").isNotNull() & F.col("kept_as").isNull()).alias("removed"),
        )
    )
