"""Pick the spectra that represent each feature, for export to formula and
structure tools (MGF).

Per feature the representative peak is its most intense detected peak (ties:
smallest peak_id). Its MS1 spectrum is the file's MS1 scan nearest the peak
apex inside the peak's rt box, cut to the isotope envelope (``mz - 1`` to
``mz + 4``). Its fragment spectra are, per collision voltage, the MS2 scan of
the same file nearest the apex whose precursor lies within ``ppm`` of the
peak m/z and whose rt lies in the peak's box.

All scan lookups are binned interval joins keyed by file; only one scan per
feature (and voltage) is kept before the point tables are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemass.operators.intervals import RT_BIN, Range, interval_join


def representative_peaks(peaks: DataFrame) -> DataFrame:
    """(feature, filename, mz, rt, rtmin, rtmax): the most intense peak of each feature."""
    best = peaks.filter(F.col("feature").isNotNull()).groupBy("feature").agg(
        F.min_by(
            F.struct("filename", "mz", "rt", "rtmin", "rtmax"),
            F.struct((-F.col("maxo")).alias("m"), F.col("peak_id").alias("p")),
        ).alias("b")
    )
    return best.select("feature", "b.*")


def _nearest(rep: DataFrame, group: list[str]) -> DataFrame:
    """Per ``group``, the scan with rt nearest the apex (ties: smaller scan_num)."""
    return rep.groupBy(*group).agg(
        F.min_by(
            F.struct("filename", "scan_num"),
            F.struct(F.abs(F.col("s_rt") - F.col("rt")).alias("d"), F.col("scan_num").alias("s")),
        ).alias("pick")
    ).select(*group, "pick.*")


def ms1_spectra(rep: DataFrame, ms1_scans: DataFrame, ms1_points: DataFrame) -> DataFrame:
    """(feature, mz, intensity): each feature's representative MS1 spectrum."""
    scans = ms1_scans.select("filename", "scan_num", F.col("rt").alias("s_rt"))
    boxed = interval_join(rep, scans, [Range("s_rt", "rtmin", "rtmax", RT_BIN)], keys=["filename"])
    chosen = _nearest(boxed, ["feature"])
    window = rep.select("feature", (F.col("mz") - 1).alias("lo"), (F.col("mz") + 4).alias("hi"))
    pts = ms1_points.select("filename", "scan_num", F.col("mz").alias("p_mz"), "intensity")
    return (
        chosen.join(pts, ["filename", "scan_num"])
        .join(window, "feature")
        .filter(F.col("p_mz").between(F.col("lo"), F.col("hi")))
        .select("feature", F.col("p_mz").alias("mz"), "intensity")
    )


def ms2_spectra(rep: DataFrame, ms2_points: DataFrame, ppm: float = 10.0) -> DataFrame:
    """(feature, voltage, fragmz, intensity): per voltage the fragment spectrum nearest each apex."""
    scans = ms2_points.select("filename", "scan_num", F.col("rt").alias("s_rt"), "premz", "voltage").distinct()
    box = rep.withColumn("lo_mz", F.col("mz") * (1 - ppm * 1e-6)).withColumn("hi_mz", F.col("mz") * (1 + ppm * 1e-6))
    boxed = interval_join(
        box, scans, [Range("premz", "lo_mz", "hi_mz", 0.01), Range("s_rt", "rtmin", "rtmax", RT_BIN)], keys=["filename"]
    )
    chosen = _nearest(boxed, ["feature", "voltage"])
    pts = ms2_points.select("filename", "scan_num", "fragmz", "intensity")
    return chosen.join(pts, ["filename", "scan_num"]).select("feature", "voltage", "fragmz", "intensity")
