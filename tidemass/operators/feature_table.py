"""One row for each feature and file: a peak that was found, or the signal where one was expected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemass.operators.fill import fill_windows
from tidemass.operators.intervals import MZ_BIN, RT_BIN, Range, interval_join
from tidemass.params import FillParams
from tidemass.session import bounded_broadcast

COLUMNS = ["feature", "filename", "mz", "rt", "rt_aligned", "into_area"]


def largest_peaks(peaks: DataFrame) -> DataFrame:
    """The highest peak of each feature in each file."""
    rest = [c for c in peaks.columns if c not in ("feature", "filename")]
    best = F.max_by(F.struct(*rest), F.struct("maxo", "into_area", "peak_id"))
    return peaks.groupBy("feature", "filename").agg(best.alias("_best")).select("feature", "filename", "_best.*")


def definitions(peaks: DataFrame, ppm: float = 5.0) -> DataFrame:
    """(feature, mzmin, mzmax, rtmin, rtmax): the usual bounds of a feature's peaks, in aligned time.

    Masses may be off by ``ppm`` in either direction at least.
    """
    delay = F.col("rt_aligned") - F.col("rt")
    bounds = {"rtmin": F.col("rtmin") + delay, "rtmax": F.col("rtmax") + delay}
    return fill_windows(peaks.withColumns(bounds), FillParams(ppm=2 * ppm))


def with_missing(peaks: DataFrame, defined: DataFrame, points: DataFrame) -> DataFrame:
    """``COLUMNS`` and ``is_filled`` for the peaks, and for files with a signal but no peak.

    ``points``: (filename, rt, rt_aligned, width, mz, intensity). Features don't meet files: only
    points that lie in a feature's bounds count, and their sums.
    """
    ranges = [Range("mz", "mzmin", "mzmax", MZ_BIN), Range("rt_aligned", "rtmin", "rtmax", RT_BIN)]
    near = interval_join(bounded_broadcast(defined), points, ranges)
    sums = near.groupBy("feature", "filename").agg(
        F.max_by(F.struct("rt", "rt_aligned"), F.struct("intensity", -F.col("rt"))).alias("top"),
        F.sum(F.col("intensity") * F.col("mz")).alias("moment"),
        F.sum("intensity").alias("total"),
        F.sum(F.col("intensity") * F.col("width")).alias("into_area"),
    )
    missing = sums.filter("total > 0").join(peaks.select("feature", "filename"), ["feature", "filename"], "left_anti")
    filled = missing.select("feature", "filename", (F.col("moment") / F.col("total")).alias("mz"), "top.rt", "top.rt_aligned", "into_area")
    return peaks.select(*COLUMNS, F.lit(False).alias("is_filled")).unionByName(filled.withColumn("is_filled", F.lit(True)))
