"""Gap filling: integrate raw signal for features in files where no peak was detected.

The (feature x file) grid is never materialised. Feature windows are joined
to the point table on m/z and rt bins *without* a file key, which yields
exactly the (feature, file) cells that hold signal; cells that already have a
peak are removed with an anti-join. Empty cells never exist as rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemass.functions.stats import safe_div
from tidemass.operators.sessions import exact_medians, sequence_numbers
from tidemass.operators.intervals import MZ_BIN, RT_BIN, Range, interval_join
from tidemass.params import FillParams
from tidemass.session import bounded_broadcast, stage

PEAK_COLS = ["peak_id", "filename", "feature", "mz", "mzmin", "mzmax", "rt", "rtmin", "rtmax", "into_area", "maxo", "is_filled"]


def fill_windows(peaks: DataFrame, params: FillParams = FillParams()) -> DataFrame:
    """Median box per feature, widened to ``ppm`` around its centre when narrower, and then as ``params`` say."""
    bounds = ["rtmin", "rtmax", "mzmin", "mzmax"]
    med = exact_medians(peaks.filter(F.col("feature").isNotNull()), ["feature"], {c: c for c in bounds})
    centre = (F.col("mzmin") + F.col("mzmax")) / F.lit(2.0)
    narrow = (F.col("mzmax") - F.col("mzmin")) < centre * F.lit(params.ppm * 1e-6)
    half = centre * F.lit(params.ppm) / F.lit(2e6)
    boxes = med.select(
        "feature",
        F.when(narrow, centre - half).otherwise(F.col("mzmin")).alias("mzmin"),
        F.when(narrow, centre + half).otherwise(F.col("mzmax")).alias("mzmax"),
        "rtmin",
        "rtmax",
    )
    for side, part, margin in (("mz", params.expand_mz, params.margin_mz), ("rt", params.expand_rt, params.margin_rt)):
        if part or margin:
            low, high = F.col(f"{side}min"), F.col(f"{side}max")
            more = (high - low) * (part / 2) + margin
            boxes = boxes.withColumns({f"{side}min": low - more, f"{side}max": high + more})
    return boxes


def fill_peaks(peaks: DataFrame, windows: DataFrame, points: DataFrame, scans: DataFrame) -> DataFrame:
    """Input peaks plus one integrated peak per (feature, file) cell that has signal but no peak.

    ``points``: MS1 points (filename, scan_num, idx, rt, mz, intensity);
    ``scans``: distinct MS1 scans (filename, scan_num, rt).
    New ids continue after the largest existing id, in the order of feature and file.
    """
    files = peaks.select("filename").distinct()
    pts = points.join(files, "filename", "left_semi").select("filename", "rt", "mz", "intensity")
    # one row per feature, written first: a feature's points from all files needn't meet in one task
    boxes = bounded_broadcast(stage(windows.select("feature", "mzmin", "mzmax", "rtmin", "rtmax"), "fill-boxes"))
    hits = interval_join(
        boxes,
        pts,
        [Range("mz", "mzmin", "mzmax", MZ_BIN), Range("rt", "rtmin", "rtmax", RT_BIN)],
    )
    present = peaks.filter(F.col("feature").isNotNull()).select("feature", "filename").distinct()
    hits = hits.join(present, ["feature", "filename"], "left_anti")
    cells = hits.groupBy("feature", "filename", "mzmin", "mzmax", "rtmin", "rtmax").agg(
        F.sum("intensity").alias("_sum"),
        F.max("intensity").alias("maxo"),
        safe_div(F.sum(F.col("intensity") * F.col("mz")), F.sum("intensity")).alias("mz"),
        F.max_by("rt", F.struct(F.col("intensity"), -F.col("rt"))).alias("rt"),
    )
    n_scan = interval_join(
        cells.select("feature", "filename", "rtmin", "rtmax"),
        scans.select("filename", "scan_num", F.col("rt").alias("scan_rt")),
        [Range("scan_rt", "rtmin", "rtmax", RT_BIN)],
        keys=["filename"],
    ).groupBy("feature", "filename").agg(F.count(F.lit(1)).alias("_n_scan"))
    max_id = peaks.agg(F.coalesce(F.max("peak_id"), F.lit(-1))).scalar()
    spacing = F.greatest(F.lit(1), F.coalesce(F.col("_n_scan"), F.lit(0)) - F.lit(1))
    numbered = sequence_numbers(cells.join(n_scan, ["feature", "filename"], "left"), [], ["feature", "filename"], "_number")
    filled = (
        numbered.select(
            (F.lit(max_id) + F.col("_number")).alias("peak_id"),
            "filename",
            "feature",
            "mz",
            "mzmin",
            "mzmax",
            "rt",
            "rtmin",
            "rtmax",
            (F.col("_sum") * (F.col("rtmax") - F.col("rtmin")) / spacing).alias("into_area"),
            "maxo",
            F.lit(True).alias("is_filled"),
        )
    )
    return peaks.select(*PEAK_COLS).unionByName(filled)
