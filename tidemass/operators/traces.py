"""Ion traces: extraction, peak-shape quality, isotope/adduct trace matching and
retention-time correction.

All per-peak work is grouped by ``peak_id`` only (a peak's trace is bounded by
the scans inside its retention window), so one shuffle on ``peak_id`` carries
every window function and aggregate of a step. Correlations are built from
partial aggregates (covariance, standard deviations) to keep map-side
combining and whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemass.functions.stats import pearson
from tidemass.functions.text import trim_ws
from tidemass.operators.intervals import MZ_BIN, RT_BIN, Range, interval_join
from tidemass.operators.sessions import sequence_numbers
from tidemass.params import TraceParams
from tidemass.session import bounded_broadcast, stage

POINT_COLS = ["filename", "scan_num", "idx", "rt", "mz", "intensity"]


def eic_extract(peaks: DataFrame, points: DataFrame) -> DataFrame:
    """Points inside each peak's closed m/z and retention-time box (same file)."""
    windows = peaks.select("peak_id", "filename", "mzmin", "mzmax", "rtmin", "rtmax")
    pairs = interval_join(
        windows,
        points.select(*POINT_COLS),
        [Range("mz", "mzmin", "mzmax", MZ_BIN), Range("rt", "rtmin", "rtmax", RT_BIN)],
        keys=["filename"],
    )
    return pairs.select("peak_id", "scan_num", "idx", "rt", "mz", "intensity")


def peak_qscore(peaks: DataFrame, eic: DataFrame, params: TraceParams = TraceParams()) -> DataFrame:
    """Shape correlation with skewed ideal peaks, signal-to-noise and the combined score.

    x = scaled rt; for each skew a the ideal shape is x^(a-1)(1-x)^4 (a beta
    density without its constant, which cancels in correlation and in /max).
    The best skew is the one with the largest correlation (ties: earlier skew).
    """
    wp = Window.partitionBy("peak_id")
    wo = Window.partitionBy("peak_id").orderBy("rt", "mz", "scan_num", "idx")
    df = (
        eic.select("peak_id", "scan_num", "idx", "rt", "mz", "intensity")
        .withColumn("_rt0", F.min("rt").over(wp))
        .withColumn("_rt1", F.max("rt").over(wp))
        .withColumn("_imax", F.max("intensity").over(wp))
        .withColumn("_x", F.try_divide(F.col("rt") - F.col("_rt0"), F.col("_rt1") - F.col("_rt0")))
    )
    skews = params.skews
    for i, a in enumerate(skews):
        shape = F.pow(F.col("_x"), F.lit(a - 1)) * F.pow(F.lit(1.0) - F.col("_x"), F.lit(4.0))
        df = df.withColumn(f"_s{i}", shape).withColumn(f"_smax{i}", F.max(f"_s{i}").over(wp))
        resid = F.try_divide(F.col("intensity"), F.col("_imax")) - F.try_divide(F.col(f"_s{i}"), F.col(f"_smax{i}"))
        df = df.withColumn(f"_res{i}", resid).withColumn(f"_d{i}", F.col(f"_res{i}") - F.lag(f"_res{i}").over(wo))
    aggs = [
        F.count(F.lit(1)).alias("n_points"),
        F.max("intensity").alias("_imax"),
        F.min("intensity").alias("_imin"),
    ]
    aggs += [pearson("intensity", f"_s{i}").alias(f"_r{i}") for i in range(len(skews))]
    aggs += [F.stddev_samp(f"_d{i}").alias(f"_sd{i}") for i in range(len(skews))]
    per_peak = df.groupBy("peak_id").agg(*aggs)

    best_r, best_sd = F.col("_r0"), F.col("_sd0")
    for i in range(1, len(skews)):
        better = F.col(f"_r{i}").isNotNull() & (best_r.isNull() | (F.col(f"_r{i}") > best_r))
        best_r = F.when(better, F.col(f"_r{i}")).otherwise(best_r)
        best_sd = F.when(better, F.col(f"_sd{i}")).otherwise(best_sd)
    per_peak = per_peak.withColumn("_best_r", best_r).withColumn("_best_sd", best_sd)
    snr = F.when(
        F.col("_best_r").isNotNull(),
        F.try_divide(F.col("_imax") - F.col("_imin"), F.col("_best_sd") * F.col("_imax")),
    )
    per_peak = per_peak.withColumn("_snr", snr)
    enough = F.col("n_points") >= params.min_points
    score = F.bround(F.col("_snr") * F.pow(F.col("_best_r"), F.lit(4.0)) * F.log10(F.col("_imax")), 0)
    scored = per_peak.select(
        "peak_id",
        "n_points",
        F.when(enough & F.col("_snr").isNotNull(), F.col("_best_r")).alias("r"),
        F.when(enough, F.col("_snr")).alias("snr"),
        F.when(enough, score).otherwise(F.lit(0.0)).alias("qscore"),
    )
    ids = peaks.select("peak_id")
    return ids.join(scored, "peak_id", "left").select(
        "peak_id",
        F.coalesce(F.col("n_points"), F.lit(0)).cast("bigint").alias("n_points"),
        "r",
        "snr",
        F.coalesce(F.col("qscore"), F.when(F.col("n_points").isNull(), F.lit(0.0))).alias("qscore"),
    )


def trapezoid(df: DataFrame, group: list[str], x: str, y: str, order: list[str], name: str) -> DataFrame:
    """Trapezoid integral of y over x per group, points taken in ``order``."""
    w = Window.partitionBy(*group).orderBy(*order)
    step = (F.col(x) - F.lag(x).over(w)) * (F.col(y) + F.lag(y).over(w)) / F.lit(2.0)
    return df.withColumn("_step", step).groupBy(*group).agg(F.coalesce(F.sum("_step"), F.lit(0.0)).alias(name))


def _ppm_windows(df: DataFrame, center: str, ppm: float) -> DataFrame:
    return df.withColumn("_lo", F.col(center) * F.lit(1 - ppm * 1e-6)).withColumn(
        "_hi", F.col(center) * F.lit(1 + ppm * 1e-6)
    )


def _trace(windows: DataFrame, points: DataFrame) -> DataFrame:
    return interval_join(
        windows,
        points.select(*POINT_COLS),
        [Range("mz", "_lo", "_hi", MZ_BIN), Range("rt", "rtmin", "rtmax", RT_BIN)],
        keys=["filename"],
    )


def shift_trace_match(peaks: DataFrame, candidates: DataFrame, points: DataFrame, params: TraceParams = TraceParams()) -> DataFrame:
    """Correlation and area of each candidate trace against the peak's own trace.

    ``peaks``: (peak_id, filename, mz, rtmin, rtmax); ``candidates``:
    (peak_id, shift_name, candidate_mz). Own and candidate windows go through
    one range join, so the point table is scanned once; the hits are
    written once and both branches (own trace, candidate traces) read them. Own and candidate points meet on
    (peak_id, rt); count, correlation and trapezoid area come from one
    aggregate over the pairs.
    """
    p = peaks.select("peak_id", "filename", "mz", "rtmin", "rtmax")
    own_w = p.select("peak_id", F.lit(True).alias("_own"), F.lit(None).cast("string").alias("shift_name"), "filename",
                     F.col("mz").alias("_center"), "rtmin", "rtmax")
    cand_w = candidates.join(p, "peak_id").select(
        "peak_id", F.lit(False).alias("_own"), "shift_name", "filename", F.col("candidate_mz").alias("_center"),
        "rtmin", "rtmax")
    windows = _ppm_windows(own_w.unionByName(cand_w), "_center", params.ppm).drop("_center")
    # the hits (points inside some window) are a small fraction of all points;
    # writing them once keeps the optimizer from re-running the range join
    # per branch (it would push each branch's filter into the join)
    hits = stage(_trace(windows, points), "trace-hits")

    own = hits.filter(F.col("_own")).select("peak_id", "rt", F.col("mz").alias("own_mz"), F.col("intensity").alias("own_int"))
    m_area = trapezoid(own, ["peak_id"], "rt", "own_int", ["rt", "own_mz"], "m_area")
    cand = hits.filter(~F.col("_own")).select(
        "peak_id", "shift_name", "rt", F.col("mz").alias("cand_mz"), F.col("intensity").alias("cand_int"))
    cand_n = cand.groupBy("peak_id", "shift_name").agg(F.count(F.lit(1)).alias("n_cand"))

    pairs = own.join(cand, ["peak_id", "rt"])
    w = Window.partitionBy("peak_id", "shift_name").orderBy("rt", "own_mz", "cand_mz")
    step = (F.col("rt") - F.lag("rt").over(w)) * (F.col("cand_int") + F.lag("cand_int").over(w)) / F.lit(2.0)
    stats = pairs.withColumn("_step", step).groupBy("peak_id", "shift_name").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        pearson("own_int", "cand_int").alias("_cor"),
        F.coalesce(F.sum("_step"), F.lit(0.0)).alias("_area"),
    )

    ok = (F.coalesce(F.col("n_cand"), F.lit(0)) >= params.min_points) & (
        F.coalesce(F.col("n_pairs"), F.lit(0)) >= params.min_points
    )
    return (
        candidates.select("peak_id", "shift_name", "candidate_mz")
        .join(cand_n, ["peak_id", "shift_name"], "left")
        .join(stats, ["peak_id", "shift_name"], "left")
        .join(m_area, "peak_id", "left")
        .select(
            "peak_id",
            "shift_name",
            "candidate_mz",
            F.when(ok, F.col("_cor")).otherwise(F.lit(0.0)).alias("match"),
            F.when(ok, F.col("_area")).otherwise(F.lit(0.0)).alias("area"),
            F.coalesce(F.col("m_area"), F.lit(0.0)).alias("m_area"),
        )
    )


def trace_match(peaks: DataFrame, points: DataFrame, params: TraceParams = TraceParams()) -> DataFrame:
    """Trace match against the carbon-13 isotope mass of every peak."""
    cands = peaks.select(
        "peak_id", F.lit("C13").alias("shift_name"), (F.col("mz") + F.lit(params.c13_shift)).alias("candidate_mz")
    )
    return shift_trace_match(peaks, cands, points, params).select("peak_id", "match", "area", "m_area")


def shift_candidates(peaks: DataFrame, run_metadata: DataFrame, mass_shifts: DataFrame, direction: str) -> DataFrame:
    """(peak_id, shift_name, candidate_mz) for every shift of the peak's run polarity."""
    pol = run_metadata.select("filename", "polarity")
    shifts = mass_shifts.filter(F.col("direction") == direction).select("polarity", "shift_name", "mz_factor", "mz_offset")
    p = peaks.select("peak_id", "filename", "mz").join(bounded_broadcast(pol), "filename")
    c = p.join(bounded_broadcast(shifts), "polarity")
    return c.select(
        "peak_id", "shift_name", (F.col("mz_factor") * F.col("mz") + F.col("mz_offset")).alias("candidate_mz")
    )


def iso_adduct_matches(
    peaks: DataFrame, points: DataFrame, run_metadata: DataFrame, mass_shifts: DataFrame, direction: str,
    params: TraceParams = TraceParams(),
) -> DataFrame:
    """Per (peak, shift): trace match of the shifted mass ('membership' or 'discovery' shifts)."""
    cands = shift_candidates(peaks, run_metadata, mass_shifts, direction)
    return shift_trace_match(peaks, cands, points, params)


def apply_rt_correction(spectra: DataFrame, rt_corrections: DataFrame) -> DataFrame:
    """k-th distinct MS1 rt of a file gets the file's k-th aligned rt.

    Ranking runs over distinct scan times, never over points, and is spread
    over range slices (:func:`sequence_numbers`), so one long run holding a
    large share of all scans is not ranked by a single task.
    """
    scans = spectra.filter(F.col("ms_level") == 1).select("filename", "scan_num", "rt").dropDuplicates(["filename", "scan_num"])
    rts = scans.select("filename", "rt").distinct()
    ranked = sequence_numbers(rts, ["filename"], ["rt"], "k")
    corr = sequence_numbers(
        rt_corrections.select("filename", "rt_raw", "rt_adj").dropDuplicates(["filename", "rt_raw"]),
        ["filename"], ["rt_raw"], "k",
    )
    return (
        scans.join(ranked, ["filename", "rt"])
        .join(corr.select("filename", "k", "rt_adj"), ["filename", "k"], "left")
        .select("filename", "scan_num", "rt", "rt_adj")
    )


def pooled_trace(points: DataFrame, corrected: DataFrame, standards: DataFrame, run_metadata: DataFrame, ppm: float = 5.0) -> DataFrame:
    """Raw and aligned traces of positive-mode internal standards in pooled runs."""
    targets = (
        standards.filter((F.col("compound_type") == "Internal Standard") & (F.col("polarity") == "pos"))
        .select(trim_ws("compound_name").alias("compound_name"), "mz")
        .distinct()
    )
    targets = _ppm_windows(targets, "mz", ppm).select("compound_name", "_lo", "_hi")
    pooled = run_metadata.filter(F.col("sample_group") == "Poo").select("filename")
    pts = points.join(bounded_broadcast(pooled), "filename", "left_semi").select(*POINT_COLS)
    hits = interval_join(targets, pts, [Range("mz", "_lo", "_hi", MZ_BIN)])
    hits = hits.join(corrected.select("filename", "scan_num", "rt_adj"), ["filename", "scan_num"], "left")
    kinds = F.array(
        F.struct(F.lit("raw").alias("rt_kind"), F.col("rt").alias("rt")),
        F.struct(F.lit("corrected").alias("rt_kind"), F.col("rt_adj").alias("rt")),
    )
    return (
        hits.select("compound_name", "filename", "scan_num", "idx", "intensity", F.explode(kinds).alias("k"))
        .select("compound_name", "filename", "scan_num", "idx", "k.rt_kind", "k.rt", "intensity")
        .dropDuplicates(["compound_name", "filename", "scan_num", "idx", "rt_kind"])
    )
