"""Jobs that start from the instrument's own files. Steps are written and resumed as in
:mod:`tidemass.plans.jobs`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemass.operators import feature_table, features, formulas, fragment_trees, matched_filter, protected, traces, wavelets
from tidemass.operators.density import density_features
from tidemass.operators.matched_filter import FilterParams
from tidemass.operators.sessions import sequence_numbers
from tidemass.operators.warping import WarpParams, warp
from tidemass.operators.wavelets import WaveletParams
from tidemass.params import AnnotateParams, FragmentParams, GroupParams, KeepParams, TraceParams
from tidemass.plans.jobs import step_writer
from tidemass.session import fresh_folder
from tidemass.sources import mzml
from tidemass.sources import spectra as spec
from tidemass.sources.sinks import read_table
from tidemass.sources.tables import Tables

RAW = ("mzml_files",)
PEAKS = ("mzml_files", "mzml_peaks", "mass_shifts", "kept_compounds")


def _scans(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    return step_writer(spark, data_dir, RAW)(mzml.read_scans(Tables(spark, data_dir).mzml_files), out, "raw_scans")


def raw_file_ingest_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every measured point of every readable instrument file, written clustered by file,
    and a list of the unreadable files."""
    out = out_dir or fresh_folder(spark, "raw-files")
    write = step_writer(spark, data_dir, RAW)
    scans = _scans(spark, data_dir, out)
    write(scans.filter("scan_num is null").select("filename"), out, "unreadable_files")
    return write(spec.clustered_points(spec.all_points(scans.filter("scan_num is not null"))), out, "raw_points")


def raw_deisotope_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      params: KeepParams = KeepParams()) -> DataFrame:
    """Which features of the instrument files are isotopes or adducts, and which of these go.

    Also writes the matches of every peak in both directions, the removed features and the
    envelopes of the others.
    """
    out = out_dir or fresh_folder(spark, "raw-deisotope")
    write = step_writer(spark, data_dir, PEAKS, params)
    t = Tables(spark, data_dir)
    points = raw_file_ingest_job(spark, data_dir, out).filter("ms_level = 1")
    scans = _scans(spark, data_dir, out)
    unreadable = scans.filter("scan_num is null").select("filename")
    readable = t.mzml_files.select("filename").join(unreadable, "filename", "left_anti")
    polarity = scans.groupBy("filename").agg(F.min("polarity").alias("polarity"))
    peaks = write(t.mzml_peaks.filter("feature is not null").join(readable, "filename", "left_semi"), out, "readable_peaks")

    member = write(traces.iso_adduct_matches(peaks, points, polarity, t.mass_shifts, "membership"), out, "is_iso_adduct")
    found = write(traces.iso_adduct_matches(peaks, points, polarity, t.mass_shifts, "discovery"), out, "find_iso_adduct")
    judged = write(protected.judge_features(peaks, features.flag_addiso(member, peaks), t.kept_compounds, params), out, "judged_features")
    removed = write(judged.filter("removed"), out, "removed_features")
    left = peaks.join(removed.select("feature"), "feature", "left_anti")
    write(features.feature_envelopes(found, left), out, "feature_envelopes")
    return judged


def formula_ranking_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        params: AnnotateParams = AnnotateParams()) -> DataFrame:
    """Every formula that the mass of a remaining feature allows, ranked by its isotopes."""
    out = out_dir or fresh_folder(spark, "formula-ranking")
    write = step_writer(spark, data_dir, (*PEAKS, "iso_abundance", "elements"), params)
    t = Tables(spark, data_dir)
    left = raw_deisotope_job(spark, data_dir, out).filter("not removed")
    envelopes = read_table(spark, out, "feature_envelopes")
    return write(formulas.rank_formulas(left, envelopes, t.iso_abundance, t.elements, params), out, "ranked_formulas")


def fragment_formulas(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      params: FragmentParams = FragmentParams()) -> DataFrame:
    """The formulas of :func:`formula_ranking_job`, ranked by how well they explain the ion's fragments as well.

    This tells apart formulas whose masses and isotopes are alike.
    """
    out = out_dir or fresh_folder(spark, "fragment-formulas")
    write = step_writer(spark, data_dir, (*PEAKS, "iso_abundance", "elements"), params)
    ranked = formula_ranking_job(spark, data_dir, out)
    peaks = read_table(spark, out, "readable_peaks").join(ranked.select("feature").distinct(), "feature", "left_semi")
    spectra = read_table(spark, out, "raw_points").filter("ms_level = 2")
    found = write(fragment_trees.recurring_fragments(peaks, spectra, params), out, "recurring_fragments")
    return write(fragment_trees.rank_by_fragments(ranked, found, Tables(spark, data_dir).elements, params), out, "fragment_formulas")


def raw_feature_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """From instrument files to the area of every ion in every file.

    Finds peaks by wavelets, keeps those of good shape, puts all files on one time scale, groups
    peaks into features by density and fills in what files without a peak show there.
    """
    out = out_dir or fresh_folder(spark, "raw-features")
    picking, shape, warping, groups = WaveletParams(), TraceParams(), WarpParams(), GroupParams()
    write = step_writer(spark, data_dir, RAW, picking, shape, warping, groups)
    points = raw_file_ingest_job(spark, data_dir, out).filter("ms_level = 1 and polarity = 'pos'").select(*traces.POINT_COLS)
    scans = write(wavelets.scan_widths(points), out, "ms1_scans")
    found = sequence_numbers(wavelets.wavelet_peaks(points, scans, picking), [], ["filename", "mz", "rt"], "peak_id")
    found = write(found, out, "found_peaks")
    scored = write(traces.peak_qscore(found, traces.eic_extract(found, points), shape), out, "scored_peaks")
    good = found.join(scored.filter(F.col("qscore") >= shape.keep_qscore).select("peak_id"), "peak_id", "left_semi")

    strong = points.filter(F.col("intensity") > picking.strong)
    aligned = write(warp(strong, good, scans, warping), out, "aligned_scans")
    times = aligned.select("filename", F.col("rt_raw").alias("rt"), F.col("rt_adj").alias("rt_aligned")).distinct()
    n_files = scans.select("filename").distinct().count()
    grouped = density_features(good.join(times, ["filename", "rt"]), n_files, params=groups)
    peaks = write(feature_table.largest_peaks(grouped), out, "feature_peaks")
    defined = write(feature_table.definitions(peaks, picking.ppm), out, "feature_definitions")
    timed = scans.select("filename", "scan_num", "width").join(aligned.select("filename", "scan_num", F.col("rt_adj").alias("rt_aligned")), ["filename", "scan_num"])
    return write(feature_table.with_missing(peaks, defined, points.join(timed, ["filename", "scan_num"])), out, "filled_peaks")


def matched_filter_peaks(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         params: FilterParams = FilterParams()) -> DataFrame:
    """The peaks of every positive instrument file, found without exact masses.

    Serves instruments whose masses are too coarse to follow an ion from scan to scan.
    """
    out = out_dir or fresh_folder(spark, "matched-filter")
    write = step_writer(spark, data_dir, RAW, params)
    points = raw_file_ingest_job(spark, data_dir, out).filter("ms_level = 1 and polarity = 'pos'")
    scans = write(wavelets.scan_widths(points), out, "ms1_scans")
    return write(matched_filter.matched_filter_peaks(points, scans, params), out, "matched_filter_peaks")
