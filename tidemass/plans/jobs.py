"""Whole multi-step jobs.

Each job reads a data folder, writes every step's table under an output
folder and returns its main table read back from storage. Steps write through
:func:`tidemass.sources.sinks.materialize`: a step whose table is already
complete is not recomputed unless its input tables or parameters have changed, so a job that stops (lost executors, a killed
driver) resumes from its last written step when run again with the same
``out_dir``. Reading each step back also cuts the lineage, so later steps plan
against compact parquet scans instead of the whole upstream plan.

``out_dir`` defaults to a new folder below the session's shared work folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemass.operators import bmis, calibration, fill, polarity, quant, skyline, traces
from tidemass.operators import features as feat
from tidemass.params import QCParams, TraceParams
from tidemass.session import fresh_folder
from tidemass.sources import spectra as spec
from tidemass.sources.sinks import materialize, read_table, state_of
from tidemass.sources.tables import Tables, load

#: Tables in the order in which the jobs of each arm come to need them.
TARGETED = ("skyline_export", "transitions", "is_key", "sample_key", "standards")
UNTARGETED = ("spectra", "peaks", "run_metadata", "mass_shifts", "standards", "elements")


def _out(spark: SparkSession, out_dir: str | None, label: str) -> str:
    return out_dir or fresh_folder(spark, label)


def step_writer(spark: SparkSession, data_dir: str, tables: tuple[str, ...], *params: object) -> Callable[..., DataFrame]:
    """Writes steps that are made anew if one of the tables or parameters has changed."""
    return partial(materialize, made_from=state_of({name: load(spark, data_dir, name) for name in tables}, *params))


def targeted_qc_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    params: QCParams = QCParams()) -> DataFrame:
    """Type and de-duplicate both polarity exports, report cross-polarity
    duplicates and standard retention-time windows, flag low areas."""
    out = _out(spark, out_dir, "targeted-qc")
    write = step_writer(spark, data_dir, TARGETED[:1], params)
    export = Tables(spark, data_dir).skyline_export
    typed = write(skyline.skyline_combine(export), out, "typed_export")
    write(skyline.identify_duplicates(export), out, "duplicate_compounds")
    write(skyline.rt_reference(typed), out, "rt_reference")
    write(skyline.qc_parameter_rows(spark, params), out, "qc_parameters")
    return write(skyline.qc_area_flags(typed, params), out, "qc_table")


def targeted_bmis_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Choose each compound's best-matched internal standard; write issues,
    selection, normalised areas and the acceptance report."""
    out = _out(spark, out_dir, "targeted-bmis")
    write = step_writer(spark, data_dir, TARGETED[:4])
    t = Tables(spark, data_dir)
    qc = targeted_qc_job(spark, data_dir, out)
    base = bmis.bmis_base(qc, t.transitions)
    write(bmis.is_issues(base, t.is_key), out, "is_issues")
    normalized = write(bmis.bmis_normalize(base, t.is_key, t.sample_key), out, "bmis_normalized")
    selection = write(bmis.bmis_select(normalized), out, "bmis_selection")
    write(bmis.bmis_report(selection), out, "bmis_report")
    return write(bmis.bmis_output(normalized, selection), out, "bmis_output")


def targeted_quant_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Response factors, vial and seawater concentrations, carbon and nitrogen,
    per-sample totals, mole fractions and their summaries."""
    out = _out(spark, out_dir, "targeted-quant")
    write = step_writer(spark, data_dir, TARGETED)
    t = Tables(spark, data_dir)
    normalized_out = targeted_bmis_job(spark, data_dir, out)
    qc = spark.read.parquet(out.rstrip("/") + "/qc_table")
    inputs = write(quant.quant_inputs(qc, t.transitions, t.standards), out, "quant_inputs")
    ratios = write(quant.rf_ratio(inputs), out, "rf_ratio")
    factors = write(quant.response_factors(inputs), out, "response_factors")
    vial = quant.quantify_vial(normalized_out, ratios, factors)
    matched = quant.quantify_matched_is(normalized_out, t.is_key)
    cn = write(quant.cn_molecules(quant.env_concentration(vial, matched, t.standards)), out, "cn_molecules")
    totals = write(quant.per_sample_totals(cn), out, "per_sample_totals")
    write(quant.quant_summary(cn), out, "quant_summary")
    fractions = write(quant.mole_fractions(cn, totals), out, "mole_fractions")
    write(quant.mole_fraction_summary(fractions), out, "mole_fraction_summary")
    return fractions


def matrix_calibration_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Seawater amounts corrected for the signal that each compound loses in the sample matrix."""
    out = _out(spark, out_dir, "matrix-calibration")
    write = step_writer(spark, data_dir, TARGETED)
    t = Tables(spark, data_dir)
    normalized = targeted_bmis_job(spark, data_dir, out)
    inputs = write(quant.quant_inputs(read_table(spark, out, "qc_table"), t.transitions, t.standards), out, "quant_inputs")
    runs = calibration.calibration_runs(inputs, t.standards)
    ratios = write(calibration.measured_ratios(runs), out, "matrix_ratios")
    return write(calibration.calibrated_amounts(normalized, ratios), out, "calibrated_amounts")


def single_polarity_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The checked measurement table with each compound in its better polarity only."""
    out = _out(spark, out_dir, "single-polarity")
    write = step_writer(spark, data_dir, ("skyline_export", "is_key"))
    qc = targeted_qc_job(spark, data_dir, out)
    spreads = write(polarity.polarity_spreads(qc, read_table(spark, out, "duplicate_compounds")), out, "polarity_spreads")
    poorer = write(polarity.poorer_polarities(spreads, Tables(spark, data_dir).is_key), out, "left_out_polarities")
    return write(polarity.single_polarity(qc, poorer), out, "single_polarity_table")


def _ms1_points(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    points = spec.ingest_ms1(Tables(spark, data_dir).spectra)
    write = step_writer(spark, data_dir, UNTARGETED[:1])
    return write(spec.clustered_points(points), out, "ms1_points")


def untargeted_qscore_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          params: TraceParams = TraceParams()) -> DataFrame:
    """Flatten raw scans, extract every peak's trace, score all peaks and keep
    those with a quality score of at least ``params.keep_qscore``."""
    out = _out(spark, out_dir, "untargeted-qscore")
    write = step_writer(spark, data_dir, UNTARGETED[:2], params)
    peaks = Tables(spark, data_dir).peaks
    points = _ms1_points(spark, data_dir, out)
    scored = write(traces.peak_qscore(peaks, traces.eic_extract(peaks, points), params), out, "scored_peaks")
    kept = peaks.join(scored.filter(F.col("qscore") >= params.keep_qscore).select("peak_id", "qscore"), "peak_id")
    write(kept, out, "kept_peaks")
    return scored


def untargeted_fill_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Define fill windows, integrate every missing (feature, file) cell and
    write the filled peak table."""
    out = _out(spark, out_dir, "untargeted-fill")
    write = step_writer(spark, data_dir, UNTARGETED[:2])
    t = Tables(spark, data_dir)
    points = _ms1_points(spark, data_dir, out)
    windows = write(fill.fill_windows(t.peaks), out, "fill_windows")
    scans = spec.ms1_scans(t.spectra)
    return write(fill.fill_peaks(t.peaks, windows, points, scans), out, "filled_peaks")


def untargeted_deisotope_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fill gaps, trace-match all detected peaks under every isotope/adduct shift in both
    directions, flag isotope/adduct features and write feature envelopes."""
    out = _out(spark, out_dir, "untargeted-deisotope")
    write = step_writer(spark, data_dir, UNTARGETED[:4])
    t = Tables(spark, data_dir)
    untargeted_fill_job(spark, data_dir, out)
    points = spark.read.parquet(out.rstrip("/") + "/ms1_points")
    member = write(
        traces.iso_adduct_matches(t.peaks, points, t.run_metadata, t.mass_shifts, "membership"), out, "is_iso_adduct")
    found = write(
        traces.iso_adduct_matches(t.peaks, points, t.run_metadata, t.mass_shifts, "discovery"), out, "find_iso_adduct")
    write(feat.feature_envelopes(found, t.peaks), out, "feature_envelopes")
    return write(feat.flag_addiso(member, t.peaks), out, "addiso_features")


def untargeted_database_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean feature database: filled, de-isotoped peaks normalised by each
    feature's best-matched internal standard, and per-feature summaries with
    standard, formula, class and structure annotations."""
    out = _out(spark, out_dir, "untargeted-database")
    write = step_writer(spark, data_dir, UNTARGETED)
    t = Tables(spark, data_dir)
    addiso = untargeted_deisotope_job(spark, data_dir, out)
    filled = spark.read.parquet(out.rstrip("/") + "/filled_peaks")
    stan = write(feat.match_standards(feat.feature_summary(filled), t.standards, t.run_metadata), out,
                       "standard_matches")
    is_peaks = write(feat.internal_standard_peaks(filled, stan, t.standards), out, "is_peaks")
    chosen = write(feat.bmis_untargeted(filled, is_peaks, t.run_metadata), out, "bmis_untargeted")
    formulas = write(
        feat.formula_candidates(feat.feature_summary(filled), feat.formula_masses(t.standards, t.elements)), out,
        "formula_candidates")
    normed = write(feat.norm_peaks(filled, addiso, chosen, is_peaks, t.run_metadata), out, "norm_peaks")
    return write(feat.norm_feats(normed, stan, formulas), out, "norm_feats")
