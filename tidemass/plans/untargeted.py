"""Untargeted results computed from a data folder: each function takes
``(spark, data_dir)`` and returns the lazily planned DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemass.operators import features as feat
from tidemass.operators import alignment, fill, picking, traces
from tidemass.operators import spectra_export as export
from tidemass.sources import sinks
from tidemass.sources import spectra as spec
from tidemass.session import fresh_folder, stage
from tidemass.sources.tables import Tables


def ms1_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return spec.ingest_ms1(Tables(spark, data_dir).spectra)


def ingest_ms1(spark, data_dir):
    """MS1 spectra flattened to one row per point, written clustered by file."""
    return stage(spec.clustered_points(ms1_points(spark, data_dir)), "ms1_points")


def ingest_ms2(spark, data_dir):
    """Fragment spectra flattened to precursor and fragment points."""
    return spec.ingest_ms2(Tables(spark, data_dir).spectra)


def eic_extract(spark, data_dir):
    """Raw points inside every peak's m/z and retention-time box."""
    return traces.eic_extract(Tables(spark, data_dir).peaks, ms1_points(spark, data_dir))


def peak_qscore(spark, data_dir):
    """Shape correlation, signal-to-noise and quality score of every peak."""
    peaks = Tables(spark, data_dir).peaks
    return traces.peak_qscore(peaks, traces.eic_extract(peaks, ms1_points(spark, data_dir)))


def trace_match(spark, data_dir):
    """Correlation and area of every peak's carbon-13 trace."""
    return traces.trace_match(Tables(spark, data_dir).peaks, ms1_points(spark, data_dir))


def _iso(spark, data_dir, direction, points: DataFrame | None = None):
    t = Tables(spark, data_dir)
    return traces.iso_adduct_matches(t.peaks, points or ms1_points(spark, data_dir), t.run_metadata, t.mass_shifts, direction)


def is_iso_adduct(spark, data_dir):
    """Trace match of every peak at the masses of lighter parent ions."""
    return _iso(spark, data_dir, "membership")


def find_iso_adduct(spark, data_dir):
    """Trace match of every peak at its own isotope and adduct masses."""
    return _iso(spark, data_dir, "discovery")


def apply_rt_correction(spark, data_dir):
    """Aligned retention time of every MS1 scan."""
    t = Tables(spark, data_dir)
    return traces.apply_rt_correction(t.spectra, t.rt_corrections)


def pooled_trace(spark, data_dir):
    """Raw and aligned traces of internal standards in pooled runs."""
    t = Tables(spark, data_dir)
    corrected = traces.apply_rt_correction(t.spectra, t.rt_corrections)
    return traces.pooled_trace(ms1_points(spark, data_dir), corrected, t.standards, t.run_metadata)


def fill_windows(spark, data_dir):
    """Per-feature m/z and retention-time box for gap filling."""
    return fill.fill_windows(Tables(spark, data_dir).peaks)


def fill_peaks(spark, data_dir, points: DataFrame | None = None):
    """Peak table with integrated peaks added where a feature was not detected."""
    t = Tables(spark, data_dir)
    points = points or ms1_points(spark, data_dir)
    filled = fill.fill_peaks(t.peaks, fill.fill_windows(t.peaks), points, spec.ms1_scans(t.spectra))
    return stage(filled, "filled_peaks")


def feature_summary(spark, data_dir):
    """Median m/z, median retention time and mean area per feature."""
    return feat.feature_summary(Tables(spark, data_dir).peaks)


def duplicate_peaks(spark, data_dir):
    """Peaks sharing a feature and a file with another peak."""
    return feat.duplicate_peaks(Tables(spark, data_dir).peaks)


def match_standards(spark, data_dir):
    """Features annotated with standards within the ppm window."""
    t = Tables(spark, data_dir)
    return feat.match_standards(feat.feature_summary(t.peaks), t.standards, t.run_metadata)


def flag_addiso(spark, data_dir, points: DataFrame | None = None):
    """Features that are isotopes or adducts of another ion."""
    return stage(feat.flag_addiso(_iso(spark, data_dir, "membership", points), Tables(spark, data_dir).peaks), "addiso_features")


def feature_envelopes(spark, data_dir):
    """Mean areas of each feature's clearly present isotopes and adducts."""
    return feat.feature_envelopes(find_iso_adduct(spark, data_dir), Tables(spark, data_dir).peaks)


def is_peak_labels(spark, data_dir):
    """Run type and injection label of every raw file."""
    return feat.is_peak_labels(Tables(spark, data_dir).run_metadata)


def isotope_counts(spark, data_dir):
    """Atom counts per isotope label from isotope area slopes."""
    t = Tables(spark, data_dir)
    return feat.isotope_counts(find_iso_adduct(spark, data_dir), t.peaks, feat.feature_summary(t.peaks), t.iso_abundance)


def formula_candidates(spark, data_dir):
    """Database formulas whose exact mass fits each feature."""
    t = Tables(spark, data_dir)
    return feat.formula_candidates(feat.feature_summary(t.peaks), feat.formula_masses(t.standards, t.elements))


def group_features(spark, data_dir):
    """Peaks grouped across files by m/z and retention-time gaps."""
    t = Tables(spark, data_dir)
    return feat.group_features(t.peaks, t.run_metadata)


def internal_standard_peaks(spark, data_dir, stan: DataFrame | None = None):
    """Peaks of features annotated as internal standards, with their areas."""
    t = Tables(spark, data_dir)
    return feat.internal_standard_peaks(t.peaks, stan if stan is not None else match_standards(spark, data_dir),
                                        t.standards)


def bmis_untargeted(spark, data_dir):
    """Chosen internal standard per untargeted feature from pooled files."""
    t = Tables(spark, data_dir)
    return feat.bmis_untargeted(t.peaks, internal_standard_peaks(spark, data_dir), t.run_metadata)


# The clean-database plans stage what several branches share (standard
# matches, internal-standard peaks, the B-MIS choice) once in the shared work
# folder, so no branch repeats their scans and range joins.

def _norm_peaks(spark, data_dir, stan: DataFrame):
    t = Tables(spark, data_dir)
    is_peaks = stage(internal_standard_peaks(spark, data_dir, stan), "is_peaks")
    chosen = stage(feat.bmis_untargeted(t.peaks, is_peaks, t.run_metadata), "bmis_untargeted")
    points = ingest_ms1(spark, data_dir)  # written once, read for filling and for flagging
    return feat.norm_peaks(fill_peaks(spark, data_dir, points), flag_addiso(spark, data_dir, points), chosen, is_peaks, t.run_metadata)


def norm_peaks(spark, data_dir):
    """Filled peak areas normalised by the feature's chosen standard, isotope/adduct features dropped."""
    return _norm_peaks(spark, data_dir, match_standards(spark, data_dir))


def norm_feats(spark, data_dir):
    """Per-feature summary of normalised sample peaks with annotations."""
    stan = stage(match_standards(spark, data_dir), "standard_matches")
    return feat.norm_feats(_norm_peaks(spark, data_dir, stan), stan, formula_candidates(spark, data_dir))


def peak_picking(spark, data_dir):
    """Chromatographic peaks of every raw file."""
    return picking.pick_peaks(ms1_points(spark, data_dir))


def rt_alignment_fit(spark, data_dir):
    """Fitted retention-time alignment of every file to the centre file."""
    t = Tables(spark, data_dir)
    anchors = stage(picking.pick_peaks(ms1_points(spark, data_dir)), "anchors")
    return alignment.fit_alignment(anchors, spec.ms1_scans(t.spectra))


def mgf_text(spark, data_dir, out_dir=None):
    """Every feature's spectra as MGF text: its representative MS1 spectrum and one fragment block per voltage.

    The text files are written to the new folder ``mgf`` below ``out_dir``; their blocks are returned as well.
    """
    t = Tables(spark, data_dir)
    rep = export.representative_peaks(t.peaks)
    features = feat.feature_summary(t.peaks).select("feature", "mzmed")
    ms1 = export.ms1_spectra(rep, spec.ms1_scans(t.spectra), ms1_points(spark, data_dir))
    ms2 = export.ms2_spectra(rep, spec.ingest_ms2(t.spectra))
    blocks = stage(sinks.mgf_blocks(features, ms1, ms2), "mgf-blocks")
    sinks.write_mgf(blocks, f"{(out_dir or fresh_folder(spark, 'mgf')).rstrip('/')}/mgf")
    return blocks
