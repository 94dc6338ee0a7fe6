"""Tables that a laboratory hands on: quality flags against every threshold, amounts by
matched standards, standards' areas per run and annotated features. Each function takes
``(spark, data_dir)``, writes its table and returns it as written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemass.operators import annotation, features, fill, quality_flags, skyline
from tidemass.plans import targeted, untargeted
from tidemass.session import stage
from tidemass.sources import spectra as spec
from tidemass.sources.tables import Tables


def param_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality thresholds as rows on top of the checked measurement table."""
    return stage(quality_flags.with_thresholds(targeted.qc_area_flags(spark, data_dir)), "qc_with_thresholds")


def targeted_all_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample and pooled peaks tested against every quality threshold."""
    typed = stage(skyline.skyline_combine(Tables(spark, data_dir).skyline_export), "typed_export")
    return stage(quality_flags.all_flags(typed, Tables(spark, data_dir).transitions), "all_flags")


def matched_standard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seawater amounts of compounds that have a labelled standard of their own."""
    t = Tables(spark, data_dir)
    return stage(quality_flags.amounts_by_standard(targeted.qc_area_flags(spark, data_dir), t.transitions, t.is_key), "matched_amounts")


def internal_standard_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The area of every internal standard's peaks in every raw file, filled ones included."""
    t = Tables(spark, data_dir)
    standards = t.standards.filter("compound_type = 'Internal Standard'")
    matches = features.match_standards(features.feature_summary(t.peaks), standards, t.run_metadata)
    filled = fill.fill_peaks(t.peaks, fill.fill_windows(t.peaks), untargeted.ms1_points(spark, data_dir), spec.ms1_scans(t.spectra))
    return stage(annotation.standard_areas(filled, matches, features.is_peak_labels(t.run_metadata)), "standard_areas")


def feature_annotation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature with its standards, formulas, compound classes and structures."""
    t = Tables(spark, data_dir)
    summary = stage(features.feature_summary(t.peaks), "feature_summary")
    matches = features.match_standards(summary, t.standards, t.run_metadata)
    formulas = features.formula_candidates(summary, features.formula_masses(t.standards, t.elements))
    return stage(annotation.annotate(summary, matches, formulas, t.feature_annotations), "annotated_features")
