"""Every query whose result SQL can state is compared with that SQL run by DuckDB
over the same parquet tables: same columns, same rows (doubles within 1e-9
relative).

All queries run on the ``odd`` tables (nulls, repeated rows and keys); the
queries whose branches only show at a larger scale (traces of five points or
more, accepted internal standards) also run on ``sf0.01``.
"""

from __future__ import annotations

import pytest

from conftest import data_dir
from oracle import compare
from tidemass.operators import bmis_sql as bsql
from tidemass.operators import features_sql as fsql
from tidemass.operators import quant_sql as qsql
from tidemass.operators import skyline_sql as sky
from tidemass.plans import jobs
from tidemass.plans import targeted as tg
from tidemass.plans import untargeted as ut

CASES = {
    "skyline_combine": (tg.skyline_combine, sky.TYPED_EXPORT),
    "qc_area_flags": (tg.qc_area_flags, sky.QC_TABLE),
    "identify_duplicates": (tg.identify_duplicates, sky.CROSS_POLARITY_DUPLICATES),
    "duplicate_stats": (tg.duplicate_stats, sky.DUPLICATE_AREA_STATS),
    "rt_reference": (tg.rt_reference, sky.STANDARD_RT_WINDOWS),
    "area_table": (tg.area_table, sky.SAMPLE_POOLED_AREAS),
    "run_types": (tg.run_types, sky.RUN_TYPES),
    "strip_ext": (tg.strip_ext, sky.DATASET_NAMES),
    "parse_sample": (tg.parse_sample, sky.REPLICATE_NAME_PARTS),
    "check_fragments": (tg.check_fragments, sky.STANDARD_FRAGMENT_CHECK),
    "ion_ratio": (tg.ion_ratio, sky.ION_RATIOS),
    "standard_types": (tg.standard_types, sky.STANDARD_RUN_TYPES),
    "sample_key_import": (tg.sample_key_import, sky.SAMPLE_KEY_FOR_JOIN),
    "bmis_normalize": (tg.bmis_normalize, bsql.NORMALIZED_AREAS),
    "is_issues": (tg.is_issues, bsql.INTERNAL_STANDARD_GAPS),
    "bmis_select": (tg.bmis_select, bsql.BMIS_SELECTION),
    "bmis_select_pairwise": (tg.bmis_select_pairwise, bsql.BMIS_SELECTION_PAIRWISE),
    "bmis_output": (tg.bmis_output, bsql.BMIS_NORMALIZED_OUTPUT),
    "bmis_report": (tg.bmis_report, bsql.BMIS_ACCEPTANCE_REPORT),
    "quant_inputs": (tg.quant_inputs, qsql.QUANT_INPUTS),
    "response_factors": (tg.response_factors, qsql.RESPONSE_FACTORS),
    "rf_ratio": (tg.rf_ratio, qsql.RESPONSE_FACTOR_RATIOS),
    "quantify_vial": (tg.quantify_vial, qsql.VIAL_AMOUNTS),
    "quantify_matched_is": (tg.quantify_matched_is, qsql.MATCHED_IS_AMOUNTS),
    "env_concentration": (tg.env_concentration, qsql.SEAWATER_CONCENTRATIONS),
    "cn_molecules": (tg.cn_molecules, qsql.CARBON_NITROGEN_AMOUNTS),
    "quant_summary": (tg.quant_summary, qsql.CONCENTRATION_SUMMARY),
    "per_sample_totals": (tg.per_sample_totals, qsql.SAMPLE_CN_TOTALS),
    "mole_fractions": (tg.mole_fractions, qsql.MOLE_FRACTIONS),
    "mole_fraction_summary": (tg.mole_fraction_summary, qsql.MOLE_FRACTION_SUMMARY),
    "matrix_calibration": (jobs.matrix_calibration_job, qsql.CALIBRATED_AMOUNTS),
    "single_polarity": (jobs.single_polarity_job, sky.SINGLE_POLARITY_TABLE),
    "formula_elements": (tg.formula_elements, qsql.FORMULA_ELEMENT_COUNTS),
    "ingest_ms1": (ut.ingest_ms1, fsql.MS1_POINTS),
    "ingest_ms2": (ut.ingest_ms2, fsql.MS2_POINTS),
    "eic_extract": (ut.eic_extract, fsql.PEAK_TRACES),
    "peak_qscore": (ut.peak_qscore, fsql.PEAK_QUALITY_SCORES),
    "trace_match": (ut.trace_match, fsql.C13_TRACE_MATCH),
    "is_iso_adduct": (ut.is_iso_adduct, fsql.MEMBERSHIP_MATCHES),
    "find_iso_adduct": (ut.find_iso_adduct, fsql.DISCOVERY_MATCHES),
    "flag_addiso": (ut.flag_addiso, fsql.ISOTOPE_ADDUCT_FEATURES),
    "feature_envelopes": (ut.feature_envelopes, fsql.FEATURE_ENVELOPES),
    "isotope_counts": (ut.isotope_counts, fsql.ISOTOPE_ATOM_COUNTS),
    "feature_summary": (ut.feature_summary, fsql.FEATURE_SUMMARY),
    "duplicate_peaks": (ut.duplicate_peaks, fsql.SPLIT_PEAKS),
    "match_standards": (ut.match_standards, fsql.STANDARD_MATCHES),
    "is_peak_labels": (ut.is_peak_labels, fsql.RUN_LABELS),
    "fill_windows": (ut.fill_windows, fsql.FILL_WINDOWS),
    "apply_rt_correction": (ut.apply_rt_correction, fsql.ALIGNED_SCAN_TIMES),
    "formula_candidates": (ut.formula_candidates, fsql.FORMULA_CANDIDATES),
    "group_features": (ut.group_features, fsql.PEAK_GROUPS),
    "pooled_trace": (ut.pooled_trace, fsql.POOLED_STANDARD_TRACES),
}

# queries whose interesting branches need the larger tables
AT_SCALE = [
    "bmis_select", "bmis_output", "quantify_vial", "mole_fractions", "eic_extract", "peak_qscore",
    "trace_match", "is_iso_adduct", "isotope_counts", "fill_windows", "group_features", "match_standards",
    "matrix_calibration", "single_polarity",
]

PARAMS = [pytest.param(name, "odd", id=f"{name}-odd") for name in CASES]
PARAMS += [pytest.param(name, "sf0.01", id=f"{name}-sf0.01") for name in AT_SCALE]


@pytest.mark.parametrize("name,folder", PARAMS)
def test_query_matches_sql(spark, name, folder):
    plan, sql = CASES[name]
    sf_dir = data_dir(folder)
    compare(plan(spark, sf_dir), sql, sf_dir)


def test_fill_peaks_matches_sql_apart_from_new_ids(spark):
    """Filled rows get fresh ids, unique and unused before; all else is as the SQL states."""
    from pyspark.sql import functions as F

    sf_dir = data_dir("sf0.01")
    filled = ut.fill_peaks(spark, sf_dir)
    before = ut.Tables(spark, sf_dir).peaks.select("peak_id", F.lit(True).alias("_kept"))
    ids = filled.agg(F.count("*").alias("n"), F.countDistinct("peak_id").alias("d")).first()
    assert ids["n"] == ids["d"]
    new_ids_nulled = filled.join(before, "peak_id", "left").withColumn(
        "peak_id", F.when(F.col("_kept"), F.col("peak_id")))
    compare(new_ids_nulled.select(*filled.columns), fsql.FILLED_PEAKS_WITHOUT_IDS, sf_dir)
