"""Targeted results computed from a data folder: each function takes
``(spark, data_dir)`` and returns the lazily planned DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemass.operators import bmis, quant, skyline
from tidemass.params import BmisParams, QCParams
from tidemass.session import fresh_folder, stage
from tidemass.sources import sinks
from tidemass.sources.tables import Tables


def typed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return skyline.skyline_combine(Tables(spark, data_dir).skyline_export)


def qc_table(spark: SparkSession, data_dir: str, params: QCParams = QCParams()) -> DataFrame:
    return skyline.qc_area_flags(typed_export(spark, data_dir), params)


def skyline_combine(spark, data_dir):
    """Typed, de-duplicated measurement table of both polarity exports, written as a table."""
    return stage(typed_export(spark, data_dir), "typed_measurements")


def qc_area_flags(spark, data_dir):
    """Measurement table with low areas flagged and masked, written with the parameters used."""
    stage(skyline.qc_parameter_rows(spark), "qc_parameters")
    return stage(qc_table(spark, data_dir), "qc_table")


def identify_duplicates(spark, data_dir):
    """Compounds measured in more than one polarity."""
    return skyline.identify_duplicates(Tables(spark, data_dir).skyline_export)


def duplicate_stats(spark, data_dir):
    """Area mean and spread per polarity of the cross-polarity duplicates."""
    return skyline.duplicate_stats(qc_table(spark, data_dir), identify_duplicates(spark, data_dir))


def rt_reference(spark, data_dir):
    """Retention-time window of each compound from the standard runs."""
    return skyline.rt_reference(typed_export(spark, data_dir))


def area_table(spark, data_dir):
    """Sample and pooled areas per compound and fragment."""
    return skyline.area_table(typed_export(spark, data_dir))


def run_types(spark, data_dir):
    """Run types present in the export."""
    return skyline.run_types(Tables(spark, data_dir).skyline_export)


def strip_ext(spark, data_dir):
    """Data-set name of every export file."""
    return skyline.strip_ext(Tables(spark, data_dir).skyline_export)


def parse_sample(spark, data_dir):
    """Replicate names split into run date, type, sample id and replicate."""
    return skyline.parse_sample(Tables(spark, data_dir).skyline_export)


def check_fragments(spark, data_dir):
    """Quantitative and secondary fragment checks of the standard runs."""
    t = Tables(spark, data_dir)
    return skyline.check_fragments(typed_export(spark, data_dir), t.transitions)


def ion_ratio(spark, data_dir):
    """Quantitative to secondary fragment area ratio per replicate and compound."""
    t = Tables(spark, data_dir)
    return skyline.ion_ratio(typed_export(spark, data_dir), t.transitions)


def standard_types(spark, data_dir):
    """Standard mix and matrix label of every standard run."""
    return skyline.standard_types(Tables(spark, data_dir).sample_key)


def sample_key_import(spark, data_dir):
    """Sample key with names made comparable to measurement names."""
    return skyline.sample_key_import(Tables(spark, data_dir).sample_key)


# --- internal standards -------------------------------------------------------
#
# Intermediates that several branches of one plan consume (the QC'd table, the
# normalised areas, the B-MIS output, the quantification inputs, the carbon and
# nitrogen table) are staged: written once below the shared work folder and read
# back, so no branch repeats the export scan and its shuffles.

def staged_qc(spark, data_dir):
    """QC'd measurement table, written once for plans that read it from several branches."""
    return stage(qc_table(spark, data_dir), "qc_table")


def bmis_base(spark, data_dir, qc: DataFrame | None = None):
    """Sample and pooled rows of each compound's quantitative fragment."""
    t = Tables(spark, data_dir)
    return bmis.bmis_base(qc if qc is not None else qc_table(spark, data_dir), t.transitions)


def _normalized(spark, data_dir, qc: DataFrame | None = None, params: BmisParams = BmisParams()):
    t = Tables(spark, data_dir)
    base = bmis_base(spark, data_dir, qc if qc is not None else staged_qc(spark, data_dir))
    return bmis.bmis_normalize(base, t.is_key, t.sample_key, params)


def staged_normalized(spark, data_dir, qc: DataFrame | None = None):
    """Normalised areas, written once for selection and output to share."""
    return stage(_normalized(spark, data_dir, qc), "bmis_normalized")


def bmis_normalize(spark, data_dir, params: BmisParams = BmisParams()):
    """Every compound normalised to every internal standard and to injection volume."""
    return _normalized(spark, data_dir, None, params)


def is_issues(spark, data_dir):
    """Internal-standard measurements without a usable area."""
    return bmis.is_issues(bmis_base(spark, data_dir), Tables(spark, data_dir).is_key)


def bmis_select(spark, data_dir):
    """Chosen internal standard per compound."""
    return bmis.bmis_select(staged_normalized(spark, data_dir))


def bmis_select_pairwise(spark, data_dir):
    """Internal-standard choice tested against every standard as baseline."""
    return bmis.bmis_select_pairwise(_normalized(spark, data_dir))


def _bmis_output(spark, data_dir, qc: DataFrame | None = None):
    normalized = staged_normalized(spark, data_dir, qc)
    return bmis.bmis_output(normalized, bmis.bmis_select(normalized))


def bmis_output(spark, data_dir):
    """Sample and pooled areas normalised by each compound's chosen standard."""
    return stage(_bmis_output(spark, data_dir), "bmis_output")


def bmis_report(spark, data_dir):
    """How many compounds accepted an internal standard."""
    return bmis.bmis_report(bmis.bmis_select(_normalized(spark, data_dir)))


# --- quantification -------------------------------------------------------------

def quant_inputs(spark, data_dir, qc: DataFrame | None = None):
    """Standard-run areas of listed standards with concentrations and formulas."""
    t = Tables(spark, data_dir)
    return quant.quant_inputs(qc if qc is not None else qc_table(spark, data_dir), t.transitions, t.standards)


def response_factors(spark, data_dir):
    """Response factors from standard-in-water runs, with their spread."""
    return quant.response_factors(quant_inputs(spark, data_dir))


def rf_ratio(spark, data_dir):
    """Matrix-to-water response-factor ratio per standard."""
    return quant.rf_ratio(quant_inputs(spark, data_dir))


def _vial(spark, data_dir, qc: DataFrame, out: DataFrame):
    inputs = stage(quant_inputs(spark, data_dir, qc), "quant_inputs")
    return quant.quantify_vial(out, quant.rf_ratio(inputs), quant.response_factors(inputs))


def quantify_vial(spark, data_dir):
    """Micromoles in the vial from normalised areas and response factors."""
    qc = staged_qc(spark, data_dir)
    return _vial(spark, data_dir, qc, _bmis_output(spark, data_dir, qc))


def quantify_matched_is(spark, data_dir):
    """Vial amounts of compounds that have their own labelled standard."""
    return quant.quantify_matched_is(bmis_output(spark, data_dir), Tables(spark, data_dir).is_key)


def env_concentration(spark, data_dir):
    """Nanomoles per litre of seawater, internal-standard values preferred."""
    t = Tables(spark, data_dir)
    qc = staged_qc(spark, data_dir)
    out = stage(_bmis_output(spark, data_dir, qc), "bmis_output")
    vial = _vial(spark, data_dir, qc, out)
    matched = quant.quantify_matched_is(out, t.is_key)
    return quant.env_concentration(vial, matched, t.standards)


def cn_molecules(spark, data_dir):
    """Carbon and nitrogen amounts from each compound's formula."""
    return quant.cn_molecules(env_concentration(spark, data_dir))


def quant_summary(spark, data_dir):
    """Concentration and carbon summary per compound."""
    return quant.quant_summary(cn_molecules(spark, data_dir))


def per_sample_totals(spark, data_dir):
    """Measured carbon and nitrogen per sample id."""
    return quant.per_sample_totals(cn_molecules(spark, data_dir))


def mole_fractions(spark, data_dir):
    """Carbon and nitrogen mole fractions and C:N ratio per sample."""
    cn = stage(cn_molecules(spark, data_dir), "cn_molecules")
    return quant.mole_fractions(cn, quant.per_sample_totals(cn))


def mole_fraction_summary(spark, data_dir):
    """Concentration and carbon mole-fraction summary per compound."""
    return quant.mole_fraction_summary(mole_fractions(spark, data_dir))


def formula_elements(spark, data_dir):
    """Element counts of every standard formula."""
    return quant.formula_elements(Tables(spark, data_dir).standards)


def sink_csv(spark, data_dir, out_dir: str | None = None):
    """Write the QC'd table as CSV (header line, null as 'NA') and read it back typed."""
    qc = qc_table(spark, data_dir)
    path = (out_dir or fresh_folder(spark, "qc-csv")).rstrip("/") + "/qc_table_csv"
    sinks.write_csv(qc, path)
    return sinks.read_csv(spark, path, qc.schema)
