"""Quantification: response factors, vial and seawater concentrations, carbon and
nitrogen amounts, and mole fractions.

All joins here are on compound keys (small dimension: standards, response
factors) or on sample ids; the per-replicate tables are never joined to
themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemass.functions.formula import carbon_atoms, element_counts, nitrogen_atoms
from tidemass.functions.stats import null_if_any_null_max, null_if_any_null_min, safe_div
from tidemass.functions.text import part, trim_ws
from tidemass.operators.bmis import quan_fragments
from tidemass.operators.sessions import exact_medians
from tidemass.operators.skyline import standard_type_of
from tidemass.params import QuantParams
from tidemass.session import bounded_broadcast, stage

FEATURE = ["mass_feature", "polarity"]


def clean_standards(standards: DataFrame, column_name: str | None = "HILIC") -> DataFrame:
    """Standards with trimmed names, one row per (trimmed name, polarity)."""
    s = standards
    if column_name is not None:
        s = s.filter(F.col("column_name") == column_name)
    s = s.withColumn("precursor_ion_name", trim_ws("compound_name"))
    cols = ["compound_type", "conc_um", "formula", "mz", "date_added", "compound_name"]
    return (
        s.groupBy("precursor_ion_name", "polarity")
        .agg(F.min_by(F.struct(*cols), F.col("compound_name")).alias("s"))
        .select("precursor_ion_name", "polarity", "s.*")
    )


def quant_inputs(qc: DataFrame, transitions: DataFrame, standards: DataFrame) -> DataFrame:
    """QC'd standard-run areas of listed HILIC standards with concentration and formula."""
    stds = clean_standards(standards.filter(F.col("conc_um").isNotNull()))
    meas = qc.filter(F.col("replicate_name").contains("Std")).join(
        bounded_broadcast(quan_fragments(transitions)), ["precursor_ion_name", "product_mz"], "left_semi"
    )
    return meas.join(bounded_broadcast(stds), ["precursor_ion_name", "polarity"]).select(
        "replicate_name", "precursor_ion_name", "polarity", "compound_type", "area_with_qc", "conc_um", "formula"
    )


def _rf_rows(inputs: DataFrame) -> DataFrame:
    return inputs.filter(F.col("compound_type") != "Internal Standard").withColumn(
        "rf", safe_div("area_with_qc", "conc_um")
    )


def response_factors(inputs: DataFrame) -> DataFrame:
    """Response-factor range from standards-in-water runs, null-propagating."""
    rows = _rf_rows(inputs).filter(standard_type_of("replicate_name") == "Standards_Water")
    agg = rows.groupBy("precursor_ion_name", "polarity").agg(
        F.count(F.lit(1)).alias("n_runs"),
        null_if_any_null_max("rf").alias("rf_max"),
        null_if_any_null_min("rf").alias("rf_min"),
    )
    return agg.withColumn("rf_diff", safe_div("rf_max", "rf_min"))


def rf_ratio(inputs: DataFrame) -> DataFrame:
    """Matrix-to-water ratio (fixed 1.0) and whether some standard type lacks a mean."""
    rows = _rf_rows(inputs).withColumn(
        "standard_type", standard_type_of(F.expr("substring(replicate_name, 1, greatest(length(replicate_name) - 2, 0))"))
    )
    means = rows.groupBy("precursor_ion_name", "polarity", "standard_type").agg(F.avg("rf").alias("rf_mean"))
    return means.groupBy("precursor_ion_name", "polarity").agg(
        F.lit(1.0).alias("rf_ratio"), F.max(F.col("rf_mean").isNull()).alias("missing_mean")
    )


def quantify_vial(bmis_out: DataFrame, ratios: DataFrame, factors: DataFrame) -> DataFrame:
    """Micromoles in the vial from normalised areas and response factors."""
    r = ratios.select(F.col("precursor_ion_name").alias("mass_feature"), "polarity", "rf_ratio")
    f = factors.select(F.col("precursor_ion_name").alias("mass_feature"), "polarity", "rf_min", "rf_max")
    rows = bmis_out.join(bounded_broadcast(r), FEATURE).join(bounded_broadcast(f), FEATURE, "left")
    rf_ave = (F.col("rf_min") + F.col("rf_max")) / 2
    a = F.col("adjusted_area")
    return rows.select(
        "replicate_name",
        "mass_feature",
        "polarity",
        "samp_id",
        "adjusted_area",
        rf_ave.alias("rf_ave"),
        safe_div(safe_div(a, rf_ave), "rf_ratio").alias("umol_in_vial_ave"),
        safe_div(safe_div(a, "rf_min"), "rf_ratio").alias("umol_in_vial_max"),
        safe_div(safe_div(a, "rf_max"), "rf_ratio").alias("umol_in_vial_min"),
    )


def native_name(is_name) -> F.Column:
    """'DL-Abc, D3' -> 'Abc': second '-' part of the text before the first ','."""
    before = F.get(F.split(is_name, ","), F.lit(0))
    return part(before, "-", 2)


def quantify_matched_is(bmis_out: DataFrame, is_key: DataFrame, params: QuantParams = QuantParams()) -> DataFrame:
    """Vial amount for compounds with their own labelled standard (the source's placeholder value)."""
    stds = (
        is_key.filter(F.col("concentration_nm").isNotNull())
        .select(F.col("internal_standard").alias("mass_feature"), native_name(F.col("internal_standard")).alias("native"))
        .filter(F.col("native").isNotNull())
    )
    rows = bmis_out.filter(~F.col("replicate_name").contains("Std")).join(bounded_broadcast(stds), "mass_feature")
    return rows.select(
        "replicate_name",
        F.col("native").alias("precursor_ion_name"),
        "polarity",
        F.lit(params.matched_is_placeholder).alias("umol_in_vial_is"),
    ).distinct()


def env_concentration(vial: DataFrame, matched: DataFrame, standards: DataFrame, params: QuantParams = QuantParams()) -> DataFrame:
    """Nanomoles per litre of seawater; internal-standard values win where present."""
    m = matched.select("replicate_name", F.col("precursor_ion_name").alias("mass_feature"), "polarity", "umol_in_vial_is")
    formulas = clean_standards(standards, column_name=None).select(
        F.col("precursor_ion_name").alias("mass_feature"), "polarity", "formula"
    )
    rows = vial.join(m, ["replicate_name", *FEATURE], "left").join(bounded_broadcast(formulas), FEATURE, "left")
    has_is = F.col("umol_in_vial_is").isNotNull()
    ave = F.when(has_is, F.col("umol_in_vial_is")).otherwise(F.col("umol_in_vial_ave"))
    nmol = (
        F.col("umol_in_vial_ave") * F.lit(1e-6) * F.lit(params.reconstitution_ul) / F.lit(params.filtered_l)
        * F.lit(1000.0) * F.lit(params.dilution)
    )
    return (
        rows.withColumn("umol_in_vial_ave", ave)
        .withColumn("umol_in_vial_max", F.when(~has_is, F.col("umol_in_vial_max")))
        .withColumn("umol_in_vial_min", F.when(~has_is, F.col("umol_in_vial_min")))
        .withColumn("nmol_in_enviro_ave", nmol)
        .select(
            "replicate_name", "mass_feature", "polarity", "samp_id",
            "umol_in_vial_ave", "umol_in_vial_max", "umol_in_vial_min", "nmol_in_enviro_ave", "formula",
        )
    )


def cn_molecules(env: DataFrame) -> DataFrame:
    """Carbon and nitrogen amounts from the formula (the source's parsing rules)."""
    return env.select(
        "replicate_name", "mass_feature", "polarity", "samp_id", "nmol_in_enviro_ave",
        carbon_atoms("formula").alias("c_atoms"),
        nitrogen_atoms("formula").alias("n_atoms"),
    ).withColumn("nmol_c_ave", F.col("nmol_in_enviro_ave") * F.col("c_atoms")).withColumn(
        "nmol_n_ave", F.col("nmol_in_enviro_ave") * F.col("n_atoms")
    )


def _summary(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    df = stage(df, "summarised")  # read by both the medians and the bounds
    bounds = [f(src).alias(f"{name}_{end}") for src, name in cols.items() for f, end in ((F.min, "min"), (F.max, "max"))]
    medians = exact_medians(df, FEATURE, {src: f"{name}_med" for src, name in cols.items()})
    order = [f"{name}_{part}" for name in cols.values() for part in ("med", "min", "max")]
    return df.groupBy(*FEATURE).agg(*bounds).join(medians, FEATURE, "left").select(*FEATURE, *order)


def quant_summary(cn: DataFrame) -> DataFrame:
    return _summary(cn, {"nmol_in_enviro_ave": "nmol_enviro", "nmol_c_ave": "nmol_c"})


def per_sample_totals(cn: DataFrame) -> DataFrame:
    return cn.groupBy("samp_id").agg(
        F.coalesce(F.sum("nmol_c_ave"), F.lit(0.0)).alias("total_c_nm"),
        F.coalesce(F.sum("nmol_n_ave"), F.lit(0.0)).alias("total_n_nm"),
    )


def mole_fractions(cn: DataFrame, totals: DataFrame) -> DataFrame:
    t = totals.withColumnRenamed("samp_id", "t_samp_id")
    rows = cn.join(t, cn["samp_id"].eqNullSafe(t["t_samp_id"]), "left")
    return rows.select(
        "replicate_name", "mass_feature", "polarity", "samp_id", "nmol_in_enviro_ave", "nmol_c_ave", "nmol_n_ave",
        safe_div("total_c_nm", "total_n_nm").alias("ratio_cn"),
        safe_div("nmol_c_ave", "total_c_nm").alias("mol_fraction_c"),
        safe_div("nmol_n_ave", "total_n_nm").alias("mol_fraction_n"),
    )


def mole_fraction_summary(fractions: DataFrame) -> DataFrame:
    return _summary(
        fractions,
        {"nmol_in_enviro_ave": "nmol_enviro", "nmol_c_ave": "nmol_c", "mol_fraction_c": "mol_c_fraction"},
    )


def formula_elements(standards: DataFrame) -> DataFrame:
    formulas = standards.select("formula").filter(F.col("formula").isNotNull()).distinct()
    return element_counts(formulas)
