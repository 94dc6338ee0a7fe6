"""Amounts by measured calibration: the signal that a compound loses in the sample matrix is
measured with standards in water and in matrix, not assumed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemass.functions.stats import safe_div
from tidemass.functions.text import trim_ws
from tidemass.operators.quant import FEATURE, response_factors
from tidemass.operators.skyline import standard_type_of
from tidemass.params import QuantParams
from tidemass.session import bounded_broadcast

COMPOUND = ["precursor_ion_name", "polarity"]


def calibration_runs(inputs: DataFrame, standards: DataFrame) -> DataFrame:
    """Standard runs that count for a compound, with its listed ratio.

    ``inputs``: see :func:`tidemass.operators.quant.quant_inputs`. A run of a standard mix counts
    only for the compounds of that mix; runs without standards count for all.
    """
    listed = standards.filter("column_name = 'HILIC' and conc_um is not null").withColumn("precursor_ion_name", trim_ws("compound_name"))
    listed = listed.groupBy(*COMPOUND).agg(F.min_by(F.struct("mix", F.col("rf_ratio").alias("listed_ratio")), "compound_name").alias("s"))
    rows = inputs.filter("compound_type <> 'Internal Standard'").join(bounded_broadcast(listed.select(*COMPOUND, "s.*")), COMPOUND)
    name = F.col("replicate_name")
    return rows.filter(~name.contains("Stds") | name.contains(F.concat(F.lit("Stds"), F.col("mix"))))


def measured_ratios(runs: DataFrame) -> DataFrame:
    """(precursor_ion_name, polarity, rf_ave, rf_ratio): a compound's response in water, and what
    part of it is left in the matrix. The listed ratio stands in where the measured one is no
    positive number."""
    rows = runs.withColumn("rf", safe_div("area_with_qc", "conc_um")).withColumn("kind", standard_type_of("replicate_name"))
    mean = lambda kind: F.avg(F.when(F.col("kind") == kind, F.col("rf")))
    gain = mean("Standards_Matrix") - F.coalesce(mean("Water_Matrix"), F.lit(0.0))
    ratios = rows.groupBy(*COMPOUND).agg(safe_div(gain, mean("Standards_Water")).alias("measured"), F.first("listed_ratio").alias("listed_ratio"))
    factors = response_factors(runs).select(*COMPOUND, ((F.col("rf_min") + F.col("rf_max")) / 2).alias("rf_ave"))
    ratio = F.when(F.col("measured") > 0, F.col("measured")).otherwise(F.col("listed_ratio"))
    return ratios.join(factors, COMPOUND, "left").select(*COMPOUND, "rf_ave", ratio.alias("rf_ratio"))


def calibrated_amounts(normalized: DataFrame, ratios: DataFrame, params: QuantParams = QuantParams()) -> DataFrame:
    """Amounts in the vial and in seawater of every normalised area whose compound was calibrated."""
    by_feature = bounded_broadcast(ratios.withColumnRenamed("precursor_ion_name", "mass_feature"))
    vial = safe_div(safe_div("adjusted_area", "rf_ave"), "rf_ratio")
    litres = F.col("umol_in_vial") * 1e-6 * params.reconstitution_ul / params.filtered_l * 1000 * params.dilution
    rows = normalized.join(by_feature, FEATURE).withColumn("umol_in_vial", vial)
    return rows.select("replicate_name", *FEATURE, "rf_ave", "rf_ratio", "umol_in_vial", litres.alias("nmol_in_enviro"))
