"""Targeted peaks against all quality thresholds, and amounts by matched standards."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemass.operators.skyline import rt_reference
from tidemass.params import QuantParams
from tidemass.session import bounded_broadcast


@dataclass(frozen=True)
class Thresholds:
    height_max: float = 1e8
    height_min: float = 1000.0
    area_max: float = 1e8
    area_min: float = 1000.0
    rt_flex: float = 0.4  # minutes
    blank_share: float = 0.3
    signal_to_noise: float = 4.0
    ratio_flex: float = 0.3
    mass_error_ppm: float = 7.0
    fragment_share: float = 0.05


def with_thresholds(qc: DataFrame, limits: Thresholds = Thresholds()) -> DataFrame:
    """``qc`` below one row for each threshold, with ``description, value, processed_on``.

    The label of the third row says maximum, as in the sheets that laboratories exchange;
    its value is the minimum area.
    """
    rows = [
        ("Maximum height for a real peak", limits.height_max),
        ("Minimum height for a real peak", limits.height_min),
        ("Maximum area for a real peak", limits.area_min),
        ("RT flexibility", limits.rt_flex),
        ("Blank can be this fraction of a sample", limits.blank_share),
        ("S/N ratio", limits.signal_to_noise),
        ("Ion ratio flexibility", limits.ratio_flex),
    ]
    head = qc.sparkSession.createDataFrame(rows, "description string, value double").coalesce(1)
    head = head.withColumn("processed_on", F.current_timestamp())
    return head.unionByName(qc, allowMissingColumns=True).select("description", "value", "processed_on", *qc.columns)


def _fragments(transitions: DataFrame, trace: str) -> DataFrame:
    """Names and masses of the fragments marked 'yes' in ``trace``."""
    marked = transitions.filter(F.col(trace) == "yes")
    return bounded_broadcast(marked.select(F.col("compound_name").alias("precursor_ion_name"), F.col("daughter_mz").alias("product_mz")).distinct())


def _of_type(kind: str) -> Column:
    return F.lower("replicate_name").contains(kind)


def all_flags(typed: DataFrame, transitions: DataFrame, limits: Thresholds = Thresholds()) -> DataFrame:
    """Flags of every quantitative fragment in sample and pooled runs.

    A flag is null if a value that it needs is missing or a divisor is 0.
    """
    fragment = ["precursor_ion_name", "product_mz", "polarity"]
    run = ["replicate_name", "precursor_ion_name", "polarity"]
    second = typed.join(_fragments(transitions, "second_trace"), fragment[:2], "left_semi")
    second = second.groupBy(*run).agg(F.min_by("area", "product_mz").alias("second_area"))
    rows = typed.join(_fragments(transitions, "quan_trace"), fragment[:2], "left_semi").join(second, run, "left")
    rows = rows.withColumn("ratio", F.try_divide("area", "second_area"))

    # one row for each fragment and polarity: as many as the method lists, however many runs there are
    blank, standard = F.when(_of_type("blk"), F.col("area")), F.when(_of_type("std"), F.col("ratio"))
    known = rows.groupBy(*fragment).agg(F.max(blank).alias("blank"), F.min(standard).alias("ratio_min"), F.max(standard).alias("ratio_max"))
    rows = rows.filter(_of_type("smp") | _of_type("poo")).join(bounded_broadcast(known), fragment, "left")
    rows = rows.join(bounded_broadcast(rt_reference(typed)), "precursor_ion_name", "left")

    outside = lambda value, low, high: (value < low) | (value > high)
    col = F.col
    return rows.select(
        "replicate_name",
        *fragment,
        "area",
        outside(col("retention_time"), col("rt_min") - limits.rt_flex, col("rt_max") + limits.rt_flex).alias("rt_flag"),
        (col("blank") > limits.blank_share * col("area")).alias("blank_flag"),
        outside(col("height"), limits.height_min, limits.height_max).alias("height_flag"),
        outside(col("area"), limits.area_min, limits.area_max).alias("area_flag"),
        (F.try_divide("area", "background") < limits.signal_to_noise).alias("sn_flag"),
        (F.abs("mass_error_ppm") > limits.mass_error_ppm).alias("ppm_flag"),
        (col("second_area") <= limits.fragment_share * col("area")).alias("fragment_flag"),
        outside(col("ratio"), col("ratio_min") - limits.ratio_flex, col("ratio_max") + limits.ratio_flex).alias("ratio_flag"),
    )


def amounts_by_standard(qc: DataFrame, transitions: DataFrame, is_key: DataFrame, params: QuantParams = QuantParams()) -> DataFrame:
    """Amounts from the ratio of a compound's area to that of its own labelled standard.

    One row for each pair, run and polarity in which both were measured. Amounts are null if
    an area is, or if the standard's is 0.
    """
    run = ["replicate_name", "polarity"]
    areas = qc.filter(~F.col("replicate_name").contains("Std")).join(_fragments(transitions, "quan_trace"), ["precursor_ion_name", "product_mz"], "left_semi")
    areas = areas.groupBy(*run, "precursor_ion_name").agg(F.min_by("area_with_qc", "product_mz").alias("area"))
    pairs = is_key.filter("matched_compound is not null and concentration_nm is not null")
    pairs = bounded_broadcast(pairs.select("internal_standard", "matched_compound", "concentration_nm").distinct())
    native = areas.withColumnsRenamed({"precursor_ion_name": "matched_compound", "area": "native_area"}).join(pairs, "matched_compound")
    standard = areas.withColumnsRenamed({"precursor_ion_name": "internal_standard", "area": "standard_area"})
    vial = F.try_divide("native_area", "standard_area") * F.col("concentration_nm") / 1000
    both = native.join(standard, [*run, "internal_standard"]).withColumn("umol_in_vial_is", vial)
    litres = F.col("umol_in_vial_is") * 1e-6 * params.reconstitution_ul / params.filtered_l * 1000 * params.dilution
    return both.select(
        "replicate_name", F.col("matched_compound").alias("precursor_ion_name"), "internal_standard", "polarity",
        "native_area", "standard_area", "umol_in_vial_is", litres.alias("nmol_in_enviro"),
    )  # fmt: off
