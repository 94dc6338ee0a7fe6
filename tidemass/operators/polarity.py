"""One polarity for each compound, so that nothing counts it twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemass.functions.stats import safe_div
from tidemass.session import bounded_broadcast


def polarity_spreads(qc: DataFrame, duplicates: DataFrame) -> DataFrame:
    """(precursor_ion_name, polarity, mean_area, sd_area, spread) of compounds measured in both polarities."""
    area = F.col("area_with_qc")
    stats = qc.join(bounded_broadcast(duplicates), "precursor_ion_name", "left_semi").groupBy("precursor_ion_name", "polarity")
    stats = stats.agg(F.avg(area).alias("mean_area"), F.when(F.count(area) > 1, F.stddev_samp(area)).alias("sd_area"))
    return stats.withColumn("spread", safe_div("sd_area", "mean_area"))


def poorer_polarities(spreads: DataFrame, is_key: DataFrame) -> DataFrame:
    """(precursor_ion_name, polarity) to leave out: those whose areas are spread more widely.

    Of equal ones, or without any spread, 'pos' stays. Internal standards keep both, as each
    normalises the compounds of its own polarity.
    """
    standards = is_key.select(F.col("internal_standard").alias("precursor_ion_name"))
    order = F.struct(F.col("spread").isNull(), "spread", F.col("polarity") != "pos", "polarity")
    rows = spreads.join(bounded_broadcast(standards), "precursor_ion_name", "left_anti")
    best = rows.groupBy("precursor_ion_name").agg(F.min_by("polarity", order).alias("best"))
    return rows.join(best, "precursor_ion_name").filter("polarity <> best").select("precursor_ion_name", "polarity")


def single_polarity(qc: DataFrame, poorer: DataFrame) -> DataFrame:
    """``qc`` without the compounds and polarities in ``poorer``."""
    return qc.join(bounded_broadcast(poorer), ["precursor_ion_name", "polarity"], "left_anti").select(*qc.columns)
