"""tidemass: LC-MS metabolomics table processing on Spark.

Targeted arm: type and QC instrument exports, choose a best-matched internal
standard (B-MIS) per compound, and quantify concentrations and mole fractions.
Untargeted arm: flatten raw scans, extract ion traces, score peak shapes,
match isotope/adduct traces, fill missing peaks, group and annotate features.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions; interval joins are planned as binned equi-joins.
"""

__all__ = ["session", "params"]
