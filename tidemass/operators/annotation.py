"""What is known about features: names, formulas, classes, structures and standards' areas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Scores that a proposed class or structure must exceed.
CLASS_SCORE = 0.99
STRUCTURE_SCORE = -25.0


def _listed(name: str) -> Column:
    """The distinct texts of a group, sorted, in one text; null if there are none."""
    return F.nullif(F.array_join(F.array_sort(F.collect_set(name)), "; "), F.lit(""))


def annotate(summary: DataFrame, standards: DataFrame, formulas: DataFrame, proposals: DataFrame) -> DataFrame:
    """One row for each feature, standard and structure; features without any keep a row.

    ``proposals`` has ``feature, kind, name, score``. Rows without a score don't count.
    """
    names = standards.select("feature", "compound_name").distinct()
    mass_fits = formulas.groupBy("feature").agg(_listed("formula").alias("formulas"))
    classes = proposals.filter((F.col("kind") == "class") & (F.col("score") > CLASS_SCORE))
    classes = classes.groupBy("feature").agg(_listed("name").alias("classes"))
    structures = proposals.filter((F.col("kind") == "structure") & (F.col("score") > STRUCTURE_SCORE))
    structures = structures.select("feature", F.col("name").alias("csi_name")).distinct()
    found = summary.select("feature", "mzmed", "rtmed", "avgarea")
    for known in (names, mass_fits, classes, structures):
        found = found.join(known, "feature", "left")
    return found.select("feature", "mzmed", "rtmed", "avgarea", "compound_name", "formulas", "classes", "csi_name")


def standard_areas(peaks: DataFrame, matches: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each peak of a feature that matches a standard, and for each such standard."""
    found = peaks.join(matches.select("compound_name", "feature").distinct(), "feature").join(labels, "filename", "left")
    return found.select("compound_name", "feature", "filename", "run_type", "injection", F.col("into_area").alias("area"), "is_filled")
