"""Molecular-formula parsing as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemass.functions.text import col_, extract_or_null

# One element token: upper-case letter, optional lower-case letters, optional count.
ELEMENT_TOKEN = r"[A-Z][a-z]*[0-9]*"


def element_counts(formulas: DataFrame, formula_col: str = "formula") -> DataFrame:
    """(formula, element, n): summed counts per element; a token without digits counts 1."""
    toks = formulas.select(
        formula_col, F.explode(F.regexp_extract_all(F.col(formula_col), F.lit(ELEMENT_TOKEN), 0)).alias("tok")
    )
    digits = F.regexp_extract("tok", r"[0-9]+$", 0)
    n = F.when(digits == "", F.lit(1)).otherwise(digits.try_cast("bigint"))
    return (
        toks.select(formula_col, F.regexp_extract("tok", r"^[A-Z][a-z]*", 0).alias("element"), n.alias("n"))
        .groupBy(formula_col, "element")
        .agg(F.sum("n").cast("bigint").alias("n"))
    )


def carbon_atoms(formula) -> Column:
    """Carbon count read the way the source does: 'C' + two digits, else 'C' + one digit, else null."""
    f = col_(formula)
    two = extract_or_null(f, r"^C([0-9][0-9])", 1)
    one = extract_or_null(f, r"^C([0-9])", 1)
    return F.coalesce(two, one).cast("double")


def nitrogen_atoms(formula) -> Column:
    """Nitrogen count as the source reads it: 'N' + non-digit gives 1, else first digit after 'N'."""
    f = col_(formula)
    digit = extract_or_null(f, r"N([0-9])", 1).cast("double")
    return F.when(f.rlike(r"N[^0-9]"), F.lit(1.0)).otherwise(digit)
