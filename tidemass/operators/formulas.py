"""Elemental formulas from mass alone, ranked by the isotopes that a feature shows.

Counts of the heavier elements are laid out one element after the other, each as far as the
mass that is left allows; the count of the lightest one then follows from the rest by
division. So no formula is tried that is too heavy, and all of it stays in generated code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemass.params import AnnotateParams
from tidemass.session import bounded_broadcast

#: Elements that occur in formulas, in the order in which they are written.
ELEMENTS = ("C", "H", "N", "O", "P", "S")
#: The element whose atoms each isotope label replaces.
LABELLED = {"C13": "C", "X2C13": "C", "N15": "N", "O18": "O", "S34": "S"}
#: Misfits nearer than this are equal.
SAME_FIT = 1e-9


def mass_window(mz: Column, params: AnnotateParams = AnnotateParams()) -> tuple[Column, Column]:
    """Lowest and highest mass that fits an m/z: light ions are measured less exactly."""
    ppm = F.when(mz >= params.formula_low_mz, F.lit(params.formula_ppm)).otherwise(F.lit(params.formula_ppm * params.formula_low_mz) / mz)
    return mz * (1 - ppm * 1e-6), mz * (1 + ppm * 1e-6)


def possible_formulas(ions: DataFrame, elements: DataFrame, mz: str = "mzmed", params: AnnotateParams = AnnotateParams()) -> DataFrame:
    """``ions`` with one row for each formula that fits: a count for each of ``ELEMENTS``, and ``mass``.

    ``elements``: (element, mono_mass). Elements without a mass there don't occur in formulas.
    Ions without any formula are absent. The number of formulas grows steeply with the mass.
    """
    found = elements.filter(F.col("element").isin(*ELEMENTS) & F.col("mono_mass").isNotNull()).select("element", "mono_mass").collect()
    masses = {row.element: row.mono_mass for row in sorted(found, key=lambda row: -row.mono_mass)}
    if not masses:
        return ions.select("*", *(F.lit(0).alias(e) for e in ELEMENTS), F.lit(0.0).alias("mass")).limit(0)
    *heavier, lightest = masses
    low, high = mass_window(F.col(mz), params)
    # ions are few but work is much: each task gets its share of them
    tasks = int(ions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = ions.select("*", low.alias("_low"), high.alias("_high")).repartition(tasks).withColumn("_heavy", F.lit(0.0))
    for element in heavier:
        room = F.floor((F.col("_high") - F.col("_heavy")) / masses[element]).cast("int")
        rows = rows.filter(F.col("_heavy") <= F.col("_high")).withColumn(element, F.explode(F.sequence(F.lit(0), room)))
        rows = rows.withColumn("_heavy", F.col("_heavy") + F.col(element) * masses[element])
    # one more on either side, since sums are rounded; the exact limits follow
    least = F.greatest(F.lit(0), F.ceil((F.col("_low") - F.col("_heavy")) / masses[lightest] - SAME_FIT).cast("int"))
    most = F.floor((F.col("_high") - F.col("_heavy")) / masses[lightest] + SAME_FIT).cast("int")
    rows = rows.withColumn("_least", least).withColumn("_most", most).filter("_most >= _least")
    rows = rows.withColumn(lightest, F.explode(F.sequence("_least", "_most")))
    rows = rows.withColumns({element: F.lit(0) for element in ELEMENTS if element not in masses})
    mass = reduce(Column.__add__, (F.col(element) * masses[element] for element in ELEMENTS if element in masses))
    rows = rows.withColumn("mass", mass).filter(F.col("mass").between(F.col("_low"), F.col("_high")))
    return rows.select(*ions.columns, *ELEMENTS, "mass")


def written() -> Column:
    """The counts as a formula, like ``C5H6N``."""
    part = lambda element: F.when(F.col(element) == 1, element).when(F.col(element) > 1, F.concat(F.lit(element), F.col(element)))
    return F.concat_ws("", *map(part, ELEMENTS))


def count_of(element: str, formula: str) -> Column:
    """How often an element of ``ELEMENTS`` stands in a formula that :func:`written` wrote."""
    digits = F.regexp_extract(formula, f"{element}([0-9]*)", 1)
    return F.when(~F.col(formula).contains(element), 0).when(digits == "", 1).otherwise(digits.try_cast("int"))


def isotope_ratios(envelopes: DataFrame, iso_abundance: DataFrame) -> DataFrame:
    """(feature, isotopes): the measured ratio of each isotope to the ion itself, with what its
    expected ratio depends on. ``envelopes``: (feature, shift_name, mean_m_area, mean_shift_area)."""
    labels = F.create_map(*(F.lit(x) for pair in LABELLED.items() for x in pair))
    iso = iso_abundance.select(
        F.col("isotope").alias("shift_name"),
        labels[F.col("isotope")].alias("element"),
        F.col("n_atoms").alias("x"),
        F.pow(F.col("abundance") / (1 - F.col("abundance")), F.col("n_atoms")).alias("odds"),
    ).filter("element is not null")
    ratio = F.try_divide(F.col("mean_shift_area"), F.col("mean_m_area"))
    rows = envelopes.join(bounded_broadcast(iso), "shift_name").withColumn("ratio", ratio).filter("ratio is not null")
    return rows.groupBy("feature").agg(F.collect_list(F.struct("element", "x", "odds", "ratio")).alias("isotopes"))


def isotope_misfit(isotopes: Column) -> Column:
    """Sum of the distances between measured and expected ratios, for the counts of a row.

    Of k atoms, x are heavy ones in C(k, x) (p / (1 - p))^x times as many ions as none is.
    """
    counts = F.create_map(*(x for element in ELEMENTS for x in (F.lit(element), F.col(element))))

    def off(isotope: Column) -> Column:
        k = counts[isotope["element"]]
        ways = F.aggregate(F.sequence(F.lit(1), isotope["x"]), F.lit(1.0), lambda product, i: product * (k - i + 1) / i)
        return F.abs(isotope["ratio"] - ways * isotope["odds"])

    return F.aggregate(F.transform(isotopes, off), F.lit(0.0), lambda total, x: total + x)


def rank_formulas(features: DataFrame, envelopes: DataFrame, iso_abundance: DataFrame, elements: DataFrame, params: AnnotateParams = AnnotateParams()) -> DataFrame:
    """Every formula that the mass of a feature allows, and how well it explains the feature's isotopes.

    ``features``: (feature, mzmed). ``fit_rank`` is 1 for the formulas with the smallest misfit;
    both are null for features that show no isotopes.
    """
    ions = features.select("feature", "mzmed").join(isotope_ratios(envelopes, iso_abundance), "feature", "left")
    misfit = F.when(F.col("isotopes").isNotNull(), isotope_misfit(F.col("isotopes")))
    fitting = possible_formulas(ions, elements, params=params).select("feature", written().alias("formula"), "mzmed", "mass", misfit.alias("misfit"))
    better = F.expr(f"count(misfit) over (partition by feature order by misfit range between unbounded preceding and {SAME_FIT:.0e}D preceding)")
    return fitting.withColumn("fit_rank", F.when(F.col("misfit").isNotNull(), better + 1))
