"""Formulas from mass and isotopes, on ions made up here."""

from __future__ import annotations

from itertools import product
from math import comb

import pytest

from tidemass.operators import formulas

MASSES = {"C": 12.0, "H": 1.00782503207, "N": 14.0030740048, "O": 15.99491461956, "P": 30.97376163, "S": 31.972071}
#: Isotope label, share of the heavy atom, atoms replaced.
ISOTOPES = [("C13", 0.0107, 1), ("X2C13", 0.0107, 2), ("N15", 0.00364, 1), ("O18", 0.00205, 1), ("S34", 0.0425, 1), ("Cl37", 0.24, 1)]


@pytest.fixture(scope="module")
def elements(spark):
    return spark.createDataFrame([*MASSES.items(), ("Na", 22.98977)], "element string, mono_mass double")


@pytest.fixture(scope="module")
def abundance(spark):
    return spark.createDataFrame(ISOTOPES, "isotope string, abundance double, n_atoms int")


def spelled(counts: tuple[int, ...]) -> str:
    return "".join(f"{element}{n if n > 1 else ''}" for element, n in zip(MASSES, counts, strict=True) if n)


def test_all_formulas_of_small_masses(spark, elements):
    """Against every combination of counts that is light enough."""
    ions = {"a": 18.01, "b": 60.0211, "c": 98.9999, "d": 75.032, "none": 0.5}
    ions["exact"] = 2 * MASSES["S"]  # the only formula that hits the mass itself
    expected = set()
    for counts in product(*(range(int(100 / mass) + 1) for mass in MASSES.values())):
        mass = sum(n * m for n, m in zip(counts, MASSES.values(), strict=True))
        expected |= {(name, spelled(counts)) for name, mz in ions.items() if abs(mass - mz) <= 5 * 200 / mz * mz * 1e-6}
    given = spark.createDataFrame([*ions.items(), ("unknown", None)], "feature string, mzmed double")
    found = formulas.possible_formulas(given, elements).select("feature", formulas.written().alias("formula")).collect()
    assert len(found) == len(expected)
    assert {tuple(row) for row in found} == expected


def test_true_formula_ranks_first(spark, elements, abundance):
    """Isotope areas are made up from the true counts, with a little noise."""
    true = {"cysteine": (3, 8, 1, 2, 0, 1), "arginine": (6, 15, 4, 2, 0, 0), "bare": (5, 6, 1, 0, 0, 0)}
    ions = [(name, sum(n * m for n, m in zip(counts, MASSES.values(), strict=True)) * (1 + 1e-6)) for name, counts in true.items()]
    envelopes = []
    for name, counts in true.items():
        own = dict(zip(MASSES, counts, strict=True))
        for label, p, x in ISOTOPES:
            k = own.get(formulas.LABELLED.get(label), 0)
            if k and name != "bare":
                envelopes.append((name, label, 1e6, 1e6 * comb(k, x) * (p / (1 - p)) ** x * 1.001))
    envelopes += [("bare", "Cl37", 1e6, 1e5), ("bare", "C13", 0.0, 1e5)]
    ranked = formulas.rank_formulas(
        spark.createDataFrame(ions, "feature string, mzmed double"),
        spark.createDataFrame(envelopes, "feature string, shift_name string, mean_m_area double, mean_shift_area double"),
        abundance,
        elements,
    ).collect()
    first = {(row.feature, row.formula) for row in ranked if row.fit_rank == 1}
    assert {("cysteine", "C3H8NO2S"), ("arginine", "C6H15N4O2")} <= first
    assert {row.fit_rank for row in ranked if row.feature == "bare"} == {None}
    for row in ranked:
        if row.misfit is not None:
            assert row.fit_rank == 1 + sum(x.feature == row.feature and x.misfit < row.misfit - 1e-9 for x in ranked)


def test_no_ions_and_no_masses(spark, elements):
    none = spark.createDataFrame([], "feature string, mzmed double")
    assert formulas.possible_formulas(none, elements).count() == 0
    some = spark.createDataFrame([("a", 18.01)], "feature string, mzmed double")
    assert formulas.possible_formulas(some, elements.limit(0)).count() == 0
