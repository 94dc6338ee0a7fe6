"""Formulas told apart by fragments, on spectra made up here."""

from __future__ import annotations

import re

import pytest

from tidemass.operators import formulas, fragment_trees

MASSES = {"C": 12.0, "H": 1.00782503207, "N": 14.0030740048, "O": 15.99491461956, "P": 30.97376163, "S": 31.972071}
ELECTRON = 0.00054858
#: Ion and fragments of each feature; the fragments arise by losing small molecules.
BROKEN = {
    "arginine": ["C6H15N4O2", "C6H12N3O2", "C5H13N4", "C5H10N3", "C5H10NO2", "C4H8N", "CH6N3"],
    "methionine": ["C5H12NO2S", "C5H9O2S", "C4H10NS", "C4H7S", "C4H8NO2", "C3H5S", "C2H6NO2"],
    "adenosine": ["C10H14N5O4", "C5H6N5", "C5H3N4", "C5H9O4", "C4H4N3"],
}


def mz(formula: str) -> float:
    return sum(MASSES[element] * int(n or 1) for element, n in re.findall(r"([A-Z])(\d*)", formula)) - ELECTRON


@pytest.fixture(scope="module")
def elements(spark):
    return spark.createDataFrame([*MASSES.items()], "element string, mono_mass double")


@pytest.fixture(scope="module")
def peaks(spark):
    rows = [(name, file, mz(ion), 50.0, 70.0) for name, (ion, *_) in BROKEN.items() for file in ("a", "b")]
    return spark.createDataFrame([*rows, ("unbroken", "a", 90.055, 50.0, 70.0)], "feature string, filename string, mz double, rtmin double, rtmax double")


@pytest.fixture(scope="module")
def points(spark):
    """Twelve spectra of each ion, each with noise of its own, and one at another time."""
    rows = []
    for k, (ion, *parts) in enumerate(BROKEN.values()):
        for scan in range(12):
            number, file = 100 * k + scan, "ab"[scan % 2]
            found = [(mz(part) * (1 + (scan % 3 - 1) * 1e-6), 1e4 / (i + 1)) for i, part in enumerate(parts)]
            found += [(51.3 + 2.71 * scan + k, 3e3), (mz(ion), 1e6)]
            rows += [(file, number, 55.0 + scan, mz(ion), x, y) for x, y in found]
        rows.append(("a", 100 * k + 99, 300.0, mz(ion), 77.7, 1e9))
    return spark.createDataFrame(rows, "filename string, scan_num long, rt double, precursor_mz double, mz double, intensity double")


def test_fragments_recur_and_noise_does_not(peaks, points):
    found = fragment_trees.recurring_fragments(peaks, points).collect()
    for name, (_, *parts) in BROKEN.items():
        own = sorted((row.fragment_mz, row.weight) for row in found if row.feature == name)
        assert [x for x, _ in own] == pytest.approx(sorted(map(mz, parts)), rel=1e-6)
        total = sum(1e4 / (i + 1) for i in range(len(parts)))
        assert sum(weight for _, weight in own) == pytest.approx(total / (total + 3e3))
    assert {row.n_spectra for row in found} == {12}
    assert {row.feature for row in found} == set(BROKEN)


def test_few_spectra(peaks, points):
    """Two spectra still tell noise by its standing in one only; a single one can't."""
    two = fragment_trees.recurring_fragments(peaks, points.filter("scan_num in (0, 1)"))
    one = fragment_trees.recurring_fragments(peaks, points.filter("scan_num = 0"))
    parts = len(BROKEN["arginine"]) - 1
    assert (two.count(), one.count()) == (parts, parts + 1)


def test_true_formula_explains_most(spark, peaks, points, elements):
    ions = peaks.filter("filename = 'a'").selectExpr("feature", "mz mzmed")
    tried = formulas.possible_formulas(ions, elements).select("feature", formulas.written().alias("formula"), "mzmed")
    found = fragment_trees.recurring_fragments(peaks, points)
    rows = fragment_trees.rank_by_fragments(tried, found, elements).collect()
    assert len(rows) == tried.count()
    for name, (ion, *parts) in BROKEN.items():
        ranked = {row.formula: row for row in rows if row.feature == name}
        assert len(ranked) > 3
        assert [formula for formula, row in ranked.items() if row.fragment_rank == 1] == [ion]
        assert sorted(ranked[ion].fragments) == sorted(parts)
        assert ranked[ion].n_explained == ranked[ion].n_fragments == len(parts)
        for row in ranked.values():
            assert 0 <= row.explained <= 1
            assert row.fragment_rank == 1 + sum(x.explained > row.explained + 1e-9 for x in ranked.values())
    unbroken = [row for row in rows if row.feature == "unbroken"]
    assert unbroken and all(row.fragment_rank is None and row.fragments is None and row.explained is None for row in unbroken)


def test_fragments_without_any_formula(spark, elements):
    tried = spark.createDataFrame([("a", "C2H8NO"), ("b", "CH4O")], "feature string, formula string")
    found = spark.createDataFrame([("a", 3, 40.5, 0.5), ("c", 1, 30.0, 1.0)], "feature string, n_spectra long, fragment_mz double, weight double")
    rows = {row.feature: row for row in fragment_trees.rank_by_fragments(tried, found, elements).collect()}
    assert set(rows) == {"a", "b"}
    assert (rows["a"].n_fragments, rows["a"].n_explained, rows["a"].explained, rows["a"].fragment_rank) == (1, 0, 0.0, 1)
    assert rows["b"].n_fragments is None
    assert fragment_trees.rank_by_fragments(tried.limit(0), found.limit(0), elements).count() == 0


def test_counts_are_read_back(spark):
    rows = spark.createDataFrame([("C10H14N5O4",), ("CH4S",), ("",)], "formula string")
    counts = rows.select(*(formulas.count_of(element, "formula") for element in formulas.ELEMENTS)).collect()
    assert [tuple(row) for row in counts] == [(10, 14, 5, 4, 0, 0), (1, 4, 0, 0, 0, 1), (0, 0, 0, 0, 0, 0)]
