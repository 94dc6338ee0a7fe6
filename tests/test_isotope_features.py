"""Isotope and adduct features, their areas and atom counts, on matches made up here."""

from __future__ import annotations

from math import comb

import numpy as np
import pytest

from tidemass.operators import features, fill
from tidemass.params import FillParams

MATCHES = "peak_id long, shift_name string, match double, m_area double, area double"
#: Areas of an ion in six files, and small errors of its isotope's areas.
AREAS = np.array([1e5, 2e5, 4e5, 5e5, 8e5, 9e5])
ERRORS = np.array([1.01, 0.99, 1.0, 1.02, 0.99, 1.0])


@pytest.fixture(scope="module")
def peaks(spark):
    """Feature a has peaks 0 to 5, b 10 to 15, c 20 to 25; peak 30 belongs to none."""
    rows = [(10 * k + i, feature) for k, feature in enumerate("abc") for i in range(6)]
    return spark.createDataFrame([*rows, (30, None)], "peak_id long, feature string")


def matches(spark, *groups):
    """Rows for (first peak, shift, matches, areas of the shifted ion)."""
    rows = [(first + i, shift, float(match[i]), float(AREAS[i]), float(area[i])) for first, shift, match, area in groups for i in range(len(area))]
    return spark.createDataFrame([*rows, (30, "C13", 1.0, 1.0, 1.0)], MATCHES)


GOOD, FAIR, POOR = [0.9, 0.8, 0.7, 0.95, 0.9, 0.1], [0.75] * 6, [0.2] * 6
STEADY, ROUGH = 0.1 * AREAS * ERRORS, AREAS[[1, 0, 2, 3, 5, 4]]


def test_features_that_follow_another_ion_are_flagged(spark, peaks):
    given = matches(spark, (0, "Na", GOOD, STEADY), (0, "C13", GOOD, 3 * AREAS), (0, "K", POOR, AREAS), (10, "C13", FAIR, AREAS), (20, "C13", GOOD, ROUGH))
    found = features.flag_addiso(given, peaks).collect()
    assert [(row.feature, row.shift_name) for row in found] == [("a", "C13")]  # the closest of two
    assert found[0].med_match == pytest.approx(np.median(GOOD))
    assert found[0].area_cor == pytest.approx(1.0)
    tied = features.flag_addiso(matches(spark, (0, "Na", GOOD, STEADY), (0, "H", GOOD, STEADY)), peaks).collect()
    assert [(row.feature, row.shift_name) for row in tied] == [("a", "H")]


def test_envelopes_hold_clearly_present_isotopes(spark, peaks):
    given = matches(spark, (0, "C13", GOOD, STEADY), (0, "Na", POOR, STEADY), (10, "C13", FAIR, ROUGH), (20, "C13", GOOD, AREAS[::-1]), (20, "Na", GOOD, [5.0]))
    found = {(row.feature, row.shift_name): row for row in features.feature_envelopes(given, peaks).collect()}
    expected = {("a", "C13"): STEADY, ("b", "C13"): ROUGH}
    assert np.corrcoef(AREAS, ROUGH)[0, 1] > 0.9
    assert set(found) == set(expected)
    for key, areas in expected.items():
        row = found[key]
        assert row.area_cor == pytest.approx(np.corrcoef(AREAS, areas)[0, 1])
        assert (row.mean_m_area, row.mean_shift_area) == pytest.approx((AREAS.mean(), areas.mean()))


def test_atoms_are_counted_from_isotope_areas(spark, peaks):
    abundance = [("C13", 0.0107, 1), ("X2C13", 0.0107, 2), ("S34", 0.0425, 1)]
    ratio = lambda p, x, k: comb(k, x) * (p / (1 - p)) ** x
    given = matches(
        spark,
        (0, "C13", GOOD, ratio(0.0107, 1, 6) * AREAS * ERRORS),
        (0, "X2C13", GOOD, ratio(0.0107, 2, 6) * AREAS * ERRORS),
        (10, "C13", GOOD, ratio(0.0107, 1, 3) * AREAS[:4] * ERRORS[:4]),  # too few files
        (10, "S34", GOOD, [0.0, 0.0, 3.0]),  # areas of nothing don't count
        (20, "C13", GOOD, 0.05 * ROUGH),  # no line
        (20, "S34", GOOD, 1e-5 * AREAS * ERRORS),
    )
    names = spark.createDataFrame([(x,) for x in "abcd"], "feature string")
    iso = spark.createDataFrame(abundance, "isotope string, abundance double, n_atoms int")
    found = {(row.feature, row.isotope): row for row in features.isotope_counts(given, peaks, names, iso).collect()}
    assert len(found) == 4 * 3
    atoms = {key: row.atoms for key, row in found.items() if row.atoms is not None}
    assert atoms == {("a", "C13"): 6, ("a", "X2C13"): 6, ("c", "S34"): 0}
    assert [found[key].n for key in (("a", "C13"), ("b", "C13"), ("b", "S34"), ("d", "C13"))] == [6, 4, 1, 0]
    assert found["b", "S34"].slope is None and found["d", "C13"].r2 is None
    slope = np.polyfit(AREAS, 0.05 * ROUGH, 1)[0]
    assert found["c", "C13"].slope == pytest.approx(slope)


def test_fill_windows_grow_as_asked(spark):
    rows = [("a", 100.0, 100.2, 50.0, 60.0), ("a", 100.0, 100.4, 52.0, 62.0), ("b", 200.0, 200.0, 10.0, 10.0)]
    peaks = spark.createDataFrame(rows, "feature string, mzmin double, mzmax double, rtmin double, rtmax double")

    def boxes(**options):
        found = fill.fill_windows(peaks, FillParams(ppm=10, **options)).orderBy("feature")
        return [tuple(row)[1:] for row in found.select("feature", "mzmin", "mzmax", "rtmin", "rtmax").collect()]

    narrow = 200.0 * 5e-6
    assert boxes() == [pytest.approx((100.0, 100.3, 51.0, 61.0)), pytest.approx((200 - narrow, 200 + narrow, 10.0, 10.0))]
    assert boxes(expand_rt=1.0, margin_rt=2.0)[0] == pytest.approx((100.0, 100.3, 44.0, 68.0))
    assert boxes(expand_mz=0.5, margin_mz=0.01) == [
        pytest.approx((99.915, 100.385, 51.0, 61.0)),
        pytest.approx((200 - 1.5 * narrow - 0.01, 200 + 1.5 * narrow + 0.01, 10.0, 10.0)),
    ]
