"""Peaks found by a matched filter, on ion signals made up here."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tidemass.operators.matched_filter import FilterParams, matched_filter_peaks
from tidemass.operators.wavelets import scan_widths

#: m/z, top, height and width (standard deviation) in seconds. The second and third have one mass; the
#: fourth lies on the border of two slices, and the last is too faint for its background.
IONS = [(200.13, 100.0, 1e6, 8.0), (310.22, 300.0, 4e5, 8.0), (310.22, 350.0, 2e5, 8.0), (420.3, 500.0, 5e4, 10.0), (505.44, 640.0, 2e3, 9.0)]


@pytest.fixture(scope="module")
def points(spark):
    """One file; masses are off by up to 0.02, and the last ion's slice has a steady background."""
    rng = np.random.default_rng(5)
    rows = []
    for scan, rt in enumerate(np.arange(30.0, 760.0, 2.5)):
        for mz, top, height, width in IONS:
            signal = height * np.exp(-0.5 * ((rt - top) / width) ** 2)
            if signal > 1:
                rows.append((scan, rt, mz + rng.uniform(-0.02, 0.02), signal))
        rows.append((scan, rt, 505.44, 5e3 * rng.uniform(0.8, 1.2)))
        rows += [(scan, rt, mz, rng.exponential(300)) for mz in rng.uniform(100, 600, 3)]
    frame = pd.DataFrame(rows, columns=["scan_num", "rt", "mz", "intensity"]).assign(filename="a")
    return spark.createDataFrame(frame).repartition(4).cache()


def test_areas_of_bell_curves(points):
    found = matched_filter_peaks(points, scan_widths(points)).orderBy("rt").collect()
    expected = IONS[:-1]
    assert len(found) == len(expected)
    for peak, (mz, top, height, width) in zip(found, expected, strict=True):
        assert peak.mz == pytest.approx(mz, abs=0.01)
        assert peak.rt == pytest.approx(top, abs=2.5)
        assert peak.into_area == pytest.approx(height * width * np.sqrt(2 * np.pi), rel=0.04)
        assert peak.maxo == pytest.approx(height, rel=0.05)
        assert peak.rtmin < peak.rt < peak.rtmax and peak.mzmin <= peak.mz <= peak.mzmax


def test_limits_and_odd_files(spark, points):
    scans = scan_widths(points)
    assert matched_filter_peaks(points, scans, FilterParams(min_sn=1e9)).count() == 0
    assert matched_filter_peaks(points.limit(0), scans).count() == 0
    single = spark.createDataFrame([("b", 1, 10.0, 100.0, 1e6), ("b", 1, 10.0, 300.0, 0.0)], "filename string, scan_num int, rt double, mz double, intensity double")
    assert matched_filter_peaks(single, scan_widths(single)).count() == 0  # one scan makes no peak
