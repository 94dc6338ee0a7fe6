"""Peaks, time scales and features on ion signals that are made up here."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tidemass.operators import feature_table
from tidemass.operators.density import cuts, density_features
from tidemass.operators.warping import WarpParams, best_path, warp
from tidemass.operators.wavelets import apexes, scan_widths, wavelet_peaks

#: m/z, top, height and width (standard deviation) in seconds of every ion. The second and third
#: have one mass and overlap; the fourth is too short to be a peak.
IONS = [(200.1, 100.0, 1e6, 8.0), (310.2, 300.0, 4e5, 8.0), (310.2, 336.0, 2e5, 8.0), (150.05, 420.0, 1.2e4, 2.0), (420.3, 500.0, 5e4, 10.0), (505.4, 640.0, 3e6, 9.0)]
FILES = ["a", "b", "c", "late"]


def bell(x: np.ndarray, top: float, width: float) -> np.ndarray:
    return np.exp(-0.5 * ((x - top) / width) ** 2)


@pytest.fixture(scope="module")
def points(spark):
    """Four files with the same ions; one runs 20 seconds behind. File c lacks the weakest ion's strong points."""
    rng = np.random.default_rng(1)
    rows = []
    for name in FILES:
        times = np.arange(30.0, 760.0, 2.5) + rng.uniform(-0.2, 0.2, 292)
        for scan, rt in enumerate(times):
            for mz, top, height, width in IONS:
                height = 5e3 if (name, mz) == ("c", 420.3) else height
                signal = height * float(bell(np.array(rt), top + 20 * (name == "late"), width)) * rng.uniform(0.95, 1.05)
                if signal > 100:
                    rows.append((name, scan, rt, mz * (1 + rng.normal(0, 1e-6)), signal))
            rows += [(name, scan, rt, float(mz), float(rng.exponential(300))) for mz in rng.uniform(100, 600, 3)]
    frame = pd.DataFrame(rows, columns=["filename", "scan_num", "rt", "mz", "intensity"])
    frame["idx"] = frame.groupby(["filename", "scan_num"]).cumcount()
    return spark.createDataFrame(frame).repartition(4).cache()


@pytest.fixture(scope="module")
def scans(points):
    return scan_widths(points).cache()


@pytest.fixture(scope="module")
def peaks(spark, points, scans):
    found = wavelet_peaks(points, scans).toPandas().sort_values(["filename", "mz", "rt"], ignore_index=True)
    return spark.createDataFrame(found.assign(peak_id=range(len(found)))).cache()


def test_two_tops_are_two_peaks_if_the_signal_drops_between_them():
    x = np.arange(60.0)
    noise = np.random.default_rng(3).uniform(0.97, 1.03, 60)
    assert len(apexes((bell(x, 20, 4) + 0.6 * bell(x, 36, 4)) * noise)) == 2
    assert len(apexes((bell(x, 20, 4) + 0.9 * bell(x, 28, 4)) * noise)) == 1
    assert apexes(np.zeros(5)) == []


def test_all_peaks_with_their_areas(peaks):
    found = peaks.toPandas()
    for name in FILES:
        own = found[found.filename == name]
        expected = [ion for ion in IONS if ion[0] != 150.05 and (name, ion[0]) != ("c", 420.3)]
        assert len(own) == len(expected)
        for mz, top, height, width in expected:
            near = own[(abs(own.mz / mz - 1) < 5e-6) & (abs(own.rt - top - 20 * (name == "late")) < 5)]
            assert len(near) == 1
            assert near.into_area.item() == pytest.approx(height * width * np.sqrt(2 * np.pi), rel=0.15)


def test_a_late_file_has_the_same_features(points, scans, peaks):
    aligned = warp(points.filter("intensity > 10000"), peaks, scans)
    times = aligned.selectExpr("filename", "rt_raw rt", "rt_adj rt_aligned")
    grouped = density_features(peaks.join(times, ["filename", "rt"]), len(FILES))
    found = feature_table.largest_peaks(grouped)
    timed = points.join(scans.select("filename", "scan_num", "width"), ["filename", "scan_num"]).join(times, ["filename", "rt"])
    table = feature_table.with_missing(found, feature_table.definitions(found), timed).toPandas()
    assert sorted(table.groupby("feature").size()) == [4] * 5
    for _, own in table.groupby("feature"):
        assert set(own.filename) == set(FILES)
        assert (abs(own.rt_aligned - own.rt_aligned.median()) < 10).all()
        assert abs(own.rt[own.filename == "late"].item() - own.rt[own.filename == "a"].item() - 20) < 8
    filled = table[table.is_filled]
    assert filled.filename.tolist() == ["c"]
    assert filled.into_area.item() == pytest.approx(5e3 * 10 * np.sqrt(2 * np.pi), rel=0.15)


def test_a_bent_time_scale_is_recovered():
    """Likeness is highest along a curve; a third of all steps have none."""
    params = WarpParams()
    steps = np.arange(300)
    true = np.rint(8 * np.sin(steps / 60)).astype(int)
    rows = [(s, t + d, np.exp(-0.1 * d * d)) for s, t in zip(steps, true, strict=True) if s % 30 < 20 for d in range(-5, 6)]
    found, path = best_path(*map(np.array, zip(*rows, strict=True)), params)
    assert found[0] == 0
    assert abs(path - true[: len(path)]).max() <= 2


def test_bandwidth_decides_how_many_features_there_are():
    """Three clusters of times are three features or one."""
    times = np.array([100, 101, 102, 103, 130, 131, 133, 160, 161, 162, 164])
    values, counts = np.unique(times, return_counts=True)
    assert len(cuts(values, counts, 5.0)) == 2
    assert len(cuts(values, counts, 40.0)) == 0
    far = cuts(np.array([10, 5000]), np.array([1, 1]), 12.0)
    assert len(far) == 1
    assert 10 < far[0] < 5000


def test_no_points(spark, points):
    none = points.limit(0)
    scans = scan_widths(none)
    found = wavelet_peaks(none, scans)
    assert found.count() == 0
    assert warp(none, found, scans).count() == 0
