"""Peaks found in points made up here."""

from __future__ import annotations

import pytest

from tidemass.operators.picking import pick_peaks


def test_one_peak_above_the_noise(spark):
    points = []
    for name in ("a", "b"):
        for scan in range(1, 41):
            points += [(name, scan, n, 2.0 * scan, 300.0 + 100 * n + scan, 10.0) for n in (0, 1)]
            if name == "a" and abs(scan - 20) <= 5:
                points.append((name, scan, 2, 2.0 * scan, 200.0, 1000.0 - 150 * abs(scan - 20)))
    found = pick_peaks(spark.createDataFrame(points, "filename string, scan_num long, idx int, rt double, mz double, intensity double")).collect()
    assert [(p.filename, p.rt, p.rtmin, p.rtmax, p.maxo, p.n_scans) for p in found] == [("a", 40.0, 30.0, 50.0, 1000.0, 11)]
    assert (found[0].mz, found[0].into_area, found[0].sn) == pytest.approx((200.0, 12500.0, 100.0))
