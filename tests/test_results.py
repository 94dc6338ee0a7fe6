"""Results worked out by hand on a few rows made up for the tests."""

from __future__ import annotations

from tidemass.operators import features, fill, skyline
from tidemass.operators.sessions import exact_medians


def test_exact_medians(spark):
    rows = [("odd", float(x), 1.0) for x in (5, 1, 9)] + [("even", float(x), None) for x in (4, 1, 3, 2)]
    rows += [("equal", 7.0, 7.0)] * 200 + [("none", None, 2.0), ("nothing", None, None)]
    found = exact_medians(spark.createDataFrame(rows, "k string, a double, b double").repartition(5), ["k"], {"a": "x", "b": "y"})
    assert {row.k: (row.x, row.y) for row in found.collect()} == {
        "odd": (5.0, 1.0), "even": (2.5, None), "equal": (7.0, 7.0), "none": (None, 2.0),
    }  # fmt: off


def test_peaks_are_normalised_once_by_the_chosen_feature(spark):
    filled = spark.createDataFrame(
        [(1, "f1", "a_Smp_1", 100.0, 10.0, 50.0), (2, "f1", "b_Smp_1", 100.0, 10.0, 80.0), (3, "f2", "a_Smp_1", 90.0, 9.0, 6.0)],
        "peak_id long, feature string, filename string, mz double, rt double, into_area double",
    )
    # the standard D3-X matches the features s1 and s2; s1 also matches D5-X
    standards = spark.createDataFrame(
        [(name, feature, file, area) for name, feature, scale in (("D3-X", "s1", 1), ("D5-X", "s1", 1), ("D3-X", "s2", 100))
         for file, area in (("a_Smp_1", 10.0 * scale), ("b_Smp_1", 20.0 * scale))],
        "compound_name string, feature string, filename string, m_area double",
    )  # fmt: off
    chosen = spark.createDataFrame(
        [("f1", "pos", "D3-X; D5-X", "s1"), ("f1", "neg", None, "inj_vol"), ("f2", "pos", None, "inj_vol")],
        "feature string, polarity string, bmis string, bmis_feature string",
    )
    files = spark.createDataFrame([("a_Smp_1", "pos"), ("b_Smp_1", "pos")], "filename string, polarity string")
    dropped = spark.createDataFrame([], "feature string")
    found = features.norm_peaks(filled, dropped, chosen, standards, files).collect()
    assert {row.peak_id: row.norm_area for row in found} == {1: 50 / 10 * 15, 2: 80 / 20 * 15, 3: 6.0}
    assert len(found) == 3


def test_filled_peaks_continue_large_ids(spark):
    last = (1 << 62) + 5
    peaks = spark.createDataFrame(
        [(last, "a", "f", 100.0, 99.9, 100.1, 10.0, 5.0, 15.0, 1.0, 1.0, False), (7, "b", "g", 50.0, 49.9, 50.1, 10.0, 5.0, 15.0, 1.0, 1.0, False)],
        "peak_id long, filename string, feature string, mz double, mzmin double, mzmax double, rt double, rtmin double, rtmax double, "
        "into_area double, maxo double, is_filled boolean",
    )
    points = spark.createDataFrame([("b", 1, 10.0, 100.0, 8.0), ("a", 1, 10.0, 50.0, 4.0)], "filename string, scan_num long, rt double, mz double, intensity double")
    found = fill.fill_peaks(peaks, fill.fill_windows(peaks), points, points.select("filename", "scan_num", "rt")).filter("is_filled")
    assert [(row.peak_id, row.feature, row.filename) for row in found.sort("peak_id").collect()] == [(last + 1, "f", "b"), (last + 2, "g", "a")]


def test_wide_names_with_dots(spark):
    wide = spark.createDataFrame([("c", "1.5", "#N/A")], "name string, `X1.2 Area` string, x3 string")
    found = skyline.wide_to_long(wide, ["name"]).collect()
    assert {(row.replicate_name, row.area) for row in found} == {("X1.2 Area", 1.5), ("x3", None)}


def test_many_wide_columns_take_one_expression(spark, capsys):
    wide = spark.range(2).selectExpr("id", *[f"cast(id + {i} as string) as X{i}" for i in range(500)])
    found = skyline.wide_to_long(wide, ["id"])
    assert {(row.id, row.replicate_name, row.area) for row in found.collect()} == {(k, f"X{i}", float(k + i)) for k in range(2) for i in range(500)}
    found.explain()
    assert "Expand" not in capsys.readouterr().out  # which compiles an expression for each column


def test_names_from_wide_headers(spark):
    headers = spark.createDataFrame([("X200101_Smp_A_1",), ("Lab_X200101_Poo_B_2",)], "header string")
    assert {row.replicate_name for row in skyline.standardize_names(headers).collect()} == {"200101_Smp_A_1", "200101_Poo_B_2"}
