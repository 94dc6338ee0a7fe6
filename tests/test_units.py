"""Hand-worked cases on literal rows: the parsing rules, null semantics and
tie-breaks that the table-level comparisons may not reach."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tidemass.functions.formula import carbon_atoms, element_counts, nitrogen_atoms
from tidemass.functions.stats import cv, null_if_any_null_max, pearson
from tidemass.functions.text import parse_measure, part, replace_first, trim_ws
from tidemass.operators import bmis, traces


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_replace_first_changes_only_the_first_hyphen(spark):
    df = one_col(spark, ["190715_Smp_C0102S03-Re-run_2-A-Re-run", "no_hyphen_here_1", None])
    got = [r[0] for r in df.select(replace_first("v", "-", ".")).collect()]
    assert got == ["190715_Smp_C0102S03.Re-run_2-A-Re-run", "no_hyphen_here_1", None]


def test_trim_removes_tabs_and_spaces(spark):
    df = one_col(spark, ["  Betaine\t", "\tDL-Alanine, D3  ", ""])
    assert [r[0] for r in df.select(trim_ws("v")).collect()] == ["Betaine", "DL-Alanine, D3", ""]


def test_measure_text_becomes_double_or_null(spark):
    df = one_col(spark, ["#N/A", " 12.5 ", "", "1e3", "abc", "  #N/A  ", None, "-0.25"])
    got = [r[0] for r in df.select(parse_measure("v")).collect()]
    assert got == [None, 12.5, None, 1000.0, None, None, None, -0.25]


def test_part_is_one_based_and_null_when_absent(spark):
    df = one_col(spark, ["190715_Smp_S1_2", "190715_Smp_S1"])
    got = [tuple(r) for r in df.select(part("v", "_", 3), part("v", "_", 4)).collect()]
    assert got == [("S1", "2"), ("S1", None)]


@pytest.mark.parametrize(
    "formula,c,n",
    [
        ("C21H27N7O14P2", 21.0, 7.0),  # two-digit carbon
        ("C5H9NO4", 5.0, 1.0),  # 'N' followed by a letter counts one
        ("CH4N2O", None, 2.0),  # carbon without a count is not read
        ("C5H5N", 5.0, None),  # a trailing 'N' is not read
        ("C3H7NaO2", 3.0, 1.0),  # sodium is read as one nitrogen, as the source does
        ("C2H5N12", 2.0, 1.0),  # ten or more nitrogens: first digit only
    ],
)
def test_carbon_and_nitrogen_rules(spark, formula, c, n):
    row = one_col(spark, [formula]).select(carbon_atoms("v"), nitrogen_atoms("v")).first()
    assert (row[0], row[1]) == (c, n)


def test_element_counts_sum_repeats_and_default_one(spark):
    df = spark.createDataFrame([("CH3CH2OH",), ("C3H7NaO2",), ("C5H5N",)], "formula string")
    got = {(r.formula, r.element): r.n for r in element_counts(df).collect()}
    assert got == {
        ("CH3CH2OH", "C"): 2, ("CH3CH2OH", "H"): 6, ("CH3CH2OH", "O"): 1,
        ("C3H7NaO2", "C"): 3, ("C3H7NaO2", "H"): 7, ("C3H7NaO2", "Na"): 1, ("C3H7NaO2", "O"): 2,
        ("C5H5N", "C"): 5, ("C5H5N", "H"): 5, ("C5H5N", "N"): 1,
    }


def test_pearson_and_cv_are_null_where_undefined(spark):
    df = spark.createDataFrame(
        [("const", 1.0, 5.0), ("const", 2.0, 5.0), ("one", 1.0, 1.0), ("line", 1.0, 2.0), ("line", 2.0, 4.0),
         ("line", 3.0, 6.0)],
        "g string, x double, y double",
    )
    got = {r.g: (r.r, r.cv) for r in df.groupBy("g").agg(pearson("x", "y").alias("r"), cv("y").alias("cv")).collect()}
    assert got["const"] == (None, 0.0)
    assert got["one"] == (None, None)
    assert got["line"][0] == pytest.approx(1.0)
    assert got["line"][1] == pytest.approx(0.5)


def test_null_propagating_max(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("b", 1.0), ("b", 3.0)], "g string, x double")
    got = {r.g: r.m for r in df.groupBy("g").agg(null_if_any_null_max("x").alias("m")).collect()}
    assert got == {"a": None, "b": 3.0}


def test_trapezoid_equals_shoelace_sum(spark):
    pts = [(0.0, 0.0), (1.0, 2.0), (2.5, 3.0), (4.0, 1.0), (4.5, 0.0)]
    df = spark.createDataFrame([("p", x, y) for x, y in reversed(pts)], "g string, x double, y double")
    got = traces.trapezoid(df, ["g"], "x", "y", ["x"], "a").first()["a"]
    want = sum((x1 - x0) * (y0 + y1) / 2 for (x0, y0), (x1, y1) in zip(pts, pts[1:]))
    assert got == pytest.approx(want)


def _normalized(spark, rows):
    """Normalised-area rows; the names and areas in the tests below are made up."""
    return spark.createDataFrame(
        rows, "replicate_name string, mass_feature string, polarity string, mis string, area_with_qc double, "
        "adjusted_area double")


def test_bmis_select_ties_go_to_the_smaller_name(spark):
    rows = []
    for samp, reps in (("S1", (10.0, 12.0)), ("S2", (20.0, 22.0))):
        for i, a in enumerate(reps, start=1):
            name = f"190715_Poo_{samp}_{i}"
            rows.append((name, "Betaine", "pos", "Inj_vol", a, a * (1 + i)))  # wide spread
            rows.append((name, "Betaine", "pos", "B-IS, D3", a, 100.0 + i))  # tight, tied
            rows.append((name, "Betaine", "pos", "A-IS, D3", a, 100.0 + i))
    got = bmis.bmis_select(_normalized(spark, rows)).first()
    assert got.picked_is == "A-IS, D3"
    assert got.accept_mis is True and got.final_bmis == "A-IS, D3"


def test_bmis_select_one_replicate_gives_no_rsd(spark):
    rows = [("190715_Poo_S1_1", "Betaine", "pos", m, 10.0, 10.0) for m in ("Inj_vol", "A-IS, D3")]
    got = bmis.bmis_select(_normalized(spark, rows)).first()
    assert got.orig_rsd is None and got.picked_is is None
    assert got.accept_mis is False and got.final_bmis == "Inj_vol"


def test_qscore_short_trace_scores_zero(spark):
    peaks = spark.createDataFrame([(1,), (2,)], "peak_id bigint")
    eic = spark.createDataFrame(
        [(1, s, 0, float(s), 100.0, float(v)) for s, v in enumerate([1, 5, 9, 4])],
        "peak_id bigint, scan_num bigint, idx int, rt double, mz double, intensity double",
    )
    got = {r.peak_id: (r.n_points, r.qscore) for r in traces.peak_qscore(peaks, eic).collect()}
    assert got == {1: (4, 0.0), 2: (0, 0.0)}


def test_qscore_of_a_clean_peak_is_high(spark):
    peaks = spark.createDataFrame([(1,)], "peak_id bigint")
    xs = [i / 20 for i in range(21)]
    shape = [x ** 2 * (1 - x) ** 4 for x in xs]
    top = max(shape)
    eic = spark.createDataFrame(
        [(1, i, 0, 100.0 + 2 * i, 150.0, 1e6 * s / top + (37.0 if i % 2 else 0.0)) for i, s in enumerate(shape)],
        "peak_id bigint, scan_num bigint, idx int, rt double, mz double, intensity double",
    )
    got = traces.peak_qscore(peaks, eic).first()
    assert got.r == pytest.approx(1.0, abs=1e-3)
    assert got.qscore > 20 and not math.isnan(got.qscore)
