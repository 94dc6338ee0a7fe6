"""The binned interval join returns exactly the brute-force pairs, and the
heavy queries plan without nested-loop joins or Python UDFs."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from conftest import data_dir
from tidemass.operators.intervals import Range, interval_join
from tidemass.plans import targeted as tg
from tidemass.plans import untargeted as ut


def _brute(windows, points):
    out = set()
    for wid, f, lo, hi, rlo, rhi in windows:
        for pid, g, x, r in points:
            if f == g and x is not None and lo is not None and hi is not None and lo <= x <= hi and rlo <= r <= rhi:
                out.add((wid, pid))
    return out


@settings(max_examples=6, deadline=None)
@given(seed=st.integers(0, 10_000), width=st.sampled_from([0.001, 0.01, 0.5]))
def test_interval_join_equals_brute_force(spark, seed, width):
    rnd = random.Random(seed)
    points = [(i, rnd.choice("ab"), round(rnd.uniform(100, 101), 4) if i % 17 else None, rnd.uniform(0, 100))
              for i in range(300)]
    windows = []
    for i in range(40):
        c = rnd.uniform(100, 101)
        half = rnd.choice([0.0, 0.0005, 0.003, 0.05])
        r0 = rnd.uniform(0, 90)
        windows.append((i, rnd.choice("ab"), c - half, c + half, r0, r0 + rnd.uniform(0, 30)))
    windows.append((99, "a", 100.5, 100.4, 0.0, 100.0))  # empty window
    windows += [(100 + i, points[i][0] % 2 and "a" or "b", points[i][2], points[i][2], 0.0, 100.0) for i in (1, 2, 3)]
    wdf = spark.createDataFrame(windows, "wid int, filename string, lo double, hi double, rtmin double, rtmax double")
    pdf = spark.createDataFrame(points, "pid int, filename string, mz double, rt double")
    got = interval_join(wdf, pdf, [Range("mz", "lo", "hi", width), Range("rt", "rtmin", "rtmax", 30.0)], ["filename"])
    assert {(r.wid, r.pid) for r in got.select("wid", "pid").collect()} == _brute(windows, points)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [ut.eic_extract, ut.trace_match, ut.is_iso_adduct, ut.fill_peaks, ut.pooled_trace,
                                   ut.match_standards, ut.formula_candidates])
def test_range_joins_plan_as_equi_joins(spark, query):
    plan = _plan(query(spark, data_dir("sf0.01")))
    assert "NestedLoopJoin" not in plan, plan
    assert "CartesianProduct" not in plan, plan


@pytest.mark.parametrize("query", [tg.bmis_output, tg.mole_fractions, ut.peak_qscore, ut.is_iso_adduct, ut.fill_peaks,
                                   ut.group_features, ut.isotope_counts])
def test_no_python_in_the_hot_path(spark, query):
    plan = _plan(query(spark, data_dir("sf0.01")))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark):
    plan = _plan(ut.ingest_ms2(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(ms_level), EqualTo(ms_level,2)]" in plan
    formatted = tg.is_issues(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "export_file" not in formatted.split("ReadSchema")[1].split("\n")[0]


def test_measurements_stay_in_place_for_fragment_flags(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(tg.ion_ratio(spark, data_dir("sf0.01")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_sequence_numbers_over_slices_equal_a_plain_row_number(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tidemass.operators.sessions import sequence_numbers

    # one sequence holds most rows, so it spans many slices
    rows = [("hot", float(i)) for i in range(500)] + [(f"f{i % 7}", float(i)) for i in range(60)]
    df = spark.createDataFrame(rows, "filename string, rt double")
    got = sequence_numbers(df, ["filename"], ["rt"], "k", n_slices=9)
    want = df.withColumn("k", F.row_number().over(Window.partitionBy("filename").orderBy("rt")))
    assert got.select("filename", "rt", "k").exceptAll(want).count() == 0
    assert got.count() == len(rows)
