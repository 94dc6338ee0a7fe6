"""Tables that laboratories hand on, worked out by hand on rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemass.operators import annotation, quality_flags
from tidemass.plans import jobs
from tidemass.params import QCParams
from tidemass.sources import sinks

TRANSITIONS = "compound_name string, daughter_mz double, quan_trace string, second_trace string"


def test_flags_against_all_thresholds(spark):
    columns = (
        "replicate_name string, precursor_ion_name string, product_mz double, polarity string, retention_time double, "
        "area double, background double, height double, mass_error_ppm double"
    )
    rows = [(name, "X", mz, "pos", rt, area, 100.0, 5000.0, 1.0) for name, mz, rt, area in (
        ("1_Std_a_1", 50.0, 5.0, 4000.0), ("1_Std_a_1", 60.0, 5.0, 2000.0), ("1_Blk_a_1", 50.0, 5.0, 900.0),
        ("1_Smp_a_1", 50.0, 5.5, 2000.0), ("1_Smp_a_1", 60.0, 5.0, 1000.0),
        ("1_Poo_a_1", 50.0, 5.3, 40000.0), ("1_Poo_a_1", 60.0, 5.0, 1500.0), ("1_Smp_b_1", 50.0, 5.0, None),
    )]  # fmt: off
    transitions = spark.createDataFrame([("X", 50.0, "yes", None), ("X", 60.0, "no", "yes")], TRANSITIONS)
    found = quality_flags.all_flags(spark.createDataFrame(rows, columns), transitions)
    flags = ("rt_flag", "blank_flag", "height_flag", "area_flag", "sn_flag", "ppm_flag", "fragment_flag", "ratio_flag")
    assert {row.replicate_name: tuple(row[flag] for flag in flags) for row in found.collect()} == {
        "1_Smp_a_1": (True, True, False, False, False, False, False, False),
        "1_Poo_a_1": (False, False, False, False, False, False, True, True),
        "1_Smp_b_1": (False, None, False, None, None, False, None, None),
    }


def test_amounts_by_matched_standard(spark):
    qc = spark.createDataFrame(
        [("s1", "X", 50.0, "pos", 30.0), ("s1", "X, D3", 53.0, "pos", 10.0), ("s2", "X", 50.0, "pos", 30.0), ("s2", "X, D3", 53.0, "pos", 0.0),
         ("s3", "X", 50.0, "pos", 30.0), ("Std1", "X", 50.0, "pos", 30.0), ("Std1", "X, D3", 53.0, "pos", 10.0)],
        "replicate_name string, precursor_ion_name string, product_mz double, polarity string, area_with_qc double",
    )  # fmt: off
    transitions = spark.createDataFrame([("X", 50.0, "yes", None), ("X, D3", 53.0, "yes", None)], TRANSITIONS)
    key = spark.createDataFrame([("X, D3", "X", 2000.0), ("Y, D3", None, 5.0)], "internal_standard string, matched_compound string, concentration_nm double")
    found = {row.replicate_name: row for row in quality_flags.amounts_by_standard(qc, transitions, key).collect()}
    assert set(found) == {"s1", "s2"}
    assert (found["s1"].umol_in_vial_is, found["s1"].nmol_in_enviro) == (6.0, pytest.approx(0.96))
    assert found["s2"].umol_in_vial_is is None


def test_annotated_features_keep_every_feature(spark):
    summary = spark.createDataFrame([("f", 1.0, 2.0, 3.0), ("g", 1.0, 2.0, 3.0)], "feature string, mzmed double, rtmed double, avgarea double")
    standards = spark.createDataFrame([("f", "X"), ("f", "Y")], "feature string, compound_name string")
    formulas = spark.createDataFrame([("f", "C2"), ("f", "C1"), ("g", None)], "feature string, formula string")
    proposals = spark.createDataFrame(
        [("f", "class", "b", 1.0), ("f", "class", "a", 0.995), ("f", "class", "c", 0.99), ("f", "structure", "s", -3.0), ("g", "structure", "t", None), ("h", "class", "a", 1.0)],
        "feature string, kind string, name string, score double",
    )
    found = annotation.annotate(summary, standards, formulas, proposals).drop("mzmed", "rtmed", "avgarea")
    assert {tuple(row) for row in found.collect()} == {("f", "X", "C1; C2", "a; b", "s"), ("f", "Y", "C1; C2", "a; b", "s"), ("g", None, None, None, None)}


def test_steps_are_made_anew_when_parameters_change(spark, tmp_path):
    source, out = str(tmp_path / "data"), str(tmp_path / "out")
    row = ("1_Smp_a_1", "X", 50.0, "5", "2000", "1", "1", "1", "pos", "a.csv")
    columns = "replicate_name string, precursor_ion_name string, product_mz double, retention_time string, area string, background string, height string, mass_error_ppm string, polarity string, export_file string"
    spark.createDataFrame([row], columns).write.parquet(source + "/skyline_export.parquet")
    flagged = lambda limit: jobs.targeted_qc_job(spark, source, out, QCParams(area_min=limit)).filter("area_min_flag is not null").count()
    assert (flagged(1000.0), flagged(1e9), flagged(1000.0)) == (0, 1, 0)


def test_a_step_of_the_same_state_is_reused(spark, tmp_path):
    first = sinks.materialize(spark.range(3), str(tmp_path), "step", "one")
    assert sinks.materialize(spark.range(5), str(tmp_path), "step", "one").count() == first.count() == 3
    assert sinks.materialize(spark.range(5).withColumn("x", F.lit(1)), str(tmp_path), "step", "two").count() == 5
