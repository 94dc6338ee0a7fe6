"""Matrix calibration and the choice of a polarity, on rows made up here."""

from __future__ import annotations

import pytest

from tidemass.operators import calibration, polarity


def test_measured_ratios_and_amounts(spark):
    area = {"Std_StdsMix1InH2O_1": 1000.0, "Std_StdsMix1InH2O_2": 1200.0, "Std_StdsMix1InMatrix_1": 800.0, "Std_H2OinMatrix_1": 250.0, "Std_StdsMix2InH2O_1": 9999.0, "Std_H2OinH2O_1": 7.0}
    rows = [(f"260101_{name}", "Abc", "pos", "Standard", x, 10.0, "C") for name, x in area.items()]
    # no blank in matrix, and less signal with the standard in it than without
    rows += [("260101_Std_StdsMix1InH2O_1", "Def", "pos", "Standard", 100.0, 1.0, "C"), ("260101_Std_StdsMix1InMatrix_1", "Def", "pos", "Standard", 50.0, 1.0, "C")]
    rows += [("260101_Std_StdsMix1InH2O_1", "Low", "pos", "Standard", 100.0, 1.0, "C"), ("260101_Std_StdsMix1InMatrix_1", "Low", "pos", "Standard", 50.0, 1.0, "C")]
    rows += [("260101_Std_H2OinMatrix_1", "Low", "pos", "Standard", 60.0, 1.0, "C"), ("260101_Std_StdsMix1InH2O_1", "Abc, D3", "pos", "Internal Standard", 5.0, 1.0, "C")]
    inputs = spark.createDataFrame(rows, "replicate_name string, precursor_ion_name string, polarity string, compound_type string, area_with_qc double, conc_um double, formula string")
    listed = [("Abc \t", "HILIC", "pos", 0.9, 10.0, "Mix1"), ("Def", "HILIC", "pos", 0.8, 1.0, "Mix1"), ("Low", "HILIC", "pos", 0.7, 1.0, "Mix1")]
    standards = spark.createDataFrame(listed, "compound_name string, column_name string, polarity string, rf_ratio double, conc_um double, mix string")
    ratios = calibration.measured_ratios(calibration.calibration_runs(inputs, standards)).cache()
    found = {row.precursor_ion_name: (row.rf_ave, row.rf_ratio) for row in ratios.collect()}
    assert found == {"Abc": (110.0, pytest.approx(0.5)), "Def": (100.0, 0.5), "Low": (100.0, 0.7)}

    areas = [("a", "Abc", "pos", 550.0), ("b", "Abc", "pos", None), ("a", "Abc", "neg", 1.0), ("a", "Other", "pos", 1.0)]
    amounts = calibration.calibrated_amounts(spark.createDataFrame(areas, "replicate_name string, mass_feature string, polarity string, adjusted_area double"), ratios)
    found = {row.replicate_name: (row.umol_in_vial, row.nmol_in_enviro) for row in amounts.collect()}
    assert found == {"a": (pytest.approx(10.0), pytest.approx(1.6)), "b": (None, None)}


def test_the_steadier_polarity_stays(spark):
    areas = {
        ("wide", "pos"): [1.0, 9.0], ("wide", "neg"): [4.0, 5.0], ("equal", "pos"): [2.0, 4.0], ("equal", "neg"): [2.0, 4.0],
        ("one", "pos"): [3.0, None], ("one", "neg"): [1.0, 9.0], ("none", "pos"): [None], ("none", "neg"): [5.0],
        ("standard, D3", "pos"): [1.0, 9.0], ("standard, D3", "neg"): [4.0, 5.0], ("only", "neg"): [1.0],
    }
    rows = [(f"r{i}", name, own, x) for (name, own), values in areas.items() for i, x in enumerate(values)]
    qc = spark.createDataFrame(rows, "replicate_name string, precursor_ion_name string, polarity string, area_with_qc double")
    both = spark.createDataFrame([(name,) for name in ("wide", "equal", "one", "none", "standard, D3")], "precursor_ion_name string")
    key = spark.createDataFrame([("standard, D3",)], "internal_standard string")
    poorer = polarity.poorer_polarities(polarity.polarity_spreads(qc, both), key)
    assert {tuple(row) for row in poorer.collect()} == {("wide", "pos"), ("equal", "neg"), ("one", "pos"), ("none", "neg")}
    left = polarity.single_polarity(qc, poorer)
    assert left.columns == qc.columns
    assert {(row.precursor_ion_name, row.polarity) for row in left.collect()} == set(areas) - {tuple(row) for row in poorer.collect()}
