"""Instrument files and the removal of isotope features, on small files made up here."""

from __future__ import annotations

import base64
import zlib

import numpy as np
import pytest

from tidemass.operators.protected import judge_features
from tidemass.sources import mzml
from tidemass.sources.spectra import all_points

SCANS = [(1, [100.5, 200.25], [10.0, 20.0]), (2, [], []), (3, [150.125], [7.5])]


def array(values: list[float], kind: str, packed: bool, width: int) -> str:
    raw = np.array(values, f"<f{width // 8}").tobytes()
    text = base64.b64encode(zlib.compress(raw) if packed else raw).decode()
    marks = ("MS:1000574" if packed else "MS:1000576", "MS:1000523" if width == 64 else "MS:1000521", kind)
    return "<binaryDataArray>" + "".join(f'<cvParam accession="{m}" value=""/>' for m in marks) + f"<binary>{text}</binary></binaryDataArray>"


def file(packed: bool = True, width: int = 64, minutes: bool = False, scans=SCANS, shared: bool = False) -> str:
    """An invented mzML file: the third scan is a fragment scan."""
    polarity = '<cvParam accession="MS:1000129" value=""/>'
    body = ""
    for number, mz, intensity in scans:
        time, unit = (number / 2, "UO:0000031") if minutes else (number * 30, "UO:0000010")
        fragment = '<precursorList><precursor><selectedIonList><selectedIon><cvParam accession="MS:1000744" value="300.5"/></selectedIon></selectedIonList><activation><cvParam accession="MS:1000045" value="35"/></activation></precursor></precursorList>'
        body += (
            f'<spectrum id="controller=0 scan={number}"><cvParam accession="MS:1000511" value="{2 if number == 3 else 1}"/>'
            + ('<referenceableParamGroupRef ref="all"/>' if shared else polarity)
            + f'<scanList><scan><cvParam accession="MS:1000016" value="{time}" unitAccession="{unit}"/></scan></scanList>'
            + (fragment if number == 3 else "")
            + f'<binaryDataArrayList>{array(mz, "MS:1000514", packed, width)}{array(intensity, "MS:1000515", packed, width)}</binaryDataArrayList></spectrum>'
        )
    groups = f'<referenceableParamGroup id="all">{polarity}</referenceableParamGroup>' if shared else ""
    return f'<?xml version="1.0" encoding="utf-8"?><mzML xmlns="http://psi.hupo.org/ms/mzml">{groups}<run><spectrumList>{body}</spectrumList></run></mzML>'


SOUND = {
    "packed": file(),
    "plain": file(packed=False),
    "narrow": file(width=32),
    "minutes": file(minutes=True),
    "shared": file(shared=True),
}
UNSOUND = {
    "broken off": file()[:-200],
    "other format": "<html></html>",
    "no text": None,
    "empty": "",
    "uneven": file(scans=[*SCANS, (4, [1.0, 2.0], [1.0])]),
    "bad array": file(packed=False).replace("MS:1000576", "MS:1000574"),
}


@pytest.fixture(scope="module")
def scans(spark):
    files = spark.createDataFrame([*SOUND.items(), *UNSOUND.items()], "filename string, document string")
    return mzml.read_scans(files).cache()


def test_points_do_not_depend_on_the_encoding(scans):
    rows = all_points(scans.filter("scan_num is not null")).collect()
    expected = {
        (1, 0, 1, "neg", 30.0, None, None, 100.5, 10.0),
        (1, 1, 1, "neg", 30.0, None, None, 200.25, 20.0),
        (3, 0, 2, "neg", 90.0, 300.5, 35.0, 150.125, 7.5),
    }
    found: dict[str, set] = {}
    for filename, *rest in rows:
        found.setdefault(filename, set()).add(tuple(rest))
    assert found == {name: expected for name in SOUND}
    assert len(rows) == 3 * len(SOUND)


def test_unsound_files_are_listed_and_give_no_points(scans):
    listed = [row.filename for row in scans.filter("scan_num is null").collect()]
    assert sorted(listed) == sorted(UNSOUND)


def test_kept_ions_are_not_removed(spark):
    peaks = spark.createDataFrame(
        [("a", 200.0, 100.0), ("a", 200.0002, 110.0), ("b", 300.0, 100.0), ("c", 400.0, 50.0), ("d", 200.0, 900.0)],
        "feature string, mz double, rt double",
    )
    flagged = spark.createDataFrame(
        [("a", "C13", 0.9, 0.995), ("b", "Na", 0.9, 0.995), ("d", "C13", 0.9, 0.995)],
        "feature string, shift_name string, med_match double, area_cor double",
    )
    kept = spark.createDataFrame(
        [("far", 200.0008, 100.0), ("near", 200.0003, 605.0), ("tied", 200.0003, 100.0), ("plain", 400.0, 50.0)],
        "compound_name string, mz double, rt double",
    )
    rows = {row.feature: row for row in judge_features(peaks, flagged, kept).collect()}
    assert {name: (row.n_peaks, row.kept_as, row.removed) for name, row in rows.items()} == {
        "a": (2, "near", False),  # of two equally near ions the smaller name, 500 s away at most
        "b": (1, None, True),
        "c": (1, "plain", False),  # never flagged
        "d": (1, "near", False),
    }
    assert rows["a"].rtmed == 105.0
