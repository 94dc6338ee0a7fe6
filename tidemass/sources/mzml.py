"""Instrument files in mzML 1.1, read into the same table of scans as other raw data.

Files are spread over tasks and each is read by one. A file is taken whole or not at all:
if its text breaks off, or one of its arrays can't be decoded, none of its scans counts.
"""

from __future__ import annotations

import base64
import re
import xml.etree.ElementTree as ET
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SCANS = (
    "filename string, scan_num bigint, ms_level int, polarity string, rt double, "
    "precursor_mz double, collision_energy double, mz array<double>, intensity array<double>"
)

# Accessions of the PSI-MS vocabulary and of the unit ontology
MS_LEVEL = "MS:1000511"
POLARITIES = {"MS:1000130": "pos", "MS:1000129": "neg"}
START_TIME, MINUTE = "MS:1000016", "UO:0000031"
SELECTED_MZ, COLLISION_ENERGY = "MS:1000744", "MS:1000045"
MZ_ARRAY, INTENSITY_ARRAY = "MS:1000514", "MS:1000515"
NUMBERS = {"MS:1000521": "<f4", "MS:1000523": "<f8"}
ZLIB, NOT_COMPRESSED = "MS:1000574", "MS:1000576"

PIECE = 1 << 20

Params = dict[str, ET.Element]


def read_scans(files: DataFrame) -> DataFrame:
    """One row for each scan of ``files`` (filename, document), with its points as arrays.

    An unreadable file has a single row, with its name and nothing else.
    """
    return files.select("filename", "document").repartition("filename").mapInArrow(_read, SCANS)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [("filename", pa.string()), ("scan_num", pa.int64()), ("ms_level", pa.int32()), ("polarity", pa.string())]
        + [(name, pa.float64()) for name in ("rt", "precursor_mz", "collision_energy")]
        + [(name, pa.list_(pa.float64())) for name in ("mz", "intensity")]
    )
    for batch in batches:
        for filename, document in zip(batch.column("filename"), batch.column("document"), strict=True):
            try:
                scans = list(scans_of(document.as_py() or ""))
            except (ET.ParseError, ValueError, zlib.error):
                scans = [{}]
            yield pa.RecordBatch.from_pylist([{"filename": filename.as_py(), **scan} for scan in scans], schema)


def scans_of(document: str) -> Iterator[dict]:
    """The scans of one file; an error if any part of the file is unsound."""
    parser = ET.XMLPullParser(["start", "end"])
    groups: dict[str, Params] = {}
    root = None
    for low in range(0, len(document), PIECE):
        parser.feed(document[low : low + PIECE])
        for event, element in parser.read_events():
            tag = _tag(element)
            if root is None:
                root = tag
                if root not in ("mzML", "indexedmzML"):
                    raise ValueError(f"not an mzML file: {root}")
            if event == "start":
                continue
            if tag == "referenceableParamGroup":
                groups[element.get("id", "")] = _params([element], {})
            elif tag == "spectrum":
                yield _scan(element, groups)
            if tag in ("spectrum", "chromatogram"):
                element.clear()
    parser.close()


def _tag(element: ET.Element) -> str:
    return element.tag.rpartition("}")[2]


def _params(elements: Iterable[ET.Element], groups: dict[str, Params]) -> Params:
    """The first parameter of each accession in the elements, shared groups included."""
    found: Params = {}
    for element in elements:
        for part in element.iter():
            if _tag(part) == "cvParam":
                found.setdefault(part.get("accession", ""), part)
            elif _tag(part) == "referenceableParamGroupRef":
                found = groups.get(part.get("ref", ""), {}) | found
    return found


def _scan(spectrum: ET.Element, groups: dict[str, Params]) -> dict:
    number = re.search(r"\bscan=(\d+)", spectrum.get("id", ""))
    if not number:
        raise ValueError("a scan without a number")
    params = _params((part for part in spectrum if _tag(part) != "binaryDataArrayList"), groups)

    def value(accession: str) -> float | None:
        return float(params[accession].get("value", "")) if accession in params else None

    rt, level = value(START_TIME), value(MS_LEVEL)
    if rt is not None and params[START_TIME].get("unitAccession") == MINUTE:
        rt *= 60
    arrays = {MZ_ARRAY: np.zeros(0), INTENSITY_ARRAY: np.zeros(0)}
    for part in spectrum.iter():
        if _tag(part) == "binaryDataArray":
            own = _params([part], groups)
            arrays |= {kind: _numbers(part, own) for kind in arrays if kind in own}
    if len(arrays[MZ_ARRAY]) != len(arrays[INTENSITY_ARRAY]):
        raise ValueError("arrays of different length")
    return {
        "scan_num": int(number[1]),
        "ms_level": None if level is None else int(level),
        "polarity": next((name for accession, name in POLARITIES.items() if accession in params), None),
        "rt": rt,
        "precursor_mz": value(SELECTED_MZ),
        "collision_energy": value(COLLISION_ENERGY),
        "mz": arrays[MZ_ARRAY],
        "intensity": arrays[INTENSITY_ARRAY],
    }


def _numbers(array: ET.Element, params: Params) -> np.ndarray:
    text = "".join(part.text or "" for part in array if _tag(part) == "binary")
    raw = base64.b64decode("".join(text.split()), validate=True)
    if raw and ZLIB in params:
        raw = zlib.decompress(raw)
    elif raw and NOT_COMPRESSED not in params:
        raise ValueError("unknown compression")
    width = next((width for accession, width in NUMBERS.items() if accession in params), None)
    if raw and not width:
        raise ValueError("unknown kind of numbers")
    return np.frombuffer(raw, width or "<f8").astype(float)
