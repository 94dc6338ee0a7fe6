"""Chromatographic peaks found by a matched filter, for instruments that measure masses coarsely.

Points are dealt into narrow slices of mass, and each slice becomes one signal over time. The
filter has the shape that a peak is expected to have, a bell curve, less its surroundings: it
answers to peaks of that width and not to a level or slowly changing background.

Slices overlap by half, so that no peak is cut apart, and a peak counts only in the slice whose
middle half holds its mass. A slice of one file is the largest thing that a task holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemass.session import bounded_broadcast

PEAK = "mz double, mzmin double, mzmax double, rt double, rtmin double, rtmax double, into_area double, maxo double, sn double"
FIELDS = [field.split()[0] for field in PEAK.split(", ")]


@dataclass(frozen=True)
class FilterParams:
    slice_mz: float = 0.1  # width of a slice of mass
    peak_width: float = 20.0  # expected width of a peak at half its height, in seconds
    min_sn: float = 10.0  # a peak's answer over the slice's usual one
    min_scans: int = 5  # scans of a peak that show a signal


def matched_filter_peaks(points: DataFrame, scans: DataFrame, params: FilterParams = FilterParams()) -> DataFrame:
    """``filename`` and the columns of ``PEAK`` for every peak.

    ``points``: (filename, scan_num, mz, intensity); ``scans``: (filename, scan_num, rt, place, width)
    as from :func:`tidemass.operators.wavelets.scan_widths`. ``into_area`` is the signal over seconds, and
    ``sn`` the filter's highest answer over its median in the slice, or over 1 if that is less.
    """
    half = F.floor(F.col("mz") / (params.slice_mz / 2))
    length = scans.groupBy("filename").agg(F.max("place").alias("n_scans"), F.median("width").alias("step"))
    dealt = points.filter("intensity > 0").select("filename", "scan_num", "mz", "intensity").join(scans.select("filename", "scan_num", "rt", "place", "width"), ["filename", "scan_num"])
    dealt = dealt.withColumn("slice", F.explode(F.array(half - 1, half)))
    signals = dealt.groupBy("filename", "slice").agg(F.collect_list(F.struct("place", "rt", "width", "mz", "intensity")).alias("signal"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signals = batch.column("signal")
            flat = [np.asarray(signals.flatten().field(i), dtype=float) for i in range(5)]
            cuts = np.concatenate([[0], np.cumsum(np.diff(np.asarray(signals.offsets)))])
            names, peaks = [], []
            for i, (name, number, n_scans, step) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("filename", "slice", "n_scans", "step")), strict=True)):
                own = filtered_peaks(*(column[cuts[i] : cuts[i + 1]] for column in flat), n_scans, step, params)
                # the slice spans two half slices; its middle half is a quarter of it from either end
                own = [peak for peak in own if 0.5 <= peak[0] / (params.slice_mz / 2) - number < 1.5]
                names += [name] * len(own)
                peaks += own
            columns = np.array(peaks, dtype=float).reshape(-1, len(FIELDS)).T
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *map(pa.array, columns)], ["filename", *FIELDS])

    return signals.join(bounded_broadcast(length), "filename").mapInArrow(find, f"filename string, {PEAK}")


def bell_filter(sigma: float) -> np.ndarray:
    """A bell curve's second derivative, upside down, which adds up to nothing. ``sigma`` in scans.

    A bell curve of that width keeps its height.
    """
    x = np.arange(-np.ceil(5 * sigma), np.ceil(5 * sigma) + 1) / sigma
    shape = (1 - x * x) * np.exp(-x * x / 2)
    shape -= shape.mean()
    return shape / (shape * np.exp(-x * x / 2)).sum()


def filtered_peaks(place: np.ndarray, rt: np.ndarray, width: np.ndarray, mz: np.ndarray, intensity: np.ndarray, n_scans: int, step: float, params: FilterParams = FilterParams()) -> Iterator[tuple]:
    """The peaks of one slice, each with the values of ``PEAK``. Points come in any order."""
    kernel = bell_filter(max(params.peak_width / 2.3548 / step, 0.5)) if step else np.ones(1)
    signal = np.bincount(place.astype(int) - 1, intensity, minlength=n_scans)
    margin = len(kernel) // 2
    answer = np.convolve(np.pad(signal, margin, mode="edge"), kernel, mode="valid")
    usual = max(float(np.median(np.abs(answer))), 1.0)
    around = np.pad(answer, 1, constant_values=np.inf)
    lows = np.flatnonzero((answer <= around[:-2]) & (answer < around[2:]))
    seen = place.astype(int) - 1
    for low, high in zip(np.r_[0, lows], np.r_[lows, n_scans - 1], strict=True):  # a peak lies between two lows of the answer
        top = float(answer[low : high + 1].max())
        inside = (seen >= low) & (seen <= high)
        if top < params.min_sn * usual or len(np.unique(seen[inside])) < params.min_scans:
            continue
        own_mz, own, times, height = mz[inside], intensity[inside], rt[inside], signal[seen[inside]]
        centre = float(np.average(own_mz, weights=own))
        yield centre, own_mz.min(), own_mz.max(), times[height.argmax()], times.min(), times.max(), (own * width[inside]).sum(), height.max(), top / usual
