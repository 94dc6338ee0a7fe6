"""Chromatographic peaks of every mass, found by wavelets.

Strong points of a file are grouped into runs of successive scans at one mass. Each run is read
again with all points around it, weak ones too, and becomes one signal over time. Wavelets of
growing width are laid over the signal: a peak answers to many widths at nearly one place, so
its maxima form a ridge line through the widths, while noise answers to the smallest ones
only. Two ridges are two peaks if the signal between them drops far enough.

Grouping and joins spread a file over many tasks; a signal is as long as one run at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemass.operators.intervals import MZ_BIN, RT_BIN, Range, interval_join
from tidemass.operators.picking import ppm_to_log_gap
from tidemass.operators.sessions import gap_sessions


@dataclass(frozen=True)
class WaveletParams:
    ppm: float = 5.0
    strong: float = 10_000.0  # intensity that the scans of a peak must exceed
    min_scans: int = 5  # successive strong scans of a peak
    rt_gap: float = 10.0  # seconds without strong points that end a run
    reach: float = 30.0  # seconds read on both sides of a run
    valley: float = 0.5  # the signal between two peaks drops below this part of the lower one
    edge: float = 0.05  # a peak ends where its signal stays below this part of its height
    widths: tuple = (1.0, 1.5, 2.0, 3.0, 4.5, 7.0, 10.0, 15.0)  # of the wavelets, in scans
    ridge: int = 3  # neighbouring widths that a peak answers to


PEAK = [(name, pa.float64()) for name in ("mz", "mzmin", "mzmax", "rt", "rtmin", "rtmax", "into_area", "maxo")]


def scan_widths(points: DataFrame) -> DataFrame:
    """(filename, scan_num, rt, place, width): every scan's number in its file, and the seconds it stands for."""
    order = Window.partitionBy("filename").orderBy("rt", "scan_num")
    before, after = F.col("rt") - F.lag("rt").over(order), F.lead("rt").over(order) - F.col("rt")
    width = (F.coalesce(before, after, F.lit(0.0)) + F.coalesce(after, before, F.lit(0.0))) / 2
    scans = points.select("filename", "scan_num", "rt").distinct()
    return scans.select("*", F.row_number().over(order).alias("place"), width.alias("width"))


def wavelet_peaks(points: DataFrame, scans: DataFrame, params: WaveletParams = WaveletParams()) -> DataFrame:
    """filename, mz, mzmin, mzmax, rt (apex), rtmin, rtmax, into_area, maxo of every peak.

    ``points``: (filename, scan_num, idx, rt, mz, intensity); ``scans``: see :func:`scan_widths`.
    ``into_area`` is the whole signal between the neighbouring peaks, over seconds.
    """
    strong = points.filter(F.col("intensity") > params.strong).withColumn("_lmz", F.log("mz") * 1e6).withColumn("_tie", F.struct("scan_num", "idx"))
    traced = gap_sessions(strong, ["filename"], "_lmz", "_tie", ppm_to_log_gap(params.ppm), "_trace")
    runs = gap_sessions(traced, ["filename", "_trace"], "rt", "_tie", params.rt_gap, "_run").groupBy("filename", "_trace", "_run")
    centre = F.sum(F.col("mz") * F.col("intensity")) / F.sum("intensity")
    runs = runs.agg(F.count_distinct("scan_num").alias("n"), centre.alias("centre"), F.max("rt").alias("_end"))
    windows = runs.filter(F.col("n") >= params.min_scans).select(
        F.col("filename"),
        F.col("_trace").alias("trace"),
        F.col("_run").alias("start"),
        F.col("_end").alias("end"),
        (F.col("centre") * (1 - params.ppm * 1e-6)).alias("lo_mz"),
        (F.col("centre") * (1 + params.ppm * 1e-6)).alias("hi_mz"),
        (F.col("_run") - params.reach).alias("lo_rt"),
        (F.col("_end") + params.reach).alias("hi_rt"),
    )
    ranges = [Range("mz", "lo_mz", "hi_mz", MZ_BIN), Range("rt", "lo_rt", "hi_rt", RT_BIN)]
    near = interval_join(windows, points.select("filename", "scan_num", "rt", "mz", "intensity"), ranges, keys=["filename"])
    near = near.join(scans.select("filename", "scan_num", "place", "width"), ["filename", "scan_num"])
    signal = near.groupBy("filename", "trace", "start", "end").agg(F.collect_list(F.struct("place", "rt", "width", "mz", "intensity")).alias("signal"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("filename", pa.string()), *PEAK])
        for batch in batches:
            found = []
            signals = batch.column("signal")
            flat = [np.asarray(signals.flatten().field(i), dtype=float) for i in range(5)]
            cuts = np.concatenate([[0], np.cumsum(np.diff(np.asarray(signals.offsets)))])
            for i, (name, start, end) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("filename", "start", "end")), strict=True)):
                own = [column[cuts[i] : cuts[i + 1]] for column in flat]
                found += [{"filename": name, **peak} for peak in peaks_of(*own, params) if start <= peak["rt"] <= end]
            yield pa.RecordBatch.from_pylist(found, schema)

    return signal.mapInArrow(find, "filename string, " + ", ".join(f"{name} double" for name, _ in PEAK))


@cache
def wavelet(width: float) -> np.ndarray:
    """The second derivative of a bell curve, upside down."""
    x = np.arange(-int(4 * width) - 1, int(4 * width) + 2) / width
    return (1 - x * x) * np.exp(-x * x / 2) / np.sqrt(width)


def ridges(signal: np.ndarray, params: WaveletParams) -> list[int]:
    """Places where the signal answers to several neighbouring widths, from wide to narrow."""
    lines: list[list[int]] = []
    open_lines: list[list[int]] = []
    for width in reversed([w for w in params.widths if w == params.widths[0] or 2 * w <= len(signal)]):
        kernel = wavelet(width)
        half = len(kernel) // 2
        answer = np.convolve(np.pad(signal, half), kernel, mode="valid")
        around = np.pad(answer, 1, constant_values=-np.inf)
        tops = np.flatnonzero((answer > 0) & (answer >= around[:-2]) & (answer > around[2:])).tolist()
        going_on = []
        for line in open_lines:
            nearest = min(tops, key=lambda top: abs(top - line[-1]), default=None)
            if nearest is not None and abs(nearest - line[-1]) <= max(1, width):
                line.append(nearest)
                tops.remove(nearest)
                going_on.append(line)
        new = [[top] for top in tops]
        lines += new
        open_lines = going_on + new
    least = min(params.ridge, len(params.widths))
    return sorted({line[-1] for line in lines if len(line) >= least})


def apexes(signal: np.ndarray, params: WaveletParams = WaveletParams()) -> list[int]:
    """The highest place of every peak of a signal with even steps."""
    found: list[int] = []
    for place in ridges(signal, params):
        while True:  # uphill from the ridge to the top
            low = max(0, place - 1)
            top = low + int(signal[low : place + 2].argmax())
            if signal[top] <= signal[place]:
                break
            place = top
        if place in found:
            continue
        found.append(place)
        # a top without a valley before it belongs to the one before it
        while len(found) > 1:
            a, b = found[-2:]
            if signal[a : b + 1].min() < params.valley * min(signal[a], signal[b]):
                break
            found[-2:] = [a if signal[a] >= signal[b] else b]
    return found


def peaks_of(place: np.ndarray, rt: np.ndarray, width: np.ndarray, mz: np.ndarray, intensity: np.ndarray, params: WaveletParams = WaveletParams()) -> Iterator[dict]:
    """The peaks of one mass. Points come in any order; several of one scan are added up."""
    order = np.lexsort((mz, place))
    place, rt, width, mz, intensity = (x[order] for x in (place.astype(int), rt, width, mz, intensity))
    place = place - place[0]
    signal = np.bincount(place, intensity)
    tops = apexes(signal, params)
    valleys = [a + int(signal[a : b + 1].argmin()) for a, b in zip(tops, tops[1:], strict=False)]
    for top, low, high in zip(tops, [0, *valleys], [*valleys, len(signal) - 1], strict=True):
        strong = np.flatnonzero(np.concatenate([[True], signal[low : high + 1] <= params.strong, [True]]))
        if np.diff(strong).max() - 1 < params.min_scans:
            continue
        faint = np.flatnonzero(signal < params.edge * signal[top])
        first = max([low, *(faint[faint < top][-1:] + 1)])
        last = min([high, *(faint[faint > top][:1] - 1)])
        inside = (place >= first) & (place <= last)
        whole = (place >= low) & (place <= high)
        yield {
            "mz": float(np.average(mz[inside], weights=intensity[inside])),
            "mzmin": float(mz[inside].min()),
            "mzmax": float(mz[inside].max()),
            "rt": float(rt[place == top][0]),
            "rtmin": float(rt[inside].min()),
            "rtmax": float(rt[inside].max()),
            "into_area": float((intensity[whole] * width[whole]).sum()),
            "maxo": float(signal[top]),
        }
