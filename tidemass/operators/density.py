"""Features from peaks of many files, by the density of their retention times.

Peaks of one mass are counted over time, and each count is spread by a bell curve. Every hump of
the sum is a feature; humps end at the lowest place between them. Only the counts of short time
steps meet in one place, never the peaks: a feature may occur in any number of files.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemass.operators.sessions import gap_sessions
from tidemass.params import GroupParams

#: Seconds of a time step.
STEP = 1.0


def cuts(step: np.ndarray, count: np.ndarray, bandwidth: float) -> np.ndarray:
    """Times between the humps of the density of ``count`` values in each ``step``."""
    first = int(step.min())
    counts = np.bincount(step.astype(int) - first, count)
    reach = int(6 * bandwidth / STEP)
    bell = np.exp(-0.5 * (np.arange(-reach, reach + 1) * STEP / bandwidth) ** 2)
    density = np.convolve(counts, bell)[reach : reach + len(counts)]
    around = np.pad(density, 1, constant_values=-np.inf)
    # a hump with a single value in it is as high as the bell curve, 1
    tops = np.flatnonzero((density >= around[:-2]) & (density > around[2:]) & (density > 0.5))
    return np.array([first + a + int(density[a : b + 1].argmin()) for a, b in zip(tops, tops[1:], strict=False)]) * STEP


def density_features(peaks: DataFrame, n_files: int, bandwidth: float = GroupParams.rt_gap, params: GroupParams = GroupParams()) -> DataFrame:
    """``peaks`` that belong to a feature, with its label in ``feature``.

    ``peaks``: (peak_id, filename, mz, rt_aligned, ...). Masses without a gap above ``mz_gap`` are one
    mass. A feature needs peaks in ``min_fraction`` of ``n_files`` files, and in ``min_samples`` at least.
    Labels are numbered in the order of mass and time.
    """
    massed = gap_sessions(peaks, [], "mz", "peak_id", params.mz_gap, "_mass")
    counts = massed.groupBy("_mass", F.floor(F.col("rt_aligned") / STEP).alias("step")).agg(F.count("*").alias("n"))
    steps = counts.groupBy("_mass").agg(F.collect_list(F.struct("step", "n")).alias("steps"))

    def humps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [cuts(*(np.array([x[name] for x in row]) for name in ("step", "n")), bandwidth).tolist() for row in batch.column("steps").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("_mass"), pa.array(found, pa.list_(pa.float64()))], ["_of", "_cuts"])

    ends = steps.mapInArrow(humps, "_of double, _cuts array<double>")
    humped = massed.join(ends, F.col("_mass") == F.col("_of")).withColumn("_hump", F.size(F.filter("_cuts", lambda x: x <= F.col("rt_aligned"))))
    files = humped.groupBy("_mass", "_hump").agg(F.count_distinct("filename").alias("_files"))
    kept = files.filter(F.col("_files") >= max(params.min_samples, params.min_fraction * n_files)).drop("_files")
    number = F.format_string("M%.4f_%02d", "_mass", "_hump")
    return humped.join(kept, ["_mass", "_hump"]).withColumn("feature", number).drop("_mass", "_hump", "_of", "_cuts")
