"""A common time scale for all files, by warping each file onto a centre file.

Ions are compared over time: where a file and the centre show the same masses at a certain
distance, that distance is likely the file's delay. For every short step of a file's time and
every delay in reach there is one such figure of likeness, worked out with a join over all
files at once. The file's delay over time is then the path through these figures with the
highest sum (dynamic programming); it may change by one step at a time, at a small cost, so time
never runs backwards and stretches without signal keep the delay of their surroundings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemass.operators.alignment import apply_knots, centre_file


@dataclass(frozen=True)
class WarpParams:
    ppm: float = 10.0  # width of the mass steps in which ions are compared
    step: float = 2.5  # seconds
    reach: float = 60.0  # longest delay, seconds
    change: float = 0.3  # likeness that a change of the delay by one step costs


def likeness(points: DataFrame, centre: str, params: WarpParams = WarpParams()) -> DataFrame:
    """(filename, step, delay, alike): how alike a file is to the centre ``delay`` steps later.

    ``points``: (filename, rt, mz, intensity), strong ones only. Each ion counts by its share of
    its greatest intensity in the file, so that tops are compared with tops.
    """
    mass = F.log("mz") * 1e6 / params.ppm
    steps = points.select("filename", mass.alias("mass"), F.floor(F.col("rt") / params.step).alias("step"), "intensity")
    # ions near the edge of a mass step are found in the next one too
    cells = steps.groupBy("filename", F.floor("mass").alias("bin"), "step").agg(F.sum("intensity").alias("i"))
    twice = F.explode(F.array(F.floor(F.col("mass") - 0.5), F.floor(F.col("mass") + 0.5)))
    own = steps.filter(F.col("filename") == centre).select(twice.alias("bin"), "step", "intensity").groupBy("bin", "step").agg(F.sum("intensity").alias("i"))
    cells = cells.join(cells.groupBy("filename", "bin").agg(F.max("i").alias("most")), ["filename", "bin"])
    own = own.join(own.groupBy("bin").agg(F.max("i").alias("most")), "bin").select("bin", F.col("step").alias("later"), (F.col("i") / F.col("most")).alias("part"))
    delay = F.col("later") - F.col("step")
    pairs = cells.join(own, "bin").filter(F.abs(delay) <= int(params.reach / params.step))
    return pairs.groupBy("filename", "step", delay.alias("delay")).agg(F.sum(F.col("i") / F.col("most") * F.col("part")).alias("alike"))


def best_path(step: np.ndarray, delay: np.ndarray, alike: np.ndarray, params: WarpParams = WarpParams()) -> tuple[np.ndarray, np.ndarray]:
    """All steps between the first and the last, and the delay of each on the best path."""
    reach = int(params.reach / params.step)
    first = int(step.min())
    found = np.zeros((int(step.max()) - first + 1, 2 * reach + 1))
    found[step.astype(int) - first, delay.astype(int) + reach] = alike
    total = -1e-3 * np.abs(np.arange(-reach, reach + 1))  # without any signal there is no delay
    came = np.zeros(found.shape, dtype=int)
    for i, row in enumerate(found):
        padded = np.pad(total, 1, constant_values=-np.inf)
        choices = np.stack([padded[1:-1], padded[:-2] - params.change, padded[2:] - params.change])
        came[i] = np.array([0, -1, 1])[choices.argmax(0)]
        total = choices.max(0) + row
    at = int(total.argmax())
    path = np.zeros(len(found), dtype=int)
    for i in range(len(found) - 1, -1, -1):
        path[i] = at - reach
        at += came[i, at]
    return np.arange(first, first + len(found)), path


def warp(points: DataFrame, peaks: DataFrame, scans: DataFrame, params: WarpParams = WarpParams()) -> DataFrame:
    """(filename, scan_num, rt_raw, rt_adj) of every scan. The centre is the file with the most peaks."""
    centre = centre_file(peaks).first()["centre"]

    def delays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        steps, path = best_path(*(table.column(name).to_numpy() for name in ("step", "delay", "alike")), params)
        turns = np.ones(len(path), dtype=bool)
        turns[1:-1] = (path[1:-1] != path[:-2]) | (path[1:-1] != path[2:])
        knots = [table.column("filename")[0].as_py()] * int(turns.sum())
        columns = [pa.array(knots), pa.array((steps[turns] + 0.5) * params.step), pa.array(path[turns] * params.step)]
        yield pa.RecordBatch.from_arrays(columns, ["filename", "knot_rt", "shift"])

    if centre is None:
        return scans.select("filename", "scan_num", F.col("rt").alias("rt_raw"), F.col("rt").alias("rt_adj"))
    # one group holds a file's steps times the delays in reach, whatever the number of its points
    alike = likeness(points, centre, params).filter(F.col("filename") != centre)
    knots = alike.groupBy("filename").applyInArrow(lambda table: pa.Table.from_batches(delays(iter(table.to_batches()))), "filename string, knot_rt double, shift double")
    return apply_knots(scans, knots)
