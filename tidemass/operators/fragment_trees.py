"""Tell formulas of nearly equal mass apart by the fragments of their ions.

A fragment's formula is a part of its ion's formula, and ions break step by step, mostly by
losing small stable molecules. So each formula that an ion may have is tried as the root of a
tree: from the heaviest to the lightest, every fragment gets the formula and the place below
the root, or below a heavier fragment, that fit best. The right root explains most of the signal.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemass.operators import formulas
from tidemass.operators.intervals import MZ_BIN, RT_BIN, Range, interval_join
from tidemass.params import FragmentParams

#: Mass that a positive ion lacks against its atoms.
ELECTRON = 0.00054858
#: Molecules that ions commonly lose.
COMMON_LOSSES = (
    "H2", "H2O", "H3N", "H2S", "HO3P", "H3O4P", "CO", "CO2", "CHN", "CHNO", "CH2O", "CH2O2",
    "CH3N", "CH4O", "CH4S", "CH5N", "C2H2", "C2H4", "C2H2O", "C2H4O2", "C2H7N", "C3H6",
)
#: No molecule has over two hydrogen atoms more than 2 for each C and 1 for each N and P (C, H, N, O, P, S).
SPARE_HYDROGEN = np.array([-2, 1, -1, 0, -1, 0])
RESULT = "n_spectra long, n_fragments int, n_explained int, explained double, fragment_rank long, fragments array<string>"


def recurring_fragments(peaks: DataFrame, points: DataFrame, params: FragmentParams = FragmentParams()) -> DataFrame:
    """(feature, n_spectra, fragment_mz, weight): fragments that an ion's spectra show again and again.

    ``peaks``: (feature, filename, mz, rtmin, rtmax); ``points``: those of fragment spectra, one for
    each fragment. A spectrum belongs to the peaks of its file whose m/z and time fit. ``weight`` is the
    mean share of a spectrum's signal. What only one of several spectra shows, or no more than ``min_share``
    of them, is noise; this also bounds the fragments of an ion, however many files hold it.
    """
    spectrum = ["filename", "scan_num"]
    below = points.filter(F.col("mz") < F.col("precursor_mz") - params.precursor_width)
    scans = below.groupBy(*spectrum, F.col("rt").alias("scan_rt"), "precursor_mz").agg(F.sum("intensity").alias("total")).filter("total > 0")
    near = F.lit(params.precursor_ppm * 1e-6)
    boxes = peaks.select("feature", "filename", (F.col("mz") * (1 - near)).alias("low"), (F.col("mz") * (1 + near)).alias("high"), "rtmin", "rtmax")
    own = interval_join(boxes, scans, [Range("precursor_mz", "low", "high", MZ_BIN), Range("scan_rt", "rtmin", "rtmax", RT_BIN)], ["filename"])
    own = own.select("feature", *spectrum, "total").distinct()
    n_spectra = own.groupBy("feature").agg(F.count("*").alias("n_spectra"))

    share = F.col("intensity") / F.col("total")
    slots = own.join(below.select(*spectrum, "mz", "intensity"), spectrum).groupBy("feature", F.floor(F.col("mz") / params.width).alias("slot"))
    slots = slots.agg(F.count("*").alias("n"), F.sum(share).alias("signal"), F.sum(share * F.col("mz")).alias("moment"))
    # a fragment may lie across the border of two slots; a feature has one row for each slot at most
    around = Window.partitionBy("feature").orderBy("slot").rangeBetween(-1, 1)
    sums = {name: F.sum(name).over(around) for name in ("n", "signal", "moment")}
    tops = slots.select("feature", "slot", F.max(F.struct("signal", "slot")).over(around)["slot"].alias("top"), *(x.alias(name) for name, x in sums.items()))
    often = (F.col("n") > params.min_share * F.col("n_spectra")) & (F.col("n") >= F.least(F.lit(2), "n_spectra"))
    found = tops.filter("slot = top").join(n_spectra, "feature").filter(often)
    return found.select("feature", "n_spectra", (F.col("moment") / F.col("signal")).alias("fragment_mz"), (F.col("signal") / F.col("n_spectra")).alias("weight"))


def _codes(counts: np.ndarray) -> np.ndarray:
    """One number for the counts along the last axis."""
    return counts @ (1 << 10 * np.arange(len(formulas.ELEMENTS), dtype=np.int64))


def _common_losses() -> np.ndarray:
    counts = [{element: int(n or 1) for element, n in re.findall(r"([A-Z])(\d*)", loss)} for loss in COMMON_LOSSES]
    return _codes(np.array([[count.get(element, 0) for element in formulas.ELEMENTS] for count in counts]))


def grow_tree(root: np.ndarray, parts: np.ndarray, fits: np.ndarray, ends: np.ndarray, common: np.ndarray, plain_loss: float) -> tuple[float, list[int]]:
    """What a root explains, and the rows of ``parts`` in its tree.

    ``parts`` has a row of counts for each formula of each fragment, heavy fragments first, and ``ends``
    where each fragment's rows end. ``fits`` is what a row is worth below a common loss; below others it
    is worth ``plain_loss`` of that.
    """
    inside = (parts <= root).all(1)
    above, total, chosen = root[None], 0.0, []
    for start, end in zip(np.r_[0, ends[:-1]], ends, strict=True):
        rows = start + np.flatnonzero(inside[start:end])
        if not len(rows):
            continue
        losses = above[:, None] - parts[rows]
        worth = np.where(np.isin(_codes(losses), common), 1.0, plain_loss) * fits[rows]
        real = (losses >= 0).all(2) & losses.any(2) & (losses @ SPARE_HYDROGEN <= 2)
        worth = np.where(real, worth, 0.0).max(0)
        best = int(worth.argmax())
        if worth[best] > 0:
            total += float(worth[best])
            chosen.append(int(rows[best]))
            above = np.vstack([above, parts[rows[best]]])
    return total, chosen


def rank_by_fragments(candidates: DataFrame, fragments: DataFrame, elements: DataFrame, params: FragmentParams = FragmentParams()) -> DataFrame:
    """``candidates`` (feature, formula, ...) with how well each formula explains the feature's fragments.

    ``fragments`` as from :func:`recurring_fragments`. ``explained`` (0 to 1) is the share of the signal
    in fragments that the formula explains, less where masses fit badly or losses are unusual;
    ``fragment_rank`` is 1 for the formulas that explain most, and ``fragments`` are the formulas in
    the tree, heavy ones first. All are null for features without fragments.
    """
    names = list(formulas.ELEMENTS)
    ions = fragments.withColumn("ion_mass", F.col("fragment_mz") + ELECTRON)
    # fragments without any formula stay: they count as signal that nothing explains
    known = formulas.possible_formulas(ions, elements, "ion_mass").withColumn("part", formulas.written())
    known = ions.join(known.select("feature", "fragment_mz", "part", "mass", *names), ["feature", "fragment_mz"], "left")
    common = _common_losses()

    def rank(tried: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        result = tried.drop(columns=names)
        if tried.empty or found.empty:
            return result.assign(**dict.fromkeys(added))
        seen = found.drop_duplicates("fragment_mz")
        rows = found.dropna(subset="part").sort_values(["fragment_mz", "part"], ascending=[False, True])
        off = (rows["mass"] - rows["ion_mass"]) / (params.mass_error * np.maximum(rows["ion_mass"], params.low_mz) * 1e-6)
        fits = (np.exp(-(off**2) / 2) * rows["weight"] / seen["weight"].sum()).to_numpy()
        ends = np.cumsum(rows.groupby("fragment_mz", sort=False).size().to_numpy(), dtype=np.int64)
        parts, texts = rows[names].to_numpy(np.int64), rows["part"].to_numpy()
        trees = [grow_tree(root, parts, fits, ends, common, params.plain_loss) if len(ends) else (0.0, []) for root in tried[names].to_numpy(np.int64)]
        explained = np.array([total for total, _ in trees])
        return result.assign(
            n_spectra=seen["n_spectra"].iloc[0],
            n_fragments=len(seen),
            n_explained=[len(chosen) for _, chosen in trees],
            explained=explained,
            fragment_rank=1 + len(explained) - np.searchsorted(np.sort(explained), explained + formulas.SAME_FIT, "right"),
            fragments=[list(texts[chosen]) for _, chosen in trees],
        )

    counted = candidates.select("*", *(formulas.count_of(element, "formula").alias(element) for element in names))
    schema = ", ".join([*(f"`{field.name}` {field.dataType.simpleString()}" for field in candidates.schema), RESULT])
    added = [field.split()[0] for field in RESULT.split(", ")]
    # a group holds what one ion's mass allows, whatever the number of files
    return counted.groupBy("feature").cogroup(known.groupBy("feature")).applyInPandas(rank, schema)
