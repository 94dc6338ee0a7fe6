"""Raw scan tables: one row per spectrum with m/z and intensity arrays, flattened
into one row per centroid point.

Spectra arrive with repeats (the same (filename, scan_num) twice) and late
rows; repeats are left out by (filename, scan_num) before flattening, so the big
point table is never de-duplicated itself.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemass.session import bounded_broadcast, stage


def distinct_spectra(spectra: DataFrame, ms_level: int) -> DataFrame:
    """Spectra of one level, each (filename, scan_num) once.

    Repeats are found by their keys and their places in the table's files, and left out when
    the table is read. So the arrays stay where they are. Only rows that don't come from
    files, or have very many repeats, are shuffled whole.
    """
    key = ["filename", "scan_num"]
    rows = spectra.filter(F.col("ms_level") == ms_level)
    try:
        placed = rows.withColumn("_place", F.struct("_metadata.file_path", "_metadata.row_index"))
    except AnalysisException:
        return rows.dropDuplicates(key)
    copy = F.row_number().over(Window.partitionBy(*key).orderBy("_place"))
    repeats = stage(placed.select(*key, "_place").withColumn("_copy", copy).filter("_copy > 1").select("_place"), "repeated-spectra")
    return placed.join(bounded_broadcast(repeats), "_place", "left_anti").select(*spectra.columns)


def _points(spectra: DataFrame, extra: list) -> DataFrame:
    zipped = F.arrays_zip(F.col("mz").alias("mz"), F.col("intensity").alias("intensity"))
    return spectra.select(
        "filename", "scan_num", "rt", *extra, F.posexplode(zipped).alias("idx", "pt")
    )


def ingest_ms1(spectra: DataFrame) -> DataFrame:
    """(filename, scan_num, idx, rt, mz, intensity) for every MS1 centroid."""
    pts = _points(distinct_spectra(spectra, 1), [])
    return pts.select(
        "filename", "scan_num", F.col("idx").cast("int").alias("idx"), "rt",
        F.col("pt.mz").alias("mz"), F.col("pt.intensity").alias("intensity"),
    )


def ingest_ms2(spectra: DataFrame) -> DataFrame:
    """(filename, scan_num, idx, rt, premz, fragmz, intensity, voltage) for every fragment point."""
    pts = _points(distinct_spectra(spectra, 2), ["precursor_mz", "collision_energy"])
    return pts.select(
        "filename", "scan_num", F.col("idx").cast("int").alias("idx"), "rt",
        F.col("precursor_mz").alias("premz"), F.col("pt.mz").alias("fragmz"),
        F.col("pt.intensity").alias("intensity"), F.col("collision_energy").alias("voltage"),
    )


def all_points(scans: DataFrame) -> DataFrame:
    """Every point of scans of any level, with what is known of its scan. No scan may come twice."""
    pts = _points(scans, ["ms_level", "polarity", "precursor_mz", "collision_energy"])
    return pts.select(
        "filename", "scan_num", F.col("idx").cast("int").alias("idx"), "ms_level", "polarity", "rt",
        "precursor_mz", "collision_energy", "pt.mz", "pt.intensity",
    )


def ms1_scans(spectra: DataFrame) -> DataFrame:
    """(filename, scan_num, rt) of every distinct MS1 spectrum."""
    return spectra.filter("ms_level = 1").select("filename", "scan_num", "rt").dropDuplicates(["filename", "scan_num"])


def clustered_points(points: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """A point table laid out for writing, clustered by file and m/z.

    Range partitioning on (filename, mz) keeps a file's points together and
    sorted, so parquet row-group statistics prune m/z ranges on later reads,
    while a hot file (a long pooled run) is still split over several
    partitions by m/z.
    """
    n = n_partitions or int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return points.repartitionByRange(n, "filename", "mz").sortWithinPartitions("filename", "mz")
