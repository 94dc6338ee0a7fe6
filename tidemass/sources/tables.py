"""Named parquet tables of a data folder.

A data folder holds one ``<name>.parquet`` per table: the targeted tables
(``skyline_export``, ``transitions``, ``standards``, ``is_key``, ``sample_key``)
and the untargeted ones (``spectra``, ``peaks``, ``rt_corrections``,
``run_metadata``, ``mass_shifts``, ``elements``, ``iso_abundance``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    if "://" in data_dir:
        return data_dir.rstrip("/") + f"/{name}.parquet"
    return os.path.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy attribute access to the tables of one folder: ``Tables(spark, d).peaks``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return load(self.spark, self.data_dir, name)
