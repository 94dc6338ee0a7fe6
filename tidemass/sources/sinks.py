"""Sinks: CSV for downstream tools, MGF text for formula/structure tools, and
resumable parquet tables for multi-step jobs."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_csv(df: DataFrame, path: str) -> None:
    """CSV files with one header line; null written as 'NA', text padding kept."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "NA")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a :func:`write_csv` table with its schema ('NA' is null)."""
    return (
        spark.read.option("header", True)
        .option("nullValue", "NA")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(schema)
        .csv(path)
    )


def _path(base: str, name: str) -> str:
    return base.rstrip("/") + "/" + name if "://" in base else os.path.join(base, name)


def _complete(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(_path(path, "_SUCCESS"))
    return p.getFileSystem(conf).exists(p)


def state_of(tables: dict[str, DataFrame], *params: object) -> str:
    """A text that changes if any file of the tables does, or any of the parameters."""
    files = [
        table.select(F.lit(name).alias("name"), "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        for name, table in sorted(tables.items())
    ]
    found = reduce(DataFrame.unionByName, files).distinct()
    return f"{found.agg(F.bit_xor(F.xxhash64(*found.columns))).first()[0]} {params}"


def materialize(df: DataFrame, base: str, name: str, made_from: str = "") -> DataFrame:
    """Write ``df`` as table ``name`` under ``base`` unless a complete copy exists; read it back.

    A completed table (with its success marker) that was made from the same state of inputs
    and parameters is reused, so a job that stops resumes from its last written step and a
    changed run starts anew. The state is kept with the table's schema: both are replaced
    together. Reading back also cuts the lineage.
    """
    spark = df.sparkSession
    path = _path(base, name)
    if _complete(spark, path):
        written = spark.read.parquet(path)
        if written.schema[0].metadata.get("made_from", "") == made_from:
            return written
    first = df.columns[0]
    df.withMetadata(first, {"made_from": made_from}).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    path = _path(base, name)
    return spark.read.parquet(path) if _complete(spark, path) else None


def mgf_blocks(features: DataFrame, ms1: DataFrame, ms2: DataFrame) -> DataFrame:
    """MGF text blocks: one MS1 block and one MS2 block per collision voltage per feature.

    ``features``: (feature, mzmed); ``ms1``: (feature, mz, intensity) points of
    the feature's MS1 spectrum; ``ms2``: (feature, voltage, fragmz, intensity).
    Peak lines inside a block are sorted by m/z. Result: (feature, ms_level,
    voltage, text).
    """
    def block(level: int, lines):
        return F.concat_ws(
            "\n",
            F.lit("BEGIN IONS"),
            F.concat(F.lit("TITLE="), F.col("feature")),
            F.concat(F.lit("PEPMASS="), F.col("mzmed").cast("string")),
            F.lit(f"MSLEVEL={level}"),
            F.lit("CHARGE=1+"),
            lines,
            F.lit("END IONS\n"),
        )

    def lines(mz: str):
        pts = F.array_sort(F.collect_list(F.struct(F.col(mz).alias("m"), F.col("intensity").alias("i"))))
        return F.array_join(F.transform(pts, lambda p: F.concat_ws(" ", p["m"].cast("string"), p["i"].cast("string"))), "\n")

    one = ms1.groupBy("feature").agg(lines("mz").alias("_lines")).join(features, "feature")
    one = one.select("feature", F.lit(1).alias("ms_level"), F.lit(None).cast("double").alias("voltage"), block(1, F.col("_lines")).alias("text"))
    two = ms2.groupBy("feature", "voltage").agg(lines("fragmz").alias("_lines")).join(features, "feature")
    two = two.select("feature", F.lit(2).alias("ms_level"), "voltage", block(2, F.col("_lines")).alias("text"))
    return one.unionByName(two)


def write_mgf(blocks: DataFrame, path: str) -> None:
    """Write MGF blocks as text files that hold all features in order, each with its blocks in order."""
    (
        blocks.repartitionByRange("feature", "ms_level", "voltage")
        .sortWithinPartitions("feature", "ms_level", "voltage")
        .select("text")
        .write.text(path)
    )
