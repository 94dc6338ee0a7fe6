"""Incremental ingest of instrument exports with Structured Streaming.

New export files dropped into a folder are typed as in
:func:`tidemass.operators.skyline.skyline_combine` and put into a stored table by key: a corrected
row replaces the older one, a repeated row changes nothing, a late row is added when it comes.
The checkpoint folder records which files have been read. Stopping and restarting with the same
folders resumes without loss or double rows, as the table knows the batches it has taken in
(:mod:`tidemass.sources.keyed_table`).

Scale notes: the stream keeps no state. A batch rewrites the buckets of its replicates only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemass.functions.text import parse_measure
from tidemass.operators.skyline import KEY, MEASURES
from tidemass.sources import keyed_table

RAW_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("replicate_name", T.StringType()),
        T.StructField("precursor_ion_name", T.StringType()),
        T.StructField("product_mz", T.DoubleType()),
        T.StructField("retention_time", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("background", T.StringType()),
        T.StructField("height", T.StringType()),
        T.StructField("mass_error_ppm", T.StringType()),
        T.StructField("polarity", T.StringType()),
        T.StructField("export_file", T.StringType()),
    ]
)


ARRIVED = "arrived"


def typed_arrivals(stream: DataFrame) -> DataFrame:
    """Typed measurement rows with the time of the file that brought them."""
    return stream.select(
        *KEY, *[parse_measure(m).alias(m) for m in MEASURES], F.col("_metadata.file_modification_time").alias(ARRIVED)
    )


def latest_rows(arrivals: DataFrame) -> DataFrame:
    """The latest arrival of every key, with the columns of ``arrivals``.

    Of rows that came at the same time the one with the larger measures counts, null being
    the smallest, so the result doesn't depend on the order of rows.
    """
    latest = arrivals.groupBy(*KEY).agg(F.max(F.struct(ARRIVED, *MEASURES)).alias("latest"))
    return latest.select(*KEY, *[f"latest.{m}" for m in (*MEASURES, ARRIVED)])


def measurements(spark: SparkSession, table_dir: str) -> DataFrame:
    """The measurement table as it stands."""
    kinds = {"product_mz": "double", ARRIVED: "timestamp"} | dict.fromkeys(MEASURES, "double")
    schema = ", ".join(f"{name} {kinds.get(name, 'string')}" for name in (*KEY, *MEASURES, ARRIVED))
    column = F.concat(F.lit("HILIC"), F.col("polarity")).alias("column")
    return keyed_table.read(spark, table_dir, schema).select(*KEY, column, *MEASURES)


def start_export_ingest(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    fmt: str = "parquet",
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream from ``source_dir`` into the stored table ``table_dir``.

    With ``available_now`` the query processes every file present (in
    ``files_per_batch`` steps) and stops; otherwise it keeps polling.
    """
    stream = (
        spark.readStream.schema(RAW_EXPORT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .format(fmt)
        .load(source_dir)
    )

    def put(batch: DataFrame, number: int) -> None:
        keyed_table.change(table_dir, batch, ["replicate_name"], latest_rows, number)

    writer = typed_arrivals(stream).writeStream.foreachBatch(put).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingest_until_current(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                         files_per_batch: int = 1) -> DataFrame:
    """Process every export file now present and return the measurement table."""
    query = start_export_ingest(spark, source_dir, table_dir, checkpoint_dir, files_per_batch)
    query.awaitTermination()
    return measurements(spark, table_dir)
