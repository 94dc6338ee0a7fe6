"""A stored table whose rows are replaced by key.

Rows lie in buckets by a hash of some key columns. A change writes the buckets it touches anew,
next to the old ones, and then a small pointer file that names the folder of every bucket.
Readers follow the newest pointer, so they see a change as a whole or not at all. Each change has
a number, and one whose pointer is there is never made again: a stream that starts again after
a stop adds nothing twice.

Old folders and pointers are kept; clearing them is left to whoever looks after the storage.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 64


def _pointers(spark: SparkSession, table: str):
    """The file system, the folder of the pointers, and the numbers of the changes made."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table.rstrip('/')}/pointers")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [x.getPath().getName() for x in fs.listStatus(path)] if fs.exists(path) else []
    return fs, path, sorted(int(name) for name in names if name.isdigit())


def buckets(spark: SparkSession, table: str) -> dict[str, str]:
    """The folder of every bucket that has rows, by the newest pointer."""
    _, path, changes = _pointers(spark, table)
    return json.loads(spark.read.text(f"{path}/{changes[-1]}", wholetext=True).first()[0]) if changes else {}


def read(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All rows as they stand."""
    folders = list(buckets(spark, table).values())
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def change(table: str, rows: DataFrame, bucket_by: list[str], merge: Callable[[DataFrame], DataFrame], number: int, n_buckets: int = BUCKETS) -> None:
    """Put ``rows`` into the table, as change ``number``.

    ``merge`` gets old and new rows of the buckets concerned, and leaves one row for each key.
    Rows with equal keys must be equal in ``bucket_by``. ``n_buckets`` is fixed for a table.
    """
    spark = rows.sparkSession
    fs, path, changes = _pointers(spark, table)
    if changes and changes[-1] >= number:
        return
    bucket: Column = F.pmod(F.xxhash64(*bucket_by), F.lit(n_buckets)).cast("int")
    now = buckets(spark, table)
    touched = [str(row.bucket) for row in rows.select(bucket.alias("bucket")).distinct().collect()]
    old = [now[name] for name in touched if name in now]
    schema = rows.schema
    both = rows.unionByName(spark.read.schema(schema).parquet(*old)) if old else rows
    folder = f"{table.rstrip('/')}/rows/{number}-{uuid.uuid4().hex[:12]}"
    merge(both).withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(folder)
    now |= {name: f"{folder}/bucket={name}" for name in touched}

    # complete under another name first: a pointer is there as a whole or not at all
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    draft = place(path, f"draft-{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(json.dumps(now).encode())
    out.close()
    if not fs.rename(draft, place(path, str(number))):
        raise OSError(f"cannot write the pointer of change {number} of {table}")
