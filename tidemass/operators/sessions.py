"""Gap sessions over a globally sorted column, without a single-partition window.

A session starts wherever a value exceeds the previous value (in sort order,
within the same sequence) by more than ``gap``; each row is labelled with the
first (least) value of its session.

Plan: range-partition by (sequence, value, tie-break) so every task holds one
contiguous slice of the global order and a hot sequence is split over many
tasks. Each slice is labelled locally with ordinary window functions keyed by
the slice id. Only the slice boundaries travel: a per-slice summary (a few
rows per task) gives each slice its predecessor row and the label carried in
from earlier slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemass.session import shared_dir, stage


def gap_sessions(
    df: DataFrame,
    seq_cols: list[str],
    value: str,
    tiebreak: str,
    gap: float,
    label: str,
    n_slices: int | None = None,
) -> DataFrame:
    """``df`` plus column ``label``: the least ``value`` of the row's session."""
    spark = df.sparkSession
    n = n_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [*seq_cols, value, tiebreak]
    seq = F.struct(*[F.col(c) for c in seq_cols]) if seq_cols else F.lit(0)
    # The slice of a row must be the same in every branch below; range bounds are
    # sampled, so the sliced rows are checkpointed once (reliably, in the shared
    # work folder) instead of being re-partitioned per branch.
    shared_dir(spark)
    sliced = (
        df.repartitionByRange(n, *order).withColumn("_slice", F.spark_partition_id()).withColumn("_seq", seq)
        .checkpoint(eager=True)
    )

    # boundary rows of every non-empty slice
    ends = sliced.groupBy("_slice").agg(
        F.min_by(F.struct("_seq", F.col(value).alias("v")), F.struct(*order)).alias("_first"),
        F.max_by(F.struct("_seq", F.col(value).alias("v")), F.struct(*order)).alias("_last"),
    )
    ws = Window.orderBy("_slice")  # over slice summaries only: one row per task
    prev = F.lag("_last").over(ws)
    first_starts = ends.select(
        "_slice",
        (prev.isNull() | (prev["_seq"] != F.col("_first._seq")) | ((F.col("_first.v") - prev["v"]) > F.lit(gap))).alias(
            "_first_start"
        ),
    )

    w = Window.partitionBy("_slice").orderBy(*order)
    prev_v, prev_seq = F.lag(value).over(w), F.lag("_seq").over(w)
    local_start = (prev_seq != F.col("_seq")) | ((F.col(value) - prev_v) > F.lit(gap))
    rows = sliced.join(F.broadcast(first_starts), "_slice").withColumn(
        "_start", F.when(prev_v.isNull() & prev_seq.isNull(), F.col("_first_start")).otherwise(local_start)
    )
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_local", F.last(F.when(F.col("_start"), F.col(value)), ignorenulls=True).over(upto))

    last_start = rows.groupBy("_slice").agg(
        F.max_by(F.col(value), F.when(F.col("_start"), F.struct(*order))).alias("_slice_start")
    )
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_start.select("_slice", F.last("_slice_start", ignorenulls=True).over(before).alias("_carry"))
    out = rows.join(F.broadcast(carry), "_slice", "left").withColumn(label, F.coalesce("_local", "_carry"))
    return out.drop("_slice", "_seq", "_first_start", "_start", "_local", "_carry")


def sequence_numbers(df: DataFrame, seq_cols: list[str], order: list[str], label: str,
                     n_slices: int | None = None) -> DataFrame:
    """``df`` plus ``label``: the 1-based position of each row in ``order`` within its sequence.

    Same slicing as :func:`gap_sessions`, so a sequence holding a large share of
    all rows is numbered by many tasks: rows are range-partitioned by
    (sequence, order), numbered locally per (slice, sequence), and each slice
    adds the row count of the earlier slices of the same sequence. Only the
    per-(slice, sequence) counts cross tasks. ``order`` should be unique within
    a sequence for the numbering to be deterministic.
    """
    spark = df.sparkSession
    n = n_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = stage(
        df.repartitionByRange(n, *seq_cols, *order).withColumn("_slice", F.spark_partition_id()), "numbered-slices"
    )
    counts = sliced.groupBy("_slice", *seq_cols).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*seq_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    # one row per (slice, sequence): at most slices + sequences rows; adaptive
    # execution broadcasts it once its measured size is known
    offsets = counts.select("_slice", *seq_cols, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_slice", *seq_cols).orderBy(*order))
    return (
        sliced.withColumn("_local", local)
        .join(offsets, ["_slice", *seq_cols])
        .withColumn(label, (F.col("_local") + F.col("_offset")).cast("long"))
        .drop("_slice", "_local", "_offset")
    )


def exact_medians(df: DataFrame, keys: list[str], columns: dict[str, str]) -> DataFrame:
    """``keys`` and, for each column, its exact median under the given name.

    Nulls don't count; a group without any value in a column has a null there, and one
    without any value at all has no row. The values of a group are numbered over many
    tasks and only the one or two in the middle are averaged, so no task holds a group.
    """
    values = F.array(*[F.struct(F.lit(name).alias("_name"), F.col(c).cast("double").alias("_value")) for c, name in columns.items()])
    long = df.select(*keys, F.inline(values)).filter("_value is not null").withColumn("_tie", F.monotonically_increasing_id())
    group = [*keys, "_name"]
    numbered = sequence_numbers(long, group, ["_value", "_tie"], "_at").drop("_tie")
    sizes = numbered.groupBy(*group).agg(F.max("_at").alias("_n"))
    middle = numbered.join(sizes, group).filter("_at between floor((_n + 1) / 2) and ceil((_n + 1) / 2)")
    return middle.groupBy(*keys).agg(*[F.avg(F.when(F.col("_name") == name, F.col("_value"))).alias(name) for name in columns.values()])
