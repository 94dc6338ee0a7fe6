"""Readers, writers and the streaming ingest on files the tests write themselves."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from conftest import data_dir
from tidemass.operators import skyline
from tidemass.plans import targeted as tg
from tidemass.plans import untargeted as ut
from tidemass.sources import keyed_table, sinks
from tidemass.sources.tables import Tables
from tidemass.streaming.export_ingest import RAW_EXPORT_SCHEMA, ingest_until_current


def _write(path, text, newline="\n"):
    with open(path, "w", newline="") as fh:
        fh.write(text.replace("\n", newline))


def _same_rows(a, b):
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_sink_round_trips_exactly(spark, tmp_path):
    qc = tg.qc_area_flags(spark, data_dir("odd"))
    path = str(tmp_path / "qc_csv")
    sinks.write_csv(qc, path)
    _same_rows(sinks.read_csv(spark, path, qc.schema), qc)


def test_materialize_reuses_a_completed_step(spark, tmp_path):
    first = spark.range(5).withColumn("v", F.lit("first"))
    sinks.materialize(first, str(tmp_path), "step")
    again = sinks.materialize(spark.range(7).withColumn("v", F.lit("second")), str(tmp_path), "step")
    assert sorted(tuple(r) for r in again.collect()) == [(i, "first") for i in range(5)]


def test_stream_ingest_equals_batch_typing_and_resumes(spark, tmp_path):
    export = Tables(spark, data_dir("odd")).skyline_export
    ordered = export.withColumn("_k", F.pmod(F.xxhash64(*export.columns), F.lit(3)))
    src = str(tmp_path / "in")
    for i in range(3):
        ordered.filter(F.col("_k") == i).drop("_k").coalesce(1).write.parquet(os.path.join(src, f"b{i}"))
    flat = str(tmp_path / "flat")
    os.makedirs(flat)
    for i in range(3):
        part = [p for p in os.listdir(os.path.join(src, f"b{i}")) if p.endswith(".parquet")]
        for j, p in enumerate(part):
            os.link(os.path.join(src, f"b{i}", p), os.path.join(flat, f"b{i}-{j}.parquet"))
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    got = ingest_until_current(spark, flat, table, ckpt)
    _same_rows(got.select(*skyline.skyline_combine(export).columns), skyline.skyline_combine(export))
    # a repeated file arriving later adds nothing
    first = sorted(os.listdir(flat))[0]
    os.link(os.path.join(flat, first), os.path.join(flat, "zz-repeat.parquet"))
    again = ingest_until_current(spark, flat, table, ckpt)
    assert again.count() == got.count()


def test_stream_ingest_takes_the_corrected_row(spark, tmp_path):
    row = ("invented", "compound", 90.5, "61.0", "1000", "1", "2", "#N/A", "pos", "a.csv")
    source, table, ckpt = (str(tmp_path / name) for name in ("in", "table", "ckpt"))
    spark.createDataFrame([row], RAW_EXPORT_SCHEMA).coalesce(1).write.parquet(source)
    assert [r.area for r in ingest_until_current(spark, source, table, ckpt).collect()] == [1000.0]
    corrected = (*row[:4], "900", *row[5:])
    spark.createDataFrame([corrected], RAW_EXPORT_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    assert [r.area for r in ingest_until_current(spark, source, table, ckpt).collect()] == [900.0]


def test_a_batch_counts_once_and_readers_see_whole_changes(spark, tmp_path):
    """Also if it is given again after a stop; rows made up for the test."""
    table, schema = str(tmp_path / "table"), "name string, place int, value double"
    rows = lambda *given: spark.createDataFrame(list(given), schema)
    newest = lambda both: both.groupBy("name", "place").agg(F.max("value").alias("value"))
    assert keyed_table.read(spark, table, schema).count() == 0
    keyed_table.change(table, rows(("a", 1, 1.0), ("b", 1, 1.0), (None, 1, 5.0)), ["name"], newest, 0)
    before = keyed_table.buckets(spark, table)
    keyed_table.change(table, rows(("a", 1, 2.0), ("a", 2, 7.0)), ["name"], newest, 1)
    keyed_table.change(table, rows(("a", 1, 99.0)), ["name"], newest, 1)
    found = sorted((r.name or "", r.place, r.value) for r in keyed_table.read(spark, table, schema).collect())
    assert found == [("", 1, 5.0), ("a", 1, 2.0), ("a", 2, 7.0), ("b", 1, 1.0)]
    after = keyed_table.buckets(spark, table)
    assert sum(before.get(name) != folder for name, folder in after.items()) == 1


def test_mgf_text_is_written_in_order(spark, tmp_path):
    blocks = ut.mgf_text(spark, data_dir("sf0.01"), str(tmp_path))
    parts = sorted(name for name in os.listdir(tmp_path / "mgf") if name.startswith("part-"))
    text = "".join((tmp_path / "mgf" / name).read_text() for name in parts)
    assert text.count("BEGIN IONS") == text.count("END IONS") == blocks.count() > 0
    titles = re.findall("TITLE=(.*)", text)
    assert titles == sorted(titles)
    for block in blocks.limit(20).collect():
        lines = block.text.strip().split("\n")
        peaks = [tuple(map(float, ln.split())) for ln in lines[5:-1]]
        assert lines[0] == "BEGIN IONS" and lines[-1] == "END IONS"
        assert peaks == sorted(peaks) and len(peaks) > 0
