"""One function of (session, data folder) for each job on text corpora."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemass.llm import contamination, divergence_rules, language, license_scan, mixing, quality_model, repeated_passages, similar_texts, vector_codes, virtual_shards, web_archive
from tidemass.session import fresh_folder
from tidemass.sources.tables import load


def held_out() -> Column:
    """A quarter of all documents, by their number: nothing is learned from them."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs = load(spark, data_dir, "documents")
    found = language.identify(docs, language.learn_dictionaries(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the archives say about every page after all pages were written to them."""
    folder = fresh_folder(spark, "archives")
    web_archive.write_archives(load(spark, data_dir, "pages"), folder)
    number = lambda name: F.expr(f"try_cast(substring({name}, {len(web_archive.RECORD) + 1}) as long)")
    return web_archive.read_archives(spark, folder).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like ordinary text of their corpus, and the figures behind it."""
    return divergence_rules.apply_rules(load(spark, data_dir, "documents"))


def shard_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in 24 shards of near equal size."""
    docs = load(spark, data_dir, "documents")
    found = virtual_shards.placed(docs, virtual_shards.plan_shards(docs))
    return found.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_texts.similar_texts(load(spark, data_dir, "documents"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in how many of its items."""
    return contamination.find_contamination(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely an editor would call each document good, learned from labels."""
    docs = load(spark, data_dir, "documents")
    trees = quality_model.learn(docs, load(spark, data_dir, "labels"), ~held_out())
    return quality_model.score(docs, trees).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def mixed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a sample with flatter shares of source, language and topic takes."""
    return mixing.mix(load(spark, data_dir, "documents")).drop("text", "n_chars")


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 35 words and more that recur in the corpus."""
    return repeated_passages.remove_repeated_passages(load(spark, data_dir, "documents")).drop("kept_text")


def vectors_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code of four bytes for every embedding, and what is lost by it."""
    return vector_codes.compress(load(spark, data_dir, "embeddings"))


def licenses_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences and rights statements that every document names."""
    return license_scan.label_summary(license_scan.scan_licenses(load(spark, data_dir, "documents")))
