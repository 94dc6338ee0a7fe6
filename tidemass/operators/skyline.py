"""Targeted clean-up of peak-integration exports.

The export is a long table with one row per (replicate, compound, fragment,
polarity) whose measures arrive as text. These operators type it, remove
repeated rows, flag low areas, and derive the small reports used by the
later internal-standard and quantification steps.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemass.functions.text import blank_to_null, parse_measure, part, replace_first, trim_ws
from tidemass.params import QCParams
from tidemass.session import bounded_broadcast, stage

KEY = ["replicate_name", "precursor_ion_name", "product_mz", "polarity"]
MEASURES = ["retention_time", "area", "background", "height", "mass_error_ppm"]
AREA_MIN_FLAG = "area.min.Flag"


def skyline_combine(export: DataFrame) -> DataFrame:
    """Typed, de-duplicated long measurement table.

    Measures are parsed from text (white space trimmed, '#N/A' and non-numbers
    become null); ``column`` tags the chromatography and polarity. Repeated and
    late rows collapse on the key with a partial (map-side) aggregate, so a hot
    key never ships all its copies to one task.
    """
    typed = export.select(*KEY, *[parse_measure(m).alias(m) for m in MEASURES])
    return (
        typed.groupBy(*KEY)
        .agg(*[F.max(m).alias(m) for m in MEASURES])
        .select(
            *KEY,
            F.concat(F.lit("HILIC"), F.col("polarity")).alias("column"),
            *MEASURES,
        )
    )


def qc_area_flags(typed: DataFrame, params: QCParams = QCParams()) -> DataFrame:
    """Flag areas below ``area_min`` (numeric comparison) and mask them."""
    flag = F.when(F.col("area") < F.lit(params.area_min), F.lit(AREA_MIN_FLAG))
    return (
        typed.withColumn("area_min_flag", flag)
        .withColumn("area_with_qc", F.when(F.col("area_min_flag").isNull(), F.col("area")))
        .withColumn("all_flags", blank_to_null(F.concat_ws(", ", F.col("area_min_flag"))))
    )


def qc_parameter_rows(spark, params: QCParams = QCParams()) -> DataFrame:
    """The parameter values a QC run used, with the run date, as (parameter, value, run_date)."""
    return spark.createDataFrame(
        [("area_min", float(params.area_min))], "parameter string, value double"
    ).withColumn("run_date", F.current_date())


def identify_duplicates(export: DataFrame) -> DataFrame:
    """Compounds with some (replicate, compound, fragment) seen in two or more polarities."""
    return (
        export.select("replicate_name", "precursor_ion_name", "product_mz", "polarity")
        .groupBy("replicate_name", "precursor_ion_name", "product_mz")
        .agg(F.countDistinct("polarity").alias("n_pol"))
        .filter(F.col("n_pol") >= 2)
        .select("precursor_ion_name")
        .distinct()
    )


def duplicate_stats(qc: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Per polarity, row count, mean and sd of QC'd areas of cross-polarity duplicates."""
    return (
        qc.join(duplicates, "precursor_ion_name", "left_semi")
        .groupBy("precursor_ion_name", "product_mz", "polarity")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg("area_with_qc").alias("mean_area"),
            F.stddev_samp("area_with_qc").alias("sd_area"),
        )
    )


def rt_reference(typed: DataFrame) -> DataFrame:
    """Numeric retention-time range of each compound over standard runs."""
    return (
        typed.filter(F.col("replicate_name").rlike("(?i)std"))
        .groupBy("precursor_ion_name")
        .agg(F.min("retention_time").alias("rt_min"), F.max("retention_time").alias("rt_max"))
    )


def area_table(typed: DataFrame) -> DataFrame:
    """Sample and pooled areas per compound, fragment and polarity."""
    return typed.filter(
        F.col("replicate_name").contains("Smp") | F.col("replicate_name").contains("Poo")
    ).select(*KEY, "area")


def run_types(export: DataFrame) -> DataFrame:
    """Distinct lower-cased run types: the first text between two underscores."""
    rt = F.lower(F.regexp_extract("replicate_name", r"(?<=_)[^_]+(?=_)", 0))
    return (
        export.select("replicate_name")
        .distinct()
        .select(rt.alias("run_type"))
        .filter(F.col("run_type") != "")
        .distinct()
    )


def standardize_names(headers: DataFrame, prefix: str = "Lab_") -> DataFrame:
    """Replicate names from wide-export headers.

    A header containing ``prefix`` is first cut to the text after its first '_';
    then the first character (the reader's 'X') is dropped.
    """
    h = F.col("header")
    cut = F.when(h.contains(prefix), F.regexp_replace(h, r"^[^_]*_", "")).otherwise(h)
    return headers.select(h, F.substring(cut, 2, 1 << 30).alias("replicate_name"))


def wide_to_long(wide: DataFrame, id_cols: list[str], value_name: str = "area") -> DataFrame:
    """Gather every column whose name starts with 'X' or 'x' into long form.

    One row per (ids, gathered column); null cells are kept; the value text is
    parsed like any export measure. A row's cells are gathered into one array, as
    ``unpivot`` compiles an expression of its own for each of thousands of columns.
    """
    quoted = lambda c: "`" + c.replace("`", "``") + "`"  # names may hold dots
    ids = [F.col(quoted(c)) for c in id_cols]
    gathered = [c for c in wide.columns if c[:1] in ("X", "x") and c not in id_cols]
    cells = F.expr(f"cast(array({', '.join(map(quoted, gathered))}) as array<string>)")
    long = wide.select(F.struct(*ids).alias("ids"), F.posexplode(cells).alias("place", "raw_value"))
    name = F.get(F.from_json(F.lit(json.dumps(gathered)), "array<string>"), "place")  # one literal, not thousands
    return long.select("ids.*", name.alias("replicate_name"), parse_measure("raw_value").alias(value_name))


def strip_ext(export: DataFrame) -> DataFrame:
    """Data-set names: export file name without folder and without its last four characters."""
    base = F.regexp_replace("export_file", r"^.*/", "")
    return (
        export.select("export_file")
        .distinct()
        .withColumn("base", base)
        .select("export_file", F.expr("substring(base, 1, greatest(length(base) - 4, 0))").alias("name"))
    )


def replicate_parts(name_col: str = "replicate_name") -> list:
    """run_date, run_type, samp_id, replicate: the first four '_' parts of a replicate name."""
    return [
        part(name_col, "_", 1).alias("run_date"),
        part(name_col, "_", 2).alias("run_type"),
        part(name_col, "_", 3).alias("samp_id"),
        part(name_col, "_", 4).alias("replicate"),
    ]


def parse_sample(export: DataFrame) -> DataFrame:
    """Replicate-name parts and the run-compound key per (replicate, compound)."""
    return (
        export.select("replicate_name", "precursor_ion_name")
        .distinct()
        .select(
            "replicate_name",
            "precursor_ion_name",
            *replicate_parts(),
            F.concat_ws(" ", "replicate_name", "precursor_ion_name").alias("run_cmpd"),
        )
    )


def _transition_flags(transitions: DataFrame) -> DataFrame:
    t = transitions.select(
        F.col("compound_name").alias("precursor_ion_name"),
        F.col("daughter_mz").alias("product_mz"),
        "quan_trace",
        "second_trace",
    ).dropDuplicates(["precursor_ion_name", "product_mz"])
    return t.select(
        "precursor_ion_name",
        "product_mz",
        F.when(F.col("quan_trace").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("quan_trace") != "no")
        .alias("quan_trace"),
        F.when(F.col("second_trace").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("second_trace") != "")
        .alias("second_trace"),
    )


def _fragment_rows(typed: DataFrame, transitions: DataFrame) -> DataFrame:
    """Typed rows with the fragment flags and the fragment-size check."""
    n_frag = typed.groupBy("precursor_ion_name").agg(
        (F.countDistinct("product_mz") >= 2).alias("two_fragments")
    )
    # one row per compound, written first: the many rows of a compound need no shuffle
    n_frag = bounded_broadcast(stage(n_frag, "fragment-counts"))
    rows = (
        typed.join(n_frag, "precursor_ion_name", "left")
        .join(bounded_broadcast(_transition_flags(transitions)), ["precursor_ion_name", "product_mz"], "left")
    )
    qt5 = F.when(F.col("two_fragments") & F.col("quan_trace"), F.lit(0.05) * F.col("product_mz"))
    return rows.withColumn("qt_five_percent", qt5).withColumn(
        "significant_size", F.col("qt_five_percent") < F.col("product_mz")
    )


def check_fragments(typed: DataFrame, transitions: DataFrame) -> DataFrame:
    """Fragment check over standard runs; 'neg' wins over 'pos' for the area."""
    std = typed.filter(F.col("replicate_name").contains("Std"))
    rows = _fragment_rows(std, transitions)
    return rows.groupBy("replicate_name", "precursor_ion_name", "product_mz").agg(
        F.min_by("area", "polarity").alias("area"),
        F.first("two_fragments").alias("two_fragments"),
        F.first("quan_trace").alias("quan_trace"),
        F.first("second_trace").alias("second_trace"),
        F.first("qt_five_percent").alias("qt_five_percent"),
        F.first("significant_size").alias("significant_size"),
    )


def ion_ratio(typed: DataFrame, transitions: DataFrame) -> DataFrame:
    """Quantitative over secondary fragment area per (replicate, compound, polarity)."""
    rows = _fragment_rows(typed, transitions)
    quan_area = F.min_by("area", F.when(F.col("quan_trace"), F.col("product_mz")))
    second_area = F.min_by("area", F.when(F.col("second_trace"), F.col("product_mz")))
    agg = rows.groupBy("replicate_name", "precursor_ion_name", "polarity").agg(
        quan_area.alias("qa"),
        second_area.alias("sa"),
        F.max(F.coalesce(F.col("significant_size"), F.lit(False))).alias("sig"),
    )
    ratio = F.when(F.col("sig") & (F.col("qa") != 0), F.try_divide("qa", "sa"))
    return agg.select("replicate_name", "precursor_ion_name", "polarity", ratio.alias("ir_ratio"))


def standard_type_of(name_col) -> F.Column:
    """'Standards'|'Water' + '_' + 'Matrix'|'Water' from a standard run's name."""
    c = F.col(name_col) if isinstance(name_col, str) else name_col
    mix = F.when(c.contains("Stds"), F.lit("Standards")).otherwise(F.lit("Water"))
    matrix = F.when(c.contains("Matrix"), F.lit("Matrix")).otherwise(F.lit("Water"))
    return F.concat(mix, F.lit("_"), matrix)


def standard_types(sample_key: DataFrame) -> DataFrame:
    return sample_key.filter(F.col("sample_name").contains("_Std_")).select(
        "sample_name", standard_type_of("sample_name").alias("standard_type")
    )


def sample_key_import(sample_key: DataFrame) -> DataFrame:
    """Sample key with measurement-compatible names (first '-' becomes '.')."""
    return sample_key.select(
        replace_first("sample_name", "-", ".").alias("sample_name"),
        blank_to_null(trim_ws("notes")).alias("notes"),
        "inj_vol",
        "dilution_factor",
    )
