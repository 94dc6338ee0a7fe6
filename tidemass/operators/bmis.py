"""Best-matched internal standard (B-MIS) selection and normalisation.

Every compound ("feature" = compound and polarity) is normalised to every
internal standard of its polarity and to injection volume; the candidate that
most lowers the spread of pooled replicates is accepted when the improvement
clears the cut-offs.

Plan shape: the candidate set is tiny (internal standards x polarities), so
candidates are expanded per *replicate* first (replicates x candidates, with
the IS area and its mean attached) and the big measurement table is joined to
that once on (replicate_name, polarity). No loop over standards, no join of
the measurement table with itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemass.functions.stats import cv, safe_div
from tidemass.functions.text import part, replace_first
from tidemass.operators.skyline import replicate_parts
from tidemass.params import BmisParams
from tidemass.session import BROADCAST_MAX_ROWS, bounded_broadcast

FEATURE = ["mass_feature", "polarity"]


def quan_fragments(transitions: DataFrame) -> DataFrame:
    """(precursor_ion_name, product_mz) of every compound's quantitative fragment.

    Used as the right side of semi joins only, where repeats do not matter, so
    no de-duplicating shuffle is spent on it.
    """
    return transitions.filter(F.col("quan_trace") == "yes").select(
        F.col("compound_name").alias("precursor_ion_name"), F.col("daughter_mz").alias("product_mz")
    )


def bmis_base(qc: DataFrame, transitions: DataFrame) -> DataFrame:
    """Sample and pooled rows of the quantitative fragment with their QC'd area."""
    rows = qc.filter(F.col("replicate_name").contains("Smp") | F.col("replicate_name").contains("Poo"))
    rows = rows.join(bounded_broadcast(quan_fragments(transitions)), ["precursor_ion_name", "product_mz"], "left_semi")
    return rows.select(
        "replicate_name",
        F.col("precursor_ion_name").alias("mass_feature"),
        "polarity",
        "area_with_qc",
    )


def _is_names(is_key: DataFrame) -> DataFrame:
    """Internal-standard names, for semi joins (repeats harmless)."""
    return is_key.select(F.col("internal_standard").alias("mass_feature"))


def is_issues(base: DataFrame, is_key: DataFrame) -> DataFrame:
    """Internal-standard rows without a usable (QC'd) area."""
    return (
        base.join(bounded_broadcast(_is_names(is_key)), "mass_feature", "left_semi")
        .filter(F.col("area_with_qc").isNull())
        .select("replicate_name", "mass_feature", "polarity")
    )


def _replicate_candidates(base: DataFrame, is_key: DataFrame, sample_key: DataFrame, p: BmisParams) -> DataFrame:
    """(replicate_name, polarity, mis, is_area, mean_is) for every candidate of every replicate."""
    is_rows = base.join(bounded_broadcast(_is_names(is_key)), "mass_feature", "left_semi").select(
        "replicate_name", "polarity", F.col("mass_feature").alias("mis"), F.col("area_with_qc").alias("is_area")
    )
    replicates = base.select("replicate_name", "polarity").distinct()
    is_cands = is_rows.select("polarity", "mis").distinct()
    inj_cands = replicates.select("polarity").distinct().withColumn("mis", F.lit(p.injection_volume))
    candidates = is_cands.unionByName(inj_cands)
    # Candidates are at most (internal standards + 1) per polarity: a bound set by
    # the internal-standard key, checked here on that input table.
    small_key = is_key.limit(BROADCAST_MAX_ROWS // 4 + 1).count() <= BROADCAST_MAX_ROWS // 4
    if small_key:
        candidates = F.broadcast(candidates)

    key = sample_key.select(
        replace_first("sample_name", "-", ".").alias("join_name"), F.col("inj_vol").alias("key_inj_vol")
    )
    grid = replicates.join(candidates, "polarity").withColumn(
        "join_name", replace_first("replicate_name", "-", ".")
    )
    grid = (
        grid.join(is_rows, ["replicate_name", "polarity", "mis"], "left")
        .join(key, "join_name", "left")
        .withColumn(
            "is_area",
            F.when(F.col("mis") == p.injection_volume, F.col("key_inj_vol")).otherwise(F.col("is_area")),
        )
        .drop("join_name", "key_inj_vol")
    )
    means = grid.groupBy("polarity", "mis").agg(F.avg("is_area").alias("mean_is"))
    if small_key:
        means = F.broadcast(means)
    return grid.join(means, ["polarity", "mis"], "left")


def bmis_normalize(base: DataFrame, is_key: DataFrame, sample_key: DataFrame, params: BmisParams = BmisParams()) -> DataFrame:
    """One row per (base row, candidate standard) with the adjusted area."""
    grid = _replicate_candidates(base, is_key, sample_key, params)
    rows = base.join(grid, ["replicate_name", "polarity"])
    adjusted = safe_div("area_with_qc", "is_area") * F.col("mean_is")
    return rows.select(
        "replicate_name", "mass_feature", "polarity", "mis", "area_with_qc", adjusted.alias("adjusted_area")
    )


def pooled_rsd(normalized: DataFrame) -> DataFrame:
    """Mean over pooled sample ids of the per-sample-id RSD, per (feature, candidate)."""
    poo = normalized.filter(part("replicate_name", "_", 2) == "Poo").withColumn(
        "samp_id", part("replicate_name", "_", 3)
    )
    per_samp = poo.groupBy("samp_id", *FEATURE, "mis").agg(cv("adjusted_area").alias("rsd"))
    return per_samp.groupBy(*FEATURE, "mis").agg(F.avg("rsd").alias("rsd_of_poo"))


def _least(rsd_col: str, name_col: str) -> F.Column:
    """Name with the least non-null rsd, ties to the smaller name."""
    return F.min_by(F.col(name_col), F.when(F.col(rsd_col).isNotNull(), F.struct(rsd_col, name_col)))


def bmis_select(normalized: DataFrame, params: BmisParams = BmisParams()) -> DataFrame:
    """Chosen internal standard per feature; injection volume unless the pick clears the cut-offs."""
    inj = params.injection_volume
    rsd = pooled_rsd(normalized)
    picked = rsd.groupBy(*FEATURE).agg(
        _least("rsd_of_poo", "mis").alias("picked_is"),
        F.min("rsd_of_poo").alias("picked_rsd"),
        F.max(F.when(F.col("mis") == inj, F.col("rsd_of_poo"))).alias("orig_rsd"),
    )
    features = normalized.select(*FEATURE).distinct()
    pct = safe_div(F.col("orig_rsd") - F.col("picked_rsd"), F.col("orig_rsd"))
    accept = F.coalesce((F.col("percent_change") > params.cut_off) & (F.col("orig_rsd") > params.cut_off2), F.lit(False))
    return (
        features.join(picked, FEATURE, "left")
        .withColumn("percent_change", pct)
        .withColumn("accept_mis", accept)
        .select(
            *FEATURE,
            "picked_is",
            "orig_rsd",
            "percent_change",
            "accept_mis",
            F.when(F.col("accept_mis"), F.col("picked_is")).otherwise(F.lit(inj)).alias("final_bmis"),
            F.when(F.col("accept_mis"), F.col("picked_rsd")).otherwise(F.col("orig_rsd")).alias("final_rsd"),
        )
    )


def bmis_select_pairwise(normalized: DataFrame, params: BmisParams = BmisParams()) -> DataFrame:
    """The pick tested against every internal standard as baseline; one row per accepting baseline."""
    rsd = pooled_rsd(normalized).filter(F.col("mis") != params.injection_volume)
    picked = rsd.groupBy(*FEATURE).agg(
        _least("rsd_of_poo", "mis").alias("final_bmis"), F.min("rsd_of_poo").alias("final_rsd")
    )
    baselines = rsd.filter(F.col("rsd_of_poo").isNotNull()).select(
        *FEATURE, F.col("mis").alias("baseline_is"), F.col("rsd_of_poo").alias("orig_rsd")
    )
    pct = safe_div(F.col("orig_rsd") - F.col("final_rsd"), F.col("orig_rsd"))
    accept = (pct > params.cut_off) & (F.col("orig_rsd") > params.cut_off2)
    return (
        baselines.join(picked, FEATURE)
        .filter(F.coalesce(accept, F.lit(False)))
        .select(*FEATURE, "baseline_is", "orig_rsd", "final_bmis", "final_rsd")
    )


def bmis_output(normalized: DataFrame, selection: DataFrame) -> DataFrame:
    """Each sample and pooled row normalised by its feature's chosen standard."""
    sel = selection.select(*FEATURE, F.col("final_bmis").alias("mis"), "orig_rsd", "final_rsd")
    rows = normalized.join(sel, [*FEATURE, "mis"])
    return rows.select(
        "replicate_name",
        "mass_feature",
        "polarity",
        F.col("mis").alias("final_bmis"),
        "orig_rsd",
        "final_rsd",
        *replicate_parts(),
        "area_with_qc",
        "adjusted_area",
        F.concat_ws(" ", "replicate_name", "mass_feature").alias("run_cmpd"),
    )


def bmis_report(selection: DataFrame, params: BmisParams = BmisParams()) -> DataFrame:
    """Share of features whose chosen standard is not injection volume."""
    picked = F.col("final_bmis") != params.injection_volume
    return selection.agg(
        F.count(F.lit(1)).alias("n_features"),
        F.count(F.when(picked, F.lit(1))).alias("n_picked"),
    ).select(
        "n_features",
        "n_picked",
        safe_div(F.col("n_picked").cast("double"), F.col("n_features")).alias("pct_picked"),
        F.lit(params.cut_off).alias("cut_off"),
        F.lit(params.cut_off2).alias("cut_off2"),
    )
