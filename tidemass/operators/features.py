"""Feature-level results: summaries, duplicate detection, standard and formula
annotation, isotope/adduct flags and envelopes, isotope atom counts, peak
grouping, untargeted B-MIS and the normalised peak/feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemass.functions.formula import element_counts
from tidemass.functions.stats import pearson, safe_div
from tidemass.functions.text import extract_or_null, trim_ws
from tidemass.operators import bmis
from tidemass.operators.intervals import MZ_BIN, Range, interval_join
from tidemass.operators.sessions import exact_medians, gap_sessions
from tidemass.params import AddisoParams, AnnotateParams, BmisParams, GroupParams
from tidemass.session import bounded_broadcast, stage


def feature_summary(peaks: DataFrame) -> DataFrame:
    """Median m/z and rt, mean area per feature."""
    peaks = peaks.filter(F.col("feature").isNotNull())
    counts = peaks.groupBy("feature").agg(F.count(F.lit(1)).alias("n_peaks"), F.avg("into_area").alias("avgarea"))
    medians = exact_medians(peaks, ["feature"], {"mz": "mzmed", "rt": "rtmed"})
    return counts.join(medians, "feature", "left").select("feature", "n_peaks", "mzmed", "rtmed", "avgarea")


def duplicate_peaks(peaks: DataFrame) -> DataFrame:
    """Peaks sharing a (feature, file) cell with another peak."""
    cell = Window.partitionBy("feature", "filename")
    return (
        peaks.filter(F.col("feature").isNotNull())
        .select("peak_id", "feature", "filename", F.count(F.lit(1)).over(cell).alias("n_in_cell"))
        .filter(F.col("n_in_cell") >= 2)
    )


def match_standards(
    features: DataFrame, standards: DataFrame, run_metadata: DataFrame, params: AnnotateParams = AnnotateParams()
) -> DataFrame:
    """(compound_name, feature) pairs with the feature's median m/z within ppm of the standard's ion m/z."""
    last_run = run_metadata.agg(F.max("date_run")).scalar()
    stds = (
        standards.filter((F.col("polarity") == "pos") & (F.col("date_added") <= last_run))
        .select(trim_ws("compound_name").alias("compound_name"), "mz")
        .distinct()
    )
    tol = params.standard_ppm * 1e-6
    win = stds.select(
        "compound_name", F.col("mz").alias("std_mz"),
        (F.col("mz") * F.lit(1 - tol)).alias("_lo"), (F.col("mz") * F.lit(1 + tol)).alias("_hi"),
    )
    hits = interval_join(win, features.select("feature", "mzmed"), [Range("mzmed", "_lo", "_hi", MZ_BIN)])
    return hits.groupBy("compound_name", "feature").agg(
        F.min("std_mz").alias("mz"), F.first("mzmed").alias("mzmed")
    )


def _shift_stats(matches: DataFrame, peaks: DataFrame) -> DataFrame:
    """Per (feature, shift): median match and correlation of own vs shifted areas across peaks."""
    m = matches.join(peaks.filter(F.col("feature").isNotNull()).select("peak_id", "feature"), "peak_id")
    m = stage(m, "shift-areas")  # read by both the medians and the sums
    sums = m.groupBy("feature", "shift_name").agg(
        pearson("m_area", "area").alias("area_cor"),
        F.avg("m_area").alias("mean_m_area"),
        F.avg("area").alias("mean_shift_area"),
    )
    medians = exact_medians(m, ["feature", "shift_name"], {"match": "med_match"})
    return sums.join(medians, ["feature", "shift_name"], "left")


def flag_addiso(membership: DataFrame, peaks: DataFrame, params: AddisoParams = AddisoParams()) -> DataFrame:
    """Features that are isotopes/adducts of another ion, with their strongest shift."""
    stats = _shift_stats(membership, peaks).filter(
        (F.col("med_match") >= params.remove_match) & (F.col("area_cor") >= params.remove_area_cor)
    )
    # highest area_cor, ties to the smaller shift name
    best = F.min_by(F.struct("shift_name", "med_match", "area_cor"), F.struct(-F.col("area_cor"), F.col("shift_name")))
    return stats.groupBy("feature").agg(best.alias("b")).select("feature", "b.shift_name", "b.med_match", "b.area_cor")


def feature_envelopes(discovery: DataFrame, peaks: DataFrame, params: AddisoParams = AddisoParams()) -> DataFrame:
    """Mean own and shifted areas of clearly present isotopes/adducts per feature."""
    return _shift_stats(discovery, peaks).filter(
        (F.col("med_match") >= params.find_match) & (F.col("area_cor") >= params.find_area_cor)
    ).select("feature", "shift_name", "med_match", "area_cor", "mean_m_area", "mean_shift_area")


def is_peak_labels(run_metadata: DataFrame) -> DataFrame:
    """Run type and injection label from a raw file name."""
    f = F.col("filename")
    return run_metadata.select(
        "filename",
        extract_or_null(f, "Blk|Poo|Smp|Std", 0).alias("run_type"),
        extract_or_null(f, r"(?<=_.{3}_).*(?=\.mzML)", 0).alias("injection"),
    )


def _binomial(k: int, x):
    """C(k, x) for an integer column x, 0 when x > k."""
    terms = F.aggregate(
        F.sequence(F.lit(0), x - F.lit(1)),
        F.lit(1.0),
        lambda acc, i: acc * (F.lit(float(k)) - i) / (i + F.lit(1.0)),
    )
    return F.when(x == 0, F.lit(1.0)).when(x > F.lit(k), F.lit(0.0)).otherwise(terms)


def isotope_counts(discovery: DataFrame, peaks: DataFrame, features: DataFrame, iso_abundance: DataFrame, max_atoms: int = 10) -> DataFrame:
    """Atoms per isotope label from the slope of isotope area on monoisotopic area.

    For k = 0..max_atoms the expected ratio is C(k, x)(p/(1-p))^x; the k whose
    ratio is nearest the fitted slope is reported when the fit is tight
    (0.99 <= r2 < 1) over at least five peaks.
    """
    iso = bounded_broadcast(iso_abundance.select("isotope", "abundance", "n_atoms"))
    m = (
        discovery.filter(F.col("area") > 0)
        .join(iso.select(F.col("isotope").alias("shift_name")), "shift_name", "left_semi")
        .join(peaks.filter(F.col("feature").isNotNull()).select("peak_id", "feature"), "peak_id")
    )
    fits = m.groupBy("feature", F.col("shift_name").alias("isotope")).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("area", "m_area").alias("slope"),
        F.regr_r2("area", "m_area").alias("r2"),
    )
    grid = features.select("feature").join(iso, how="cross")  # every feature x each (few, fixed) isotope label
    rows = grid.join(fits, ["feature", "isotope"], "left")
    odds = F.pow(F.col("abundance") / (F.lit(1.0) - F.col("abundance")), F.col("n_atoms"))
    cands = F.array(*[
        F.struct(F.abs(_binomial(k, F.col("n_atoms")) * odds - F.col("slope")).alias("d"), F.lit(k).alias("k"))
        for k in range(max_atoms + 1)
    ])
    good = (F.col("n") >= 5) & (F.col("r2") >= 0.99) & (F.col("r2") < 1)
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    two = n >= 2
    return rows.select(
        "feature",
        "isotope",
        n.alias("n"),
        F.when(two, F.col("slope")).alias("slope"),
        F.when(two, F.col("r2")).alias("r2"),
        F.when(F.coalesce(good, F.lit(False)), F.array_min(cands)["k"]).cast("int").alias("atoms"),
    )


def formula_masses(standards: DataFrame, elements: DataFrame) -> DataFrame:
    """Exact mass of every distinct database formula; formulas with an unknown element are skipped."""
    formulas = standards.select("formula").filter(F.col("formula").isNotNull()).distinct()
    counts = element_counts(formulas).join(bounded_broadcast(elements), "element", "left")
    return counts.groupBy("formula").agg(
        F.sum(F.col("n") * F.col("mono_mass")).alias("mass"),
        F.count(F.when(F.col("mono_mass").isNull(), F.lit(1))).alias("_unknown"),
    ).filter(F.col("_unknown") == 0).select("formula", "mass")


def formula_candidates(features: DataFrame, masses: DataFrame, params: AnnotateParams = AnnotateParams()) -> DataFrame:
    """Database formulas whose exact mass lies within the m/z-dependent ppm window of mzmed."""
    ppm = F.when(F.col("mzmed") >= params.formula_low_mz, F.lit(params.formula_ppm)).otherwise(
        F.lit(params.formula_ppm * params.formula_low_mz) / F.col("mzmed")
    )
    win = features.select(
        "feature", "mzmed",
        (F.col("mzmed") * (F.lit(1.0) - ppm * F.lit(1e-6))).alias("_lo"),
        (F.col("mzmed") * (F.lit(1.0) + ppm * F.lit(1e-6))).alias("_hi"),
    )
    hits = interval_join(win, masses, [Range("mass", "_lo", "_hi", MZ_BIN)]).select("feature", "formula", "mass")
    return features.select("feature", "mzmed").join(hits, "feature", "left").select("feature", "formula", "mass", "mzmed")


def group_features(peaks: DataFrame, run_metadata: DataFrame, params: GroupParams = GroupParams()) -> DataFrame:
    """Gap grouping of peaks across files by m/z, then by rt, filtered by sample-group presence.

    This is an m/z-then-rt gap grouping of the project's own definition, not
    kernel-density correspondence.
    """
    p = peaks.select("peak_id", "filename", "mz", "rt")
    by_mz = gap_sessions(p, [], "mz", "peak_id", params.mz_gap, "_mz_group")
    by_rt = gap_sessions(by_mz, ["_mz_group"], "rt", "peak_id", params.rt_gap, "_rt_group")
    meta = run_metadata.select("filename", F.col("depth").alias("sample_group"))
    files_per_group = meta.groupBy("sample_group").agg(F.count(F.lit(1)).alias("_files"))
    need = files_per_group.select(
        F.col("sample_group").alias("_need_group"), F.greatest(F.lit(float(params.min_samples)), F.col("_files") * F.lit(params.min_fraction)).alias("_need")
    )
    key = ["_mz_group", "_rt_group"]
    tagged = by_rt.join(bounded_broadcast(meta), "filename", "left")
    presence = tagged.groupBy(*key, "sample_group").agg(F.countDistinct("filename").alias("_n_files"))
    presence = presence.join(bounded_broadcast(need), F.col("sample_group").eqNullSafe(F.col("_need_group")), "left")
    kept = presence.filter(F.col("_n_files") >= F.col("_need")).select(*key).distinct()
    groups = by_rt.groupBy(*key).agg(F.min("mz").alias("group_mz"), F.min("rt").alias("group_rt"))
    return (
        by_rt.join(kept, key, "left_semi")
        .join(groups, key)
        .select("peak_id", "group_mz", "group_rt")
    )


# --- untargeted internal standards and the clean database ------------------------

def internal_standard_peaks(peaks: DataFrame, stan_matches: DataFrame, standards: DataFrame) -> DataFrame:
    """(compound_name, feature, filename, m_area) of features annotated as internal standards."""
    is_names = standards.filter(F.col("compound_type") == "Internal Standard").select(
        trim_ws("compound_name").alias("compound_name")
    ).distinct()
    is_feats = stan_matches.join(is_names, "compound_name", "left_semi").select("compound_name", "feature")
    return (
        peaks.filter(F.col("feature").isNotNull())
        .join(is_feats, "feature")
        .groupBy("compound_name", "feature", "filename")
        .agg(F.max("into_area").alias("m_area"))
    )


def bmis_untargeted(
    peaks: DataFrame, is_peaks: DataFrame, run_metadata: DataFrame, params: BmisParams = BmisParams()
) -> DataFrame:
    """Best-matched internal standard per feature from pooled injections.

    Reuses the targeted selection: a file plays the replicate (its name parts
    give run type and sample id), a feature plays the compound, every
    IS-annotated feature is a candidate and un-normalised area (injection volume
    1 for all files) is the baseline.
    """
    rep = F.regexp_replace("filename", r"\.mzML$", "")
    pol = run_metadata.select("filename", "polarity")
    base = (
        peaks.filter(F.col("feature").isNotNull())
        .join(bounded_broadcast(pol), "filename")
        .groupBy("filename", "feature", "polarity")
        .agg(F.max("into_area").alias("area_with_qc"))
        .select(rep.alias("replicate_name"), F.col("feature").alias("mass_feature"), "polarity", "area_with_qc")
    )
    is_key = is_peaks.select(F.col("feature").alias("internal_standard")).distinct()
    unit_volume = run_metadata.select(rep.alias("sample_name"), F.lit(1.0).alias("inj_vol"))
    # the per-file areas feed four branches of the normalisation and the
    # normalised table two of the selection: each is written once
    base = stage(base, "untargeted-bmis-areas")
    normalized = stage(bmis.bmis_normalize(base, is_key, unit_volume, params), "untargeted-bmis-normalized")
    chosen = bmis.bmis_select(normalized, params)
    # a feature can match several standards: their names share one row
    names = is_peaks.groupBy(F.col("feature").alias("final_bmis")).agg(
        F.array_join(F.array_sort(F.collect_set("compound_name")), "; ").alias("bmis")
    )
    return chosen.join(names, "final_bmis", "left").select(
        F.col("mass_feature").alias("feature"),
        "polarity",
        F.when(F.col("final_bmis") == params.injection_volume, F.lit(None).cast("string")).otherwise(F.col("bmis")).alias("bmis"),
        F.col("final_bmis").alias("bmis_feature"),
        "orig_rsd",
        "final_rsd",
        "accept_mis",
    )


def norm_peaks(
    filled: DataFrame, addiso: DataFrame, chosen: DataFrame, is_peaks: DataFrame, run_metadata: DataFrame
) -> DataFrame:
    """Peak areas normalised by the feature's chosen internal standard; add/iso features dropped.

    One row per peak: the standard is chosen per feature and polarity, and its area is that
    of its own feature in the same file, whatever number of names that feature has.
    """
    keep = filled.filter(F.col("feature").isNotNull()).join(addiso.select("feature"), "feature", "left_anti")
    keep = keep.join(bounded_broadcast(run_metadata.select("filename", "polarity")), "filename", "left")
    isa = is_peaks.groupBy(F.col("feature").alias("bmis_feature"), "filename").agg(F.max("m_area").alias("is_area"))
    choice = chosen.select("feature", "polarity", "bmis", F.when(F.col("bmis").isNotNull(), F.col("bmis_feature")).alias("bmis_feature"))
    rows = keep.join(choice, ["feature", "polarity"], "left").join(isa, ["bmis_feature", "filename"], "left")
    # per-feature mean as a partial aggregate joined back, so a feature holding
    # a large share of all peaks is never gathered into one task
    means = rows.groupBy("feature").agg(F.avg("is_area").alias("_mean_is"))
    rows = rows.join(means, "feature")
    norm = F.when(F.col("bmis").isNull(), F.col("into_area")).otherwise(
        safe_div("into_area", "is_area") * F.col("_mean_is")
    )
    return rows.select("peak_id", "feature", "filename", "mz", "rt", "into_area", "bmis", norm.alias("norm_area"))


def norm_feats(normed: DataFrame, stan_matches: DataFrame, formulas: DataFrame) -> DataFrame:
    """Sample-peak summary per feature with standard, formula, class and structure annotations.

    Class and structure assignments come from external tools; without their
    tables the columns are null.
    """
    smp = normed.filter(F.col("filename").contains("_Smp_"))
    feats = smp.groupBy("feature").agg(
        F.avg("mz").alias("mzmed"), F.avg("rt").alias("rtmed"), F.avg("norm_area").alias("avgarea")
    )
    stans = stan_matches.groupBy("feature").agg(
        F.array_join(F.array_sort(F.collect_set("compound_name")), "; ").alias("standard")
    )
    forms = formulas.filter(F.col("formula").isNotNull()).groupBy("feature").agg(
        F.array_join(F.array_sort(F.collect_set("formula")), "; ").alias("formulas")
    )
    return (
        feats.join(stans, "feature", "left")
        .join(forms, "feature", "left")
        .withColumn("classes", F.lit(None).cast("string"))
        .withColumn("csi_name", F.lit(None).cast("string"))
    )
