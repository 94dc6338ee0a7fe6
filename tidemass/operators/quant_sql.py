"""Reference SQL (DuckDB dialect) for quantification: response factors,
concentrations, carbon and nitrogen, mole fractions."""

from tidemass.operators.bmis_sql import OUTPUT_CTE
from tidemass.operators.skyline_sql import QC_TABLE_CTE

_TRIM = "regexp_replace(compound_name, '^\\s+|\\s+$', '', 'g')"

_STANDARD_TYPE = """(CASE WHEN contains({n}, 'Stds') THEN 'Standards' ELSE 'Water' END) || '_' ||
  (CASE WHEN contains({n}, 'Matrix') THEN 'Matrix' ELSE 'Water' END)"""

# standard-run areas of listed HILIC standards with their concentration and formula
QUANT_STEPS = f"""stds AS (
  SELECT {_TRIM} AS precursor_ion_name, polarity,
    arg_min(compound_type, compound_name) AS compound_type, arg_min(conc_um, compound_name) AS conc_um,
    arg_min(formula, compound_name) AS formula
  FROM standards WHERE column_name = 'HILIC' AND conc_um IS NOT NULL GROUP BY 1, 2
),
inputs AS (
  SELECT q.replicate_name, q.precursor_ion_name, q.polarity, s.compound_type, q.area_with_qc, s.conc_um, s.formula
  FROM qc q JOIN stds s USING (precursor_ion_name, polarity)
  WHERE contains(q.replicate_name, 'Std')
    AND (q.precursor_ion_name, q.product_mz) IN (
      SELECT (compound_name, daughter_mz) FROM transitions WHERE quan_trace = 'yes')
),
rf_rows AS (
  SELECT *, CASE WHEN conc_um <> 0 THEN area_with_qc / conc_um END AS rf
  FROM inputs WHERE compound_type <> 'Internal Standard'
),
factors AS (
  SELECT precursor_ion_name, polarity, count(*) AS n_runs,
    CASE WHEN count(*) = count(rf) THEN max(rf) END AS rf_max,
    CASE WHEN count(*) = count(rf) THEN min(rf) END AS rf_min
  FROM rf_rows WHERE {_STANDARD_TYPE.format(n="replicate_name")} = 'Standards_Water'
  GROUP BY precursor_ion_name, polarity
),
ratios AS (
  SELECT precursor_ion_name, polarity, 1.0::DOUBLE AS rf_ratio, bool_or(rf_mean IS NULL) AS missing_mean
  FROM (
    SELECT precursor_ion_name, polarity,
      {_STANDARD_TYPE.format(n="substr(replicate_name, 1, greatest(length(replicate_name) - 2, 0))")} AS standard_type,
      avg(rf) AS rf_mean
    FROM rf_rows GROUP BY 1, 2, 3)
  GROUP BY precursor_ion_name, polarity
)"""

QUANT_INPUTS_CTE = QC_TABLE_CTE + ",\n" + QUANT_STEPS

QUANT_INPUTS = f"WITH {QUANT_INPUTS_CTE} SELECT * FROM inputs"

RESPONSE_FACTORS = f"""WITH {QUANT_INPUTS_CTE}
SELECT *, CASE WHEN rf_min <> 0 THEN rf_max / rf_min END AS rf_diff FROM factors"""

RESPONSE_FACTOR_RATIOS = f"WITH {QUANT_INPUTS_CTE} SELECT * FROM ratios"

QUANT_CTE = OUTPUT_CTE + ",\n" + QUANT_STEPS + """,
vial AS (
  SELECT o.replicate_name, o.mass_feature, o.polarity, o.samp_id, o.adjusted_area,
    (f.rf_min + f.rf_max) / 2 AS rf_ave,
    CASE WHEN (f.rf_min + f.rf_max) <> 0 AND r.rf_ratio <> 0 THEN o.adjusted_area / ((f.rf_min + f.rf_max) / 2) / r.rf_ratio END
      AS umol_in_vial_ave,
    CASE WHEN f.rf_min <> 0 AND r.rf_ratio <> 0 THEN o.adjusted_area / f.rf_min / r.rf_ratio END AS umol_in_vial_max,
    CASE WHEN f.rf_max <> 0 AND r.rf_ratio <> 0 THEN o.adjusted_area / f.rf_max / r.rf_ratio END AS umol_in_vial_min
  FROM bmis_out o
  JOIN ratios r ON r.precursor_ion_name = o.mass_feature AND r.polarity = o.polarity
  LEFT JOIN factors f ON f.precursor_ion_name = o.mass_feature AND f.polarity = o.polarity
),
matched AS (
  SELECT DISTINCT o.replicate_name, k.native AS precursor_ion_name, o.polarity, 100.0::DOUBLE AS umol_in_vial_is
  FROM bmis_out o JOIN (
    SELECT internal_standard, string_split(string_split(internal_standard, ',')[1], '-')[2] AS native
    FROM is_key WHERE concentration_nm IS NOT NULL) k ON k.internal_standard = o.mass_feature
  WHERE k.native IS NOT NULL AND NOT contains(o.replicate_name, 'Std')
),
formulas AS (
  SELECT regexp_replace(compound_name, '^\\s+|\\s+$', '', 'g') AS mass_feature, polarity,
    arg_min(formula, compound_name) AS formula
  FROM standards GROUP BY 1, 2
),
env AS (
  SELECT v.replicate_name, v.mass_feature, v.polarity, v.samp_id,
    coalesce(m.umol_in_vial_is, v.umol_in_vial_ave) AS umol_in_vial_ave,
    CASE WHEN m.umol_in_vial_is IS NULL THEN v.umol_in_vial_max END AS umol_in_vial_max,
    CASE WHEN m.umol_in_vial_is IS NULL THEN v.umol_in_vial_min END AS umol_in_vial_min,
    coalesce(m.umol_in_vial_is, v.umol_in_vial_ave) * 1e-6 * 400 / 5 * 1000 * 2 AS nmol_in_enviro_ave,
    f.formula
  FROM vial v
  LEFT JOIN matched m ON m.replicate_name = v.replicate_name AND m.precursor_ion_name = v.mass_feature
    AND m.polarity = v.polarity
  LEFT JOIN formulas f ON f.mass_feature = v.mass_feature AND f.polarity = v.polarity
),
cn AS (
  SELECT replicate_name, mass_feature, polarity, samp_id, nmol_in_enviro_ave,
    coalesce(
      CASE WHEN regexp_matches(formula, '^C[0-9][0-9]') THEN regexp_extract(formula, '^C([0-9][0-9])', 1) END,
      CASE WHEN regexp_matches(formula, '^C[0-9]') THEN regexp_extract(formula, '^C([0-9])', 1) END)::DOUBLE AS c_atoms,
    CASE WHEN regexp_matches(formula, 'N[^0-9]') THEN 1.0
         WHEN regexp_matches(formula, 'N[0-9]') THEN regexp_extract(formula, 'N([0-9])', 1)::DOUBLE END AS n_atoms
  FROM env
),
cn2 AS (SELECT *, nmol_in_enviro_ave * c_atoms AS nmol_c_ave, nmol_in_enviro_ave * n_atoms AS nmol_n_ave FROM cn),
totals AS (
  SELECT samp_id, coalesce(sum(nmol_c_ave), 0) AS total_c_nm, coalesce(sum(nmol_n_ave), 0) AS total_n_nm
  FROM cn2 GROUP BY samp_id
),
fractions AS (
  SELECT c.replicate_name, c.mass_feature, c.polarity, c.samp_id, c.nmol_in_enviro_ave, c.nmol_c_ave, c.nmol_n_ave,
    CASE WHEN t.total_n_nm <> 0 THEN t.total_c_nm / t.total_n_nm END AS ratio_cn,
    CASE WHEN t.total_c_nm <> 0 THEN c.nmol_c_ave / t.total_c_nm END AS mol_fraction_c,
    CASE WHEN t.total_n_nm <> 0 THEN c.nmol_n_ave / t.total_n_nm END AS mol_fraction_n
  FROM cn2 c LEFT JOIN totals t ON t.samp_id IS NOT DISTINCT FROM c.samp_id
)"""

VIAL_AMOUNTS = f"WITH {QUANT_CTE} SELECT * FROM vial"

MATCHED_IS_AMOUNTS = f"WITH {QUANT_CTE} SELECT * FROM matched"

SEAWATER_CONCENTRATIONS = f"WITH {QUANT_CTE} SELECT * FROM env"

CARBON_NITROGEN_AMOUNTS = f"WITH {QUANT_CTE} SELECT * FROM cn2"

CONCENTRATION_SUMMARY = f"""WITH {QUANT_CTE}
SELECT mass_feature, polarity,
  median(nmol_in_enviro_ave) AS nmol_enviro_med, min(nmol_in_enviro_ave) AS nmol_enviro_min,
  max(nmol_in_enviro_ave) AS nmol_enviro_max,
  median(nmol_c_ave) AS nmol_c_med, min(nmol_c_ave) AS nmol_c_min, max(nmol_c_ave) AS nmol_c_max
FROM cn2 GROUP BY mass_feature, polarity"""

SAMPLE_CN_TOTALS = f"WITH {QUANT_CTE} SELECT * FROM totals"

MOLE_FRACTIONS = f"WITH {QUANT_CTE} SELECT * FROM fractions"

MOLE_FRACTION_SUMMARY = f"""WITH {QUANT_CTE}
SELECT mass_feature, polarity,
  median(nmol_in_enviro_ave) AS nmol_enviro_med, min(nmol_in_enviro_ave) AS nmol_enviro_min,
  max(nmol_in_enviro_ave) AS nmol_enviro_max,
  median(nmol_c_ave) AS nmol_c_med, min(nmol_c_ave) AS nmol_c_min, max(nmol_c_ave) AS nmol_c_max,
  median(mol_fraction_c) AS mol_c_fraction_med, min(mol_fraction_c) AS mol_c_fraction_min,
  max(mol_fraction_c) AS mol_c_fraction_max
FROM fractions GROUP BY mass_feature, polarity"""

FORMULA_ELEMENT_COUNTS = """SELECT formula, regexp_extract(tok, '^[A-Z][a-z]*', 0) AS element,
  sum(CASE WHEN regexp_extract(tok, '[0-9]+$', 0) = '' THEN 1
      ELSE regexp_extract(tok, '[0-9]+$', 0)::BIGINT END)::BIGINT AS n
FROM (SELECT formula, unnest(regexp_extract_all(formula, '[A-Z][a-z]*[0-9]*')) AS tok
      FROM (SELECT DISTINCT formula FROM standards WHERE formula IS NOT NULL))
GROUP BY formula, element"""

# seawater amounts by response ratios measured with standards in water and in matrix
CALIBRATED_AMOUNTS = f"""WITH {OUTPUT_CTE},
{QUANT_STEPS},
listed AS (
  SELECT {_TRIM} AS precursor_ion_name, polarity, arg_min({{'mix': mix, 'ratio': rf_ratio}}, compound_name) AS s
  FROM standards WHERE column_name = 'HILIC' AND conc_um IS NOT NULL GROUP BY 1, 2
),
runs AS (
  SELECT r.*, {_STANDARD_TYPE.format(n="replicate_name")} AS kind, s.ratio AS listed_ratio
  FROM rf_rows r JOIN listed USING (precursor_ion_name, polarity)
  WHERE NOT contains(replicate_name, 'Stds') OR contains(replicate_name, 'Stds' || s.mix)
),
calibrated AS (
  SELECT precursor_ion_name AS mass_feature, polarity, any_value(listed_ratio) AS listed_ratio,
    CASE WHEN bool_and(rf IS NOT NULL) FILTER (WHERE kind = 'Standards_Water') THEN
      (min(rf) FILTER (WHERE kind = 'Standards_Water') + max(rf) FILTER (WHERE kind = 'Standards_Water')) / 2 END AS rf_ave,
    (avg(rf) FILTER (WHERE kind = 'Standards_Matrix') - coalesce(avg(rf) FILTER (WHERE kind = 'Water_Matrix'), 0))
      / nullif(avg(rf) FILTER (WHERE kind = 'Standards_Water'), 0) AS measured
  FROM runs GROUP BY 1, 2
),
amounts AS (
  SELECT replicate_name, mass_feature, polarity, rf_ave,
    CASE WHEN measured > 0 THEN measured ELSE listed_ratio END AS ratio, adjusted_area
  FROM bmis_out JOIN calibrated USING (mass_feature, polarity)
)
SELECT replicate_name, mass_feature, polarity, rf_ave, ratio AS rf_ratio,
  adjusted_area / nullif(rf_ave, 0) / nullif(ratio, 0) AS umol_in_vial,
  adjusted_area / nullif(rf_ave, 0) / nullif(ratio, 0) * 1e-6 * 400 / 5 * 1000 * 2 AS nmol_in_enviro
FROM amounts"""
