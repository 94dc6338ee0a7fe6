"""Reference SQL (DuckDB dialect) for best-matched internal standard selection."""

from tidemass.operators.skyline_sql import QC_TABLE_CTE

# sample and pooled rows of each compound's quantitative fragment
BMIS_BASE_CTE = QC_TABLE_CTE + """,
base AS (
  SELECT q.replicate_name, q.precursor_ion_name AS mass_feature, q.polarity, q.area_with_qc
  FROM qc q
  WHERE (contains(q.replicate_name, 'Smp') OR contains(q.replicate_name, 'Poo'))
    AND (q.precursor_ion_name, q.product_mz) IN (
      SELECT (compound_name, daughter_mz) FROM transitions WHERE quan_trace = 'yes')
)"""

# every base row normalised by every candidate standard of its polarity and by injection volume
NORMALIZED_CTE = BMIS_BASE_CTE + """,
is_rows AS (SELECT * FROM base WHERE mass_feature IN (SELECT internal_standard FROM is_key)),
cands AS (
  SELECT DISTINCT polarity, mass_feature AS mis FROM is_rows
  UNION SELECT DISTINCT polarity, 'Inj_vol' FROM base
),
reps AS (SELECT DISTINCT replicate_name, polarity FROM base),
skey AS (SELECT regexp_replace(sample_name, '-', '.') AS join_name, inj_vol FROM sample_key),
grid AS (
  SELECT r.replicate_name, r.polarity, c.mis,
    CASE WHEN c.mis = 'Inj_vol' THEN k.inj_vol ELSE i.area_with_qc END AS is_area
  FROM reps r JOIN cands c USING (polarity)
  LEFT JOIN is_rows i ON i.replicate_name = r.replicate_name AND i.polarity = r.polarity AND i.mass_feature = c.mis
  LEFT JOIN skey k ON k.join_name = regexp_replace(r.replicate_name, '-', '.')
),
means AS (SELECT polarity, mis, avg(is_area) AS mean_is FROM grid GROUP BY polarity, mis),
normalized AS (
  SELECT b.replicate_name, b.mass_feature, b.polarity, g.mis, b.area_with_qc,
    CASE WHEN g.is_area <> 0 THEN b.area_with_qc / g.is_area * m.mean_is END AS adjusted_area
  FROM base b JOIN grid g USING (replicate_name, polarity)
  JOIN means m ON m.polarity = g.polarity AND m.mis = g.mis
)"""

POOLED_RSD_CTE = NORMALIZED_CTE + """,
per_samp AS (
  SELECT string_split(replicate_name, '_')[3] AS samp_id, mass_feature, polarity, mis,
    CASE WHEN avg(adjusted_area) <> 0 THEN stddev_samp(adjusted_area) / avg(adjusted_area) END AS rsd
  FROM normalized WHERE string_split(replicate_name, '_')[2] = 'Poo'
  GROUP BY 1, 2, 3, 4
),
rsd AS (SELECT mass_feature, polarity, mis, avg(rsd) AS rsd_of_poo FROM per_samp GROUP BY 1, 2, 3)"""

SELECTION_CTE = POOLED_RSD_CTE + """,
picked AS (
  SELECT mass_feature, polarity,
    arg_min(mis, (rsd_of_poo, mis)) FILTER (WHERE rsd_of_poo IS NOT NULL) AS picked_is,
    min(rsd_of_poo) AS picked_rsd,
    max(rsd_of_poo) FILTER (WHERE mis = 'Inj_vol') AS orig_rsd
  FROM rsd GROUP BY mass_feature, polarity
),
feats AS (SELECT DISTINCT mass_feature, polarity FROM normalized),
sel0 AS (
  SELECT f.mass_feature, f.polarity, p.picked_is, p.orig_rsd, p.picked_rsd,
    CASE WHEN p.orig_rsd <> 0 THEN (p.orig_rsd - p.picked_rsd) / p.orig_rsd END AS percent_change
  FROM feats f LEFT JOIN picked p USING (mass_feature, polarity)
),
selection AS (
  SELECT mass_feature, polarity, picked_is, orig_rsd, percent_change,
    coalesce(percent_change > 0.4 AND orig_rsd > 0.1, false) AS accept_mis,
    CASE WHEN coalesce(percent_change > 0.4 AND orig_rsd > 0.1, false) THEN picked_is ELSE 'Inj_vol' END AS final_bmis,
    CASE WHEN coalesce(percent_change > 0.4 AND orig_rsd > 0.1, false) THEN picked_rsd ELSE orig_rsd END AS final_rsd
  FROM sel0
)"""

OUTPUT_CTE = SELECTION_CTE + """,
bmis_out AS (
  SELECT n.replicate_name, n.mass_feature, n.polarity, s.final_bmis, s.orig_rsd, s.final_rsd,
    string_split(n.replicate_name, '_')[1] AS run_date, string_split(n.replicate_name, '_')[2] AS run_type,
    string_split(n.replicate_name, '_')[3] AS samp_id, string_split(n.replicate_name, '_')[4] AS replicate,
    n.area_with_qc, n.adjusted_area, n.replicate_name || ' ' || n.mass_feature AS run_cmpd
  FROM normalized n JOIN selection s
    ON s.mass_feature = n.mass_feature AND s.polarity = n.polarity AND s.final_bmis = n.mis
)"""

NORMALIZED_AREAS = f"WITH {NORMALIZED_CTE} SELECT * FROM normalized"

INTERNAL_STANDARD_GAPS = f"""WITH {BMIS_BASE_CTE}
SELECT replicate_name, mass_feature, polarity FROM base
WHERE mass_feature IN (SELECT internal_standard FROM is_key) AND area_with_qc IS NULL"""

BMIS_SELECTION = f"WITH {SELECTION_CTE} SELECT * FROM selection"

BMIS_SELECTION_PAIRWISE = f"""WITH {POOLED_RSD_CTE},
is_rsd AS (SELECT * FROM rsd WHERE mis <> 'Inj_vol'),
picked AS (
  SELECT mass_feature, polarity,
    arg_min(mis, (rsd_of_poo, mis)) FILTER (WHERE rsd_of_poo IS NOT NULL) AS final_bmis,
    min(rsd_of_poo) AS final_rsd
  FROM is_rsd GROUP BY mass_feature, polarity
)
SELECT b.mass_feature, b.polarity, b.mis AS baseline_is, b.rsd_of_poo AS orig_rsd, p.final_bmis, p.final_rsd
FROM is_rsd b JOIN picked p USING (mass_feature, polarity)
WHERE b.rsd_of_poo IS NOT NULL AND b.rsd_of_poo <> 0
  AND (b.rsd_of_poo - p.final_rsd) / b.rsd_of_poo > 0.4 AND b.rsd_of_poo > 0.1"""

BMIS_NORMALIZED_OUTPUT = f"WITH {OUTPUT_CTE} SELECT * FROM bmis_out"

BMIS_ACCEPTANCE_REPORT = f"""WITH {SELECTION_CTE}
SELECT count(*) AS n_features, count(*) FILTER (WHERE final_bmis <> 'Inj_vol') AS n_picked,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE final_bmis <> 'Inj_vol'))::DOUBLE / count(*) END AS pct_picked,
  0.4 AS cut_off, 0.1 AS cut_off2
FROM selection"""
