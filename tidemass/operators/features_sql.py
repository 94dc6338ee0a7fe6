"""Reference SQL (DuckDB dialect) for raw-scan and feature operators."""

# distinct MS1 spectra flattened to one row per point
MS1_POINTS_CTE = """ms1 AS (SELECT DISTINCT ON (filename, scan_num) * FROM spectra WHERE ms_level = 1),
pts AS (
  SELECT filename, scan_num, (unnest(range(len(mz))))::INT AS idx, rt, unnest(mz) AS mz, unnest(intensity) AS intensity
  FROM ms1
)"""

MS1_POINTS = f"WITH {MS1_POINTS_CTE} SELECT * FROM pts"

MS2_POINTS = """WITH ms2 AS (SELECT DISTINCT ON (filename, scan_num) * FROM spectra WHERE ms_level = 2)
SELECT filename, scan_num, (unnest(range(len(mz))))::INT AS idx, rt, precursor_mz AS premz,
  unnest(mz) AS fragmz, unnest(intensity) AS intensity, collision_energy AS voltage
FROM ms2"""

PEAK_TRACES = f"""WITH {MS1_POINTS_CTE}
SELECT p.peak_id, x.scan_num, x.idx, x.rt, x.mz, x.intensity
FROM peaks p JOIN pts x ON x.filename = p.filename
  AND x.mz BETWEEN p.mzmin AND p.mzmax AND x.rt BETWEEN p.rtmin AND p.rtmax"""

_PEARSON = ("CASE WHEN stddev_samp({a}) * stddev_samp({b}) > 0 "
            "THEN covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b})) END")

_SKEWS = [2.5, 3.0, 4.0, 5.0]


def _qscore() -> str:
    shapes = ",\n    ".join(f"pow(x, {a - 1}) * pow(1 - x, 4) AS s{i}" for i, a in enumerate(_SKEWS))
    smax = ", ".join(f"max(s{i}) OVER p AS smax{i}" for i in range(len(_SKEWS)))
    resid = ", ".join(
        f"intensity / imax - CASE WHEN smax{i} <> 0 THEN s{i} / smax{i} END AS res{i}" for i in range(len(_SKEWS)))
    diffs = ", ".join(f"res{i} - lag(res{i}) OVER o AS d{i}" for i in range(len(_SKEWS)))
    aggs = ",\n    ".join(
        [_PEARSON.format(a="intensity", b=f"s{i}") + f" AS r{i}" for i in range(len(_SKEWS))]
        + [f"stddev_samp(d{i}) AS sd{i}" for i in range(len(_SKEWS))])
    best_r, best_sd = "r0", "sd0"
    for i in range(1, len(_SKEWS)):
        better = f"(r{i} IS NOT NULL AND ({best_r} IS NULL OR r{i} > {best_r}))"
        best_r, best_sd = (f"CASE WHEN {better} THEN r{i} ELSE {best_r} END",
                           f"CASE WHEN {better} THEN sd{i} ELSE {best_sd} END")
    return f"""WITH {MS1_POINTS_CTE},
eic AS (
  SELECT p.peak_id, x.scan_num, x.idx, x.rt, x.mz, x.intensity
  FROM peaks p JOIN pts x ON x.filename = p.filename
    AND x.mz BETWEEN p.mzmin AND p.mzmax AND x.rt BETWEEN p.rtmin AND p.rtmax
),
b AS (
  SELECT *, CASE WHEN rt1 - rt0 <> 0 THEN (rt - rt0) / (rt1 - rt0) END AS x FROM (
    SELECT *, min(rt) OVER p AS rt0, max(rt) OVER p AS rt1, max(intensity) OVER p AS imax
    FROM eic WINDOW p AS (PARTITION BY peak_id))
),
s AS (SELECT *, {shapes} FROM b),
m AS (SELECT *, {smax} FROM s WINDOW p AS (PARTITION BY peak_id)),
r AS (SELECT *, {resid} FROM m),
d AS (SELECT *, {diffs} FROM r WINDOW o AS (PARTITION BY peak_id ORDER BY rt, mz, scan_num, idx)),
agg AS (
  SELECT peak_id, count(*) AS n_points, max(intensity) AS imax, min(intensity) AS imin,
    {aggs}
  FROM d GROUP BY peak_id
),
best AS (SELECT peak_id, n_points, imax, imin, {best_r} AS best_r, {best_sd} AS best_sd FROM agg),
sc AS (
  SELECT *, CASE WHEN best_r IS NOT NULL AND best_sd * imax <> 0 THEN (imax - imin) / (best_sd * imax) END AS snr
  FROM best
)
SELECT p.peak_id, coalesce(sc.n_points, 0)::BIGINT AS n_points,
  CASE WHEN sc.n_points >= 5 AND sc.snr IS NOT NULL THEN sc.best_r END AS r,
  CASE WHEN sc.n_points >= 5 THEN sc.snr END AS snr,
  CASE WHEN sc.n_points IS NULL OR sc.n_points < 5 THEN 0.0
       ELSE round_even(sc.snr * pow(sc.best_r, 4) * log10(sc.imax), 0) END AS qscore
FROM peaks p LEFT JOIN sc USING (peak_id)"""


PEAK_QUALITY_SCORES = _qscore()


def _shift_match(candidates: str) -> str:
    """Trace match of each (peak_id, shift_name, candidate_mz) row of ``candidates``."""
    return f"""{MS1_POINTS_CTE},
cands AS ({candidates}),
own AS (
  SELECT p.peak_id, x.rt, x.mz AS own_mz, x.intensity AS own_int
  FROM peaks p JOIN pts x ON x.filename = p.filename
    AND x.mz BETWEEN p.mz * (1 - 5e-6) AND p.mz * (1 + 5e-6) AND x.rt BETWEEN p.rtmin AND p.rtmax
),
m_area AS (
  SELECT peak_id, coalesce(sum(step), 0) AS m_area FROM (
    SELECT peak_id, (rt - lag(rt) OVER w) * (own_int + lag(own_int) OVER w) / 2 AS step
    FROM own WINDOW w AS (PARTITION BY peak_id ORDER BY rt, own_mz))
  GROUP BY peak_id
),
cand AS (
  SELECT c.peak_id, c.shift_name, x.rt, x.mz AS cand_mz, x.intensity AS cand_int
  FROM cands c JOIN peaks p USING (peak_id) JOIN pts x ON x.filename = p.filename
    AND x.mz BETWEEN c.candidate_mz * (1 - 5e-6) AND c.candidate_mz * (1 + 5e-6)
    AND x.rt BETWEEN p.rtmin AND p.rtmax
),
n_cand AS (SELECT peak_id, shift_name, count(*) AS n_cand FROM cand GROUP BY 1, 2),
pairs AS (SELECT * FROM own JOIN cand USING (peak_id, rt)),
stats AS (
  SELECT peak_id, shift_name, count(*) AS n_pairs, {_PEARSON.format(a="own_int", b="cand_int")} AS cor
  FROM pairs GROUP BY 1, 2
),
areas AS (
  SELECT peak_id, shift_name, coalesce(sum(step), 0) AS area FROM (
    SELECT peak_id, shift_name, (rt - lag(rt) OVER w) * (cand_int + lag(cand_int) OVER w) / 2 AS step
    FROM pairs WINDOW w AS (PARTITION BY peak_id, shift_name ORDER BY rt, own_mz, cand_mz))
  GROUP BY 1, 2
),
matched AS (
  SELECT c.peak_id, c.shift_name, c.candidate_mz,
    CASE WHEN coalesce(n.n_cand, 0) >= 5 AND coalesce(s.n_pairs, 0) >= 5 THEN s.cor ELSE 0.0 END AS match,
    CASE WHEN coalesce(n.n_cand, 0) >= 5 AND coalesce(s.n_pairs, 0) >= 5 THEN a.area ELSE 0.0 END AS area,
    coalesce(ma.m_area, 0.0) AS m_area
  FROM cands c
  LEFT JOIN n_cand n USING (peak_id, shift_name)
  LEFT JOIN stats s USING (peak_id, shift_name)
  LEFT JOIN areas a USING (peak_id, shift_name)
  LEFT JOIN m_area ma USING (peak_id)
)"""


_SHIFT_CANDIDATES = """SELECT p.peak_id, s.shift_name, s.mz_factor * p.mz + s.mz_offset AS candidate_mz
  FROM peaks p JOIN run_metadata r USING (filename)
  JOIN mass_shifts s ON s.polarity = r.polarity AND s.direction = '{direction}'"""

C13_TRACE_MATCH = f"""WITH {_shift_match("SELECT peak_id, 'C13' AS shift_name, mz + 1.003355 AS candidate_mz FROM peaks")}
SELECT peak_id, match, area, m_area FROM matched"""

MEMBERSHIP_MATCHES_CTE = _shift_match(_SHIFT_CANDIDATES.format(direction="membership"))
DISCOVERY_MATCHES_CTE = _shift_match(_SHIFT_CANDIDATES.format(direction="discovery"))

MEMBERSHIP_MATCHES = f"WITH {MEMBERSHIP_MATCHES_CTE} SELECT * FROM matched"
DISCOVERY_MATCHES = f"WITH {DISCOVERY_MATCHES_CTE} SELECT * FROM matched"

_SHIFT_STATS = f""",
stats2 AS (
  SELECT p.feature, m.shift_name, median(m.match) AS med_match,
    {_PEARSON.format(a="m.m_area", b="m.area")} AS area_cor,
    avg(m.m_area) AS mean_m_area, avg(m.area) AS mean_shift_area
  FROM matched m JOIN peaks p USING (peak_id) WHERE p.feature IS NOT NULL
  GROUP BY 1, 2
)"""

ISOTOPE_ADDUCT_FEATURES = f"""WITH {MEMBERSHIP_MATCHES_CTE}{_SHIFT_STATS}
SELECT feature, arg_min(shift_name, (-area_cor, shift_name)) AS shift_name,
  arg_min(med_match, (-area_cor, shift_name)) AS med_match, max(area_cor) AS area_cor
FROM stats2 WHERE med_match >= 0.8 AND area_cor >= 0.99 GROUP BY feature"""

FEATURE_ENVELOPES = f"""WITH {DISCOVERY_MATCHES_CTE}{_SHIFT_STATS}
SELECT feature, shift_name, med_match, area_cor, mean_m_area, mean_shift_area
FROM stats2 WHERE med_match >= 0.75 AND area_cor >= 0.9"""

FEATURE_SUMMARY_CTE = """fs AS (
  SELECT feature, count(*) AS n_peaks, median(mz) AS mzmed, median(rt) AS rtmed, avg(into_area) AS avgarea
  FROM peaks WHERE feature IS NOT NULL GROUP BY feature
)"""

FEATURE_SUMMARY = f"WITH {FEATURE_SUMMARY_CTE} SELECT * FROM fs"

# atoms per isotope label: nearest binomial ratio to the isotope/monoisotopic area slope
ISOTOPE_ATOM_COUNTS = f"""WITH {DISCOVERY_MATCHES_CTE}, {FEATURE_SUMMARY_CTE},
fits AS (
  SELECT p.feature, m.shift_name AS isotope, count(*) AS n,
    regr_slope(m.area, m.m_area) AS slope, regr_r2(m.area, m.m_area) AS r2
  FROM matched m JOIN peaks p USING (peak_id)
  WHERE p.feature IS NOT NULL AND m.area > 0 AND m.shift_name IN (SELECT isotope FROM iso_abundance)
  GROUP BY 1, 2
),
grid AS (
  SELECT f.feature, i.isotope, i.abundance, i.n_atoms, coalesce(x.n, 0) AS n, x.slope, x.r2
  FROM fs f CROSS JOIN iso_abundance i LEFT JOIN fits x ON x.feature = f.feature AND x.isotope = i.isotope
),
ratios AS (
  SELECT g.feature, g.isotope, k.range AS k,
    abs(CASE WHEN g.n_atoms > k.range THEN 0
        ELSE factorial(k.range::INT) / (factorial(g.n_atoms::INT) * factorial((k.range - g.n_atoms)::INT)) END
      * pow(g.abundance / (1 - g.abundance), g.n_atoms) - g.slope) AS d
  FROM grid g CROSS JOIN range(0, 11) k
),
nearest AS (SELECT feature, isotope, arg_min(k, (d, k)) AS k FROM ratios GROUP BY 1, 2)
SELECT g.feature, g.isotope, g.n::BIGINT AS n,
  CASE WHEN g.n >= 2 THEN g.slope END AS slope, CASE WHEN g.n >= 2 THEN g.r2 END AS r2,
  (CASE WHEN g.n >= 5 AND g.r2 >= 0.99 AND g.r2 < 1 THEN nr.k END)::INT AS atoms
FROM grid g JOIN nearest nr USING (feature, isotope)"""

SPLIT_PEAKS = """SELECT peak_id, feature, filename, n_in_cell FROM (
  SELECT peak_id, feature, filename, count(*) OVER (PARTITION BY feature, filename) AS n_in_cell
  FROM peaks WHERE feature IS NOT NULL) WHERE n_in_cell >= 2"""

STANDARD_MATCHES = f"""WITH {FEATURE_SUMMARY_CTE},
stds AS (
  SELECT DISTINCT regexp_replace(compound_name, '^\\s+|\\s+$', '', 'g') AS compound_name, mz FROM standards
  WHERE polarity = 'pos' AND date_added <= (SELECT max(date_run) FROM run_metadata)
)
SELECT s.compound_name, f.feature, min(s.mz) AS mz, any_value(f.mzmed) AS mzmed
FROM stds s JOIN fs f ON f.mzmed BETWEEN s.mz * (1 - 1e-5) AND s.mz * (1 + 1e-5)
GROUP BY s.compound_name, f.feature"""

RUN_LABELS = """SELECT filename,
  CASE WHEN regexp_matches(filename, 'Blk|Poo|Smp|Std') THEN regexp_extract(filename, 'Blk|Poo|Smp|Std', 0) END AS run_type,
  CASE WHEN regexp_matches(filename, '_.{3}_(.*)\\.mzML') THEN regexp_extract(filename, '_.{3}_(.*)\\.mzML', 1) END
    AS injection
FROM run_metadata"""

FILL_WINDOWS_CTE = """med AS (
  SELECT feature, median(rtmin) AS rtmin, median(rtmax) AS rtmax, median(mzmin) AS mzmin, median(mzmax) AS mzmax
  FROM peaks WHERE feature IS NOT NULL GROUP BY feature
),
win AS (
  SELECT feature,
    CASE WHEN mzmax - mzmin < (mzmin + mzmax) / 2 * 2.5e-6 THEN (mzmin + mzmax) / 2 - (mzmin + mzmax) / 2 * 2.5 / 2e6
         ELSE mzmin END AS mzmin,
    CASE WHEN mzmax - mzmin < (mzmin + mzmax) / 2 * 2.5e-6 THEN (mzmin + mzmax) / 2 + (mzmin + mzmax) / 2 * 2.5 / 2e6
         ELSE mzmax END AS mzmax,
    rtmin, rtmax
  FROM med
)"""

FILL_WINDOWS = f"WITH {FILL_WINDOWS_CTE} SELECT * FROM win"

# filled peaks with their id replaced by null (new ids are open)
FILLED_PEAKS_WITHOUT_IDS = f"""WITH {MS1_POINTS_CTE}, {FILL_WINDOWS_CTE},
files AS (SELECT DISTINCT filename FROM peaks),
cells AS (
  SELECT w.*, f.filename FROM win w, files f
  WHERE NOT EXISTS (SELECT 1 FROM peaks p WHERE p.feature = w.feature AND p.filename = f.filename)
),
hits AS (
  SELECT c.*, x.rt AS prt, x.mz AS pmz, x.intensity
  FROM cells c JOIN pts x ON x.filename = c.filename
    AND x.mz BETWEEN c.mzmin AND c.mzmax AND x.rt BETWEEN c.rtmin AND c.rtmax
),
agg AS (
  SELECT feature, filename, any_value(mzmin) AS mzmin, any_value(mzmax) AS mzmax,
    any_value(rtmin) AS rtmin, any_value(rtmax) AS rtmax, sum(intensity) AS s, max(intensity) AS maxo,
    sum(intensity * pmz) / sum(intensity) AS mz, arg_min(prt, (-intensity, prt)) AS rt
  FROM hits GROUP BY feature, filename
),
nscan AS (
  SELECT a.feature, a.filename, count(*) AS n_scan
  FROM agg a JOIN ms1 m ON m.filename = a.filename AND m.rt BETWEEN a.rtmin AND a.rtmax
  GROUP BY 1, 2
)
SELECT NULL::BIGINT AS peak_id, filename, feature, mz, mzmin, mzmax, rt, rtmin, rtmax,
  s * (rtmax - rtmin) / greatest(1, coalesce(n_scan, 0) - 1) AS into_area, maxo, true AS is_filled
FROM agg LEFT JOIN nscan USING (feature, filename)
UNION ALL
SELECT peak_id, filename, feature, mz, mzmin, mzmax, rt, rtmin, rtmax, into_area, maxo, is_filled FROM peaks"""

ALIGNED_SCAN_TIMES = """WITH scans AS (SELECT DISTINCT ON (filename, scan_num) filename, scan_num, rt FROM spectra WHERE ms_level = 1),
ranked AS (SELECT *, dense_rank() OVER (PARTITION BY filename ORDER BY rt) AS k FROM scans),
corr AS (
  SELECT filename, rt_adj, row_number() OVER (PARTITION BY filename ORDER BY rt_raw) AS k
  FROM (SELECT DISTINCT filename, rt_raw, rt_adj FROM rt_corrections)
)
SELECT r.filename, r.scan_num, r.rt, c.rt_adj FROM ranked r LEFT JOIN corr c USING (filename, k)"""

FORMULA_CANDIDATES = f"""WITH {FEATURE_SUMMARY_CTE},
toks AS (
  SELECT formula, regexp_extract(tok, '^[A-Z][a-z]*', 0) AS element,
    CASE WHEN regexp_extract(tok, '[0-9]+$', 0) = '' THEN 1 ELSE regexp_extract(tok, '[0-9]+$', 0)::BIGINT END AS n
  FROM (SELECT formula, unnest(regexp_extract_all(formula, '[A-Z][a-z]*[0-9]*')) AS tok
        FROM (SELECT DISTINCT formula FROM standards WHERE formula IS NOT NULL))
),
db AS (
  SELECT t.formula, sum(t.n * e.mono_mass) AS mass
  FROM toks t LEFT JOIN elements e USING (element)
  GROUP BY t.formula HAVING count(e.mono_mass) = count(*)
),
fits AS (
  SELECT f.feature, d.formula, d.mass, f.mzmed FROM fs f JOIN db d
    ON d.mass BETWEEN f.mzmed * (1 - (CASE WHEN f.mzmed >= 200 THEN 5 ELSE 5 * 200 / f.mzmed END) * 1e-6)
                  AND f.mzmed * (1 + (CASE WHEN f.mzmed >= 200 THEN 5 ELSE 5 * 200 / f.mzmed END) * 1e-6)
)
SELECT * FROM fits
UNION ALL
SELECT feature, NULL, NULL, mzmed FROM fs WHERE feature NOT IN (SELECT feature FROM fits)"""

PEAK_GROUPS = """WITH s1 AS (
  SELECT *, sum(CASE WHEN mz - prev_mz > 0.001 THEN 1 ELSE 0 END) OVER (ORDER BY mz, peak_id) AS g_mz FROM (
    SELECT peak_id, filename, mz, rt, lag(mz) OVER (ORDER BY mz, peak_id) AS prev_mz FROM peaks)
),
s2 AS (
  SELECT *, sum(CASE WHEN rt - prev_rt > 12 THEN 1 ELSE 0 END) OVER (PARTITION BY g_mz ORDER BY rt, peak_id) AS g_rt
  FROM (SELECT *, lag(rt) OVER (PARTITION BY g_mz ORDER BY rt, peak_id) AS prev_rt FROM s1)
),
grp AS (
  SELECT *, min(mz) OVER (PARTITION BY g_mz, g_rt) AS group_mz, min(rt) OVER (PARTITION BY g_mz, g_rt) AS group_rt
  FROM s2
),
nfiles AS (SELECT depth, count(DISTINCT filename) AS n FROM run_metadata GROUP BY depth),
hits AS (
  SELECT g.g_mz, g.g_rt, r.depth, count(DISTINCT g.filename) AS k
  FROM grp g LEFT JOIN run_metadata r USING (filename) GROUP BY 1, 2, 3
),
kept AS (
  SELECT DISTINCT h.g_mz, h.g_rt FROM hits h LEFT JOIN nfiles n ON n.depth IS NOT DISTINCT FROM h.depth
  WHERE h.k >= greatest(2, 0.1 * coalesce(n.n, 0))
)
SELECT peak_id, group_mz, group_rt FROM grp JOIN kept USING (g_mz, g_rt)"""

POOLED_STANDARD_TRACES = f"""WITH {MS1_POINTS_CTE},
targets AS (
  SELECT DISTINCT regexp_replace(compound_name, '^\\s+|\\s+$', '', 'g') AS compound_name, mz FROM standards
  WHERE compound_type = 'Internal Standard' AND polarity = 'pos'
),
hits AS (
  SELECT DISTINCT t.compound_name, x.filename, x.scan_num, x.idx, x.rt, x.intensity
  FROM targets t JOIN pts x ON x.mz BETWEEN t.mz * (1 - 5e-6) AND t.mz * (1 + 5e-6)
  WHERE x.filename IN (SELECT filename FROM run_metadata WHERE sample_group = 'Poo')
),
scans AS (SELECT DISTINCT ON (filename, scan_num) filename, scan_num, rt FROM spectra WHERE ms_level = 1),
ranked AS (SELECT *, dense_rank() OVER (PARTITION BY filename ORDER BY rt) AS k FROM scans),
corr AS (
  SELECT filename, rt_adj, row_number() OVER (PARTITION BY filename ORDER BY rt_raw) AS k
  FROM (SELECT DISTINCT filename, rt_raw, rt_adj FROM rt_corrections)
),
adj AS (SELECT r.filename, r.scan_num, c.rt_adj FROM ranked r LEFT JOIN corr c USING (filename, k))
SELECT compound_name, filename, scan_num, idx, 'raw' AS rt_kind, rt, intensity FROM hits
UNION ALL
SELECT h.compound_name, h.filename, h.scan_num, h.idx, 'corrected', a.rt_adj, h.intensity
FROM hits h LEFT JOIN adj a USING (filename, scan_num)"""
