"""Reference SQL (DuckDB dialect) for the export clean-up operators.

Each constant is a standalone query over the tables registered as views under
their own names; tests compare the Spark operators with them.
"""


def _measure(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    pattern = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN NOT contains({c}, '#N/A') AND regexp_full_match({t}, '{pattern}') THEN TRY_CAST({t} AS DOUBLE) END"


_KEY = "replicate_name, precursor_ion_name, product_mz, polarity"
_MEASURES = ["retention_time", "area", "background", "height", "mass_error_ppm"]

# typed, de-duplicated export
TYPED_EXPORT_CTE = f"""typed AS (
  SELECT {_KEY}, 'HILIC' || polarity AS "column",
    {", ".join(f"max({_measure(m)}) AS {m}" for m in _MEASURES)}
  FROM skyline_export GROUP BY {_KEY}
)"""

# QC'd table: area below 1000 flagged and masked
QC_TABLE_CTE = TYPED_EXPORT_CTE + """,
qc AS (
  SELECT *, CASE WHEN area < 1000 THEN 'area.min.Flag' END AS area_min_flag,
    CASE WHEN area < 1000 THEN NULL ELSE area END AS area_with_qc,
    CASE WHEN area < 1000 THEN 'area.min.Flag' END AS all_flags
  FROM typed
)"""

TYPED_EXPORT = f"WITH {TYPED_EXPORT_CTE} SELECT * FROM typed"

QC_TABLE = f"WITH {QC_TABLE_CTE} SELECT * FROM qc"

_DUPLICATES = """SELECT DISTINCT precursor_ion_name FROM (
  SELECT replicate_name, precursor_ion_name, product_mz FROM skyline_export
  GROUP BY replicate_name, precursor_ion_name, product_mz HAVING count(DISTINCT polarity) >= 2)"""

CROSS_POLARITY_DUPLICATES = _DUPLICATES

DUPLICATE_AREA_STATS = f"""WITH {QC_TABLE_CTE}
SELECT precursor_ion_name, product_mz, polarity, count(*) AS n_rows,
  avg(area_with_qc) AS mean_area, stddev_samp(area_with_qc) AS sd_area
FROM qc WHERE precursor_ion_name IN ({_DUPLICATES})
GROUP BY precursor_ion_name, product_mz, polarity"""

STANDARD_RT_WINDOWS = f"""WITH {TYPED_EXPORT_CTE}
SELECT precursor_ion_name, min(retention_time) AS rt_min, max(retention_time) AS rt_max
FROM typed WHERE contains(lower(replicate_name), 'std') GROUP BY precursor_ion_name"""

SAMPLE_POOLED_AREAS = f"""WITH {TYPED_EXPORT_CTE}
SELECT {_KEY}, area FROM typed
WHERE contains(replicate_name, 'Smp') OR contains(replicate_name, 'Poo')"""

RUN_TYPES = """SELECT DISTINCT lower(regexp_extract(replicate_name, '^[^_]*_([^_]+)_', 1)) AS run_type
FROM skyline_export WHERE regexp_matches(replicate_name, '^[^_]*_[^_]+_')"""

DATASET_NAMES = """SELECT export_file,
  substr(regexp_replace(export_file, '^.*/', ''), 1,
         greatest(length(regexp_replace(export_file, '^.*/', '')) - 4, 0)) AS name
FROM (SELECT DISTINCT export_file FROM skyline_export)"""

REPLICATE_NAME_PARTS = """SELECT replicate_name, precursor_ion_name,
  string_split(replicate_name, '_')[1] AS run_date, string_split(replicate_name, '_')[2] AS run_type,
  string_split(replicate_name, '_')[3] AS samp_id, string_split(replicate_name, '_')[4] AS replicate,
  replicate_name || ' ' || precursor_ion_name AS run_cmpd
FROM (SELECT DISTINCT replicate_name, precursor_ion_name FROM skyline_export)"""

_FRAGMENT_FLAGS = """flags AS (
  SELECT DISTINCT compound_name AS precursor_ion_name, daughter_mz AS product_mz,
    CASE WHEN quan_trace IS NULL THEN NULL ELSE quan_trace <> 'no' END AS quan_trace,
    CASE WHEN second_trace IS NULL THEN NULL ELSE second_trace <> '' END AS second_trace
  FROM transitions
)"""


def _fragment_rows(where: str) -> str:
    return f"""{TYPED_EXPORT_CTE}, {_FRAGMENT_FLAGS},
base AS (SELECT * FROM typed {where}),
nfrag AS (SELECT precursor_ion_name, count(DISTINCT product_mz) >= 2 AS two_fragments
          FROM base GROUP BY precursor_ion_name),
rows AS (
  SELECT b.*, n.two_fragments, f.quan_trace, f.second_trace,
    CASE WHEN n.two_fragments AND f.quan_trace THEN 0.05 * b.product_mz END AS qt_five_percent
  FROM base b JOIN nfrag n USING (precursor_ion_name)
  LEFT JOIN flags f USING (precursor_ion_name, product_mz)
)"""


STANDARD_FRAGMENT_CHECK = f"""WITH {_fragment_rows("WHERE contains(replicate_name, 'Std')")}
SELECT replicate_name, precursor_ion_name, product_mz,
  arg_min_null(area, polarity) AS area, any_value(two_fragments) AS two_fragments,
  any_value(quan_trace) AS quan_trace, any_value(second_trace) AS second_trace,
  any_value(qt_five_percent) AS qt_five_percent,
  any_value(qt_five_percent) < any_value(product_mz) AS significant_size
FROM rows GROUP BY replicate_name, precursor_ion_name, product_mz"""

ION_RATIOS = f"""WITH {_fragment_rows("")},
sides AS (
  SELECT replicate_name, precursor_ion_name, polarity,
    arg_min_null(area, CASE WHEN quan_trace THEN product_mz END) FILTER (WHERE quan_trace) AS qa,
    arg_min_null(area, CASE WHEN second_trace THEN product_mz END) FILTER (WHERE second_trace) AS sa,
    bool_or(coalesce(qt_five_percent < product_mz, false)) AS sig
  FROM rows GROUP BY replicate_name, precursor_ion_name, polarity
)
SELECT replicate_name, precursor_ion_name, polarity,
  CASE WHEN sig AND qa <> 0 AND sa <> 0 THEN qa / sa END AS ir_ratio
FROM sides"""

STANDARD_RUN_TYPES = """SELECT sample_name,
  (CASE WHEN contains(sample_name, 'Stds') THEN 'Standards' ELSE 'Water' END) || '_' ||
  (CASE WHEN contains(sample_name, 'Matrix') THEN 'Matrix' ELSE 'Water' END) AS standard_type
FROM sample_key WHERE contains(sample_name, '_Std_')"""

SAMPLE_KEY_FOR_JOIN = """SELECT regexp_replace(sample_name, '-', '.') AS sample_name,
  nullif(regexp_replace(notes, '^\\s+|\\s+$', '', 'g'), '') AS notes, inj_vol, dilution_factor
FROM sample_key"""

# each compound in the polarity whose areas are spread less; internal standards keep both
SINGLE_POLARITY_TABLE = f"""WITH {QC_TABLE_CTE},
twice AS ({CROSS_POLARITY_DUPLICATES}),
spreads AS (
  SELECT precursor_ion_name, polarity,
    CASE WHEN count(area_with_qc) > 1 THEN stddev_samp(area_with_qc) / nullif(avg(area_with_qc), 0) END AS spread
  FROM qc WHERE precursor_ion_name IN (SELECT precursor_ion_name FROM twice)
    AND precursor_ion_name NOT IN (SELECT internal_standard FROM is_key)
  GROUP BY 1, 2
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY precursor_ion_name ORDER BY spread NULLS LAST, polarity DESC) AS place FROM spreads
)
SELECT * FROM qc WHERE (precursor_ion_name, polarity) NOT IN (SELECT (precursor_ion_name, polarity) FROM placed WHERE place > 1)"""
