"""DuckDB reference queries for the audits."""

from wagescope.functions import cells_sql as sql
from wagescope.plans.cleaning_sql import (
    DERIVED_LIST,
    POSTING_LIST,
    RAW_SOURCES,
    UNION_RAW_SOURCES,
    build_cleaning_ctes,
    typed_cell,
)
from wagescope.schema import (
    CAPPED_COLUMNS,
    DATE_COLUMNS,
    EDUCATION_LEVELS,
    EXPERIENCE_LEVELS,
    RAW_NUMERIC_COLUMNS,
    POSTING_COLUMNS,
)

_CAPPED_CELLS = (
    f"UNPIVOT INCLUDE NULLS (value FOR column_name IN ({', '.join(CAPPED_COLUMNS)}))"
)
_COMPARED_COLUMNS = sorted(set(POSTING_COLUMNS) - {"job_id", "salary_local"})

RAW_COLUMN_AUDIT = f"""
    WITH classes AS (
        SELECT source_file, column_name, {sql.strip("cell")} AS text,
               CASE WHEN {sql.null_if_marker("cell")} IS NULL THEN 'missing'
                    WHEN text = '' THEN 'blank'
                    WHEN column_name IN ({sql.quoted(RAW_NUMERIC_COLUMNS)}) AND {sql.number("cell")} IS NULL
                      OR column_name IN ({sql.quoted(DATE_COLUMNS)}) AND {sql.parse_date("cell")} IS NULL
                      OR column_name = 'experience_level' AND upper(text) NOT IN ({sql.quoted(EXPERIENCE_LEVELS)})
                      OR column_name = 'education_required' AND text NOT IN ({sql.quoted(EDUCATION_LEVELS)})
                    THEN 'invalid' ELSE 'valid' END AS class
        FROM {RAW_SOURCES} UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({POSTING_LIST}))
        WHERE column_name NOT IN absent
    )
    SELECT source_file, column_name, count(*) AS row_count,
           count(*) FILTER (class = 'missing') AS missing_count, count(*) FILTER (class = 'blank') AS blank_count,
           count(*) FILTER (class = 'invalid') AS invalid_count, count(*) FILTER (class = 'valid') AS valid_count,
           100 * missing_count / row_count AS missing_pct
    FROM classes GROUP BY source_file, column_name"""

RAW_DUPLICATE_COUNTS = f"""
    SELECT dataset, count(*) AS row_count,
           row_count - count(DISTINCT ({POSTING_LIST})) AS duplicate_rows,
           row_count - count(DISTINCT [job_id]) AS duplicate_job_id,
           row_count - count(DISTINCT (job_id, source_file)) AS duplicate_job_id_with_source
    FROM (SELECT unnest([source_file, 'both']) AS dataset, * FROM ({UNION_RAW_SOURCES}))
    GROUP BY dataset"""

RAW_DISTRIBUTION_SUMMARY = f"""
    WITH typed AS (SELECT source_file, {sql.select_list(POSTING_COLUMNS, typed_cell)} FROM {RAW_SOURCES})
    SELECT source_file, column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value,
           min(x) AS min_value, quantile_cont(x, 0.25) AS p25_value, median(x) AS median_value,
           quantile_cont(x, 0.75) AS p75_value, max(x) AS max_value
    FROM (SELECT *, {DERIVED_LIST} FROM typed)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN ({", ".join(RAW_NUMERIC_COLUMNS)}, skills_count, days_to_deadline))
    GROUP BY source_file, column_name"""

CLEANING_AUDIT = f"""
    WITH {build_cleaning_ctes(RAW_SOURCES)},
    read AS (SELECT source_file, row_ord, column_name, value AS given FROM typed {_CAPPED_CELLS}),
    remaining AS (SELECT source_file, row_ord, column_name, value, true AS is_kept FROM kept {_CAPPED_CELLS}),
    cells AS (SELECT * FROM read LEFT JOIN remaining USING (source_file, row_ord, column_name)),
    figures AS (
        SELECT source_file, column_name, count(is_kept) AS kept_rows, count(*) - kept_rows AS dropped_rows,
               median(given) AS fill_value, count(value) FILTER (given IS NULL) AS filled_count,
               quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
               q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
        FROM cells GROUP BY source_file, column_name
    )
    SELECT figures.*, count(*) FILTER (low_fence - value > 1e-9) AS clipped_low,
           count(*) FILTER (value - high_fence > 1e-9) AS clipped_high
    FROM figures JOIN cells USING (source_file, column_name) GROUP BY ALL"""

SHARED_JOB_IDS = f"""
    WITH firsts AS MATERIALIZED (
        SELECT source_file, job_id, count(*) OVER ids AS copies, {sql.select_list(_COMPARED_COLUMNS, sql.strip)}
        FROM ({UNION_RAW_SOURCES})
        WINDOW ids AS (PARTITION BY source_file, job_id) QUALIFY row_ord = min(row_ord) OVER ids
    ), pairs AS (
        SELECT job_id, a.copies AS rows_a, b.copies AS rows_b,
               [{sql.join_terms(_COMPARED_COLUMNS, lambda name: f"if(a.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)")}] AS names
        FROM firsts AS a JOIN firsts AS b USING (job_id) WHERE a.source_file = 'a' AND b.source_file = 'b'
    )
    SELECT job_id, rows_a, rows_b, list_count(names)::INT AS differing_count,
           coalesce(list_aggregate(names, 'string_agg', ', '), '') AS differing_columns
    FROM pairs"""
