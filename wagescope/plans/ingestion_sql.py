"""DuckDB SQL reference queries for the CSV ingestion and export jobs."""

from wagescope.functions import cells_sql as sql
from wagescope.plans.cleaning_sql import POSTING_LIST, build_cleaning_ctes
from wagescope.schema import (
    DATE_COLUMNS,
    DERIVED_COLUMNS,
    POSTING_COLUMNS,
    TEXT_COLUMNS,
)

_FIELD_PATTERN = '("([^"]|"")*"|[^",][^,]*|),'

_RECORD_CTES = f"""
    lines AS (
        SELECT file_name, row_ord, row_ord = min(row_ord) OVER (PARTITION BY file_name) AS is_header,
               if(is_header, regexp_replace(line, '^\\x{{FEFF}}', ''), line) || ',' AS text
        FROM posting_file_lines WHERE {sql.strip("line")} != ''
    ), sound AS MATERIALIZED (
        SELECT file_name, row_ord, is_header,
               [if(field ^@ '"', replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(text, '{_FIELD_PATTERN}', 1)] AS fields
        FROM lines WHERE regexp_full_match(text, '({_FIELD_PATTERN})+')
    ), headers AS (
        SELECT file_name, [{sql.strip("name")} FOR name IN fields] AS header FROM sound WHERE is_header
    ), records AS MATERIALIZED (
        SELECT file_name, row_ord, header, [{sql.null_if_marker("field")} FOR field IN fields] AS fields
        FROM sound JOIN headers USING (file_name) WHERE NOT is_header AND len(fields) <= len(header)
    ), accepted AS MATERIALIZED (
        SELECT row_ord, file_name AS source_file,
               [name FOR name IN [{sql.quoted(POSTING_COLUMNS)}] IF name NOT IN header] AS absent,
               {sql.select_list(POSTING_COLUMNS, lambda name: f"fields[list_position(header, '{name}')]")}
        FROM records
    )"""

INGEST_POSTING_FILES = (
    f"WITH {_RECORD_CTES} SELECT row_ord, source_file, {POSTING_LIST} FROM accepted"
)

CLEAN_POSTING_FILES = (
    f"WITH {_RECORD_CTES}, {build_cleaning_ctes('accepted')} SELECT * FROM cleaned"
)

INFER_FILE_SCHEMAS = f"""
    WITH {_RECORD_CTES},
    named AS (
        SELECT file_name, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name FROM headers
    ), cells AS (
        SELECT named.*, row_ord, fields[column_no] AS cell FROM named LEFT JOIN records USING (file_name)
    )
    SELECT file_name, column_no, column_name,
           CASE WHEN count(row_ord) = 0 THEN 'string'
                WHEN bool_and(regexp_full_match({sql.strip("coalesce(cell, '')")}, '[+-]?[0-9]{{1,18}}')) THEN 'bigint'
                WHEN count(cell) = count({sql.number("cell")}) THEN 'double'
                ELSE 'string' END AS data_type,
           count(row_ord) AS record_count, count(row_ord) - count(cell) AS missing_count
    FROM cells GROUP BY file_name, column_no, column_name"""

EXPORT_POSTINGS_CSV = f"""
    SELECT * REPLACE ({sql.select_list(("source_file", "job_id", *TEXT_COLUMNS, *DATE_COLUMNS), sql.null_if_marker)},
                      {sql.select_list(("salary_usd", "salary_local", "benefits_score"), sql.finite)})
    FROM postings"""

PUBLISH_MERGED_CSV = f"""
    WITH {_RECORD_CTES}, {build_cleaning_ctes("accepted")},
    published AS (
        SELECT * REPLACE ({sql.select_list(("job_id", *TEXT_COLUMNS), sql.null_if_marker)}) FROM cleaned
    ), fates AS (
        SELECT file_name, row_ord, {sql.strip("line")} = '' AS is_blank,
               row_ord IN (SELECT row_ord FROM sound WHERE is_header) AS is_header,
               row_ord IN (SELECT row_ord FROM accepted) AS is_accepted, source_file IS NOT NULL AS is_merged,
               {sql.join_terms((*POSTING_COLUMNS, *DERIVED_COLUMNS), lambda name: f"({name} IS NULL)::INT", " + ")} AS gaps,
               job_id, salary_usd
        FROM posting_file_lines LEFT JOIN published USING (row_ord)
    )
    SELECT if(grouping(file_name), 'merged', 'file') AS scope, coalesce(file_name, '') AS file_name,
           count(*) AS line_count, count(*) FILTER (is_blank) AS blank_lines,
           count(*) FILTER (is_header) AS header_lines,
           count(*) FILTER (NOT (is_blank OR is_header OR is_accepted)) AS quarantined_lines,
           count(*) FILTER (is_accepted AND NOT is_merged) AS duplicate_lines,
           count(*) FILTER (is_merged) AS merged_rows,
           coalesce(sum(gaps) FILTER (is_merged), 0)::BIGINT AS missing_cells,
           merged_rows - count(DISTINCT [job_id]) FILTER (is_merged) AS duplicate_job_id,
           avg(salary_usd) AS mean_salary, median(salary_usd) AS median_salary
    FROM fates GROUP BY ROLLUP (file_name)"""
