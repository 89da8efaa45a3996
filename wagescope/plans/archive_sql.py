"""DuckDB reference query for the archive after all batches are merged."""

from wagescope.functions import cells_sql as sql
from wagescope.plans.cleaning_sql import typed_cell

MERGE_NEW_POSTINGS = f"""
    SELECT source_file, job_id, row_ord, arrival_id, job_title, company_name, salary_usd
    FROM (
        SELECT source_file, job_id, row_ord, job_title, company_name, {sql.finite("salary_usd")} AS salary_usd
        FROM postings
        UNION ALL BY NAME
        SELECT source_file, job_id, arrival_id, received_at,
               {sql.select_list(("job_title", "company_name", "salary_usd"), typed_cell)}
        FROM posting_arrivals)
    WHERE {sql.null_if_marker("job_id")} IS NOT NULL
    WINDOW versions AS (PARTITION BY source_file, job_id ORDER BY row_ord NULLS LAST, received_at, arrival_id)
    QUALIFY row_number() OVER versions = 1"""
