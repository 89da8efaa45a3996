"""DuckDB SQL reference queries for the cleaning jobs."""

from wagescope.functions import cells_sql as sql
from wagescope.schema import (
    CAPPED_COLUMNS,
    DATE_COLUMNS,
    DERIVED_COLUMNS,
    EDUCATION_LEVELS,
    EXPERIENCE_LEVELS,
    RAW_NUMERIC_COLUMNS,
    NUMERIC_COLUMNS,
    POSTING_COLUMNS,
    TEXT_COLUMNS,
)

POSTING_LIST = ", ".join(POSTING_COLUMNS)
BY_SOURCE = "OVER (PARTITION BY source_file)"

RAW_SOURCES = """(
    SELECT 'a' AS source_file, ['salary_local'] AS absent, * FROM raw_postings_a
    UNION ALL BY NAME
    SELECT 'b' AS source_file, []::VARCHAR[] AS absent, * FROM raw_postings_b)"""

DERIVED_LIST = f"""
    (application_deadline - posting_date)::BIGINT AS days_to_deadline,
    len({sql.items("required_skills")}) AS skills_count,
    (lower(company_location) IS NOT DISTINCT FROM lower(employee_residence))::BIGINT AS home_country_match,
    {sql.rank("experience_level", EXPERIENCE_LEVELS)} AS experience_level_ord,
    {sql.rank("education_required", EDUCATION_LEVELS)} AS education_required_ord"""


def typed_cell(name: str) -> str:
    """Return SQL that parses a raw posting column into its target type."""
    if name in RAW_NUMERIC_COLUMNS:
        return sql.number(name)
    if name in DATE_COLUMNS:
        return sql.parse_date(name)
    text = sql.null_if_marker(name)
    return {"job_id": text, "experience_level": f"upper({sql.strip(text)})"}.get(
        name, sql.strip(text)
    )


def impute_mode_sql(name: str, table: str) -> str:
    """Return SQL that imputes a text column with its per-source mode. The outer table must be aliased ``r``."""
    return f"""coalesce({name}, (
        SELECT peer.{name} FROM {table} AS peer WHERE peer.source_file = r.source_file AND peer.{name} IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), 'Unknown')"""


def build_cleaning_ctes(raw_table: str) -> str:
    """Build the ``typed``, ``filled``, ``kept`` and ``cleaned`` CTEs.

    Each row of ``raw_table`` must list the columns missing from its source in ``absent``.
    """
    text_columns = ("job_id", *TEXT_COLUMNS)
    return f"""
    backfilled AS (
        SELECT * REPLACE (if('salary_local' IN absent, salary_usd, salary_local) AS salary_local) FROM {raw_table}
    ), parsed AS (
        SELECT * REPLACE ({sql.select_list(POSTING_COLUMNS, typed_cell)}) FROM backfilled
    ), typed AS MATERIALIZED (
        SELECT * REPLACE (
            if('required_skills' IN absent, NULL, skills_count) AS skills_count,
            if(absent && ['company_location', 'employee_residence'], NULL, home_country_match) AS home_country_match)
        FROM (SELECT *, {DERIVED_LIST} FROM parsed)
    ), filled AS MATERIALIZED (
        SELECT * REPLACE (
            {sql.select_list(NUMERIC_COLUMNS, lambda name: f"coalesce({name}, median({name}::DOUBLE) {BY_SOURCE})")},
            {sql.select_list(text_columns, lambda name: f"if('{name}' IN absent, NULL, {impute_mode_sql(name, 'typed')})")})
        FROM typed AS r
    ), kept AS MATERIALIZED (
        SELECT * FROM filled
        QUALIFY row_ord = if('job_id' IN absent, min(row_ord) OVER (PARTITION BY source_file, {POSTING_LIST}),
                                                 min(row_ord) OVER (PARTITION BY source_file, job_id))
    ), cleaned AS MATERIALIZED (
        SELECT source_file, row_ord, {POSTING_LIST}, {", ".join(DERIVED_COLUMNS)}
        FROM (
            SELECT * REPLACE ({sql.select_list(CAPPED_COLUMNS, lambda name: sql.clip_to_iqr_fences(name, BY_SOURCE))},
                              {sql.select_list(DATE_COLUMNS, lambda name: f"{name}::VARCHAR")})
            FROM kept)
    )"""


CLEAN_AND_MERGE = f"WITH {build_cleaning_ctes(RAW_SOURCES)} SELECT * FROM cleaned"

QUALITY_REPORT = f"""
    WITH {build_cleaning_ctes(RAW_SOURCES)},
    listed AS (SELECT unnest([source_file, 'merged']) AS dataset, * FROM cleaned),
    cells AS (
        SELECT dataset, job_id, source_file,
               {sql.join_terms((*POSTING_COLUMNS, *DERIVED_COLUMNS), lambda name: f"({name} IS NULL)::INT", " + ")} AS gaps,
               unnest(['salary_usd', 'salary_local', 'years_experience', 'benefits_score']) AS column_name,
               unnest([salary_usd, salary_local, years_experience, benefits_score]) AS value
        FROM listed
    )
    SELECT dataset, column_name, count(*) AS row_count, 26 AS column_count, sum(gaps)::BIGINT AS missing_values,
           count(*) - count(DISTINCT job_id) AS duplicate_job_id,
           count(*) - count(DISTINCT (job_id, source_file)) AS duplicate_job_id_with_source,
           min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, median(value) AS median_value
    FROM cells GROUP BY dataset, column_name"""

UNION_RAW_SOURCES = f"""
    SELECT source_file, row_ord, {sql.select_list(sorted(POSTING_COLUMNS), sql.null_if_marker)} FROM {RAW_SOURCES}"""

DEDUP_WHOLE_ROWS = f"""
    SELECT min(row_ord) AS row_ord, count(*) AS copies, {POSTING_LIST}
    FROM (SELECT row_ord, {sql.select_list(POSTING_COLUMNS, sql.null_if_marker)} FROM raw_postings_b)
    GROUP BY ALL"""

IMPUTE_MEDIANS = f"""
    SELECT row_ord, source_file,
           {sql.select_list(NUMERIC_COLUMNS, lambda name: f"coalesce({name}, median({name}) {BY_SOURCE})")}
    FROM (SELECT row_ord, source_file, {sql.select_list(NUMERIC_COLUMNS, sql.finite)} FROM postings)"""

IMPUTE_MODES = f"""
    SELECT row_ord, source_file, {sql.select_list(TEXT_COLUMNS, lambda name: impute_mode_sql(name, "postings"))}
    FROM postings AS r"""

CAP_OUTLIERS = f"""
    WITH given AS (SELECT row_ord, source_file, {sql.select_list(CAPPED_COLUMNS, sql.finite)} FROM postings),
    capped AS (SELECT * REPLACE ({sql.select_list(CAPPED_COLUMNS, lambda name: sql.clip_to_iqr_fences(name, BY_SOURCE))}) FROM given)
    SELECT capped.*,
           {sql.join_terms(CAPPED_COLUMNS, lambda name: f"if(abs(capped.{name} - given.{name}) > 1e-9, 1, 0)", " + ")}
               AS capped_cells
    FROM capped JOIN given USING (row_ord)"""
