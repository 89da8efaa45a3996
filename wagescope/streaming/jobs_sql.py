"""DuckDB reference queries for the expected output of the streaming jobs after all messages are processed."""

from wagescope.functions import cells_sql as sql
from wagescope.plans.cleaning_sql import DERIVED_LIST, typed_cell
from wagescope.schema import DATE_COLUMNS, RAW_NUMERIC_COLUMNS, POSTING_COLUMNS


def _is_missing(name: str) -> str:
    return f"({sql.null_if_marker(name)} IS NULL)::INT"


def _is_unparseable(name: str) -> str:
    return f"({typed_cell(name)} IS NULL)::INT - {_is_missing(name)}"


STREAM_PREPARE_POSTINGS = f"""
    SELECT *, {DERIVED_LIST}
    FROM (SELECT arrival_id, sent_at, source_file, {sql.select_list(POSTING_COLUMNS, typed_cell)}
          FROM (SELECT DISTINCT * FROM posting_arrivals))"""

STREAM_FIRST_POSTINGS = f"""
    SELECT source_file, job_id, arrival_id, sent_at, count(*) OVER versions AS version_count,
           job_title, company_name, salary_usd
    FROM ({STREAM_PREPARE_POSTINGS}) WHERE job_id IS NOT NULL
    WINDOW versions AS (PARTITION BY source_file, job_id)
    QUALIFY row_number() OVER (versions ORDER BY sent_at NULLS LAST, arrival_id) = 1"""

STREAM_SALARY_BY_EXPERIENCE = f"""
    SELECT source_file, coalesce(experience_level, 'Unknown') AS experience_level, count(*) AS message_count,
           count(salary_usd) AS salary_count, avg(salary_usd) AS mean_salary, stddev_samp(salary_usd) AS std_salary,
           min(salary_usd) AS min_salary, max(salary_usd) AS max_salary
    FROM ({STREAM_PREPARE_POSTINGS}) GROUP BY 1, 2"""

STREAM_DAILY_QUALITY = f"""
    SELECT source_file, coalesce(sent_at, received_at)::DATE AS sent_day, count(*) AS message_count,
           sum(deliveries - 1)::BIGINT AS redelivered_count,
           count(*) FILTER (received_at > sent_at + INTERVAL 24 HOURS) AS late_count,
           sum({sql.join_terms(POSTING_COLUMNS, _is_missing, " + ")})::BIGINT AS missing_cells,
           sum({sql.join_terms((*RAW_NUMERIC_COLUMNS, *DATE_COLUMNS), _is_unparseable, " + ")})::BIGINT AS unreadable_cells
    FROM (SELECT *, count(*) AS deliveries FROM posting_arrivals GROUP BY ALL) GROUP BY 1, 2"""

STREAM_SKILL_SUPPORT = f"""
    WITH baskets AS MATERIALIZED (
        SELECT list_distinct({sql.items("required_skills")}) AS items FROM ({STREAM_PREPARE_POSTINGS})
        WHERE len(items) > 0
    )
    SELECT skill, count(*) AS basket_count, count(*) / (SELECT count(*) FROM baskets) AS support
    FROM (SELECT unnest(items) AS skill FROM baskets) GROUP BY skill"""
