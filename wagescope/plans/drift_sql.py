"""DuckDB SQL reference query for the source drift report."""

from wagescope.functions import cells_sql as sql
from wagescope.schema import (
    CATEGORICAL_FEATURES,
    EDUCATION_LEVELS,
    EXPERIENCE_LEVELS,
    NUMERIC_FEATURES,
)


def _normalize_text_sql(name: str) -> str:
    stripped = sql.strip(sql.null_if_marker(name))
    return f"upper({stripped})" if name == "experience_level" else stripped


_RAW_VALUES = {
    **{name: sql.number(name) for name in ("salary_usd", *NUMERIC_FEATURES)},
    "skills_count": f"len({sql.items(sql.null_if_marker('required_skills'))})",
    "days_to_deadline": f"{sql.parse_date('application_deadline')} - {sql.parse_date('posting_date')}",
    "home_country_match": (
        f"(lower({_normalize_text_sql('company_location')}) IS NOT DISTINCT FROM lower({_normalize_text_sql('employee_residence')}))::INT"
    ),
    "experience_level_ord": sql.rank(
        _normalize_text_sql("experience_level"), EXPERIENCE_LEVELS
    ),
    "education_required_ord": sql.rank(
        _normalize_text_sql("education_required"), EDUCATION_LEVELS
    ),
    **{name: _normalize_text_sql(name) for name in CATEGORICAL_FEATURES},
}


def _build_drift_query(source: str, name: str) -> str:
    is_numeric = name not in CATEGORICAL_FEATURES
    window_spec = "ORDER BY value" if is_numeric else "PARTITION BY value"
    in_range = "value BETWEEN min(value) FILTER (old > 0) OVER () AND max(value) FILTER (old > 0) OVER ()"
    return f"""
        SELECT '{source}' AS source_file, '{name}' AS column_name, coalesce(sum(old), 0)::BIGINT AS archive_count,
               coalesce(sum(new), 0)::BIGINT AS source_count, {"max(gap)" if is_numeric else "sum(gap) / 2"} AS distance,
               coalesce(sum(new) FILTER (seen IS NOT TRUE), 0)::BIGINT AS unseen_count
        FROM (
            SELECT old, new, {in_range if is_numeric else "old > 0"} AS seen,
                   abs(sum(old) OVER ({window_spec}) / nullif(sum(old) OVER (), 0)
                       - sum(new) OVER ({window_spec}) / nullif(sum(new) OVER (), 0)) AS gap
            FROM (
                SELECT value, count(*) FILTER (is_old) AS old, count(*) FILTER (NOT is_old) AS new
                FROM (SELECT {sql.finite(name) if is_numeric else name} AS value, true AS is_old FROM postings
                      UNION ALL SELECT {_RAW_VALUES[name]}, false FROM raw_postings_{source})
                WHERE value IS NOT NULL GROUP BY value))"""


SOURCE_DRIFT_REPORT = " UNION ALL ".join(
    _build_drift_query(source, name) for source in "ab" for name in _RAW_VALUES
)
