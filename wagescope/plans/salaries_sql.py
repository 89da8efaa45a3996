"""DuckDB SQL equivalents of the salary statistics jobs."""

from wagescope.functions import cells_sql as sql
from wagescope.plans.charts_sql import POSTINGS_WITH_SALARY
from wagescope.plans.cleaning_sql import RAW_SOURCES, build_cleaning_ctes
from wagescope.schema import EXPERIENCE_LEVELS

_SALARY_AGGREGATES = """count(salary_usd) AS salary_count, avg(salary_usd) AS mean_salary, median(salary_usd) AS median_salary,
              min(salary_usd) AS min_salary, max(salary_usd) AS max_salary"""
_LOW_FENCE, _HIGH_FENCE = sql.fences(
    "salary_usd", "OVER (PARTITION BY experience_level)"
)

CLEANED_SALARY_BY_EXPERIENCE = f"""
    WITH {build_cleaning_ctes(RAW_SOURCES)}
    SELECT experience_level,
           row_number() OVER (ORDER BY round(avg(salary_usd), 6) DESC NULLS LAST, experience_level)::INT AS rank,
           {_SALARY_AGGREGATES}
    FROM cleaned GROUP BY experience_level"""

EMPLOYER_SALARY_STATS = f"""
    SELECT company_name, count(*) AS row_count, {_SALARY_AGGREGATES}
    FROM (SELECT company_name, {sql.finite("salary_usd")} AS salary_usd FROM postings) GROUP BY company_name"""

SALARY_OUTLIERS = f"""
    SELECT row_ord, job_id, experience_level, salary_usd,
           if(salary_usd < low, 'low', 'high') AS side, if(salary_usd < low, low, high) AS fence
    FROM (SELECT *, {_LOW_FENCE} AS low, {_HIGH_FENCE} AS high FROM {POSTINGS_WITH_SALARY})
    WHERE experience_level IN ({sql.quoted(EXPERIENCE_LEVELS)}) AND salary_usd NOT BETWEEN low AND high"""

SALARY_BENCHMARKS = f"""
    SELECT row_ord, company_location, experience_level, salary_usd, count(*) OVER peers AS peer_count,
           quantile_cont(salary_usd, 0.25) OVER peers AS peer_p25, median(salary_usd) OVER peers AS peer_median,
           quantile_cont(salary_usd, 0.75) OVER peers AS peer_p75,
           cume_dist() OVER (peers ORDER BY salary_usd) AS share_at_or_below
    FROM {POSTINGS_WITH_SALARY} WHERE company_location IS NOT NULL AND experience_level IS NOT NULL
    WINDOW peers AS (PARTITION BY company_location, experience_level)"""
