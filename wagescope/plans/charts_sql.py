"""DuckDB reference queries for the chart data."""

from wagescope.functions import cells_sql as sql
from wagescope.schema import (
    COMPANY_SIZES,
    EDUCATION_LEVELS,
    EXPERIENCE_LEVELS,
    NUMERIC_COLUMNS,
    NUMERIC_FEATURES,
)

POSTINGS_WITH_SALARY = "(SELECT * FROM postings WHERE isfinite(salary_usd))"

_SALARIES = f"(SELECT salary_usd AS value FROM {POSTINGS_WITH_SALARY})"
_LOW_FENCE, _HIGH_FENCE = sql.fences(
    "salary_usd", "OVER (PARTITION BY group_column, group_value)"
)

SALARY_HISTOGRAM = sql.histogram(_SALARIES)

SALARY_DENSITY = f"""
    WITH points AS (
        SELECT point::INT AS point, low + (high - low) * point / 199 AS salary, n * (high - low) / 40 AS scale
        FROM (SELECT *, unnest(range(200)) AS point
              FROM (SELECT min(value) AS low, max(value) AS high, count(*) AS n FROM {_SALARIES} HAVING low < high))
    )
    SELECT point, salary, density, density * scale AS scaled_count
    FROM (SELECT *, {sql.kernel_sum(_SALARIES, "salary")} / (SELECT count(*) FROM {POSTINGS_WITH_SALARY}) AS density FROM points)"""

SALARY_BOX_STATS = f"""
    WITH grouped AS (
        SELECT group_column, group_value, salary_usd, salary_usd BETWEEN {_LOW_FENCE} AND {_HIGH_FENCE} AS inside,
               if(group_column = 'company_size', {sql.rank("group_value", COMPANY_SIZES)},
                  {sql.rank("group_value", EXPERIENCE_LEVELS)})::INT AS sort_order
        FROM {POSTINGS_WITH_SALARY} UNPIVOT (group_value FOR group_column IN (experience_level, company_size))
    )
    SELECT group_column, group_value, sort_order, count(*) AS row_count, quantile_cont(salary_usd, 0.25) AS q1,
           median(salary_usd) AS median_value, quantile_cont(salary_usd, 0.75) AS q3,
           least(min(salary_usd) FILTER (inside), q1) AS low_whisker,
           greatest(max(salary_usd) FILTER (inside), q3) AS high_whisker, count(*) FILTER (NOT inside) AS outlier_count
    FROM grouped WHERE sort_order IS NOT NULL GROUP BY group_column, group_value, sort_order"""

EXPERIENCE_SALARY_TREND = f"""
    WITH line AS (
        SELECT regr_slope(salary_usd, years_experience) AS slope, count(*) AS row_count,
               regr_intercept(salary_usd, years_experience) AS intercept,
               min(years_experience) AS low, max(years_experience) AS high
        FROM {POSTINGS_WITH_SALARY} WHERE years_experience IS NOT NULL HAVING low < high
    )
    SELECT point::INT AS point, low + (high - low) * point / 99 AS years, intercept + slope * years AS fitted_salary,
           slope, intercept, row_count
    FROM (SELECT *, unnest(range(100)) AS point FROM line)"""

SALARY_CORRELATIONS = f"""
    WITH figures AS (
        SELECT feature, {sql.finite(f"corr({sql.finite('x')}, {sql.finite('salary_usd')})")} AS pearson
        FROM postings UNPIVOT INCLUDE NULLS (x FOR feature IN (salary_local, {", ".join(NUMERIC_FEATURES)}))
        GROUP BY feature
    )
    SELECT feature, row_number() OVER (ORDER BY pearson DESC NULLS LAST, feature)::INT AS rank,
           if(rank <= 5, 'top', 'bottom') AS side, pearson
    FROM figures"""

CORRELATION_HEATMAP = f"""
    WITH cells AS MATERIALIZED (
        SELECT row_ord, name, {sql.rank("name", NUMERIC_COLUMNS)} AS place, {sql.finite("x")} AS x
        FROM postings UNPIVOT INCLUDE NULLS (x FOR name IN ({", ".join(NUMERIC_COLUMNS)}))
    )
    SELECT a.name AS row_feature, b.name AS column_feature, {sql.finite("corr(a.x, b.x)")} AS pearson
    FROM cells AS a JOIN cells AS b USING (row_ord) WHERE a.place > b.place GROUP BY a.name, b.name"""

TOP_PAYING_LOCATIONS = f"""
    SELECT row_number() OVER (ORDER BY avg(salary_usd) DESC, company_location)::INT AS rank, company_location,
           count(*) AS salary_count, avg(salary_usd) AS mean_salary
    FROM {POSTINGS_WITH_SALARY} WHERE company_location IS NOT NULL
    GROUP BY company_location HAVING salary_count >= 50 QUALIFY rank <= 10"""

TOP_JOB_TITLES = """
    SELECT row_number() OVER (ORDER BY count(*) DESC, job_title)::INT AS rank, job_title, count(*) AS row_count
    FROM postings WHERE job_title IS NOT NULL GROUP BY job_title QUALIFY rank <= 15"""

EMPLOYMENT_TYPE_SHARES = """
    SELECT employment_type, count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER () AS pct
    FROM postings WHERE employment_type IS NOT NULL GROUP BY employment_type"""

EDUCATION_COUNTS = f"""
    SELECT education_required,
           row_number() OVER (ORDER BY {sql.rank("education_required", EDUCATION_LEVELS)} NULLS LAST,
                                       education_required)::INT AS sort_order,
           count(*) AS row_count
    FROM postings WHERE education_required IS NOT NULL GROUP BY education_required"""
