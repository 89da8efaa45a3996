"""DuckDB SQL reference query for monthly market trends."""

from wagescope.functions import cells_sql as sql

MONTHLY_MARKET_TRENDS = f"""
    WITH dated AS (
        SELECT *, date_trunc('month', {sql.parse_date("posting_date")}) AS month FROM postings WHERE month IS NOT NULL
    ), listed AS (
        SELECT 'all' AS dimension, '' AS value, month, salary_usd FROM dated
        UNION ALL SELECT 'experience_level', coalesce(experience_level, 'Unknown'), month, salary_usd FROM dated
        UNION ALL SELECT 'company_location', coalesce(company_location, 'Unknown'), month, salary_usd FROM dated
        UNION ALL SELECT 'industry', coalesce(industry, 'Unknown'), month, salary_usd FROM dated
        UNION ALL SELECT 'skill', unnest(list_distinct({sql.items("required_skills")})), month, salary_usd FROM dated
    ), months AS (
        SELECT dimension, value, month, count(*) AS row_count, count(salary) AS salary_count,
               avg(salary) AS mean_salary, median(salary) AS median_salary
        FROM (SELECT *, {sql.finite("salary_usd")} AS salary FROM listed) GROUP BY ALL
    )
    SELECT now.dimension, now.value, strftime(now.month, '%Y-%m') AS posting_month, now.row_count,
           now.row_count / (SELECT count(*) FROM dated WHERE month = now.month) AS share, now.salary_count,
           now.mean_salary, now.median_salary, now.row_count / earlier.row_count AS count_ratio,
           now.median_salary / nullif(earlier.median_salary, 0) AS salary_ratio
    FROM months AS now LEFT JOIN months AS earlier
        ON earlier.dimension = now.dimension AND earlier.value = now.value
        AND earlier.month + INTERVAL 1 YEAR = now.month"""
