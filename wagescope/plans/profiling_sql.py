"""DuckDB SQL equivalents of the exact profiling jobs."""

from collections.abc import Sequence

from wagescope.functions import cells_sql as sql
from wagescope.schema import CATEGORICAL_FEATURES, NUMERIC_COLUMNS

_LINE_ITEM_NUMERIC_COLUMNS = (
    "l_orderkey",
    "l_partkey",
    "l_suppkey",
    "l_linenumber",
    "l_quantity",
    "l_extendedprice",
    "l_discount",
    "l_tax",
)


def _profile_sections(
    numeric_columns: Sequence[str], categorical_columns: Sequence[str]
) -> str:
    """Build the CTEs shared by all profiles. They read from the ``profiled`` table."""
    return f"""
    missing AS (
        SELECT subject, '' AS item, count(*) - count(cell) AS count, 100 * count / count(*) AS pct
        FROM (SELECT COLUMNS(*)::VARCHAR FROM profiled) UNPIVOT INCLUDE NULLS (cell FOR subject IN (COLUMNS(*)))
        GROUP BY subject
    ), shape AS (
        SELECT 'table' AS subject, '' AS item, count(*) AS rows, (SELECT count(*) FROM missing) AS columns,
               (SELECT sum(count) FROM missing) AS missing_cells, count(*) - count(DISTINCT profiled) AS duplicate_rows
        FROM profiled
    ), described AS (
        SELECT subject, '' AS item, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
               quantile_cont(x, 0.25) AS p25, median(x) AS median, quantile_cont(x, 0.75) AS p75, max(x) AS max
        FROM profiled UNPIVOT INCLUDE NULLS (x FOR subject IN ({", ".join(numeric_columns)})) GROUP BY subject
    ), frequent AS (
        SELECT subject, coalesce(cell, 'Unknown') AS item, count(*) AS count
        FROM profiled UNPIVOT INCLUDE NULLS (cell FOR subject IN ({", ".join(categorical_columns)}))
        GROUP BY subject, item QUALIFY row_number() OVER (PARTITION BY subject ORDER BY count DESC, item) <= 10
    )"""


def _unpivot_metrics(section: str, table: str) -> str:
    return f"""
    SELECT '{section}' AS section, *
    FROM (SELECT subject, item, COLUMNS(* EXCLUDE (subject, item))::DOUBLE FROM {table})
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (subject, item))))"""


PROFILE_REPORT = f"""
    WITH profiled AS MATERIALIZED (
        SELECT * EXCLUDE (row_ord) REPLACE ({sql.select_list(NUMERIC_COLUMNS, sql.finite)}) FROM postings
    ), {_profile_sections(NUMERIC_COLUMNS, (*CATEGORICAL_FEATURES, "job_title", "education_required", "source_file"))},
    overview AS (
        SELECT *, rows - (SELECT count(DISTINCT [job_id]) FROM profiled) AS duplicate_job_id,
               rows - (SELECT count(DISTINCT (job_id, source_file)) FROM profiled) AS duplicate_job_id_with_source
        FROM shape
    ), frequency AS (
        SELECT *, round_even(10000 * count / (SELECT rows FROM shape), 0) / 100 AS pct FROM frequent
    ), salary AS (
        SELECT 'salary_usd' AS subject, experience_level AS item, count(salary_usd) AS count, avg(salary_usd) AS mean,
               median(salary_usd) AS median, min(salary_usd) AS min, max(salary_usd) AS max
        FROM profiled GROUP BY experience_level
    ), correlation AS (
        SELECT subject, item, {sql.finite("corr(x, y)")} AS pearson
        FROM (
            SELECT subject, x, unnest(names) AS item, unnest(numbers) AS y
            FROM (SELECT *, unnest(names) AS subject, unnest(numbers) AS x
                  FROM (SELECT [{sql.quoted(NUMERIC_COLUMNS)}] AS names, [{", ".join(NUMERIC_COLUMNS)}] AS numbers
                        FROM profiled)))
        GROUP BY subject, item
    )
    {_unpivot_metrics("overview", "overview")} UNION ALL {_unpivot_metrics("missing", "missing")}
    UNION ALL {_unpivot_metrics("describe", "described")} UNION ALL {_unpivot_metrics("frequency", "frequency")}
    UNION ALL {_unpivot_metrics("salary", "salary")} UNION ALL {_unpivot_metrics("correlation", "correlation")}"""

PROFILE_UNKNOWN_TABLE = f"""
    WITH profiled AS MATERIALIZED (SELECT * REPLACE ({sql.select_list(_LINE_ITEM_NUMERIC_COLUMNS, sql.finite)}) FROM lineitem),
    {_profile_sections(_LINE_ITEM_NUMERIC_COLUMNS, ("l_returnflag", "l_linestatus"))}
    {_unpivot_metrics("overview", "shape")} UNION ALL {_unpivot_metrics("missing", "missing")}
    UNION ALL {_unpivot_metrics("describe", "described")} UNION ALL {_unpivot_metrics("frequency", "frequent")}"""

MISSING_VALUE_RANKING = f"""
    WITH gaps AS (
        SELECT count(*) - count(COLUMNS(* EXCLUDE (row_ord)))
        FROM (SELECT * REPLACE ({sql.select_list(NUMERIC_COLUMNS, sql.finite)}) FROM postings)
    )
    SELECT row_number() OVER (ORDER BY missing_count DESC, column_name)::INT AS rank, column_name,
           replace(lower(column_type), 'varchar', 'string') AS data_type, missing_count,
           100 * missing_count / (SELECT count(*) FROM postings) AS missing_pct
    FROM gaps UNPIVOT (missing_count FOR column_name IN (COLUMNS(*))) JOIN (DESCRIBE postings) USING (column_name)"""


def _profile_output_metrics(
    table: str, column_name: str, value_expr: str, level_expr: str | None = None
) -> str:
    source_sql = (
        f"(SELECT {value_expr} AS value, {level_expr or 'NULL'} AS level FROM {table})"
    )
    histogram_sql = f"""
        SELECT '{table}' AS table_name, 'histogram' AS section, bin + 1 AS position, '{column_name}' AS column_name,
               NULL::VARCHAR AS experience_level, row_count AS value_count, lower_edge AS low_value,
               upper_edge AS high_value, NULL::DOUBLE AS mean_value, NULL::DOUBLE AS median_value
        FROM ({sql.histogram(f"(FROM {source_sql} WHERE value IS NOT NULL)")})"""
    level_stats_sql = f"""
        SELECT '{table}', 'salary', row_number() OVER (ORDER BY avg(value) DESC NULLS LAST, level NULLS LAST)::INT,
               '{column_name}', level, count(value), min(value), max(value), avg(value), median(value)
        FROM {source_sql} GROUP BY level"""
    return (
        f"{histogram_sql} UNION ALL {level_stats_sql}" if level_expr else histogram_sql
    )


PROFILE_TABLE_SET = " UNION ALL ".join(
    [
        _profile_output_metrics(
            "postings", "salary_usd", sql.finite("salary_usd"), "experience_level"
        ),
        _profile_output_metrics(
            "raw_postings_b",
            "salary_usd",
            sql.number("salary_usd"),
            sql.null_if_marker("experience_level"),
        ),
        _profile_output_metrics("salary_predictions", "actual", sql.finite("actual")),
    ]
)
