"""DuckDB SQL reference queries for model features, labels and folds."""

from wagescope.functions import cells_sql as sql
from wagescope.plans.charts_sql import POSTINGS_WITH_SALARY
from wagescope.plans.cleaning_sql import typed_cell
from wagescope.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES

LABELLED_POSTINGS = f"""(
    SELECT *, quantile_cont(salary_usd, 0.75) OVER () AS salary_threshold,
           (salary_usd >= salary_threshold)::INT AS high_salary
    FROM {POSTINGS_WITH_SALARY})"""

FEATURE_TABLE = f"""
    SELECT row_ord, {sql.select_list(NUMERIC_FEATURES, lambda name: f"coalesce({name}, median({name}) OVER (), 0)")},
           {sql.select_list(CATEGORICAL_FEATURES, lambda name: f"coalesce({name}, 'Unknown')")}
    FROM (SELECT * REPLACE ({sql.select_list(NUMERIC_FEATURES, sql.finite)}) FROM postings)"""

HIGH_SALARY_LABEL = f"SELECT row_ord, salary_usd, salary_threshold, high_salary FROM {LABELLED_POSTINGS}"

_INDICATOR_CTES = f"""
    features AS MATERIALIZED ({FEATURE_TABLE}),
    indicators AS MATERIALIZED (
        SELECT name, value,
               row_number() OVER (ORDER BY {sql.rank("name", CATEGORICAL_FEATURES)}, value)::INT - 1 AS slot
        FROM (SELECT DISTINCT name, value FROM features UNPIVOT (value FOR name IN ({", ".join(CATEGORICAL_FEATURES)})))
    )"""


def _slot_columns_sql(offset: int) -> str:
    return sql.join_terms(
        CATEGORICAL_FEATURES,
        lambda name: f"(SELECT slot + {offset} FROM indicators WHERE name = '{name}' AND value = {name}) AS {name}_slot",
    )


def _z_score(name: str) -> str:
    return f"coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_pop({name}) OVER (), 0), 0)"


ONE_HOT_NEW_POSTINGS = f"""
    WITH {_INDICATOR_CTES},
    new AS (
        SELECT row_ord, {sql.select_list(CATEGORICAL_FEATURES, lambda name: f"coalesce({typed_cell(name)}, 'Unknown')")}
        FROM raw_postings_b
    )
    SELECT *, {sql.join_terms(CATEGORICAL_FEATURES, lambda name: f"({name}_slot IS NULL)::INT", " + ")} AS unseen_count,
           (SELECT count(*)::INT FROM indicators) AS width
    FROM (SELECT row_ord, {_slot_columns_sql(0)} FROM new)"""

SCALED_FEATURE_MATRIX = f"""
    WITH {_INDICATOR_CTES}
    SELECT row_ord, {sql.select_list(NUMERIC_FEATURES, _z_score)}, {_slot_columns_sql(9)},
           (SELECT count(*)::INT + 9 FROM indicators) AS width
    FROM features"""

ASSIGN_FOLDS = f"""
    SELECT row_ord, high_salary,
           ntile(5) OVER (ORDER BY row_ord)::INT - 1 AS fold_of_5,
           ntile(3) OVER (ORDER BY row_ord)::INT - 1 AS fold_of_3,
           ntile(5) OVER (PARTITION BY high_salary ORDER BY row_ord)::INT - 1 AS stratified_fold
    FROM {LABELLED_POSTINGS}"""
