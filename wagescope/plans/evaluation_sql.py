"""DuckDB SQL reference queries for evaluating logged predictions."""

from wagescope.functions import cells_sql as sql

_SALARY_LOG = "(SELECT DISTINCT * FROM salary_predictions WHERE isfinite(actual) AND isfinite(predicted))"
_CLASS_LOG = "(SELECT DISTINCT * FROM high_salary_scores WHERE actual IN (0, 1) AND predicted IN (0, 1))"

REGRESSION_LEADERBOARD = f"""
    SELECT model, row_number() OVER (ORDER BY round(rmse, 6), model)::INT AS rank, row_count, rmse, mae, r2
    FROM (
        SELECT model, count(*) AS row_count, sqrt(avg(pow(actual - predicted, 2))) AS rmse,
               avg(abs(actual - predicted)) AS mae, 1 - pow(rmse, 2) / nullif(var_pop(actual), 0) AS r2
        FROM {_SALARY_LOG} GROUP BY model)"""

BEST_RESIDUALS = f"""
    SELECT row_ord, model, actual, predicted, actual - predicted AS residual,
           min(least(actual, predicted)) OVER () AS axis_min, max(greatest(actual, predicted)) OVER () AS axis_max
    FROM {_SALARY_LOG} WHERE model = (SELECT model FROM ({REGRESSION_LEADERBOARD}) WHERE rank = 1)"""

RESIDUAL_DISTRIBUTION = f"""
    WITH errors AS MATERIALIZED (SELECT model, residual AS value FROM ({BEST_RESIDUALS}))
    SELECT (SELECT min(model) FROM errors) AS model, *,
           (upper_edge - lower_edge) * {sql.kernel_sum("errors", "(lower_edge + upper_edge) / 2")} AS smooth_count
    FROM ({sql.histogram("errors")})"""

CLASSIFICATION_LEADERBOARD = f"""
    WITH figures AS (
        SELECT model, count(*) AS row_count, avg((actual = predicted)::INT) AS accuracy,
               coalesce(2 * sum(actual * predicted) / nullif(sum(actual + predicted), 0), 0) AS f1
        FROM {_CLASS_LOG} GROUP BY model
    ), ranked AS (
        SELECT model, actual, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
        FROM {_CLASS_LOG} WHERE isfinite(score) WINDOW by_score AS (PARTITION BY model ORDER BY score)
    ), areas AS (
        SELECT model, sum(actual) AS ones,
               (sum(actual * mid_rank) - ones * (ones + 1) / 2) / nullif(ones * (count(*) - ones), 0) AS roc_auc
        FROM ranked GROUP BY model
    )
    SELECT model, row_number() OVER (ORDER BY f1 DESC, model)::INT AS rank, row_count, accuracy, f1, roc_auc
    FROM figures LEFT JOIN areas USING (model)"""

BEST_CONFUSION_MATRIX = f"""
    WITH cells AS (
        SELECT model, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted
        FROM ({CLASSIFICATION_LEADERBOARD}) WHERE rank = 1
    )
    SELECT model, actual, predicted, count(row_ord) AS row_count
    FROM cells LEFT JOIN {_CLASS_LOG} USING (model, actual, predicted) GROUP BY ALL"""

ROC_CURVES = """
    WITH points AS MATERIALIZED (
        SELECT DISTINCT model, dense_rank() OVER so_far AS point, score AS threshold,
               sum(1 - actual) OVER so_far / sum(1 - actual) OVER whole AS fpr,
               sum(actual) OVER so_far / sum(actual) OVER whole AS tpr
        FROM (SELECT DISTINCT * FROM high_salary_scores WHERE actual IN (0, 1) AND isfinite(score))
        WINDOW whole AS (PARTITION BY model), so_far AS (PARTITION BY model ORDER BY score DESC)
        QUALIFY min(actual) OVER whole < max(actual) OVER whole
    )
    SELECT * FROM points UNION ALL SELECT model, 0, NULL, 0, 0 FROM points WHERE point = 1"""
