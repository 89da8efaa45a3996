"""Evaluation metrics for regression and binary classification.

Inputs have the columns ``actual`` and ``predicted``. For classifiers both are 0 or 1, and ``score`` is the
positive-class probability. ``by`` lists the grouping columns, such as model, fold or run.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from wagescope.functions.numeric import is_finite
from wagescope.operators.joins import join_lookup
from wagescope.operators.ranking import running_totals

DECISION_THRESHOLD = 0.5


def predicted_class(probability_col: str) -> Column:
    """Return 1 if the probability exceeds the decision threshold, otherwise 0."""
    return (col(probability_col) > DECISION_THRESHOLD).cast("int")


def regression_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute row_count, rmse, mae and r2 per group. r2 is null if ``actual`` is constant."""
    error = col("actual") - col("predicted")
    mse = avg(error * error)
    return predictions.groupBy(*by).agg(
        count("*").alias("row_count"),
        sqrt(mse).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        (1 - try_divide(mse, var_pop("actual"))).alias("r2"),
    )


def classification_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute row_count, positive_rows, accuracy and positive-class f1 per group. f1 is 0 when undefined."""
    actual = col("actual")
    predicted = col("predicted")
    f1 = try_divide(2 * F.sum(actual * predicted), F.sum(actual + predicted))
    return predictions.groupBy(*by).agg(
        count("*").alias("row_count"),
        count_if(actual == 1).alias("positive_rows"),
        avg((actual == predicted).cast("int")).alias("accuracy"),
        coalesce(f1, lit(0.0)).alias("f1"),
    )


def classification_report(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute row_count, accuracy, f1 and roc_auc per group. roc_auc is null unless both classes have scores."""
    return join_lookup(
        classification_metrics(predictions, by).drop("positive_rows"),
        roc_auc(predictions, by),
        by,
    )


def confusion_matrix(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``row_count`` per group for all four combinations of ``actual`` and ``predicted``."""
    cells = [
        struct(
            lit(actual).alias("actual"),
            lit(predicted).alias("predicted"),
            count_if((col("actual") == actual) & (col("predicted") == predicted)).alias(
                "row_count"
            ),
        )
        for actual in (0, 1)
        for predicted in (0, 1)
    ]
    return (
        predictions.groupBy(*by)
        .agg(array(*cells).alias("cells"))
        .select(*by, inline("cells"))
    )


def roc_curve(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC curve per group: one ``point`` with ``fpr`` and ``tpr`` for each distinct score (``threshold``).

    Points are numbered from 1 by descending score; point 0 is the origin. Groups missing either class are omitted.
    """
    points = _cumulative_counts_by_score(predictions, by).select(
        *by,
        col("running_steps").alias("point"),
        col("score").alias("threshold"),
        try_divide("running_negatives", "total_negatives").alias("fpr"),
        try_divide("running_positives", "total_positives").alias("tpr"),
    )
    point = struct("point", "threshold", "fpr", "tpr")
    origin = expr(
        "struct(0L AS point, double(NULL) AS threshold, 0D AS fpr, 0D AS tpr)"
    )
    return points.select(
        *by,
        inline(when(col("point") == 1, array(origin, point)).otherwise(array(point))),
    )


def roc_auc(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ``roc_auc`` for each group with both classes. Tied positive-negative pairs count as half."""
    concordant = expr("negatives * (running_positives - positives / 2)")
    num_pairs = F.max("total_positives").cast("double") * F.max("total_negatives")
    return (
        _cumulative_counts_by_score(predictions, by)
        .groupBy(*by)
        .agg((F.sum(concordant) / num_pairs).alias("roc_auc"))
    )


def residuals(predictions: DataFrame) -> DataFrame:
    """Add ``residual``, plus ``axis_min`` and ``axis_max`` for the combined range of actual and predicted values."""
    axis_range = predictions.agg(
        F.min(least("actual", "predicted")).alias("axis_min"),
        F.max(greatest("actual", "predicted")).alias("axis_max"),
    )
    return join_lookup(
        predictions.withColumn("residual", col("actual") - col("predicted")),
        axis_range,
        [],
    )


def _cumulative_counts_by_score(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count positives and negatives at each distinct finite score, with running totals in descending score order."""
    score_counts = (
        predictions.where(is_finite(col("score")))
        .groupBy(*by, "score")
        .agg(
            count_if(col("actual") == 1).alias("positives"),
            count_if(col("actual") == 0).alias("negatives"),
            lit(1).alias("steps"),
        )
    )
    totals = running_totals(
        score_counts, [desc("score")], ["positives", "negatives", "steps"], by
    )
    return totals.where("total_positives > 0 AND total_negatives > 0")
