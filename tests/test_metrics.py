"""Test metrics against hand-computed values and MLlib's evaluators."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from tests.comparing import collect_sorted_rows
from wagescope.operators.metrics import (
    classification_report,
    confusion_matrix,
    regression_metrics,
    roc_auc,
    roc_curve,
)


def test_r_squared_can_be_negative_and_is_null_for_zero_variance(spark):
    rows = [
        ("off", 1.0, 2.0),
        ("off", 2.0, 3.0),
        ("off", 3.0, 4.0),
        ("flat", 0.1, 2.1),
        ("flat", 0.1, 2.1),
    ]
    metrics_df = regression_metrics(
        spark.createDataFrame(rows, ["model", "actual", "predicted"]), ["model"]
    )
    assert collect_sorted_rows(metrics_df) == [
        ("flat", 2, 2, 2, None),
        ("off", 3, 1, 1, -0.5),
    ]


def test_tied_scores_get_half_auc_credit_and_share_one_roc_point(spark):
    scores_df = spark.createDataFrame(
        [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], ["actual", "score"]
    )
    assert collect_sorted_rows(roc_auc(scores_df)) == [(0.875,)]
    assert collect_sorted_rows(roc_curve(scores_df)) == [
        (0, None, 0, 0),
        (1, 0.9, 0, 0.5),
        (2, 0.5, 0.5, 1),
        (3, 0.1, 1, 1),
    ]


def test_single_class_gives_null_auc_and_zero_f1(spark):
    predictions_df = spark.createDataFrame(
        [(0, 0, 0.2), (0, 0, 0.3)], ["actual", "predicted", "score"]
    )
    assert collect_sorted_rows(classification_report(predictions_df)) == [
        (2, 1, 0, None)
    ]
    assert collect_sorted_rows(confusion_matrix(predictions_df)) == [
        (0, 0, 2),
        (0, 1, 0),
        (1, 0, 0),
        (1, 1, 0),
    ]


def test_roc_auc_matches_mllib_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    scores_df = spark.range(5_000).selectExpr(
        "int(id % 3 = 0) AS actual", "round(sin(id) + actual, 2) AS score"
    )
    expected = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="actual", numBins=0
    ).evaluate(scores_df)
    assert roc_auc(scores_df).first().roc_auc == pytest.approx(expected)
