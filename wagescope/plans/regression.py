"""Salary regression jobs: holdout evaluation of six models and an experiment that compares them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wagescope.models.boosting import Boosting
from wagescope.models.forest import RandomForest
from wagescope.models.linear import LeastSquares
from wagescope.models.network import NeuralNetwork
from wagescope.models.training import Learner
from wagescope.models.tree import DecisionTree
from wagescope.models.validation import (
    compare_learners,
    cross_validate,
    holdout_predictions,
)
from wagescope.operators.joins import join_lookup
from wagescope.operators.metrics import regression_metrics, residuals
from wagescope.plans.evaluation import best_model, rank_regressors, residual_histogram
from wagescope.plans.features import SalaryData, split_name
from wagescope.runtime.concurrency import run_concurrently
from wagescope.schema import ROW_ORDER, SALARY
from wagescope.sources.results import ResultFolder
from wagescope.sources.tables import read_postings

REGRESSORS: dict[str, Learner] = {
    "linear": LeastSquares(),
    "tree": DecisionTree(max_depth=12),
    "forest": RandomForest(trees=200),
    "boosting": Boosting(),
    "newton_boosting": Boosting(second_order=True),
    "network": NeuralNetwork(),
}


def write_regression_experiment(
    data: SalaryData, folder: ResultFolder, learners: Mapping[str, Learner] = REGRESSORS
) -> DataFrame:
    """Write holdout predictions, the best model's residuals and a regressor leaderboard. Return the leaderboard."""
    holdout, cv_scores = compare_learners(data.examples(classify=False), learners)
    predictions = folder.write_table(
        "predictions", holdout.withColumnRenamed("row_id", ROW_ORDER)
    )
    ranking = join_lookup(
        rank_regressors(predictions), cv_scores, ["model"]
    ).selectExpr(
        "model",
        "rank",
        "row_count AS test_rows",
        "rmse",
        "mae",
        "r2",
        "mean AS cv_r2_mean",
        "std AS cv_r2_std",
    )
    leaderboard = folder.write_report("leaderboard", ranking)
    best_model_name = best_model(leaderboard)
    run_concurrently(
        folder.spark,
        lambda: folder.write_table(
            "best_residuals",
            residuals(predictions.where(col("model") == best_model_name)),
        ),
        lambda: folder.write_report(
            "residual_distribution", residual_histogram(predictions, best_model_name)
        ),
    )
    return leaderboard


def regression_experiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train six salary regressors, evaluate them on a holdout set and by 5-fold cross-validation, and rank them."""
    folder = ResultFolder.open(spark, output_dir, "regression_experiment")
    return write_regression_experiment(
        SalaryData.of(read_postings(spark, data_dir)), folder
    )


def run_linear_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict salaries with ordinary least squares and evaluate on a holdout set."""
    return _score_holdout("linear", spark, data_dir, output_dir)


def run_tree_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict salaries with a decision tree of maximum depth 12 and evaluate on a holdout set."""
    return _score_holdout("tree", spark, data_dir, output_dir)


def run_forest_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict salaries with a random forest of 200 trees and evaluate on a holdout set."""
    return _score_holdout("forest", spark, data_dir, output_dir)


def run_boosting_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict salaries with 200 gradient-boosted trees and evaluate on a holdout set."""
    return _score_holdout("boosting", spark, data_dir, output_dir)


def run_newton_boosting_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict salaries with regularized second-order boosting (200 trees) and evaluate on a holdout set."""
    return _score_holdout("newton_boosting", spark, data_dir, output_dir)


def run_network_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict salaries with a neural network (hidden layers of 64 and 32 units) and evaluate on a holdout set."""
    return _score_holdout("network", spark, data_dir, output_dir)


def cross_validate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the least-squares salary model on five folds in file order."""
    examples = SalaryData.of(read_postings(spark, data_dir)).examples(classify=False)
    return cross_validate(examples, REGRESSORS["linear"]).selectExpr(
        "fold",
        "row_count AS test_rows",
        "rmse",
        "mae",
        "r2",
        "mean AS cv_r2_mean",
        "std AS cv_r2_std",
    )


def _score_holdout(
    model_name: str, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    """Write a model's ``predictions`` for all rows and its ``metrics`` on the test set. Return the predictions."""
    folder = ResultFolder.open(spark, output_dir, f"{model_name}_regression")
    examples = SalaryData.of(read_postings(spark, data_dir)).examples(classify=False)
    scored = holdout_predictions(examples, REGRESSORS[model_name]).select(
        col("row_id").alias(ROW_ORDER),
        split_name(col("is_test")).alias("split"),
        "actual",
        "predicted",
    )
    predictions = folder.write_table("predictions", scored)
    folder.write_csv("metrics", regression_metrics(predictions.where("split = 'test'")))
    return predictions.withColumnsRenamed({"actual": SALARY, "predicted": "prediction"})
