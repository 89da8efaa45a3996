"""High-salary classification: holdout evaluation of seven models and an experiment that compares them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wagescope.models.bayes import NaiveBayes
from wagescope.models.boosting import Boosting
from wagescope.models.forest import RandomForest
from wagescope.models.linear import LogisticRegression
from wagescope.models.network import NeuralNetwork
from wagescope.models.training import Learner
from wagescope.models.tree import DecisionTree
from wagescope.models.validation import (
    compare_learners,
    cross_validate,
    holdout_predictions,
)
from wagescope.operators.joins import join_lookup
from wagescope.operators.metrics import (
    classification_report,
    confusion_matrix,
    roc_curve,
)
from wagescope.plans.evaluation import best_model, rank_classifiers
from wagescope.plans.features import HIGH_SALARY, SalaryData, split_name
from wagescope.runtime.concurrency import run_concurrently
from wagescope.schema import ROW_ORDER
from wagescope.sources.results import ResultFolder
from wagescope.sources.tables import read_postings

CLASSIFIERS: dict[str, Learner] = {
    "logistic": LogisticRegression(),
    "tree": DecisionTree(max_depth=10),
    "forest": RandomForest(trees=250, sqrt_slots=True),
    "boosting": Boosting(),
    "newton_boosting": Boosting(second_order=True),
    "naive_bayes": NaiveBayes(),
    "network": NeuralNetwork(),
}


def write_classification_experiment(
    data: SalaryData,
    folder: ResultFolder,
    learners: Mapping[str, Learner] = CLASSIFIERS,
) -> DataFrame:
    """Compare classifiers. Write holdout predictions, ROC curves, a leaderboard and the best model's confusion matrix."""
    holdout, cv_scores = compare_learners(data.examples(classify=True), learners)
    predictions = folder.write_table(
        "predictions", holdout.withColumnRenamed("row_id", ROW_ORDER)
    )

    def write_leaderboard() -> DataFrame:
        ranking = join_lookup(
            rank_classifiers(predictions), cv_scores, ["model"]
        ).select(
            "model",
            "rank",
            col("row_count").alias("test_rows"),
            lit(data.threshold).alias("salary_threshold"),
            "accuracy",
            "f1",
            "roc_auc",
            col("mean").alias("cv_f1_mean"),
            col("std").alias("cv_f1_std"),
        )
        leaderboard = folder.write_report("leaderboard", ranking)
        best_predictions = predictions.where(col("model") == best_model(leaderboard))
        folder.write_report(
            "best_confusion_matrix", confusion_matrix(best_predictions, ["model"])
        )
        return leaderboard

    return run_concurrently(
        folder.spark,
        write_leaderboard,
        lambda: folder.write_table("roc_curves", roc_curve(predictions, ["model"])),
    )[0]


def classification_experiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and rank seven high-salary classifiers, evaluated on a stratified holdout and by 5-fold cross-validation."""
    folder = ResultFolder.open(spark, output_dir, "classification_experiment")
    return write_classification_experiment(
        SalaryData.of(read_postings(spark, data_dir)), folder
    )


def logistic_classification(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify high salaries with regularized logistic regression and evaluate on a holdout."""
    return _score_holdout("logistic", spark, data_dir, output_dir)


def tree_classification(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify high salaries with a decision tree of maximum depth 10 and evaluate on a holdout."""
    return _score_holdout("tree", spark, data_dir, output_dir)


def forest_classification(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify high salaries with a random forest of 250 trees and evaluate on a holdout."""
    return _score_holdout("forest", spark, data_dir, output_dir)


def boosting_classification(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify high salaries with 200 gradient-boosted trees and evaluate on a holdout."""
    return _score_holdout("boosting", spark, data_dir, output_dir)


def newton_boosting_classification(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify high salaries with regularized second-order boosting (200 trees) and evaluate on a holdout."""
    return _score_holdout("newton_boosting", spark, data_dir, output_dir)


def naive_bayes_classification(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify high salaries with Gaussian naive Bayes and evaluate on a holdout."""
    return _score_holdout("naive_bayes", spark, data_dir, output_dir)


def network_classification(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify high salaries with a neural network (hidden layers of 64 and 32 units) and evaluate on a holdout."""
    return _score_holdout("network", spark, data_dir, output_dir)


def cross_validate_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the logistic high-salary model on five stratified folds in file order."""
    examples = SalaryData.of(read_postings(spark, data_dir)).examples(classify=True)
    return cross_validate(examples, CLASSIFIERS["logistic"]).selectExpr(
        "fold",
        "row_count AS test_rows",
        "positive_rows",
        "accuracy",
        "f1",
        "mean AS cv_f1_mean",
        "std AS cv_f1_std",
    )


def _score_holdout(
    model_name: str, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    """Write one model's ``predictions`` for all rows and its ``metrics`` on the test set. Return the predictions."""
    folder = ResultFolder.open(spark, output_dir, f"{model_name}_classification")
    examples = SalaryData.of(read_postings(spark, data_dir)).examples(classify=True)
    scored = holdout_predictions(examples, CLASSIFIERS[model_name]).select(
        col("row_id").alias(ROW_ORDER),
        split_name(col("is_test")).alias("split"),
        "actual",
        "score",
        "predicted",
    )
    predictions = folder.write_table("predictions", scored)
    folder.write_csv(
        "metrics", classification_report(predictions.where("split = 'test'"))
    )
    return predictions.withColumnsRenamed(
        {"actual": HIGH_SALARY, "score": "probability", "predicted": "prediction"}
    )
