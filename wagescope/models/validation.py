"""Model evaluation: holdout validation, cross-validation, learning curves and random forest grid search.

Classification uses stratified splits and F1; regression uses R-squared. Each fit learns its own scaling and encoding:
z-scores are based only on its training rows, and categories unseen in training set no indicator.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_repeat,
    avg,
    col,
    count,
    explode,
    expr,
    get,
    isnull,
    lit,
    stddev_pop,
    transform,
    when,
)

from wagescope.errors import InputError
from wagescope.models.boosting import Boosting, fit_boosters
from wagescope.models.forest import RandomForest
from wagescope.models.training import Examples, Learner, TrainingSet
from wagescope.operators.columns import union_by_name
from wagescope.operators.joins import join_lookup
from wagescope.operators.metrics import (
    classification_metrics,
    predicted_class,
    regression_metrics,
)
from wagescope.operators.quantiles import order_statistics
from wagescope.operators.sampling import fold_number, holdout_flag
from wagescope.runtime.bounded import pin
from wagescope.runtime.concurrency import run_concurrently
from wagescope.runtime.storage import CheckpointScope, checkpoint

FOLDS = 5

# Number of evenly spaced training sizes in a learning curve, from 10% to 100% of the training rows.
CURVE_STEPS = 8

# Each fit stores its own copy of the rows, so learning curve fits run in batches of this many total rows per core.
CURVE_ROWS_PER_CORE = 2**20


def holdout_predictions(examples: Examples, learner: Learner) -> DataFrame:
    """Train on a random 80% of the rows and predict every row: row_id, is_test, actual, predicted, score."""
    split_examples = replace(
        examples, rows=examples.rows.withColumn("is_test", _is_test(examples))
    )
    if examples.count == 0:
        return _as_predictions(
            split_examples.rows.withColumn("score", col("label")), examples
        )
    training = TrainingSet.of(split_examples, [~col("is_test")])
    return _as_predictions(
        learner.fit(training).predict(training.rows_per_fit(array(lit(True)))), examples
    )


def cross_validate(
    examples: Examples, learner: Learner, folds: int = FOLDS
) -> DataFrame:
    """Run k-fold cross-validation over consecutive folds and return the metrics for each ``fold``.

    ``mean`` and ``std`` summarize the scores across folds and are the same in every row.
    """
    training = TrainingSet.of(
        _with_folds(examples, folds), [col("fold") != fold for fold in range(folds)]
    )
    held_out = training.rows.withColumn("fit", col("fold")).drop("trains")
    metrics = pin(
        evaluate_predictions(
            _as_predictions(learner.fit(training).predict(held_out), examples),
            examples,
            ["fold"],
        )
    )
    return join_lookup(metrics, metrics.agg(*mean_and_std(col("score"))), [])


def compare_learners(
    examples: Examples, learners: Mapping[str, Learner]
) -> tuple[DataFrame, DataFrame]:
    """Evaluate every learner on the same holdout set and cross-validation folds.

    Returns the holdout predictions by ``model``, and the ``mean`` and ``std`` of each model's fold scores.
    """
    spark = examples.rows.sparkSession
    rows = examples.rows
    is_test, fold = run_concurrently(
        spark, partial(_is_test, examples), partial(_fold_column, examples, FOLDS)
    )
    split_examples = replace(
        examples, rows=rows.withColumns({"is_test": is_test, "fold": fold})
    )
    holdout_filters = [
        *(col("fold") == fold_id for fold_id in range(FOLDS)),
        col("is_test"),
    ]
    training = TrainingSet.of(
        split_examples, [~condition for condition in holdout_filters]
    )
    eval_df = training.rows_per_fit(array(*holdout_filters)).drop("is_test", "fold")

    def fit_predict(names: list[str]) -> DataFrame:
        first, *others = learner_group = [learners[name] for name in names]
        models = zip(
            names,
            fit_boosters(learner_group, training) if others else [first.fit(training)],
        )
        return union_by_name(
            checkpoint(model.predict(eval_df).withColumn("model", lit(name)))
            for name, model in models
        )

    scored = union_by_name(
        run_concurrently(
            spark,
            *(
                partial(fit_predict, names)
                for names in _group_compatible_learners(learners)
            ),
        )
    )
    predictions = _as_predictions(scored, examples)
    is_cv_fit = col("fit") < FOLDS
    fold_scores = evaluate_predictions(
        predictions.where(is_cv_fit), examples, ["model", "fit"]
    )
    return predictions.where(~is_cv_fit).drop("fit"), fold_scores.groupBy("model").agg(
        *mean_and_std(col("score"))
    )


def learning_curve(examples: Examples, learner: Learner) -> DataFrame:
    """Compute training and validation scores for increasing training set sizes.

    At each ``step``, every fold is scored by a model trained on the first ``train_size`` rows outside that fold. The
    columns train_mean, train_std, valid_mean and valid_std summarize the training and validation scores.
    Folds that start after those first rows have identical training sets, so they share one fit.
    """
    cv_examples = _with_folds(examples, FOLDS)
    fold_stats = (
        cv_examples.rows.groupBy("fold").agg(count("*"), F.min("row_id")).collect()
    )
    max_train_size = sum(row_count for fold, row_count, _ in fold_stats if fold != 0)
    intervals = CURVE_STEPS - 1
    train_sizes = [
        max_train_size * (intervals + 9 * step) // (10 * intervals)
        for step in range(CURVE_STEPS)
    ]

    train_ids = {
        str(fold): when(col("fold") != fold, col("row_id")) for fold in range(FOLDS)
    }
    cutoffs = order_statistics(
        cv_examples.rows.withColumns(train_ids),
        list(train_ids),
        [f"{size - 1}L" for size in train_sizes],
    )
    last_train_ids = {int(row.column_name): row.picks for row in cutoffs.take(FOLDS)}
    folds_by_fit = _plan_learning_curve_fits(
        train_sizes,
        {fold: start_id for fold, _, start_id in fold_stats},
        last_train_ids,
    )
    training = TrainingSet.of(
        cv_examples, [expr(condition) for _, condition in folds_by_fit]
    )
    steps = lit([step for step, _ in folds_by_fit])
    folds = lit(list(folds_by_fit.values()))

    def evaluate_batch(fits: range) -> DataFrame:
        batch, offset = training.only(fits), fits.start
        eval_mask = transform(
            "trains",
            lambda is_train, fit: is_train
            | array_contains(folds[fit + offset], col("fold")),
        )
        validation_fold = when(
            array_contains(get(folds, "fit"), col("fold")), col("fold")
        )
        with CheckpointScope(batch.rows.sparkSession) as scope:
            with scope.collecting():
                scored = (
                    learner.fit(batch)
                    .predict(batch.rows_per_fit(eval_mask))
                    .withColumn("fit", col("fit") + offset)
                )
            predictions = _as_predictions(scored, examples).withColumn(
                "held_out_as", validation_fold
            )
            return pin(
                evaluate_predictions(predictions, examples, ["fit", "held_out_as"])
            )

    cores = examples.rows.sparkSession.sparkContext.defaultParallelism
    fits = range(training.fits)
    # A shared fit scores several folds, so use as many batches as would be needed without sharing.
    batch_size = max(
        1,
        cores
        * CURVE_ROWS_PER_CORE
        * len(fits)
        // (examples.count * FOLDS * CURVE_STEPS),
    )
    scores = union_by_name(
        evaluate_batch(fits[start : start + batch_size]) for start in fits[::batch_size]
    )
    # Count a fit's training score once for each fold that shares the fit.
    per_fold = scores.select(
        "*",
        isnull("held_out_as").alias("fitted"),
        explode(get(folds, "fit")).alias("fold"),
    )
    step = get(steps, "fit")
    return (
        per_fold.where("fitted OR held_out_as = fold")
        .groupBy(
            (step + 1).alias("step"),
            get(lit(train_sizes), step).cast("bigint").alias("train_size"),
        )
        .agg(*_train_and_valid_scores())
    )


def search_forests(
    examples: Examples,
    sizes: Sequence[int],
    depths: Sequence[int],
    min_leaves: Sequence[int],
    folds: int,
) -> DataFrame:
    """Cross-validate forests for every combination of ``trees``, ``depth`` and ``min_leaf``.

    Only the largest forest is trained for each leaf size; the others reuse its first trees, pruned to each depth. The
    columns train_mean, train_std, valid_mean and valid_std summarize the training and validation scores.
    """
    training = TrainingSet.of(
        _with_folds(examples, folds), [col("fold") != fold for fold in range(folds)]
    )
    eval_df = training.rows_per_fit(array_repeat(lit(True), folds))
    scored = union_by_name(
        RandomForest(max(sizes), min_leaf, sqrt_slots=examples.classify)
        .fit(training)
        .predict_pruned(eval_df, sizes, depths)
        .withColumn("min_leaf", lit(min_leaf))
        for min_leaf in min_leaves
    )
    param_cols = ["trees", "depth", "min_leaf"]
    predictions = _as_predictions(scored, examples).withColumn(
        "fitted", col("fit") != col("fold")
    )
    scores = evaluate_predictions(predictions, examples, [*param_cols, "fit", "fitted"])
    return scores.groupBy(*param_cols).agg(*_train_and_valid_scores())


def evaluate_predictions(
    predictions: DataFrame, examples: Examples, by: Sequence[str]
) -> DataFrame:
    """Compute classification or regression metrics, copying the model selection metric (f1 or r2) to ``score``."""
    if examples.classify:
        return classification_metrics(predictions, by).withColumn("score", col("f1"))
    return regression_metrics(predictions, by).withColumn("score", col("r2"))


def mean_and_std(score: Column, prefix: str = "") -> list[Column]:
    """Return aggregate expressions for the mean and population standard deviation of fold scores."""
    return [avg(score).alias(f"{prefix}mean"), stddev_pop(score).alias(f"{prefix}std")]


def _group_compatible_learners(learners: Mapping[str, Learner]) -> list[list[str]]:
    """Group the names of boosters that can share training passes. Every other learner gets its own group."""
    groups = defaultdict(list)
    for name, learner in learners.items():
        groups[
            (learner.trees, learner.depth) if isinstance(learner, Boosting) else name
        ].append(name)
    return list(groups.values())


def _plan_learning_curve_fits(
    sizes: Sequence[int],
    fold_start_ids: Mapping[int, int],
    last_train_ids: Mapping[int, Sequence[int]],
) -> dict[tuple[int, str], list[int]]:
    """Map each fit, keyed by its step and training row filter, to its validation folds."""
    folds_by_fit = defaultdict(list)
    for fold, (step, size) in product(range(FOLDS), enumerate(sizes)):
        condition = f"row_id <= {last_train_ids[fold][step]}L" if size else "false"
        if (
            size
            and fold in fold_start_ids
            and fold_start_ids[fold] < last_train_ids[fold][step]
        ):
            condition += f" AND fold != {fold}"
        folds_by_fit[step, condition].append(fold)
    return folds_by_fit


def _train_and_valid_scores() -> list[Column]:
    is_train, score = col("fitted"), col("score")
    return [
        *mean_and_std(when(is_train, score), "train_"),
        *mean_and_std(when(~is_train, score), "valid_"),
    ]


def _is_test(examples: Examples) -> Column:
    return holdout_flag(
        _require_splittable_rows(examples),
        "row_id",
        "label" if examples.classify else None,
    )


def _fold_column(examples: Examples, folds: int) -> Column:
    return fold_number(
        _require_splittable_rows(examples),
        "row_id",
        folds,
        "label" if examples.classify else None,
    )


def _require_splittable_rows(examples: Examples) -> DataFrame:
    if examples.count == 1:
        raise InputError(
            "A single labelled row cannot be divided into training and test rows."
        )
    return examples.rows


def _with_folds(examples: Examples, folds: int) -> Examples:
    return replace(
        examples, rows=examples.rows.withColumn("fold", _fold_column(examples, folds))
    )


def _as_predictions(scored: DataFrame, examples: Examples) -> DataFrame:
    """Convert scored rows to the schema expected by the metric functions."""
    if examples.classify:
        class_cols = {
            "actual": col("label").cast("int"),
            "predicted": predicted_class("score"),
        }
        return scored.withColumns(class_cols).drop("label")
    return scored.withColumnsRenamed({"label": "actual", "score": "predicted"})
