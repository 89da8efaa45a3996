"""Features, labels, holdout splits and cross-validation folds for the salary models."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, lit, when

from wagescope.functions.numeric import is_finite
from wagescope.functions.text import UNKNOWN, or_unknown
from wagescope.models.features import FeatureEncoding, slot_metadata, with_slot_vector
from wagescope.models.training import Examples
from wagescope.operators.columns import ensure_columns, map_columns, count_nulls_per_row
from wagescope.operators.encoding import (
    impute_numeric,
    fit_indicators,
    compute_medians,
    with_indicator_slots,
    z_scores,
)
from wagescope.operators.quantiles import table_quantile
from wagescope.operators.sampling import fold_number, holdout_flag
from wagescope.plans.preparation import prepare_postings
from wagescope.runtime.concurrency import run_concurrently
from wagescope.runtime.storage import checkpoint
from wagescope.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES, ROW_ORDER, SALARY
from wagescope.sources.results import ResultFolder
from wagescope.sources.tables import read_postings, read_raw_table, require_columns

HIGH_SALARY = "high_salary"

# Salaries at or above this quantile are labelled high.
HIGH_SALARY_QUANTILE = 0.75

_SLOT_COLUMNS = tuple(f"{name}_slot" for name in CATEGORICAL_FEATURES)


def ensure_features(postings: DataFrame) -> DataFrame:
    """Add missing feature columns, defaulting to 0 for numeric and ``Unknown`` for categorical features."""
    return ensure_columns(
        ensure_columns(postings, NUMERIC_FEATURES, lit(0.0)),
        CATEGORICAL_FEATURES,
        lit(UNKNOWN),
    )


def salary_threshold(postings: DataFrame) -> float | None:
    """Return the inclusive high-salary threshold, or None if there are no salaries."""
    return table_quantile(postings, [SALARY], HIGH_SALARY_QUANTILE).get(SALARY)


def with_high_salary(postings: DataFrame) -> DataFrame:
    """Filter to finite salaries and add ``salary_threshold`` and ``high_salary`` (1 at or above it, else 0)."""
    threshold = lit(salary_threshold(postings)).cast("double")
    labels = {
        "salary_threshold": threshold,
        HIGH_SALARY: (col(SALARY) >= threshold).cast("int"),
    }
    return postings.where(is_finite(col(SALARY))).withColumns(labels)


def split_name(is_test: Column) -> Column:
    """Map a holdout flag to ``test`` or ``train``."""
    return when(is_test, "test").otherwise("train")


@dataclass(frozen=True)
class SalaryData:
    """Encoded postings with a finite salary, plus the fitted preprocessing state shared by all salary models."""

    rows: DataFrame
    count: int
    encoding: FeatureEncoding
    threshold: float

    @classmethod
    def of(cls, postings: DataFrame) -> "SalaryData":
        """Build the dataset, fitting imputation values on all postings and categories on those with a salary."""
        postings = ensure_features(require_columns(postings, [ROW_ORDER, SALARY]))
        labelled = postings.where(is_finite(col(SALARY)))
        count, encoding, threshold = run_concurrently(
            postings.sparkSession,
            labelled.count,
            lambda: FeatureEncoding.learn(
                postings.select(*NUMERIC_FEATURES),
                labelled.select(*CATEGORICAL_FEATURES),
            ),
            lambda: salary_threshold(postings),
        )
        encoded = checkpoint(
            encoding.encode(labelled).select(
                col(ROW_ORDER).alias("row_id"), SALARY, "features"
            )
        )
        return cls(encoded, count, encoding, threshold)

    def examples(self, *, classify: bool) -> Examples:
        """Return examples labelled with the salary, or with the high-salary class if ``classify`` is true."""
        label = col(SALARY) >= self.threshold if classify else col(SALARY)
        labelled = self.rows.select(
            "row_id", label.cast("double").alias("label"), "features"
        )
        return Examples(labelled, self.encoding.layout, self.count, classify)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of nine numeric and six categorical features, with missing values imputed."""
    postings = ensure_features(read_postings(spark, data_dir))
    imputed = postings.withColumns(
        impute_numeric(compute_medians(postings, NUMERIC_FEATURES))
    )
    features = imputed.select(ROW_ORDER, *NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
    return map_columns(features, CATEGORICAL_FEATURES, or_unknown)


def high_salary_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the postings in the top salary quartile and report the threshold."""
    return with_high_salary(read_postings(spark, data_dir).select(ROW_ORDER, SALARY))


def one_hot_new_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a one-hot encoding on the archive and apply it to source b. Unseen categories set no indicator."""
    fitted = fit_indicators(read_postings(spark, data_dir), CATEGORICAL_FEATURES)
    indicators = ResultFolder.open(
        spark, output_dir, "one_hot_new_postings"
    ).write_report("indicators", fitted)
    new_postings = prepare_postings(
        read_raw_table(spark, data_dir, "b").select(ROW_ORDER, *CATEGORICAL_FEATURES)
    )
    slots = with_indicator_slots(new_postings, indicators, CATEGORICAL_FEATURES).select(
        ROW_ORDER, *_SLOT_COLUMNS
    )
    return slots.withColumns(
        {"unseen_count": count_nulls_per_row(slots), "width": lit(indicators.count())}
    )


def scaled_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one MLlib vector per posting (z-scores followed by one-hot indicators) and return its components.

    The vector's metadata names every slot, and the ``indicators`` output table lists the categories.
    """
    folder = ResultFolder.open(spark, output_dir, "scaled_feature_matrix")
    postings = ensure_features(read_postings(spark, data_dir))
    encoding = FeatureEncoding.learn(
        postings.select(*NUMERIC_FEATURES), postings.select(*CATEGORICAL_FEATURES)
    )
    scaled_columns, indicator_names, _ = run_concurrently(
        spark,
        lambda: z_scores(postings, impute_numeric(encoding.medians)),
        lambda: encoding.indicators.select("slot", "name")
        .toArrow()
        .sort_by("slot")["name"]
        .to_pylist(),
        lambda: folder.write_report("indicators", encoding.indicators),
    )
    category_codes = F.slice(
        "features", len(NUMERIC_FEATURES) + 1, len(CATEGORICAL_FEATURES)
    )
    matrix = (
        encoding.encode(postings)
        .withColumns(scaled_columns)
        .select(
            ROW_ORDER,
            *NUMERIC_FEATURES,
            *_SLOT_COLUMNS,
            lit(encoding.layout.width).alias("width"),
            concat(array(*NUMERIC_FEATURES), category_codes).alias("features"),
        )
    )
    vectors = with_slot_vector(matrix, encoding.layout, "vector")
    vectors_with_metadata = vectors.withMetadata(
        "vector", slot_metadata(NUMERIC_FEATURES, indicator_names)
    )
    return folder.write_table("feature_matrix", vectors_with_metadata).drop("vector")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign two exact-size 80/20 train/test splits: one unstratified and one stratified by high-salary class."""
    labelled = with_high_salary(read_postings(spark, data_dir)).select(
        ROW_ORDER, HIGH_SALARY
    )
    is_test, is_stratified_test = run_concurrently(
        spark,
        lambda: holdout_flag(labelled, ROW_ORDER),
        lambda: holdout_flag(labelled, ROW_ORDER, HIGH_SALARY),
    )
    return labelled.withColumns(
        {
            "split": split_name(is_test),
            "stratified_split": split_name(is_stratified_test),
        }
    )


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign cross-validation folds in file order: 5-fold, 3-fold and 5-fold stratified by salary class."""
    labelled = with_high_salary(read_postings(spark, data_dir)).select(
        ROW_ORDER, HIGH_SALARY
    )
    fold_of_5, fold_of_3, stratified_fold = run_concurrently(
        spark,
        lambda: fold_number(labelled, ROW_ORDER, 5),
        lambda: fold_number(labelled, ROW_ORDER, 3),
        lambda: fold_number(labelled, ROW_ORDER, 5, HIGH_SALARY),
    )
    return labelled.withColumns(
        {
            "fold_of_5": fold_of_5,
            "fold_of_3": fold_of_3,
            "stratified_fold": stratified_fold,
        }
    )
