"""Test row sampling, holdout splits and fold assignment."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import desc
from tests.comparing import collect_sorted_rows
from wagescope.operators.sampling import fold_number, holdout_flag, sample_rows
from wagescope.plans.features import holdout_split


@pytest.mark.parametrize(
    ("rows", "folds", "expected"),
    [(7, 3, [0, 0, 0, 1, 1, 2, 2]), (2, 5, [0, 1]), (0, 3, [])],
)
def test_larger_folds_come_first(spark, rows, folds, expected):
    df = spark.range(rows).selectExpr("id * id - 9 AS id")
    assert [
        fold
        for _, fold in collect_sorted_rows(
            df.withColumn("fold", fold_number(df, "id", folds))
        )
    ] == expected


@pytest.mark.parametrize("rows", [1, 4, 11])
def test_holdout_size_is_exact_for_small_inputs(spark, rows):
    df = spark.range(rows).selectExpr("id", "nullif(id % 3, 0) AS kind")
    assert df.where(holdout_flag(df, "id", "kind")).count() == math.ceil(rows / 5)


def test_sampling_is_independent_of_partitioning_and_row_order(spark):
    dfs = spark.range(0, 500, numPartitions=1), spark.range(500).repartition(
        7
    ).sortWithinPartitions(desc("id"))
    first, second = (
        (
            collect_sorted_rows(df.where(holdout_flag(df, "id"))),
            collect_sorted_rows(sample_rows(df, "id", 30)),
        )
        for df in dfs
    )
    assert first == second


def test_holdouts_are_exact_stratified_and_evenly_distributed(spark, medium_data):
    result = holdout_split(spark, medium_data).toPandas().sort_values("row_ord")
    test_size = math.ceil(len(result) / 5)
    for column in ("split", "stratified_split"):
        is_test = (result[column] == "test").to_numpy()
        assert is_test.sum() == test_size
        assert all(
            0.15 < decile.mean() < 0.25 for decile in np.array_split(is_test, 10)
        )
    assert (
        abs(
            result.high_salary[result.stratified_split == "test"].sum()
            - test_size * result.high_salary.mean()
        )
        < 1
    )
