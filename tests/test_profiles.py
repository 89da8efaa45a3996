"""Test data profiling with frequent-value sketches."""

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr
from tests.comparing import collect_sorted_rows
from wagescope.operators.sketches import frequent_values


def test_finds_frequent_values_regardless_of_distribution_across_partitions(spark):
    values_col = expr(
        "array(CASE WHEN id % 100 = 0 THEN 'even' WHEN id < 420 THEN 'bunched' ELSE string(id) END)"
    )
    result_df = frequent_values(
        spark.range(0, 40_000, numPartitions=5),
        {"x": values_col},
        share=0.01,
        error=0.002,
    )
    assert collect_sorted_rows(result_df) == [
        ("x", "bunched", 415, 40_000),
        ("x", "even", 400, 40_000),
    ]
