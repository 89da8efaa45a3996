"""Test exact quantiles against NumPy."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import collect_sorted_rows
from wagescope.operators.quantiles import order_statistics, quantiles, table_quantile

PROBABILITIES = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]


@pytest.mark.parametrize("many_groups", [False, True])
def test_quantiles_match_numpy_on_edge_case_distributions(spark, many_groups):
    rng = np.random.default_rng(0)
    groups = {
        "wide": rng.standard_cauchy(3_000) * 10.0 ** rng.integers(-200, 200, 3_000),
        "narrow": 1e9 + rng.normal(size=3_000) * 1e-3,
        "adjacent doubles": 1 + rng.integers(50, size=1_000) * 2.0**-52,
        "mostly tied": np.r_[np.full(2_000, 7.0), rng.normal(7, 1e-6, 1_000)],
        "around zero": np.r_[np.zeros(5), -np.zeros(5), rng.normal(size=10)],
        "single": np.array([-3.5]),
        None: np.array([1.0, 2.0]),
    }
    table = pa.table(
        {
            "group": [name for name, values in groups.items() for _ in values],
            "x": np.r_[*groups.values()],
        }
    )
    result_df = quantiles(
        spark.createDataFrame(table).repartition(5),
        ["x"],
        PROBABILITIES,
        ["group"],
        many_groups=many_groups,
    )
    assert {
        row.group: (row.value_count, row.quantiles) for row in result_df.collect()
    } == {
        name: (
            len(values),
            pytest.approx(np.quantile(values, PROBABILITIES), rel=3e-16, abs=0),
        )
        for name, values in groups.items()
    }


def test_skips_missing_values_and_preserves_special_column_names(spark):
    rows = [
        (1.0, None),
        (math.nan, None),
        (2.0, math.nan),
        (math.inf, None),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "`a.b` double, `it's` double")
    assert table_quantile(df, df.columns, 0.5) == {"a.b": 1.5}


def test_order_statistics_preserve_bigint_precision_and_clamp_ranks(spark):
    start = 2**62
    result_df = order_statistics(
        spark.range(start, start + 500),
        ["id"],
        ["-1", "123", "value_count - 2", "value_count"],
    )
    assert collect_sorted_rows(result_df) == [
        ("id", 500, [start, start + 123, start + 498, start + 499])
    ]
