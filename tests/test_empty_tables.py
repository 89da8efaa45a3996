"""Tests for jobs on empty tables: listings return no rows, reports keep their shape, and training raises InputError."""

import pyarrow.parquet as pq
import pytest

from tests.comparing import collect_sorted_rows
from tests.odd_tables import TABLES
from wagescope.cli import find_jobs
from wagescope.errors import InputError

JOBS = find_jobs()


@pytest.fixture(scope="module")
def empty_data(data_root, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        pq.write_table(
            pq.read_table(data_root / "sf0.001" / f"{name}.parquet")[:0],
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("cleaned_salary_by_experience", 0),
        ("holdout_split", 0),
        ("forest_classification", 0),
        ("monthly_market_trends", 0),
        ("adjusted_pay_ratios", 0),
        ("source_drift_report", 32),
        ("raw_column_audit", 39),
    ],
)
def test_row_count_on_empty_input(spark, empty_data, name, rows):
    assert JOBS[name](spark, empty_data).count() == rows


def test_empty_sources_have_no_duplicates(spark, empty_data):
    counts_df = JOBS["raw_duplicate_counts"](spark, empty_data)
    assert collect_sorted_rows(counts_df) == [
        (dataset, 0, 0, 0, 0) for dataset in ("a", "b", "both")
    ]


@pytest.mark.parametrize("name", ["regression_experiment"])
def test_training_raises_on_empty_input(spark, empty_data, name):
    with pytest.raises(InputError, match="There are no"):
        JOBS[name](spark, empty_data)
