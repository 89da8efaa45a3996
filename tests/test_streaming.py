"""Test that streaming and merge results are independent of batching, message order and restarts."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.brute_force import (
    design_matrix,
    least_squares,
    load_postings,
    load_salary_features,
)
from tests.comparing import assert_same_rows, run_sql
from wagescope.plans.archive import (
    ARCHIVE,
    has_id,
    merge_batch,
    merge_new_postings,
    initialize_archive,
)
from wagescope.plans.archive_sql import MERGE_NEW_POSTINGS
from wagescope.runtime.storage import replace_file
from wagescope.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from wagescope.sources.tables import ARRIVALS, read_postings, read_table
from wagescope.streaming import jobs, jobs_sql
from wagescope.streaming.sinks import STATE_SETTINGS


@pytest.fixture
def run_with_a_crash(spark, odd_data, tmp_path, folder):
    """Run a job on partial input, delete its last commit, then restart it with the remaining and duplicate messages."""
    messages = pq.read_table(f"{odd_data}/{ARRIVALS}.parquet")
    landing_dir = tmp_path / f"{ARRIVALS}.parquet"
    landing_dir.mkdir()
    (tmp_path / "postings.parquet").symlink_to(f"{odd_data}/postings.parquet")

    def run(job):
        pq.write_table(messages[150:], landing_dir / "first.parquet")
        job(spark, str(tmp_path), folder.root)
        commits = list(Path(folder.path("progress")).glob("*/commits/*0*"))
        assert commits
        for commit in commits:
            commit.unlink()
        pq.write_table(
            pa.concat_tables([messages[:200], messages[:10]]),
            landing_dir / "second.parquet",
        )
        return job(spark, str(tmp_path), folder.root)

    return run


@pytest.mark.parametrize(
    "name",
    [
        "stream_prepare_postings",
        "stream_salary_by_experience",
        "stream_daily_quality",
        "stream_skill_support",
    ],
)
def test_messages_are_processed_exactly_once(run_with_a_crash, tmp_path, name):
    assert_same_rows(
        run_with_a_crash(getattr(jobs, name)),
        run_sql(getattr(jobs_sql, name.upper()), str(tmp_path)),
    )


def test_upserts_first_versions_and_quarantines_messages_without_id(
    spark, run_with_a_crash, odd_data, folder
):
    assert_same_rows(
        run_with_a_crash(jobs.stream_first_postings),
        run_sql(jobs_sql.STREAM_FIRST_POSTINGS, odd_data),
    )
    assert_same_rows(
        pq.read_table(folder.path("first_postings")),
        run_sql(jobs_sql.STREAM_FIRST_POSTINGS, odd_data),
    )
    assert_same_rows(
        folder.read_table("quarantine"),
        read_table(spark, odd_data, ARRIVALS).where(~has_id()).distinct(),
    )


def test_partial_batch_write_keeps_keys_unique(
    spark, odd_data, tmp_path, folder, monkeypatch
):
    messages = pq.read_table(f"{odd_data}/{ARRIVALS}.parquet")
    landing_dir = tmp_path / f"{ARRIVALS}.parquet"
    landing_dir.mkdir()
    pq.write_table(messages[150:], landing_dir / "first.parquet")
    initial_count = jobs.stream_skill_support(spark, str(tmp_path), folder.root).count()

    def replace_and_crash(*args):
        replace_file(*args)
        raise OSError("lost")

    pq.write_table(messages[:150], landing_dir / "second.parquet")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr("wagescope.streaming.sinks.replace_file", replace_and_crash)
        jobs.stream_skill_support(spark, str(tmp_path), folder.root)
    items = pd.read_parquet(folder.path("skill_counts"))["item"]
    assert items.is_unique and len(items) > initial_count
    resumed_df = jobs.stream_skill_support(spark, str(tmp_path), folder.root)
    assert_same_rows(resumed_df, run_sql(jobs_sql.STREAM_SKILL_SUPPORT, odd_data))


def test_salary_estimates_match_least_squares_fit_on_archive(
    run_with_a_crash, odd_data
):
    estimates = (
        run_with_a_crash(jobs.stream_salary_estimates)
        .toPandas()
        .sort_values("arrival_id")
    )
    arrivals = (
        run_sql(jobs_sql.STREAM_PREPARE_POSTINGS, odd_data)
        .to_pandas()
        .sort_values("arrival_id")
    )
    features, salaries = load_salary_features(odd_data)
    medians = load_postings(odd_data)[list(NUMERIC_FEATURES)].median()
    fill_values = {**medians, **dict.fromkeys(CATEGORICAL_FEATURES, "Unknown")}
    combined = pd.concat([features, arrivals[features.columns].fillna(fill_values)])
    is_train = np.arange(len(combined)) < len(features)
    expected = least_squares(
        design_matrix(combined, is_train, standardize=False),
        np.resize(salaries, len(combined)),
        is_train,
    )
    np.testing.assert_array_equal(
        estimates[["arrival_id", "stated_salary"]],
        arrivals[["arrival_id", "salary_usd"]],
    )
    np.testing.assert_allclose(estimates.estimate, expected[~is_train], atol=1e-3)


def test_empty_stream_returns_empty_table_and_restores_session(spark, tmp_path):
    (tmp_path / f"{ARRIVALS}.parquet").mkdir()
    assert jobs.stream_first_postings(spark, str(tmp_path)).isEmpty()
    assert not spark.streams.active
    assert not any(spark.conf.get(name, None) for name in STATE_SETTINGS)


def test_merge_batch_is_idempotent_after_partial_or_full_merge(spark, odd_data, folder):
    arrivals = read_table(spark, odd_data, ARRIVALS)
    initialize_archive(read_postings(spark, odd_data), folder)
    for batch in (arrivals.where(F.hash("job_id") > 0), arrivals, arrivals):
        merge_batch(batch, folder)
    assert_same_rows(folder.read_table(ARCHIVE), run_sql(MERGE_NEW_POSTINGS, odd_data))


def test_merge_with_different_batch_count_overwrites_previous_output(
    spark, odd_data, folder
):
    merge_new_postings(spark, odd_data, folder.root, batches=1)
    assert_same_rows(
        merge_new_postings(spark, odd_data, folder.root, batches=4),
        run_sql(MERGE_NEW_POSTINGS, odd_data),
    )
    assert (
        folder.read_table("quarantine/postings").count()
        == read_postings(spark, odd_data).where(~has_id()).count()
    )


def test_batch_date_filter_is_pushed_down(spark, odd_data, monkeypatch, capsys):
    monkeypatch.setattr(
        "wagescope.plans.archive.merge_batch",
        lambda batch, _: batch.explain("formatted"),
    )
    merge_new_postings(spark, odd_data, batches=1)
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(received_at" in plan and "LessThan(received_at" in plan
