"""Compare every job that can be expressed in SQL with its reference query on edge-case data."""

import importlib
import importlib.util

import pytest

from tests.comparing import assert_same_rows, run_sql
from wagescope.cli import find_jobs

JOBS = find_jobs()


def get_reference_sql(job_name):
    module_name = f"{JOBS[job_name].__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job_name.upper(), None
    )


JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]


def test_all_reference_queries_are_discovered():
    assert len(JOBS_WITH_SQL) == 61


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, odd_data, name):
    assert_same_rows(
        JOBS[name](spark, odd_data), run_sql(get_reference_sql(name), odd_data)
    )


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("name", ["one_hot_new_postings"])
def test_job_matches_reference_sql_with_broadcast_disabled(
    spark, odd_data, settings, name
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_same_rows(
        JOBS[name](spark, odd_data), run_sql(get_reference_sql(name), odd_data)
    )


@pytest.mark.parametrize("name", ["raw_distribution_summary", "infer_file_schemas"])
def test_job_matches_reference_sql_with_ansi_and_aqe_disabled(
    spark, odd_data, settings, name
):
    settings({"spark.sql.ansi.enabled": "false", "spark.sql.adaptive.enabled": "false"})
    assert_same_rows(
        JOBS[name](spark, odd_data), run_sql(get_reference_sql(name), odd_data)
    )
