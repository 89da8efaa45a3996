"""Test size limits, skew handling, shared storage, fault tolerance and query plans."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, repeat, spark_partition_id

from tests.comparing import collect_sorted_rows
from wagescope.operators import joins
from wagescope.operators.joins import join_lookup, salt_large_groups
from wagescope.operators.ranking import number_rows, running_totals
from wagescope.plans import salaries
from wagescope.runtime import bounded
from wagescope.runtime.blocks import CachedBlocks
from wagescope.runtime.bounded import (
    SMALL_BYTES,
    SMALL_ROWS,
    collect_bounded,
    collect_if_small,
    is_small,
    pin,
)
from wagescope.runtime.concurrency import run_concurrently
from wagescope.runtime.storage import (
    checkpoint,
    find_files,
    qualify_path,
    ensure_checkpoint_dir,
    store,
)


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_small_table_must_fit_row_and_byte_limits(spark):
    assert collect_if_small(spark.range(SMALL_ROWS)).isLocal()
    assert collect_if_small(spark.range(SMALL_ROWS + 1)) is None
    assert (
        collect_if_small(
            spark.range(1).select(repeat(col("id").cast("string"), SMALL_BYTES + 1))
        )
        is None
    )
    assert is_small(spark.range(SMALL_ROWS)) and not is_small(
        spark.range(SMALL_ROWS + 1)
    )
    assert not is_small(
        spark.range(1).select(
            repeat(col("id").cast("string"), SMALL_BYTES).alias("text")
        )
    )
    with pytest.raises(ValueError, match="more than 2 categories"):
        collect_bounded(spark.range(3), 2, "categories")


@pytest.mark.parametrize(
    "nested", ["binary({})", "array(NULL, {})", "array(struct(id, {}))", "map(id, {})"]
)
def test_byte_size_includes_nested_values(spark, nested):
    for length, expected in ((10, True), (SMALL_BYTES, False)):
        assert (
            is_small(
                spark.range(1).selectExpr(
                    nested.format(f"repeat(string(id), {length})")
                )
            )
            == expected
        )


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("size", [0, 2, 5])
def test_plan_over_large_inputs_runs_once_regardless_of_result_size(spark, size):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(len(batch))
            yield batch

    lookup_df = (
        spark.range(size)
        .mapInArrow(count_rows, "id bigint")
        .selectExpr("id", "id + 10 AS value")
    )
    expected = [(row_id, row_id + 10) for row_id in range(size)]
    assert (
        collect_sorted_rows(join_lookup(spark.range(size), lookup_df, ["id"]))
        == expected
    )
    assert rows_processed.value == size
    assert collect_sorted_rows(pin(lookup_df)) == expected
    assert rows_processed.value == 2 * size


def test_materialized_report_over_large_inputs_preserves_sort_order(
    spark, settings, monkeypatch
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(bounded, "CHEAP_INPUT_BYTES", -1)
    report_df = pin(spark.range(100).orderBy(desc("id")))
    assert report_df.isLocal()
    assert [row.id for row in report_df.collect()] == list(range(99, -1, -1))


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    ("size", "join"), [(2, "BroadcastHashJoin"), (3, "SortMergeJoin")]
)
def test_lookup_join_is_null_safe_and_broadcasts_only_small_tables(
    spark, capsys, size, join
):
    lookup_df = spark.range(size).selectExpr("nullif(id, 0) AS key", "id + 10 AS value")
    joined_df = join_lookup(
        spark.createDataFrame([(None,), (1,), (7,)], "key bigint"), lookup_df, ["key"]
    )
    assert join in get_query_plan(joined_df, capsys)
    assert collect_sorted_rows(joined_df) == [(None, 10), (1, 11), (7, None)]


@pytest.mark.usefixtures("nothing_is_small")
def test_large_lookup_join_salts_skewed_key(spark, settings, monkeypatch):
    settings({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    skewed_df = spark.range(0, 3_000, numPartitions=10).selectExpr(
        "id", "if(id % 3 = 0, NULL, id) AS key"
    )
    lookup_df = spark.range(2_000).selectExpr("nullif(id, 0) AS key", "id AS value")
    joined_rows = (
        join_lookup(skewed_df, lookup_df, ["key"])
        .withColumn("task", spark_partition_id())
        .collect()
    )
    expected = {
        row_id: 0 if row_id % 3 == 0 else row_id if row_id < 2_000 else None
        for row_id in range(3_000)
    }
    assert sorted((row.id, row.value) for row in joined_rows) == sorted(
        expected.items()
    )
    assert len({row.task for row in joined_rows if row.key is None}) > 3


def test_row_numbers_are_consecutive_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = number_rows(spark.range(500), [desc("id")], "position")
    assert collect_sorted_rows(numbered_df) == [
        (row_id, 500 - row_id) for row_id in range(500)
    ]


def test_salting_splits_skewed_group_and_replicates_matching_rows(spark):
    skewed_df = spark.range(3_000).selectExpr("id", "greatest(id - 999, 0) AS key")
    lookup_df = spark.range(2).toDF("key")
    salted_df, replicated_df = salt_large_groups(
        skewed_df, lookup_df, ["key"], spread_by="id", limit=100, output="chunk"
    )
    assert salted_df.count() == 3_000
    assert (
        salted_df.groupBy("key", "chunk").count().agg(F.max("count")).first()[0] < 130
    )
    assert collect_sorted_rows(replicated_df) == [
        *((0, salt) for salt in range(10)),
        (1, 0),
    ]


def test_running_totals_span_partitions_of_skewed_group(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(1_000).selectExpr(
        "id", "id AS amount", "if(id < 990, NULL, 'rest') AS group"
    )
    totals_df = running_totals(skewed_df, ["id"], ["amount"], ["group"]).where(
        "group IS NULL"
    )
    expected = [
        (row_id, row_id * (row_id + 1) // 2, 989 * 495) for row_id in range(990)
    ]
    assert (
        collect_sorted_rows(totals_df.select("id", "running_amount", "total_amount"))
        == expected
    )


@pytest.mark.parametrize("keep", [checkpoint, store])
def test_intermediate_results_are_written_to_configured_checkpoint_dir(spark, keep):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("part-*"))
    materialized_df = keep(spark.range(5))
    assert set(checkpoint_dir.rglob("part-*")) - existing_files
    assert materialized_df.count() == 5


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_blocks_recover_from_task_failures_and_cache_eviction(spark):
    def flaky_increment(block):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("A failure made up for the test.")
        return {"id": block["id"] + 1}

    with CachedBlocks(spark.range(0, 100, numPartitions=2)) as blocks:
        for iteration in range(1, 11):
            blocks.update(
                flaky_increment
                if iteration in (2, 9)
                else lambda block: {"id": block["id"] + 1}
            )
            assert blocks.sum(lambda block: (block["id"].sum(),)) == (
                4_950 + 100 * iteration,
            )
            for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                cached_rdd.unpersist(True)


def test_blocks_keep_only_latest_checkpoint_and_recover_from_it(spark, monkeypatch):
    monkeypatch.setattr("wagescope.runtime.blocks.UPDATES_PER_CHECKPOINT", 1)
    pattern = f"{ensure_checkpoint_dir(spark)}/*/rdd-*"
    existing_checkpoints = set(find_files(spark, pattern))
    with CachedBlocks(spark.range(0, 100, numPartitions=2)) as blocks:
        for iteration in range(1, 5):
            blocks.update(lambda block: {"id": block["id"] + 1})
            assert blocks.sum(lambda block: (block["id"].sum(),)) == (
                4_950 + 100 * iteration,
            )
            assert len(set(find_files(spark, pattern)) - existing_checkpoints) == 1
            for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                cached_rdd.unpersist(True)
    assert set(find_files(spark, pattern)) <= existing_checkpoints


def test_sum_over_many_partitions_uses_tree_aggregation(spark):
    with CachedBlocks(spark.range(0, 60, numPartitions=70)) as blocks:
        assert blocks.sum(lambda block: (block["id"].sum(), len(block["id"]))) == (
            1_770,
            60,
        )


@pytest.mark.parametrize("partitions", [3, 20])
def test_sums_over_fetch_limit_need_one_extra_pass_in_total(
    spark, monkeypatch, partitions
):
    monkeypatch.setattr("wagescope.runtime.blocks.MAX_FETCHED_BYTES", 1_000)
    rows_processed = spark.sparkContext.accumulator(0)

    def compute_partial_sum(block):
        rows_processed.add(len(block["id"]))
        return (block["id"].sum().repeat(200),)

    with CachedBlocks(spark.range(0, 60, numPartitions=partitions)) as blocks:
        assert [blocks.sum(compute_partial_sum)[0].tolist() for _ in range(2)] == [
            [1_770] * 200
        ] * 2
    assert rows_processed.value == 3 * 60


def test_qualify_path_returns_fully_qualified_uri(spark, tmp_path):
    cases = {
        "out": Path.cwd() / "out",
        f"{tmp_path}/día 1/": tmp_path / "día 1",
        tmp_path.as_uri(): tmp_path,
    }
    for path, expected in cases.items():
        assert urlsplit(qualify_path(spark, path)) == urlsplit(expected.as_uri())


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


@pytest.mark.parametrize("job", [salaries.salary_outliers])
def test_statistics_are_applied_without_shuffles_or_python_udfs(
    spark, odd_data, capsys, job
):
    plan = get_query_plan(job(spark, odd_data), capsys)
    assert not any(
        keyword in plan
        for keyword in (
            "partitioning",
            "SinglePartition",
            "Python",
            "Cartesian",
            "NestedLoop",
        )
    )
