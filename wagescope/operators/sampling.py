"""Deterministic samples, holdouts and folds of exact size.

Randomness comes from hashing a unique integer key, so results are independent of storage layout and task retries.
Holdouts and folds are returned as expressions over a few cutoff values, so no rows are sorted or shuffled.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from wagescope.operators.quantiles import order_statistics
from wagescope.runtime.bounded import collect_bounded
from wagescope.runtime.partitioning import limit_summary_partitions

SEED = 42
TEST_SHARE = Fraction(1, 5)
MAX_CLASSES = 1_000


def random_hash(key: str | Column, seed: int = SEED) -> Column:
    """Hash ``key`` to a uniformly distributed bigint. The hash is collision-free for bigint keys."""
    return xxhash64(lit(seed), key)


def uniform_hash(*keys: str | Column, seed: int = SEED) -> Column:
    """Hash the keys and seed to a deterministic double in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / 2.0**53


def sample_rows(df: DataFrame, key: str, size: int, seed: int = SEED) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, or return all rows if there are fewer."""
    return limit_summary_partitions(df).orderBy(random_hash(key, seed), key).limit(size)


def holdout_flag(
    df: DataFrame,
    key: str,
    stratify: str | None = None,
    *,
    share: Fraction = TEST_SHARE,
    seed: int = SEED,
) -> Column:
    """Return an expression that is true for exactly ``ceil(share * n)`` random rows of ``df``.

    With ``stratify``, these rows are allocated across that column's classes by the largest remainder method.
    """
    # A class's quota is at most floor(share * count) + 2, so one search covers every possible quota.
    possible_quotas = [
        f"value_count * {share.numerator} div {share.denominator} + {extra}"
        for extra in range(3)
    ]
    key_hash = random_hash(key, seed)
    class_stats = _class_order_statistics(
        df.withColumn("_draw", key_hash), "_draw", possible_quotas, stratify
    )
    counts = [count for count, _ in class_stats.values()]
    flags = {}
    for (label, (count, cutoffs)), quota in zip(
        class_stats.items(),
        _allocate_proportionally(math.ceil(share * sum(counts)), counts),
    ):
        cutoff = cutoffs[quota - math.floor(share * count)]
        flags[label] = lit(True) if quota == count else key_hash < cutoff
    return _select_by_class(flags, stratify, lit(False))


def fold_number(
    df: DataFrame, order_col: str, num_folds: int, stratify: str | None = None
) -> Column:
    """Return an expression that assigns rows to contiguous, 0-based folds by the unique column ``order_col``.

    Fold sizes differ by at most one, with larger folds first. With ``stratify``, each class is split separately.
    """
    start_ranks = [
        f"value_count div {num_folds} * {fold} + least(value_count % {num_folds}, {fold})"
        for fold in range(1, num_folds)
    ]
    fold_exprs = {
        label: sum(
            ((col(order_col) >= start).cast("int") for start in starts[: count - 1]),
            lit(0),
        )
        for label, (count, starts) in _class_order_statistics(
            df, order_col, start_ranks, stratify
        ).items()
    }
    return _select_by_class(fold_exprs, stratify, lit(0))


def _class_order_statistics(
    df: DataFrame, value_col: str, ranks: Sequence[str], stratify: str | None
) -> dict[Any, tuple[int, list]]:
    """Return each class's row count and values at ``ranks``, sorted by class label as a string."""
    statistics = order_statistics(
        df, [value_col], ranks, [stratify] if stratify else []
    )
    rows = collect_bounded(
        statistics, MAX_CLASSES, "classes to stratify by"
    ).to_pylist()
    rows.sort(key=lambda row: str(row.get(stratify)))
    return {row.get(stratify): (row["value_count"], row["picks"]) for row in rows}


def _allocate_proportionally(sample_size: int, counts: list[int]) -> list[int]:
    """Allocate ``sample_size`` in proportion to ``counts`` using the largest remainder method."""
    total = sum(counts)
    quotas = [sample_size * count // total for count in counts]
    by_remainder = sorted(
        range(len(counts)), key=lambda index: -(sample_size * counts[index] % total)
    )
    for index in by_remainder[: sample_size - sum(quotas)]:
        quotas[index] += 1
    return quotas


def _select_by_class(
    expressions: Mapping[Any, Column], stratify: str | None, default: Column
) -> Column:
    if stratify is None:
        return expressions.get(None, default)
    cases = (
        when(equal_null(stratify, lit(label)), value)
        for label, value in expressions.items()
    )
    return coalesce(*cases, default)
