"""Training data containers and the learner and model interfaces."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    pmod,
    posexplode,
    xxhash64,
)

from wagescope.errors import InputError
from wagescope.models.design import FeatureLayout
from wagescope.runtime.arrays import to_numpy
from wagescope.runtime.blocks import Block, CachedBlocks
from wagescope.runtime.partitioning import (
    repartition_evenly,
    partition_for_iteration,
    is_large,
    partitions_for,
)
from wagescope.runtime.storage import checkpoint_and_release_shuffles


@dataclass(frozen=True)
class Examples:
    """Labelled ``rows`` with a unique ``row_id`` (also the sort key), a ``label`` and a ``features`` array.

    If ``classify`` is set, labels are 0 or 1 and a model's score is the probability of class 1.
    """

    rows: DataFrame
    layout: FeatureLayout
    count: int
    classify: bool


@dataclass(frozen=True)
class TrainingSet(Examples):
    """Examples with a boolean array column, ``trains``, that flags which fits may train on each row."""

    fits: int

    @classmethod
    def of(cls, examples: Examples, conditions: Sequence[Column]) -> "TrainingSet":
        """Create a training set with one fit per condition, each trained on the matching rows."""
        if examples.count == 0:
            raise InputError("There are no labelled rows to train on.")
        df, row_count = examples.rows, examples.count
        if not is_large(df.sparkSession, row_count):
            df = repartition_evenly(df, row_count, "row_id", whole_rounds=True)
        flagged_df = checkpoint_and_release_shuffles(
            df.withColumn("trains", array(*conditions))
        )
        return cls(
            flagged_df, examples.layout, row_count, examples.classify, len(conditions)
        )

    def only(self, fits: range) -> "TrainingSet":
        """Select a range of fits, reindexed from 0, keeping all rows."""
        fit_mask = F.slice("trains", fits.start + 1, len(fits))
        return replace(
            self, rows=self.rows.withColumn("trains", fit_mask), fits=len(fits)
        )

    def rows_per_fit(self, fit_mask: Column) -> DataFrame:
        """Explode each row into one row per ``fit`` whose entry in the boolean array ``fit_mask`` is true."""
        exploded_df = self.rows.select(
            "*", posexplode(fit_mask).alias("fit", "_marked")
        )
        return exploded_df.where("_marked").drop("_marked", "trains")

    def blocks(
        self, prepare: Callable[[Block], Block] = dict, block_rows: int = 0
    ) -> CachedBlocks:
        """Cache the rows used by at least one fit as blocks of ``label``, ``features`` and ``trains``."""
        train_df = partition_for_iteration(self.rows, self.count * self.fits).where(
            array_contains("trains", True)
        )
        return CachedBlocks(
            train_df.select("label", "features", "trains"),
            prepare,
            block_rows=block_rows,
        )

    def shards(
        self, shard_rows: int, prepare: Callable[[Block], Block] = dict
    ) -> CachedBlocks:
        """Like ``blocks``, but each block is a random sample whose membership and order depend only on ``row_id``."""
        row_hash = xxhash64("row_id")
        num_shards = math.ceil(self.count / shard_rows)
        num_partitions = min(
            num_shards, partitions_for(self.rows.sparkSession, self.count)
        )
        train_df = self.rows.where(array_contains("trains", True)).withColumn(
            "shard", pmod(row_hash, num_shards)
        )
        sharded_df = train_df.repartitionById(
            num_partitions, pmod("shard", num_partitions).cast("int")
        ).sortWithinPartitions("shard", row_hash)
        return CachedBlocks(
            sharded_df.select("shard", "label", "features", "trains"),
            prepare,
            by="shard",
        )


class Model(Protocol):
    """The trained fits of one learner."""

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with the ``score`` from each row's ``fit``. Rows are keyed by ``row_id`` and ``fit``."""


class Learner(Protocol):
    """A learning algorithm and its hyperparameters."""

    def fit(self, training_set: TrainingSet) -> Model:
        """Train every fit of the training set."""


def with_scores(
    df: DataFrame, score_fn: Callable[[np.ndarray, int], np.ndarray]
) -> DataFrame:
    """Implement ``Model.predict`` using ``score_fn``, which scores a feature matrix for a given fit index."""

    @arrow_udf("double")
    def score_batch(features: pa.Array, fit: pa.Array) -> pa.Array:
        feature_matrix = to_numpy(features)
        fit_ids = to_numpy(fit)
        scores = np.empty(len(fit_ids))
        for fit_id in np.unique(fit_ids):
            scores[fit_ids == fit_id] = score_fn(
                feature_matrix[fit_ids == fit_id], fit_id
            )
        return pa.array(scores)

    return df.withColumn("score", score_batch("features", "fit")).drop("features")
