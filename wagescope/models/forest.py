"""Random forests of fully grown trees, stored as DataFrames.

A fully grown tree is about as large as its training data, so unlike in MLlib, a forest is never collected to the
driver. Training follows PLANET (Panda et al., 2009). Distributed aggregations split the upper nodes of every tree
(``trunks``). The rows are then shuffled by tree and node, and tasks grow subtrees locally from nodes that are small
enough (``branches``). Both phases use the rules in ``splits``, so the trees do not depend on where the switch happens.
Scoring routes rows the same way.

Each tree shuffles its own copy of the rows, so trees are processed in batches (``waves``). Each wave's files are
deleted before the next one starts, which keeps temporary disk usage independent of the number of trees.
"""

import math
import threading
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain, count, repeat, zip_longest

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    explode,
    get,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wagescope.functions.numeric import double_array_literal
from wagescope.models.bins import Bins, fit_bins
from wagescope.models.branch_format import deserialize_subtree, serialize_subtree
from wagescope.models.branches import NO_CUT, predict_at_depths, grow_subtrees
from wagescope.models.design import FeatureLayout, safe_reciprocal
from wagescope.models.splits import TreeParams
from wagescope.models.training import TrainingSet
from wagescope.models.trunks import (
    MIN_LEVELS,
    NODE_KEYS,
    PARCEL_SCHEMA,
    NodeChunk,
    NodeChunkSource,
    grow_trunks,
    pack,
    unpack_chunks,
)
from wagescope.models.votes import (
    BUCKET_ROWS,
    VOTE_SCHEMA,
    VoteAccumulator,
    serialize_passthrough_columns,
)
from wagescope.models.waves import Wave, plan_waves
from wagescope.operators.columns import union_by_name
from wagescope.operators.sampling import SEED
from wagescope.runtime.arrays import (
    take_unchecked,
    rebatch,
    iter_sorted_groups,
    to_numpy,
)
from wagescope.runtime.bounded import collect_if_small
from wagescope.runtime.concurrency import run_concurrently
from wagescope.runtime.partitioning import partition_for_iteration
from wagescope.runtime.storage import (
    CheckpointScope,
    Store,
    checkpoint,
    checkpoint_and_release_shuffles,
)
from wagescope.sources.results import ResultFolder

MAX_DEPTH = 30

# Maximum number of rows in a node whose subtree is grown within a single task.
TASK_ROWS = 2**16

# Subtrees are grown in node groups (the ``lot`` column) of about LOT_ROWS rows and LOT_CELLS histogram cells.
# Each group scores about SCORED_LOT_ROWS rows at a time.
LOT_ROWS = 50_000
LOT_CELLS = 2**20
SCORED_LOT_ROWS = 2**20
LOTS_PER_TASK = 16

# Maximum rows a wave shuffles per core (about 50 MB), unless a single tree has more.
WAVE_ROWS_PER_CORE = 2**21

# Maximum number of waves on disk across all running forests. The second wave uses cores the first leaves idle.
CONCURRENT_WAVES = 2

# Trunks shuffle only aggregates, so they are grown in larger waves of this many times TASK_ROWS rows.
TRUNK_WAVE_NODES = 2**12

# Rows are binned once and stored in blocks of this size.
BLOCK_ROWS = 2**17

# Each saved file holds the subtrees for about this many sampled rows. Every scoring wave opens all files.
DRAWN_ROWS_PER_FILE = 2**24

# Labels are quantized to 2**LABEL_BITS steps over their range, or fewer if summing all rows would overflow.
LABEL_BITS = 40

_BLOCK_SCHEMA = "fit bigint, count bigint, rows binary"

# Each task's bucket IDs start at a multiple of this prime, so modulo partitioning distributes them evenly.
_BUCKETS_PER_TASK = 1_000_003

# Keep Parquet row groups small: a subtree can take megabytes, and a reader buffers a whole row group.
_BRANCH_FILES = {"parquet.block.size": 2**24, "parquet.page.size.row.check.min": 1}

_wave_semaphore = threading.BoundedSemaphore(CONCURRENT_WAVES)


@dataclass(frozen=True)
class ForestSpec:
    """Forest metadata, including the per-fit ``label_ranges`` that are quantized into ``label_steps`` steps.

    ``drawn_rows`` is the approximate number of distinct rows in one tree's bootstrap sample, per fit.
    """

    growth: TreeParams
    trees: int
    label_ranges: list[list[float]]
    label_steps: int
    drawn_rows: list[float]

    def lots(self, wave: Wave) -> int:
        """Return the number of node groups used to grow a wave's subtrees."""
        num_cells = (
            len(wave.fits) * len(wave.trees) * 2**MIN_LEVELS * self.growth.bins.count
        )
        return math.ceil(
            max(wave.rows(self.drawn_rows) / LOT_ROWS, num_cells / LOT_CELLS)
        )

    @property
    def training_row(self) -> np.dtype:
        """The dtype of a training row in a block."""
        return np.dtype([self._bins_field, ("label", "<i8"), ("row_id", "<i8")])

    @property
    def drawn_row(self) -> np.dtype:
        """The dtype of a bootstrap-sampled row in a node chunk."""
        return np.dtype([self._bins_field, ("label", "<i8"), ("draws", "u1")])

    @property
    def scored_row(self) -> np.dtype:
        """The dtype of a scoring row in a node chunk."""
        return np.dtype([self._bins_field, ("place", "<i8")])

    @property
    def step_sizes(self) -> np.ndarray:
        """The label quantization step size for each fit."""
        return np.diff(self.label_ranges)[:, 0] / self.label_steps

    @property
    def _bins_field(self) -> tuple:
        return "bins", self.growth.bins.dtype, (len(self.growth.bins.sizes),)


@dataclass(frozen=True)
class ForestModel:
    """The trees of all fits: a ``trunk`` with one DataFrame of splits per level, and a ``source`` for the subtrees.

    If ``is_grown``, ``source`` holds the subtrees. Otherwise it holds blocks of training rows and subtrees are grown
    lazily in the task that uses them, so a forest used only for validation is never stored. Save a model to reuse it.
    """

    shape: ForestSpec
    trunk: list[DataFrame]
    source: DataFrame
    is_grown: bool

    @property
    def below(self) -> DataFrame:
        """The node chunks below all trunks, holding either subtrees or the sampled rows to grow them from."""
        full_wave = Wave(range(len(self.shape.drawn_rows)), range(self.shape.trees))
        return self._below(full_wave, self.trunk, checkpoint)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Average the tree predictions, ignoring trees with an empty sample. The score is null if none remain."""
        return self.predict_pruned(rows, [self.shape.trees], [MAX_DEPTH]).drop(
            "trees", "depth"
        )

    def predict_pruned(
        self, rows: DataFrame, sizes: Sequence[int], depths: Sequence[int]
    ) -> DataFrame:
        """Score each combination of ``trees`` and ``depth``, using the first ``trees`` trees pruned to that depth.

        The result matches a forest trained with those settings, so one forest covers a whole hyperparameter grid.
        """
        votes = VoteAccumulator(sorted(sizes), sorted(depths), BUCKET_ROWS)
        scored_df = votes.means(
            self._summed_votes(rows, votes), rows.drop("features").schema
        )
        return scored_df.withColumn("score", self._as_label(col("score")))

    def slot_gains(self) -> DataFrame:
        """Return the total impurity decrease (``gain``) for each ``fit`` and ``slot`` with at least one split."""
        spec, is_grown = self.shape, self.is_grown

        def sum_group_gains(node_group: pa.RecordBatch) -> pa.RecordBatch:
            gains = np.zeros((len(spec.label_ranges), spec.growth.bins.layout.width))
            for (fit, _, _), subtree in _get_subtrees(
                node_group, spec, is_grown
            ).items():
                splits = subtree[subtree["cut"] != NO_CUT]
                np.add.at(
                    gains[fit],
                    spec.growth.slots(splits["feature"], splits["cut"]),
                    splits["gain"].astype(float),
                )
            fit, slot = np.nonzero(gains)
            return pa.record_batch(
                {
                    "fit": fit.astype(np.int32),
                    "slot": slot.copy(),
                    "gain": gains[fit, slot],
                }
            )

        def compute_wave_gains(wave: Wave) -> DataFrame:
            with self._turn() as keep:
                group_gains_df = self._own_lots(wave, keep).mapInArrow(
                    lambda batches: map(
                        sum_group_gains, iter_sorted_groups(batches, ["lot"])
                    ),
                    "fit int, slot bigint, gain double",
                )
                return checkpoint_and_release_shuffles(
                    group_gains_df.groupBy("fit", "slot").agg(
                        F.sum("gain").alias("gain")
                    )
                )

        trunk_gains = (
            splits_df.select("fit", "slot", "gain").dropna() for splits_df in self.trunk
        )
        subtree_gains = _run_waves_concurrently(
            self.source.sparkSession,
            self._waves(spec.drawn_rows),
            partial(map, compute_wave_gains),
        )
        gains_df = union_by_name([*subtree_gains, *trunk_gains])
        rescaled_gain = F.sum("gain") * get(
            double_array_literal(spec.step_sizes**2), "fit"
        )
        return gains_df.groupBy("fit", "slot").agg(rescaled_gain.alias("gain"))

    def save(self, folder: ResultFolder) -> None:
        """Save the forest. The metadata is written last, so a partially written forest cannot be loaded."""
        spec = self.shape
        is_grown = self.is_grown
        bins = self.shape.growth.bins

        def pack_subtrees(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for node_group in iter_sorted_groups(batches, ["lot"]):
                subtrees = _get_subtrees(node_group, spec, is_grown)
                yield from pack(
                    NodeChunk(*key, False, [], serialize_subtree(subtree))
                    for key, subtree in subtrees.items()
                )

        def write_wave(wave: Wave) -> None:
            with self._turn() as keep:
                subtrees_df = keep(
                    self._own_lots(wave, keep).mapInArrow(
                        pack_subtrees, from_arrow_schema(PARCEL_SCHEMA)
                    )
                )
                output_df = subtrees_df.coalesce(
                    int(wave.rows(spec.drawn_rows) // DRAWN_ROWS_PER_FILE) + 1
                )
                with write_lock:
                    output_df.write.mode(next(save_modes)).options(
                        **_BRANCH_FILES
                    ).parquet(folder.path("branches"))

        write_lock = threading.Lock()
        save_modes = chain(["overwrite"], repeat("append"))
        _run_waves_concurrently(
            folder.spark, self._waves(spec.drawn_rows), partial(map, write_wave)
        )
        for depth, splits_df in enumerate(self.trunk):
            folder.write_table(f"trunk_{depth}", splits_df)
        tree_params = {
            name: getattr(spec.growth, name)
            for name in ("max_depth", "min_leaf", "tried_slots", "seed")
        }
        edges = [
            [feature_edges.tolist() for feature_edges in fit_edges]
            for fit_edges in bins.edges
        ]
        metadata = {
            "growth": tree_params,
            "layout": bins.layout,
            "edges": edges,
            "levels": len(self.trunk),
        }
        folder.write_json("shape", vars(spec) | metadata)

    @classmethod
    def load(cls, folder: ResultFolder) -> "ForestModel":
        """Load a forest written by ``save``."""
        metadata = folder.read_json("shape")
        (num_numeric, category_sizes), edges = metadata.pop("layout"), metadata.pop(
            "edges"
        )
        bins = Bins(
            FeatureLayout(num_numeric, tuple(category_sizes)),
            [list(map(np.array, fit_edges)) for fit_edges in edges],
        )
        trunk = [
            folder.read_table(f"trunk_{depth}")
            for depth in range(metadata.pop("levels"))
        ]
        return cls(
            ForestSpec(TreeParams(bins, **metadata.pop("growth")), **metadata),
            trunk,
            folder.read_table("branches"),
            True,
        )

    def _summed_votes(self, rows: DataFrame, votes: VoteAccumulator) -> DataFrame:
        """Return each row bucket's passthrough columns and its votes summed over all trees."""
        spark = rows.sparkSession
        num_cores = spark.sparkContext.defaultParallelism

        def accumulate_votes(waves: list[Wave]) -> Iterator[DataFrame]:
            """Yield the vote totals for each run of consecutive waves that cover the same fits."""
            previous_sums = []
            for wave, next_wave in zip_longest(waves, waves[1:]):
                num_tasks = _balanced_task_count(
                    max(1, sum(bucket_counts[fit] for fit in wave.fits)), num_cores
                )
                with self._turn() as keep:
                    votes_df = self._cast_votes(
                        partition_for_iteration(blocks_df, sum(row_counts)),
                        wave.rows(row_counts),
                        wave,
                        votes,
                        keep,
                    )
                    sums_df = scope.keep(
                        votes.add_up(
                            union_by_name([votes_df, *previous_sums]), num_tasks
                        )
                    )
                while previous_sums:
                    scope.release(previous_sums.pop())
                if next_wave and next_wave.fits == wave.fits:
                    previous_sums.append(sums_df)
                else:
                    yield sums_df

        with CheckpointScope(spark) as scope:
            blocks_df = scope.keep(
                _build_scoring_blocks(rows, self.shape, votes.bucket_rows)
            )
            counts_by_fit = {
                fit: counts
                for fit, *counts in blocks_df.groupBy("fit")
                .agg(F.sum("count"), F.count("*"))
                .collect()
            }
            row_counts, bucket_counts = zip(
                *(
                    counts_by_fit.get(fit, (0, 0))
                    for fit in range(len(self.shape.drawn_rows))
                )
            )
            partial_sums = _run_waves_concurrently(
                spark,
                self._waves(np.add(row_counts, self.shape.drawn_rows).tolist()),
                accumulate_votes,
            )
            combined_df = union_by_name(
                [*partial_sums, blocks_df.select("bucket", "carried")]
            )
            return checkpoint_and_release_shuffles(
                votes.add_up(
                    combined_df,
                    _balanced_task_count(max(1, sum(bucket_counts)), num_cores),
                )
            )

    def _cast_votes(
        self,
        blocks_df: DataFrame,
        visits: float,
        wave: Wave,
        votes: VoteAccumulator,
        keep: Store,
    ) -> DataFrame:
        """Score row blocks with a wave's trees. ``visits`` is the number of (row, tree) pairs to evaluate."""
        spec = self.shape
        is_grown = self.is_grown
        trunk = self._trunk_of(wave)

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            node_groups = iter_sorted_groups(batches, ["lot"])
            return votes.cast(
                result
                for group in node_groups
                for result in _score_node_group(group, spec, is_grown, votes.depths)
            )

        num_salts = max(1, math.ceil(visits / (spec.lots(wave) * SCORED_LOT_ROWS)))
        routed_df = _route_through_trunk(
            _scoring_root_chunks(blocks_df, spec, wave, votes.bucket_rows), trunk, keep
        )
        scoring_df = routed_df.withColumns(
            {"chunk": pmod(crc32("rows"), num_salts), "visits": lit(True)}
        )
        subtrees_df = self._below(wave, trunk, keep).withColumn(
            "chunk", explode(sequence(lit(0), lit(num_salts - 1)))
        )
        node_groups_df = self._in_lots(
            subtrees_df.withColumn("visits", lit(False)).union(scoring_df),
            wave,
            num_salts,
        )
        return node_groups_df.mapInArrow(score_partition, VOTE_SCHEMA)

    def _waves(self, rows_per_tree: Sequence[float]) -> list[Wave]:
        num_cores = self.source.sparkSession.sparkContext.defaultParallelism
        return plan_waves(
            rows_per_tree, self.shape.trees, num_cores * WAVE_ROWS_PER_CORE
        )

    @contextmanager
    def _turn(self) -> Iterator[Store]:
        """Acquire the wave semaphore and yield a function whose checkpoints are released when the wave ends."""
        with _wave_semaphore, CheckpointScope(self.source.sparkSession) as scope:
            yield scope.keep

    @cached_property
    def _all_splits(self) -> DataFrame:
        """All trunk levels in one checkpointed DataFrame, to avoid planning their union for every wave."""
        splits_df = union_by_name(self.trunk)
        return checkpoint(
            splits_df.coalesce(splits_df.sparkSession.sparkContext.defaultParallelism)
        )

    def _trunk_of(self, wave: Wave) -> list[DataFrame]:
        """Return a wave's trunk splits as a single DataFrame if small enough, otherwise as one per level."""
        collected_df = collect_if_small(self._all_splits.where(wave.has_tree))
        return (
            [splits_df.where(wave.has_tree) for splits_df in self.trunk]
            if collected_df is None
            else [collected_df]
        )

    def _below(self, wave: Wave, trunk: list[DataFrame], keep: Store) -> DataFrame:
        if self.is_grown:
            return self.source.where(wave.has_tree)
        return _route_through_trunk(
            _bootstrap_root_chunks(self.source, self.shape, wave), trunk, keep
        ).where("node > 0")

    def _own_lots(self, wave: Wave, keep: Store) -> DataFrame:
        return self._in_lots(
            self._below(wave, self._trunk_of(wave), keep).withColumn("chunk", lit(0)),
            wave,
            1,
        )

    def _in_lots(self, chunks_df: DataFrame, wave: Wave, num_salts: int) -> DataFrame:
        """Partition and sort chunks by ``lot``. Spark's size-based partitioning gives this CPU-bound work too few tasks."""
        num_groups = self.shape.lots(wave)
        group_id = pmod(xxhash64(*NODE_KEYS), num_groups) * num_salts + col("chunk")
        num_tasks = _balanced_task_count(
            num_groups * num_salts,
            chunks_df.sparkSession.sparkContext.defaultParallelism,
        )
        partitioned_df = chunks_df.withColumn("lot", group_id).repartitionById(
            num_tasks, pmod("lot", num_tasks).cast("int")
        )
        return partitioned_df.sortWithinPartitions("lot")

    def _as_label(self, quantized: Column) -> Column:
        low, high = (
            get(double_array_literal(bounds), "fit")
            for bounds in zip(*self.shape.label_ranges)
        )
        label = low + quantized * get(
            double_array_literal(self.shape.step_sizes), "fit"
        )
        return when(label > high, high).otherwise(label)


@dataclass(frozen=True)
class RandomForest:
    """Trains trees on bootstrap samples. With ``sqrt_slots``, each split considers only sqrt(n) of the n slots."""

    trees: int
    min_leaf: int = 2
    sqrt_slots: bool = False
    seed: int = SEED
    task_rows: int = TASK_ROWS

    def fit(self, training: TrainingSet) -> ForestModel:
        """Grow the trunks and return a model that grows its subtrees lazily."""
        spark = training.rows.sparkSession
        num_slots = training.layout.width
        stats_df = (
            training.rows_per_fit(col("trains"))
            .groupBy("fit")
            .agg(F.count("*"), F.min("label"), F.max("label"))
        )
        bins, label_stats = run_concurrently(
            spark, lambda: fit_bins(training), stats_df.collect
        )
        label_ranges = {fit: [low, high] for fit, _, low, high in label_stats}
        sample_sizes = {
            fit: num_rows * (1 - math.exp(-1)) for fit, num_rows, _, _ in label_stats
        }
        spec = ForestSpec(
            TreeParams(
                bins,
                MAX_DEPTH,
                self.min_leaf,
                math.isqrt(num_slots) if self.sqrt_slots else num_slots,
                self.seed,
            ),
            self.trees,
            [label_ranges.get(fit, [0.0, 0.0]) for fit in range(training.fits)],
            2 ** min(LABEL_BITS, 61 - training.count.bit_length()),
            [sample_sizes.get(fit, 0.0) for fit in range(training.fits)],
        )
        blocks_df = checkpoint(_build_training_blocks(training, spec))

        def grow_wave_trunks(wave: Wave) -> list[DataFrame]:
            with CheckpointScope(spark) as scope:
                return grow_trunks(
                    _bootstrap_root_chunks(blocks_df, spec, wave),
                    self.task_rows,
                    scope.keep,
                )

        waves = plan_waves(spec.drawn_rows, self.trees, TRUNK_WAVE_NODES * TASK_ROWS)
        levels = zip_longest(
            *_run_waves_concurrently(spark, waves, partial(map, grow_wave_trunks))
        )
        trunk = [
            union_by_name(splits_df for splits_df in level if splits_df is not None)
            for level in levels
        ]
        return ForestModel(spec, trunk, blocks_df, is_grown=False)


def _run_waves_concurrently(
    spark: SparkSession, waves: list[Wave], work: Callable[[list[Wave]], Iterable]
) -> list:
    """Assign waves round-robin to concurrent queues, keeping the cores busy even when waves are small."""
    if len(waves) == 1:
        return list(work(waves))
    queues = (waves[offset::CONCURRENT_WAVES] for offset in range(CONCURRENT_WAVES))
    return list(
        chain.from_iterable(
            run_concurrently(
                spark, *(partial(list, work(queue)) for queue in queues if queue)
            )
        )
    )


def _balanced_task_count(num_groups: int, num_cores: int) -> int:
    """Return a multiple of the core count, capped at ``num_groups``, to avoid idle cores at the end of a wave."""
    return min(
        num_groups, num_cores * math.ceil(num_groups / (num_cores * LOTS_PER_TASK))
    )


def _build_training_blocks(training: TrainingSet, spec: ForestSpec) -> DataFrame:
    """Pack each fit's training rows into blocks, with binned features and quantized labels."""

    def bin_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps_per_unit = safe_reciprocal(spec.step_sizes)
        for batch in rebatch(batches, BLOCK_ROWS):
            row_ids, labels, features, train_mask = map(to_numpy, batch.columns)
            for fit in np.flatnonzero(train_mask.any(axis=0)).tolist():
                indices = np.flatnonzero(train_mask[:, fit])
                rows = np.zeros(len(indices), spec.training_row)
                rows["bins"], rows["row_id"] = (
                    spec.growth.bins.of(features[indices], fit),
                    row_ids[indices],
                )
                rows["label"] = np.rint(
                    (labels[indices] - spec.label_ranges[fit][0]) * steps_per_unit[fit]
                )
                yield _encode_block(fit, rows)

    training_df = partition_for_iteration(training.rows, training.count)
    return training_df.select("row_id", "label", "features", "trains").mapInArrow(
        bin_rows, _BLOCK_SCHEMA
    )


def _build_scoring_blocks(
    rows: DataFrame, spec: ForestSpec, bucket_rows: int
) -> DataFrame:
    """Bin scoring rows using their fit's bin edges. Each block is one ``bucket`` and includes the passthrough columns."""

    def bin_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_ids = count(TaskContext.get().partitionId() * _BUCKETS_PER_TASK)
        for batch in rebatch(batches, bucket_rows):
            fits = to_numpy(batch["fit"])
            features = to_numpy(batch["features"])
            passthrough = batch.drop_columns("features")
            for fit in np.unique(fits).tolist():
                bins = spec.growth.bins.of(features[fits == fit], fit)
                yield _encode_block(
                    fit,
                    bins,
                    bucket=[next(bucket_ids)],
                    carried=[
                        serialize_passthrough_columns(passthrough.filter(fits == fit))
                    ],
                )

    return rows.mapInArrow(bin_rows, f"{_BLOCK_SCHEMA}, bucket bigint, carried binary")


def _encode_block(fit: int, rows: np.ndarray, **extra_columns: list) -> pa.RecordBatch:
    return pa.record_batch(
        {"fit": [fit], "count": [len(rows)], "rows": [rows.tobytes()], **extra_columns}
    )


def _decode_blocks(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for fit, rows in zip(batch["fit"].to_pylist(), batch["rows"]):
            yield fit, np.frombuffer(rows.as_buffer(), dtype)


def _bootstrap_root_chunks(
    blocks_df: DataFrame, spec: ForestSpec, wave: Wave
) -> NodeChunkSource:
    """Return a chunk source with the bootstrap sample at the root of each tree in a wave."""

    def assign_to_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[NodeChunk]:
        for fit, block in _decode_blocks(batches, spec.training_row):
            yield from (NodeChunk(fit, tree, 1, True, [], block) for tree in wave.trees)

    def make_sampler(block: np.ndarray) -> Callable:
        # The training_row and drawn_row dtypes share their leading fields.
        leading_bytes = block.view(np.uint8).reshape(len(block), -1)[
            :, : spec.drawn_row.itemsize
        ]
        return partial(
            sample_rows, block["row_id"].astype(np.uint64), leading_bytes.copy()
        )

    def sample_rows(
        row_ids: np.ndarray, row_bytes: np.ndarray, tree: int, indices: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        sample_counts = spec.growth.draws(tree, take_unchecked(row_ids, indices))
        in_bag = np.flatnonzero(sample_counts > 0)
        indices = take_unchecked(indices, in_bag)
        rows = take_unchecked(row_bytes, indices, axis=0).view(spec.drawn_row).ravel()
        rows["draws"] = take_unchecked(sample_counts, in_bag)
        return indices, rows

    return NodeChunkSource(
        blocks_df.where(wave.has_fit),
        assign_to_roots,
        spec.drawn_row,
        spec.growth,
        make_sampler,
    )


def _scoring_root_chunks(
    blocks_df: DataFrame, spec: ForestSpec, wave: Wave, bucket_rows: int
) -> NodeChunkSource:
    """Return a chunk source with every scoring row at the root of each of its fit's trees in a wave."""

    def assign_to_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[NodeChunk]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            rows = np.empty(block["count"], spec.scored_row)
            rows["bins"] = np.frombuffer(block["rows"], spec.scored_row["bins"])
            rows["place"] = block["bucket"] * bucket_rows + np.arange(len(rows))
            yield from (
                NodeChunk(block["fit"], tree, 1, True, [], rows) for tree in wave.trees
            )

    return NodeChunkSource(
        blocks_df.where(wave.has_fit).drop("carried"),
        assign_to_roots,
        spec.scored_row,
        spec.growth,
    )


def _route_through_trunk(
    chunks: NodeChunkSource, trunk: list[DataFrame], keep: Store
) -> DataFrame:
    """Route node chunks through the trunk's splits and return them packed in a DataFrame."""
    for splits_df in trunk:
        chunks = chunks.follow(splits_df, keep)
    return chunks.packed()


def _get_subtrees(
    node_group: pa.RecordBatch, spec: ForestSpec, is_grown: bool
) -> dict[tuple, np.ndarray]:
    """Deserialize or grow a node group's subtrees, keyed by (fit, tree, node)."""
    if is_grown:
        return {
            chunk.key: deserialize_subtree(chunk.rows)
            for chunk in unpack_chunks(node_group, np.uint8)
        }
    if not (sampled_chunks := _merge_chunks_by_node(node_group, spec.drawn_row)):
        return {}
    keys = [chunk.key for chunk in sampled_chunks]
    _, tree_ids, node_ids = np.array(keys).T
    return dict(
        zip(
            keys,
            grow_subtrees(
                tree_ids,
                node_ids,
                [chunk.rows for chunk in sampled_chunks],
                spec.growth,
            ),
        )
    )


def _merge_chunks_by_node(
    node_group: pa.RecordBatch, dtype: np.dtype
) -> list[NodeChunk]:
    """Concatenate a node group's chunks into one chunk per node."""
    by_node = defaultdict(list)
    for chunk in unpack_chunks(node_group, np.uint8):
        by_node[chunk.key].append(chunk)
    return [
        chunks[0]._replace(rows=np.hstack([chunk.rows for chunk in chunks]).view(dtype))
        for chunks in by_node.values()
    ]


def _score_node_group(
    node_group: pa.RecordBatch, spec: ForestSpec, is_grown: bool, depths: list[int]
) -> Iterator[tuple[NodeChunk, list]]:
    """Yield each scoring chunk with the predictions for its rows at every requested depth."""
    is_scoring = to_numpy(node_group["visits"])
    subtrees = _get_subtrees(node_group.filter(~is_scoring), spec, is_grown)
    for chunk in _merge_chunks_by_node(node_group.filter(is_scoring), spec.scored_row):
        subtree, path = subtrees.get(chunk.key), chunk.path
        if path:
            # For a depth limit within the trunk or below a trunk leaf, the prediction comes from a node on the path.
            trunk_depths = [
                min(depth, len(path) - 1)
                for depth in depths
                if depth < len(path) or subtree is None
            ]
            predictions = [
                np.full(len(chunk.rows), path[depth]) for depth in trunk_depths
            ]
            if subtree_depths := [
                depth - len(path) for depth in depths[len(trunk_depths) :]
            ]:
                predictions += predict_at_depths(
                    subtree, chunk.rows["bins"], subtree_depths, spec.growth
                )
            yield chunk, predictions
