"""A small ReLU neural network with data-parallel training.

MLlib supports neither ReLU nor neural network regression. In each epoch, every shard runs mini-batch Adam (Kingma and
Ba, 2015) on its own rows, starting from the shared weights. The results are averaged, weighted by row count (McDonald
et al., 2010). Only weights leave the executors. Rows are sharded by hash, so the result is the same on any cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from wagescope.models.design import (
    FeatureLayout,
    Scaling,
    log_loss,
    safe_reciprocal,
    sigmoid,
)
from wagescope.models.moments import Moments
from wagescope.models.training import TrainingSet, with_scores
from wagescope.operators.sampling import SEED
from wagescope.runtime.blocks import Block, PartialSums

# Every tenth training row is held out for early stopping.
VALIDATION_STRIDE = 10

SHARD_ROWS = 12_500
BATCH_ROWS = 200
L2_PENALTY = 1e-4
ADAM_BETAS = (0.9, 0.999)

_SLOTS_PER_BATCH = 2**20


class Network(NamedTuple):
    """A network architecture with per-fit input and label scaling. Weights are passed as one flat array."""

    sizes: tuple[int, ...]
    layout: FeatureLayout
    scaling: Scaling
    label_shift: np.ndarray
    label_unit: np.ndarray
    classify: bool

    def inputs(self, features: np.ndarray, fit: int) -> Iterator[np.ndarray]:
        """Yield mini-batches of scaled inputs. Rows are densified in chunks to limit memory use for wide features."""
        chunk_size = BATCH_ROWS * max(
            1, _SLOTS_PER_BATCH // (BATCH_ROWS * self.layout.width)
        )
        for start in range(0, len(features), chunk_size):
            scaled = self.scaling.apply(
                self.layout.expand(features[start : start + chunk_size]), fit
            ).astype(np.float32)
            yield from (
                scaled[offset : offset + BATCH_ROWS]
                for offset in range(0, len(scaled), BATCH_ROWS)
            )

    def outputs(
        self, weights: np.ndarray, features: np.ndarray, fit: int
    ) -> np.ndarray:
        """Return the last layer's raw output for each feature row."""
        layers = self.layers(weights)
        return np.concatenate(
            [
                [],
                *(
                    _forward(layers, inputs)[-1][:, 0]
                    for inputs in self.inputs(features, fit)
                ),
            ]
        )

    def layers(self, weights: np.ndarray) -> list[np.ndarray]:
        """Return views of the weights as one matrix per layer, with the bias in the last row."""
        shapes = [(fan_in + 1, fan_out) for fan_in, fan_out in pairwise(self.sizes)]
        parts = np.split(
            weights, np.cumsum([rows * columns for rows, columns in shapes])
        )
        return [part.reshape(shape) for part, shape in zip(parts, shapes)]


@dataclass(frozen=True)
class NetworkModel:
    """A trained network with the best weights for each fit."""

    network: Network
    weights: np.ndarray

    def predict(self, df: DataFrame) -> DataFrame:
        """Predict the label on its original scale, or the probability of class 1 for classification."""
        network, weights = self.network, self.weights

        def score_batch(features: np.ndarray, fit: int) -> np.ndarray:
            # Round to float32 to mask matrix multiplication differences caused by a row's position in its batch.
            output = (
                network.outputs(weights[fit], features, fit)
                .astype(np.float32)
                .astype(float)
            )
            return (
                sigmoid(output)
                if network.classify
                else output * network.label_unit[fit] + network.label_shift[fit]
            )

        return with_scores(df, score_batch)


@dataclass(frozen=True)
class NeuralNetwork:
    """Minimizes squared error, or log loss for classification, with early stopping on validation loss."""

    hidden: tuple[int, ...] = (64, 32)
    max_passes: int = 200
    patience: int = 10
    tolerance: float = 1e-4
    rate: float = 0.003
    seed: int = SEED

    def fit(self, training: TrainingSet) -> NetworkModel:
        """Train all fits in the same passes over the data, applying early stopping to each independently."""
        layout = training.layout
        num_fits = training.fits
        moments = Moments.of(training)
        label_shift = moments.mean[:, -1]
        label_scale = moments.deviation[:, -1]
        if training.classify:
            label_shift = np.zeros(num_fits)
            label_scale = np.ones(num_fits)
        layer_sizes = (layout.width, *self.hidden, 1)
        network = Network(
            layer_sizes,
            layout,
            moments.scaling(layout),
            label_shift,
            label_scale,
            training.classify,
        )

        best_weights = np.tile(self._initial_weights(layer_sizes), (num_fits, 1))
        states = {
            fit: _Adam.start(best_weights[fit])
            for fit in range(num_fits)
            if moments.count[fit]
        }
        best_loss = np.full(num_fits, np.inf)
        stalled_epochs = np.zeros(num_fits, dtype=int)
        with training.shards(SHARD_ROWS, _hold_out_validation_rows) as blocks:
            for epoch in range(self.max_passes):
                if not states:
                    break
                train_shard = partial(
                    _train_epoch,
                    network=network,
                    states=states,
                    rate=self.rate,
                    seed=[self.seed, epoch],
                )
                for fit, loss, num_rows, steps, arrays in zip(
                    list(states), *blocks.sum(train_shard)
                ):
                    # A very small dataset may have no validation rows, in which case the latest weights are used.
                    loss = loss[0] / loss[1] if loss[1] else -epoch
                    stalled_epochs[fit] = (
                        0
                        if loss < best_loss[fit] - self.tolerance
                        else stalled_epochs[fit] + 1
                    )
                    if loss < best_loss[fit]:
                        best_loss[fit], best_weights[fit] = loss, states[fit].arrays[0]
                    states[fit] = _Adam(steps / num_rows, arrays / num_rows)
                    if stalled_epochs[fit] >= self.patience:
                        del states[fit]
        return NetworkModel(network, best_weights)

    def _initial_weights(self, layer_sizes: tuple[int, ...]) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        return np.concatenate(
            [
                rng.uniform(-1, 1, (fan_in + 1) * fan_out)
                * np.sqrt(6 / (fan_in + fan_out))
                for fan_in, fan_out in pairwise(layer_sizes)
            ]
        )


class _Adam:
    """Adam optimizer state: the step count, plus the weights and both moment estimates as rows of ``arrays``."""

    def __init__(self, steps: float, arrays: np.ndarray):
        self.steps = float(steps)
        self.arrays = arrays.astype(np.float32)

    @classmethod
    def start(cls, weights: np.ndarray) -> "_Adam":
        return cls(
            0, np.array([weights, np.zeros_like(weights), np.zeros_like(weights)])
        )

    def step(self, gradient: np.ndarray, rate: float) -> None:
        weights, first_moment, second_moment = self.arrays
        beta1, beta2 = ADAM_BETAS
        self.steps += 1
        first_moment += (1 - beta1) * (gradient - first_moment)
        second_moment += (1 - beta2) * (gradient * gradient - second_moment)
        weights -= (
            rate
            * (1 - beta2**self.steps) ** 0.5
            / (1 - beta1**self.steps)
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )


def _hold_out_validation_rows(block: Block) -> Block:
    val_mask = block["trains"] & (
        np.cumsum(block["trains"], axis=0) % VALIDATION_STRIDE == VALIDATION_STRIDE // 2
    )
    return {**block, "trains": block["trains"] & ~val_mask, "reserved": val_mask}


def _forward(layers: list[np.ndarray], inputs: np.ndarray) -> list[np.ndarray]:
    """Run a forward pass and return the inputs followed by each layer's activations."""
    activations = [inputs]
    for layer in layers:
        pre_activation = activations[-1] @ layer[:-1] + layer[-1]
        activations.append(
            pre_activation if layer is layers[-1] else np.maximum(pre_activation, 0)
        )
    return activations


def compute_gradient(
    layers: list[np.ndarray], inputs: np.ndarray, labels: np.ndarray, classify: bool
) -> np.ndarray:
    """Compute the gradient of a batch's mean loss, with a small L2 penalty that excludes the biases."""
    *activations, output = _forward(layers, inputs)
    error = (sigmoid(output) if classify else output) - labels[:, None]
    gradients = []
    for layer, activation in zip(reversed(layers), reversed(activations)):
        gradients += [
            error.sum(axis=0),
            (activation.T @ error + L2_PENALTY * layer[:-1]).ravel(),
        ]
        if activation is not inputs:
            error = error @ layer[:-1].T * (activation > 0)
    return np.concatenate(gradients[::-1]) / len(labels)


def _train_epoch(
    shard: Block, network: Network, states: dict[int, _Adam], rate: float, seed: list
) -> PartialSums:
    """Return each fit's validation loss before the epoch and its optimizer state after it, weighted by row count."""
    results = []
    for fit, state in states.items():
        labels = (shard["label"] - network.label_shift[fit]) * safe_reciprocal(
            network.label_unit[fit]
        )
        labels = labels.astype(np.float32)
        val_mask = shard["reserved"][:, fit]
        output = network.outputs(state.arrays[0], shard["features"][val_mask], fit)
        losses = (
            log_loss(output, labels[val_mask])
            if network.classify
            else (output - labels[val_mask]) ** 2
        )

        optimizer = _Adam(state.steps, state.arrays)
        layers = network.layers(optimizer.arrays[0])
        train_indices = np.flatnonzero(shard["trains"][:, fit])
        np.random.default_rng(seed).shuffle(train_indices)
        for start, inputs in zip(
            range(0, len(train_indices), BATCH_ROWS),
            network.inputs(shard["features"][train_indices], fit),
        ):
            optimizer.step(
                compute_gradient(
                    layers,
                    inputs,
                    labels[train_indices[start : start + BATCH_ROWS]],
                    network.classify,
                ),
                rate,
            )
        num_rows = len(train_indices)
        results.append(
            (
                [losses.sum(), len(losses)],
                num_rows,
                optimizer.steps * num_rows,
                optimizer.arrays * num_rows,
            )
        )
    return tuple(np.array(part) for part in zip(*results))
