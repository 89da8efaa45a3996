"""Test neural network gradients against finite differences."""

import numpy as np
import pytest

from wagescope.models.network import L2_PENALTY, compute_gradient


@pytest.mark.parametrize("classify", [False, True])
def test_gradient_matches_finite_differences_of_regularized_loss(classify):
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(9, 3))
    labels = rng.integers(2, size=9)
    weights = rng.normal(size=29)

    def unpack_layers(params):
        return [
            params[:16].reshape(4, 4),
            params[16:26].reshape(5, 2),
            params[26:].reshape(3, 1),
        ]

    def compute_loss(params):
        first, second, last = unpack_layers(params)
        hidden = np.maximum(
            np.maximum(inputs @ first[:-1] + first[-1], 0) @ second[:-1] + second[-1], 0
        )
        output = (hidden @ last[:-1] + last[-1]).ravel()
        losses = (
            np.log1p(np.exp(output)) - labels * output
            if classify
            else (output - labels) ** 2 / 2
        )
        return (
            losses.sum()
            + L2_PENALTY
            / 2
            * sum((layer[:-1] ** 2).sum() for layer in unpack_layers(params))
        ) / 9

    numerical_gradient = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(29)
    ]
    np.testing.assert_allclose(
        compute_gradient(unpack_layers(weights), inputs, labels, classify),
        numerical_gradient,
        atol=1e-7,
    )
