"""Executor-side forward and backward passes for a dense network with ReLU hidden layers and one sigmoid output.

A network's parameters are one flat vector. A matrix of such vectors represents a batch of networks, which are
evaluated together, each on its own rows.
"""

import math
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np

Layers = list[tuple[np.ndarray, np.ndarray]]


def unpack_layers(parameters: np.ndarray, sizes: Sequence[int]) -> Layers:
    """Return each layer's weights and biases as views into `parameters`."""
    end_offsets = np.cumsum([(n_in + 1) * n_out for n_in, n_out in pairwise(sizes)])
    chunks = np.split(parameters, end_offsets[:-1], axis=-1)
    matrices = [
        chunk.reshape(*chunk.shape[:-1], -1, n_out)
        for chunk, n_out in zip(chunks, sizes[1:])
    ]
    return [(matrix[..., :-1, :], matrix[..., -1:, :]) for matrix in matrices]


def initialize_parameters(sizes: Sequence[int], seed: int) -> np.ndarray:
    """Return parameters with Glorot uniform weights (Glorot and Bengio 2010) and zero biases."""
    parameters = np.zeros(sum((n_in + 1) * n_out for n_in, n_out in pairwise(sizes)))
    rng = np.random.default_rng(seed)
    for weights, _ in unpack_layers(parameters, sizes):
        weights[:] = rng.uniform(-1, 1, weights.shape) * math.sqrt(
            6 / sum(weights.shape)
        )
    return parameters


def forward(
    inputs: np.ndarray, layers: Layers, matmul: Callable = np.matmul
) -> list[np.ndarray]:
    """Run a forward pass, returning the inputs, each hidden layer's activations, and finally the log odds of label 1."""
    outputs = [inputs]
    for depth, (weights, biases) in enumerate(layers, 1):
        output = matmul(outputs[-1], weights)
        output += biases
        outputs.append(
            np.maximum(output, 0, out=output) if depth < len(layers) else output
        )
    return outputs


def probabilities(log_odds: np.ndarray) -> np.ndarray:
    """Apply the sigmoid, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def apply_gradient_step(
    inputs: np.ndarray,
    labels: np.ndarray,
    layers: Layers,
    row_learning_rates: np.ndarray,
) -> None:
    """Apply one in-place gradient descent step on the cross-entropy loss, with a learning rate per row."""
    *activations, log_odds = forward(inputs, layers)
    grad_output = (probabilities(log_odds) - labels) * row_learning_rates
    ones = np.ones_like(grad_output).mT
    for depth in reversed(range(len(layers))):
        (weights, biases), layer_input = layers[depth], activations[depth]
        grad_input = (grad_output @ weights.mT) * (layer_input > 0) if depth else None
        weights -= layer_input.mT @ grad_output
        biases -= ones @ grad_output
        grad_output = grad_input
