"""A bidirectional GRU for per-byte classification, trained with backpropagation through time.

Windows are processed in batches. Arrays use the axis order (gate, direction, time, window, hidden unit), omitting
axes that do not apply, so each time step takes only a few NumPy calls on contiguous memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

PADDING_ID = 256
SPLICE_INTERVAL = 3
_VOCAB_SIZE = 257
_RESET, _UPDATE, _CANDIDATE = range(3)


class GruNetwork(NamedTuple):
    """Model weights. ``inputs`` has one row per gate, direction and byte, so it also absorbs the gate biases."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray


def init_network(
    hidden_size: int,
    num_classes: int,
    rng: np.random.Generator,
    dtype: type = np.float32,
) -> GruNetwork:
    """Initialize random weights, biasing the update gates towards retaining the previous hidden state."""
    inputs = rng.normal(0, 0.1, (3, 2, _VOCAB_SIZE, hidden_size))
    inputs[_UPDATE] += 0.5
    # Saturate the update gate so padding leaves the hidden state unchanged and these rows receive no gradient.
    inputs[_UPDATE, :, PADDING_ID] = 100
    recurrent = rng.normal(
        0, 0.5 / np.sqrt(hidden_size), (3, 2, hidden_size, hidden_size)
    )
    outputs = rng.normal(0, 0.1, (2, num_classes, hidden_size))
    bias = np.zeros((num_classes, 1, 1))
    return GruNetwork(
        *(weights.astype(dtype) for weights in (inputs, recurrent, outputs, bias))
    )


def probabilities(network: GruNetwork, windows: np.ndarray) -> np.ndarray:
    """Return (class, time, window) probabilities for (window, time) input. Padding has probability 0 in every class."""
    input_ids = _bidirectional_indices(windows)
    states = np.empty(
        (*input_ids.shape, network.inputs.shape[-1]), network.inputs.dtype
    )
    for t, (state, _, _) in enumerate(_steps(network, input_ids)):
        states[:, t] = state
    return _classify(network, states, windows)


def compute_gradient(
    network: GruNetwork, windows: np.ndarray, labels: np.ndarray
) -> GruNetwork:
    """Compute the gradient of the mean per-byte cross-entropy. ``labels`` has shape (window,) or (window, time)."""
    input_ids = _bidirectional_indices(windows)
    hidden_size = network.inputs.shape[-1]
    activations = list(_steps(network, input_ids))
    states = np.stack([state for state, _, _ in activations], axis=1)
    prev_states = np.concatenate([np.zeros_like(states[:, :1]), states[:, :-1]], axis=1)

    valid_mask = windows.T != PADDING_ID
    d_logits = _classify(network, states, windows)
    d_logits -= valid_mask & (
        labels.T == np.arange(len(d_logits))[:, np.newaxis, np.newaxis]
    )
    d_logits /= valid_mask.sum()
    d_logits_by_direction = np.stack([d_logits, d_logits[:, ::-1]]).reshape(
        2, len(d_logits), -1
    )
    d_output_states = (d_logits_by_direction.mT @ network.outputs).reshape(states.shape)

    d_input_proj, d_hidden_proj = np.empty((2, 3, *states.shape), states.dtype)
    d_state_next = 0
    for t, (_, (reset, update, candidate), hidden_proj) in reversed(
        list(enumerate(activations))
    ):
        d_state = d_output_states[:, t] + d_state_next
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_reset = d_candidate * hidden_proj * 2 * reset * (1 - reset)
        d_update = d_state * (prev_states[:, t] - candidate) * 2 * update * (1 - update)
        d_input_proj[:, :, t] = d_reset, d_update, d_candidate
        d_hidden_proj[:, :, t] = d_reset, d_update, d_candidate * reset
        d_state_next = d_state * update + (
            d_hidden_proj[:, :, t] @ network.recurrent.mT
        ).sum(axis=0)

    flat_idx = (
        input_ids[..., np.newaxis] * hidden_size + np.arange(hidden_size)
    ).ravel()
    d_inputs = np.stack(
        [
            np.bincount(flat_idx, d_gate.ravel(), 2 * _VOCAB_SIZE * hidden_size)
            for d_gate in d_input_proj
        ]
    )
    return GruNetwork(
        d_inputs.reshape(network.inputs.shape),
        prev_states.reshape(2, -1, hidden_size).mT
        @ d_hidden_proj.reshape(3, 2, -1, hidden_size),
        d_logits_by_direction @ states.reshape(2, -1, hidden_size),
        d_logits.sum(axis=(1, 2), keepdims=True),
    )


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    num_steps: int,
    seed: int,
    batch_size: int = 96,
    lr: float = 0.03,
) -> GruNetwork:
    """Train a network with Adam, learning rate decay and class-balanced sampling. Labels must be zero-based."""
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)
    network = init_network(hidden_size, len(class_counts), rng)
    moments = [np.zeros((2, *weights.shape)) for weights in network]
    sample_probs = 1 / (class_counts[labels] * len(class_counts))
    for step, batch_idx in enumerate(
        rng.choice(len(labels), (num_steps, batch_size), p=sample_probs), start=1
    ):
        step_size = (
            lr
            * min(1, 2 * (1 - (step - 1) / num_steps))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        grads = compute_gradient(
            network, *_splice_windows(windows[batch_idx], labels[batch_idx], rng)
        )
        for weights, grad, (first_moment, second_moment) in zip(
            network, grads, moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _splice_windows(
    windows: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Replace the suffix of some windows with another window's, and return the windows with per-byte labels.

    This augmentation teaches the network that the class can change within a window.
    """
    batch_size, seq_len = windows.shape
    keep_mask = np.arange(seq_len) < rng.integers(
        1, SPLICE_INTERVAL * seq_len, (batch_size, 1)
    )
    return tuple(
        np.where(keep_mask, values, np.roll(values, 1, axis=0))
        for values in (windows, labels[:, np.newaxis])
    )


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return each byte's row index into the input weights of both directions, with shape (direction, time, window)."""
    forward = windows.T.astype(np.intp, order="C")
    return np.stack([forward, forward[::-1] + _VOCAB_SIZE])


def _steps(
    network: GruNetwork, input_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the new hidden state, the three gate activations and the candidate's recurrent projection per time step."""
    hidden_size = network.inputs.shape[-1]
    embeddings = network.inputs.reshape(3, -1, hidden_size)
    state = np.zeros((2, input_ids.shape[2], hidden_size), embeddings.dtype)
    for t in range(input_ids.shape[1]):
        gates = embeddings.take(input_ids[:, t], axis=1, mode="clip")
        hidden_proj = state @ network.recurrent
        sigmoid_gates = gates[:_CANDIDATE]
        candidate = gates[_CANDIDATE]
        # Compute sigmoid(2x) as (tanh(x) + 1) / 2, since tanh is faster.
        sigmoid_gates += hidden_proj[:_CANDIDATE]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
        np.tanh(candidate, out=candidate)
        state = state - candidate
        state *= gates[_UPDATE]
        state += candidate
        yield state, gates, hidden_proj[_CANDIDATE]


def _classify(
    network: GruNetwork, states: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    forward, backward = (
        network.outputs @ states.reshape(2, windows.size, -1).mT
    ).reshape(2, -1, *windows.T.shape)
    scores = forward + backward[:, ::-1]
    scores += network.bias
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores *= (windows.T != PADDING_ID) / scores.sum(axis=0)
    return scores
