"""Bidirectional GRU that classifies every position in a window of bytes.

Windows are batched as matrix columns, so each time step processes all of them in both directions.
Array axes, where present, are ordered as position, gate (reset, update, candidate), direction,
window and hidden unit.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256
_VOCAB_SIZE = 257


class Weights(NamedTuple):
    """GRU parameters. ``inputs`` has one row per gate and token, forward-direction tokens first."""

    inputs: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    bias: np.ndarray


class _Step(NamedTuple):
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def init_weights(hidden_size: int, n_classes: int, rng: np.random.Generator) -> Weights:
    inputs = rng.normal(0, 0.3, (3, 2 * _VOCAB_SIZE, hidden_size))
    # Bias the update gates toward retaining state. Padding saturates them, leaving it unchanged.
    inputs[1] += 1
    inputs[1, PADDING::_VOCAB_SIZE] = 1000
    recurrent = rng.normal(
        0, 0.5 / np.sqrt(hidden_size), (3, 2, hidden_size, hidden_size)
    )
    readout = rng.normal(0, 1 / np.sqrt(hidden_size), (2, n_classes, hidden_size))
    params = (inputs, recurrent, readout, np.zeros((n_classes, 1)))
    return Weights(*(param.astype(np.float32) for param in params))


def _to_bidirectional(windows: np.ndarray) -> np.ndarray:
    return np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1)


def _forward_steps(weights: Weights, tokens: np.ndarray) -> Iterator[_Step]:
    state = np.zeros((*tokens.shape[1:], weights.inputs.shape[2]), weights.inputs.dtype)
    for step_tokens in tokens:
        input_proj = weights.inputs.take(step_tokens, axis=1)
        hidden_proj = state @ weights.recurrent
        gates, candidate = input_proj[:2], input_proj[2]
        # Compute the sigmoid via tanh, which is faster than exp in NumPy.
        gates += hidden_proj[:2]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        candidate += gates[0] * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        state = state - candidate
        state *= gates[1]
        state += candidate
        yield _Step(gates, hidden_proj[2], candidate, state)


def _class_probabilities(weights: Weights, states: Iterable[np.ndarray]) -> np.ndarray:
    direction_logits = np.stack(
        [weights.readout @ state.swapaxes(1, 2) for state in states]
    )
    logits = direction_logits[:, 0] + direction_logits[::-1, 1] + weights.bias
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def predict_position_probabilities(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return probabilities indexed by position, class and window. Padded positions are all 0."""
    states = (
        step.state for step in _forward_steps(weights, _to_bidirectional(windows))
    )
    return _class_probabilities(weights, states) * (windows != PADDING)[:, None]


def compute_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean per-position cross-entropy by backpropagation through time."""
    tokens = _to_bidirectional(windows)
    is_text = windows != PADDING
    steps = list(_forward_steps(weights, tokens))
    gates, hidden_proj, candidate, state = map(np.stack, zip(*steps))
    prev_state = np.concatenate([np.zeros_like(state[:1]), state[:-1]])
    reset, update = gates[:, 0], gates[:, 1]

    d_logits = _class_probabilities(weights, state)
    d_logits[:, labels, np.arange(len(labels))] -= 1
    d_logits *= is_text[:, None]
    d_logits /= is_text.sum()
    d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
    d_state_readout = d_direction_logits.swapaxes(2, 3) @ weights.readout

    # Local derivatives of the state with respect to each gate's input and hidden projections.
    d_candidate = (1 - update) * (1 - candidate**2)
    d_reset = d_candidate * hidden_proj * 2 * reset * (1 - reset)
    d_update = (prev_state - candidate) * 2 * update * (1 - update)
    d_input_proj = np.stack([d_reset, d_update, d_candidate], axis=1)
    d_hidden_proj = np.stack([d_reset, d_update, d_candidate * reset], axis=1)

    d_state_next = 0
    recurrent_transposed = np.ascontiguousarray(weights.recurrent.swapaxes(2, 3))
    for position in reversed(range(len(steps))):
        d_state = d_state_readout[position] + d_state_next
        d_input_proj[position] *= d_state
        d_hidden_proj[position] *= d_state
        d_state_next = d_state * update[position] + (
            d_hidden_proj[position] @ recurrent_transposed
        ).sum(axis=0)

    weight_indices = (
        np.arange(weights.inputs.size)
        .reshape(weights.inputs.shape)
        .take(tokens, axis=1)
    )
    d_inputs = np.bincount(
        weight_indices.ravel(), d_input_proj.swapaxes(0, 1).ravel(), weights.inputs.size
    )
    return Weights(
        d_inputs.reshape(weights.inputs.shape),
        (prev_state.swapaxes(2, 3)[:, None] @ d_hidden_proj).sum(axis=0),
        (d_direction_logits @ state).sum(axis=0),
        d_logits.sum(axis=(0, 2))[:, None],
    )


def train(
    weights: Weights,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> Weights:
    """Run one Adam step per learning rate and (windows, labels) batch, returning new weights."""
    weights = Weights(*(param.copy() for param in weights))
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step, (lr, batch) in enumerate(zip(learning_rates, batches), 1):
        for param, grad, m, v in zip(
            weights, compute_gradients(weights, *batch), first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return weights
