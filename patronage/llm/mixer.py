"""Context mixing: predict a byte bit by bit from hashed context counters (after Mahoney, 2005).

A window is a packed integer whose lowest byte is the prediction target and whose higher bytes are
the preceding context. Array axes, where present, are ordered as window, bit and predictor.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Context length of each predictor, in bytes.
ORDERS = (1, 2, 3, 4, 5)
WINDOW_BYTES = max(ORDERS) + 1

# Observation counts at which a predictor moves up one confidence level.
_CONFIDENCE_THRESHOLDS = (1, 3, 16, 256)
_CONFIDENCE_LEVELS = len(_CONFIDENCE_THRESHOLDS) + 1

_PRIOR_COUNT = 0.2
_MAX_LOGIT = 12
_KNOTS = 2 * _MAX_LOGIT + 2
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

WINDOWS_PER_UPDATE = 256
LEARNING_RATE = 0.08


class Mixer(NamedTuple):
    """Sets of ``weights`` for the predictors' logits, and ``curves`` that calibrate their sum.

    A gate selects the weight set by bit position and the confidence of the two longest contexts.
    The curves form an adaptive probability map, selected by bit position and the confidence of the
    longest context only.
    """

    weights: np.ndarray
    curves: np.ndarray


def init_mixer() -> Mixer:
    weights = np.full(
        (_CONFIDENCE_LEVELS * _CONFIDENCE_LEVELS * 8, len(ORDERS)), 1 / len(ORDERS)
    )
    return Mixer(weights, np.zeros(_CONFIDENCE_LEVELS * 8 * _KNOTS))


def context_slots(windows: np.ndarray, n_slots: int) -> np.ndarray:
    """Hash each predictor's context to a table slot. ``n_slots`` must be a power of two."""
    sentinel_bits = np.uint64(1) << (8 * np.array(ORDERS, np.uint64))
    hashes = (
        (windows[:, None] >> np.uint64(8)) & (sentinel_bits - np.uint64(1))
        | sentinel_bits
    ) * _HASH_MULTIPLIER
    hashes = (hashes ^ (hashes >> np.uint64(29))) * _HASH_MULTIPLIER
    return (hashes >> np.uint64(65 - n_slots.bit_length())).view(np.int64)


def bit_paths(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix (a leading 1, then the preceding bits) and value of each bit of each byte.

    A bit's counters are stored at its prefix XOR its context slot, so they all fall within the same
    256-slot block.
    """
    paths = (values.astype(np.int64)[:, None] & 255 | 256) >> np.arange(8, -1, -1)
    return paths[:, :-1], paths[:, 1:] & 1


def read_counters(counters: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Look up each predictor's (zeros, ones) counter pair for every bit of every window."""
    slots = (
        context_slots(windows, len(counters))[:, None]
        ^ bit_paths(windows)[0][:, :, None]
    )
    return counters.take(slots, axis=0)


class _Prediction:
    """The mixer's forward pass over each bit of a batch of windows, given their counter ``pairs``.

    If ``counted`` is set, each window's own contribution is first subtracted (leave-one-out).
    Otherwise a context seen only once would predict its own byte perfectly, and the mixer would
    overfit to it.
    """

    def __init__(
        self, mixer: Mixer, pairs: np.ndarray, windows: np.ndarray, counted: bool
    ):
        _, self.bits = bit_paths(windows)
        bit_counts = pairs.astype(np.float32, order="C")
        zeros = bit_counts[..., 0]
        ones = bit_counts[..., 1]
        if counted:
            target_bits = self.bits[:, :, None].astype(np.float32)
            zeros = np.maximum(zeros - (1 - target_bits), 0)
            ones = np.maximum(ones - target_bits, 0)
        self.inputs = np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT))

        levels = np.searchsorted(
            _CONFIDENCE_THRESHOLDS, zeros[..., -2:] + ones[..., -2:], "right"
        )
        curve_indices = levels[..., 1] * 8 + np.arange(8)
        self.gates = curve_indices * _CONFIDENCE_LEVELS + levels[..., 0]
        mixed_logits = np.einsum(
            "wbp,wbp->wb", mixer.weights.take(self.gates, axis=0), self.inputs
        )
        self.mixed = mixed_logits.clip(-_MAX_LOGIT, _MAX_LOGIT)

        logit_floor = np.floor(self.mixed)
        self.knots = curve_indices * _KNOTS + logit_floor.astype(np.int64) + _MAX_LOGIT
        self.between = self.mixed - logit_floor
        lower = mixer.curves.take(self.knots)
        upper = mixer.curves.take(self.knots + 1)
        self.refined = self.mixed + lower + self.between * (upper - lower)


def code_lengths(mixer: Mixer, counters: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return the number of bits needed to encode the lowest byte of each window."""
    return code_lengths_from_pairs(mixer, read_counters(counters, windows), windows)


def code_lengths_from_pairs(
    mixer: Mixer, pairs: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Compute :func:`code_lengths` from counter ``pairs`` that have already been looked up."""
    prediction = _Prediction(mixer, pairs, windows, counted=False)
    wrong_bit_logits = np.where(
        prediction.bits, -prediction.refined, prediction.refined
    )
    return np.log2((1 + np.exp(wrong_bit_logits)).prod(axis=1))


def fit_mixer_online(
    get_pairs: Callable[[slice], np.ndarray], windows: np.ndarray, counts: np.ndarray
) -> Mixer:
    """Fit a mixer with one AdaGrad pass over ``windows`` that are already in the counters.

    ``get_pairs`` returns the counter pairs for a slice of the windows, like :func:`read_counters`.
    """
    mixer = init_mixer()
    accumulators = Mixer(*(np.ones_like(param) for param in mixer))
    for start in range(0, len(windows), WINDOWS_PER_UPDATE):
        batch = slice(start, start + WINDOWS_PER_UPDATE)
        prediction = _Prediction(mixer, get_pairs(batch), windows[batch], counted=True)
        mixed_error, refined_error = (
            counts[batch, None] * (prediction.bits - 1 / (1 + np.exp(-logits)))
            for logits in (prediction.mixed, prediction.refined)
        )
        weight_indices = prediction.gates[:, :, None] * len(ORDERS) + np.arange(
            len(ORDERS)
        )
        knot_indices = np.stack([prediction.knots, prediction.knots + 1])
        sparse_grads = (
            (weight_indices, mixed_error[:, :, None] * prediction.inputs),
            (
                knot_indices,
                refined_error * np.stack([1 - prediction.between, prediction.between]),
            ),
        )
        for param, accumulator, (indices, grad_values) in zip(
            mixer, accumulators, sparse_grads
        ):
            grad = np.bincount(
                indices.ravel(), grad_values.ravel(), param.size
            ).reshape(param.shape)
            accumulator += grad**2
            param += LEARNING_RATE * grad / np.sqrt(accumulator)
    return mixer
