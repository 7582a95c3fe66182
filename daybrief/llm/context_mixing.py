"""Bit-level text prediction using logistic context mixing.

Each predictor hashes some of the preceding bytes and estimates the log odds of the next bit from
the counts for that hash. A mixer combines the predictors using one set of weights per gate, and an
adaptive probability map (APM) corrects its output (Mahoney, "Adaptive weighing of context models
for lossless data compression", 2005). Both are trained online. A final mixer keeps adapting within
each text, using the bits already encoded.

All log odds are relative to the observed next bit, so every example has label 1.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from daybrief.llm.arrays import (
    distinct,
    balanced_slices,
    concat_ranges,
    run_offsets,
    splitmix64,
    sigmoid,
)
from daybrief.llm.lookup import SortedEntries
from daybrief.llm.texts import Texts

# A window is a byte plus its preceding context. Predictors use 0 to WINDOW - 1 context bytes.
WINDOW = 6
SMOOTHING = 0.2
CONFIDENCE_LEVELS = 8
MAP_KNOTS = 25
MIXER_RATE = 0.08
MAP_RATE = 0.02
TEXT_RATE = 0.001
WINDOWS_PER_UPDATE = 128
BYTES_PER_UPDATE = 256
MAX_TEXT_STEP = 0.1

# Chunk sizes: the number of windows, and of text bytes, unpacked in memory at a time.
_WINDOW_SLICE, _TEXT_SLICE = 1 << 14, 1 << 23
_TEXTS_PER_BATCH = 24
_NUM_GATES = (WINDOW + 1) * CONFIDENCE_LEVELS * 2
_LEADING_ZEROS = np.array([8 - value.bit_length() for value in range(256)], np.uint8)


class Mixer(NamedTuple):
    """Mixing ``weights`` by gate and predictor; APM ``corrections`` by bit position and knot."""

    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def untrained(cls) -> "Mixer":
        matched_orders = np.arange(_NUM_GATES) // (2 * CONFIDENCE_LEVELS)
        weights = 0.5 ** np.maximum(matched_orders[:, None] - np.arange(WINDOW), 1)
        return cls(weights.astype(np.float32), np.zeros(8 * MAP_KNOTS, np.float32))

    @classmethod
    def from_vector(cls, vector: np.ndarray) -> "Mixer":
        weights, corrections = np.split(vector, [_NUM_GATES * WINDOW])
        return cls(weights.reshape(_NUM_GATES, WINDOW), corrections)

    def as_vector(self) -> np.ndarray:
        return np.concatenate([self.weights.ravel(), self.corrections])

    def mix(self, inputs: np.ndarray, gates: np.ndarray) -> np.ndarray:
        return np.einsum("wbi,iwb->wb", self.weights.take(gates, axis=0), inputs)

    def correction(self, knots: "_Knots") -> np.ndarray:
        below = self.corrections.take(knots.below)
        above = self.corrections[1:].take(knots.below)
        return below * knots.weight_below + above * knots.weight_above


class _Knots(NamedTuple):
    """The two APM knots that bracket the mixer output, with their interpolation weights."""

    below: np.ndarray
    weight_below: np.ndarray
    weight_above: np.ndarray

    @classmethod
    def of(cls, logits: np.ndarray, windows: np.ndarray) -> "_Knots":
        signs = (
            np.unpackbits(windows.astype(np.uint8)[:, None], axis=1) * np.float32(2) - 1
        )
        position = np.clip(logits * signs + MAP_KNOTS // 2, 0, MAP_KNOTS - 1.001)
        below = np.floor(position)
        weight_above = signs * (position - below)
        return cls(
            below.astype(np.intp) + MAP_KNOTS * np.arange(8),
            signs - weight_above,
            weight_above,
        )


def predictor_keys(windows: np.ndarray, order: int) -> np.ndarray:
    """Hash the ``order`` context bytes of each window, storing its last byte in the low 8 bits."""
    context = windows >> 8 & (1 << 8 * order) - 1
    return splitmix64(context + (order << 56)).view(np.int64) & ~0xFF | windows & 0xFF


def all_predictor_keys(windows: np.ndarray) -> np.ndarray:
    """Concatenate the predictor keys of ``windows`` for every context order, lowest first."""
    return np.concatenate([predictor_keys(windows, order) for order in range(WINDOW)])


def train_mixer(
    windows: np.ndarray, counts: np.ndarray, entries: SortedEntries
) -> Mixer:
    """Train a mixer in one online AdaGrad pass, weighting windows by their occurrence ``counts``.

    Each byte is predicted with its own count excluded (leave-one-out) to simulate unseen text.
    """
    params = Mixer.untrained().as_vector()
    mixer = Mixer.from_vector(params)
    squared_grad_sum = np.ones(len(params))
    learning_rates = np.repeat(
        [MIXER_RATE, MAP_RATE], [mixer.weights.size, mixer.corrections.size]
    )
    for chunk_start in range(0, len(windows), _WINDOW_SLICE):
        chunk = slice(chunk_start, chunk_start + _WINDOW_SLICE)
        inputs, gates = _predict(windows[chunk], entries, left_out=1)
        for batch_start in range(0, len(gates), WINDOWS_PER_UPDATE):
            batch = slice(batch_start, batch_start + WINDOWS_PER_UPDATE)
            logits = mixer.mix(inputs[:, batch], gates[batch])
            knots = _Knots.of(logits, windows[chunk][batch])
            errors = (
                sigmoid(-logits - mixer.correction(knots)) * counts[chunk][batch, None]
            )
            apm_idx = mixer.weights.size + knots.below
            param_idx = [
                *(gates[batch] * WINDOW + i for i in range(WINDOW)),
                apm_idx,
                apm_idx + 1,
            ]
            grads = (
                np.stack([*inputs[:, batch], knots.weight_below, knots.weight_above])
                * errors
            )
            batch_grad = np.bincount(np.ravel(param_idx), grads.ravel(), len(params))
            squared_grad_sum += batch_grad**2
            params += learning_rates * batch_grad / np.sqrt(squared_grad_sum)
    return mixer


def code_lengths(texts: Texts, entries: SortedEntries, mixer: Mixer) -> np.ndarray:
    """Return each text's code length in bits, including its end marker.

    Texts are scored independently but processed in lockstep, ``BYTES_PER_UPDATE`` bytes per step.
    After each step, each text's final mixer is updated from its errors in that step.
    """
    num_steps = -(-np.diff(texts.offsets) // BYTES_PER_UPDATE)
    step = concat_ranges(0, num_steps)
    step_order = np.argsort(step, kind="stable")
    text_idx = np.repeat(np.arange(len(texts)), num_steps)[step_order]
    step = step[step_order]
    lengths = np.minimum(
        np.diff(texts.offsets)[text_idx] - step * BYTES_PER_UPDATE, BYTES_PER_UPDATE
    )
    packed_windows, text_starts = texts.last_eight_bytes(spare=BYTES_PER_UPDATE)
    window_view = sliding_window_view(packed_windows, BYTES_PER_UPDATE)

    nats = np.zeros(len(texts))
    weights = np.tile(np.array([[1, 1, 0]], np.float32), (len(texts), 1))
    for chunk in balanced_slices(np.full(len(step), BYTES_PER_UPDATE), _TEXT_SLICE):
        starts = text_starts[text_idx[chunk]] + step[chunk] * BYTES_PER_UPDATE
        features, codes = _step_mixer_inputs(
            window_view, starts, lengths[chunk], entries, mixer
        )
        batch_offsets = run_offsets(
            step[chunk], np.arange(len(codes)) // _TEXTS_PER_BATCH
        )
        for batch in map(slice, batch_offsets, batch_offsets[1:]):
            batch_texts = text_idx[chunk][batch]
            inputs = features.take(codes[batch], axis=0).reshape(
                len(batch_texts), -1, 3
            )
            odds_against = np.exp(
                np.minimum(inputs @ -weights[batch_texts, :, None], 60)
            ).mT
            inverse_probs = 1 + odds_against
            padding_nats = 8 * np.log(2) * (BYTES_PER_UPDATE - lengths[chunk][batch])
            nats[batch_texts] += np.log(inverse_probs).sum(axis=(1, 2)) - padding_nats
            gradient = ((odds_against / inverse_probs) @ inputs)[:, 0]
            weights[batch_texts] += np.clip(
                TEXT_RATE * gradient, -MAX_TEXT_STEP, MAX_TEXT_STEP
            )
    return np.maximum(nats, 0) / np.log(2)


def _step_mixer_inputs(
    window_view: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    entries: SortedEntries,
    mixer: Mixer,
) -> tuple[np.ndarray, np.ndarray]:
    """Return final mixer inputs for the distinct windows, and indices into them by step and byte.

    The last step of each text is padded with a sentinel window whose inputs are zero.
    """
    windows = window_view[starts].byteswap(inplace=True).view(np.int64)
    windows &= (1 << 8 * WINDOW) - 1
    windows[np.arange(BYTES_PER_UPDATE) >= lengths[:, None]] = -1
    unique_windows, codes = distinct(windows.ravel())
    del windows
    features = _mixer_inputs(unique_windows, entries, mixer)
    features[unique_windows == -1] = 0
    return features, codes.reshape(len(starts), BYTES_PER_UPDATE)


def _mixer_inputs(
    windows: np.ndarray, entries: SortedEntries, mixer: Mixer
) -> np.ndarray:
    """Return final mixer inputs per bit: mixed log odds, APM correction and order-1 log odds."""
    features = np.empty((len(windows), 8, 3), np.float32)
    # Sort by suffix so windows that share shorter contexts are grouped and need only one lookup.
    suffix_order = np.argsort(windows.byteswap())
    for start in range(0, len(windows), _WINDOW_SLICE):
        chunk = suffix_order[start : start + _WINDOW_SLICE]
        inputs, gates = _predict(windows[chunk], entries, left_out=0)
        logits = mixer.mix(inputs, gates)
        correction = mixer.correction(_Knots.of(logits, windows[chunk]))
        features[chunk] = np.stack([logits, correction, inputs[1]], axis=2)
    return features


def _predict(
    windows: np.ndarray, entries: SortedEntries, left_out: int, order: int = WINDOW - 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log odds of predictors up to ``order``, and the gate, for each bit of each window.

    The gate encodes the longest matched context, its frequency, and whether it is deterministic
    (always followed by the same bit).
    """
    matches, mismatches = _bit_counts(predictor_keys(windows, order), entries)
    matches = np.maximum(matches - left_out, 0)
    inputs = np.empty((order + 1, len(windows), 8), np.float32)
    gates = 0
    inputs[order] = np.log((matches + SMOOTHING) / (mismatches + SMOOTHING))
    if order:
        suffixes, codes = distinct(windows & (1 << 8 * order) - 1)
        suffix_inputs, suffix_gates = _predict(suffixes, entries, left_out, order - 1)
        inputs[:order], gates = suffix_inputs.take(codes, 1), suffix_gates.take(
            codes, 0
        )
    total = matches + mismatches
    level = np.minimum(
        np.log(np.maximum(total, 1) * 1.5), CONFIDENCE_LEVELS - 1
    ).astype(np.intp)
    order_gates = ((order + 1) * CONFIDENCE_LEVELS + level) * 2 + (
        matches * mismatches == 0
    )
    return inputs, np.where(total > 0, order_gates, gates)


def _bit_counts(
    keys: np.ndarray, entries: SortedEntries
) -> tuple[np.ndarray, np.ndarray]:
    """Count matches and mismatches at each bit of a key's byte, among bytes with the same prefix."""
    sort_order = np.argsort(keys)
    keys = keys[sort_order]
    starts, lengths = entries.families(keys >> 8)
    indices = concat_ranges(starts, lengths)
    diff_bits = entries.keys[indices].astype(np.uint8) ^ np.repeat(
        keys.astype(np.uint8), lengths
    )
    bins = np.repeat(9 * sort_order, lengths) + _LEADING_ZEROS.take(diff_bits)
    prefix_counts = np.bincount(bins, entries.values[indices], 9 * len(keys))
    prefix_counts = prefix_counts.astype(np.float32).reshape(-1, 9)
    return prefix_counts @ np.tri(9, 8, -1, np.float32), prefix_counts[:, :8].copy()
