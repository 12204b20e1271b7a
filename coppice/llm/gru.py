"""A NumPy bidirectional GRU that classifies every byte of a window.

Windows are the columns of a `(position, window)` array of byte values, padded with `PADDING`.
Gates are hard sigmoids and the candidate state is a softsign, so no step needs an exponential.
"""

from typing import NamedTuple

import numpy as np

from coppice.llm.adam import Adam

PADDING = 256
BATCH_WINDOWS = 64

_UPDATE, _RESET, _CANDIDATE = range(3)
_DIRECTION_SLICES = slice(None), slice(None, None, -1)


class BiGRUWeights(NamedTuple):
    """Network weights. Except for `bias`, the first axis is the direction: forward, then backward.

    `inputs[direction, gate, byte]` is a byte's contribution to a gate, including the bias. It is
    zero for padding, so padding leaves the backward direction's zero initial state unchanged.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray


def init_network(
    n_classes: int, hidden_size: int, rng: np.random.Generator
) -> BiGRUWeights:
    inputs = rng.normal(0, 0.1, (2, 3, PADDING + 1, hidden_size))
    inputs[:, :_CANDIDATE] += 0.5
    inputs[:, :, PADDING] = 0
    recurrent = rng.normal(
        0, 0.3 / np.sqrt(hidden_size), (2, 3, hidden_size, hidden_size)
    )
    outputs = rng.normal(0, 1 / np.sqrt(hidden_size), (2, hidden_size, n_classes))
    weights = inputs, recurrent, outputs, np.zeros(n_classes)
    return BiGRUWeights(*[array.astype(np.float32) for array in weights])


def probabilities(network: BiGRUWeights, windows: np.ndarray) -> np.ndarray:
    """Return per-byte class probabilities with shape `(class, position, window)`; 0 at padding."""
    states = [
        _compute_hidden_states(network, direction, windows) for direction in (0, 1)
    ]
    return _classify(network, states, windows)


def compute_gradients(
    network: BiGRUWeights, windows: np.ndarray, labels: np.ndarray
) -> BiGRUWeights:
    """Compute gradients of the mean cross-entropy over all bytes, given one label per window."""
    caches = [], []
    states = [
        _compute_hidden_states(network, direction, windows, caches[direction])
        for direction in (0, 1)
    ]
    is_byte = windows != PADDING
    logit_grads = _classify(network, states, windows)
    logit_grads[labels, :, np.arange(len(labels))] -= is_byte.T
    logit_grads = np.moveaxis(logit_grads, 0, -1) / int(is_byte.sum())

    grads = BiGRUWeights(*map(np.zeros_like, network))
    grads.bias[:] = logit_grads.sum((0, 1))
    for direction, order in enumerate(_DIRECTION_SLICES):
        grads.outputs[direction] = np.tensordot(
            states[direction], logit_grads, ((0, 1), (0, 1))
        )
        state_grads = (logit_grads @ network.outputs[direction].T)[order]
        gate_grads, grads.recurrent[direction] = _backprop_through_time(
            network.recurrent[direction], caches[direction], state_grads
        )
        one_hot = np.arange(PADDING)[:, None] == windows[order].ravel()
        flat_gate_grads = gate_grads.reshape(3, windows.size, -1)
        grads.inputs[direction, :, :PADDING] = (
            one_hot.astype(flat_gate_grads.dtype) @ flat_gate_grads
        )
    return grads


def train(
    windows: np.ndarray, labels: np.ndarray, hidden_size: int, n_steps: int, seed: int
) -> BiGRUWeights:
    """Train a network on mini-batches that sample every class with equal probability."""
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)
    indices_by_class = np.argsort(labels, kind="stable")
    network = init_network(len(class_counts), hidden_size, rng)
    optimizer = Adam(network, n_steps, rate=0.03)
    for _ in range(n_steps):
        batch_labels = rng.integers(len(class_counts), size=BATCH_WINDOWS)
        batch_indices = indices_by_class[
            np.cumsum(class_counts)[batch_labels]
            - 1
            - rng.integers(class_counts[batch_labels])
        ]
        optimizer.step(
            compute_gradients(network, windows[:, batch_indices], batch_labels)
        )
    return network


def _compute_hidden_states(
    network: BiGRUWeights,
    direction: int,
    windows: np.ndarray,
    cache: list | None = None,
) -> np.ndarray:
    """Return one direction's hidden states with shape `(position, window, unit)`.

    If `cache` is given, each step's intermediate values are appended to it for backpropagation.
    """
    inputs = network.inputs[direction]
    recurrent = network.recurrent[direction]
    states = np.empty((*windows.shape, inputs.shape[-1]), inputs.dtype)
    state = np.zeros_like(states[0])
    for position in range(len(windows))[_DIRECTION_SLICES[direction]]:
        gates = inputs.take(windows[position], axis=1)
        hidden_proj = state @ recurrent
        update, reset, candidate = gates
        gates[:_CANDIDATE] += hidden_proj[:_CANDIDATE]
        gates[:_CANDIDATE].clip(0, 1, out=gates[:_CANDIDATE])
        candidate += reset * hidden_proj[_CANDIDATE]
        candidate /= 1 + np.abs(candidate)
        if cache is not None:
            cache.append((state, gates, hidden_proj[_CANDIDATE]))
        delta = candidate - state
        delta *= update
        state = np.add(state, delta, out=states[position])
    return states


def _classify(
    network: BiGRUWeights, states: list[np.ndarray], windows: np.ndarray
) -> np.ndarray:
    logits = network.bias[:, None]
    for output_weights, direction_states in zip(network.outputs, states):
        logits = (
            logits + output_weights.T @ direction_states.reshape(windows.size, -1).T
        )
    probs = np.exp(logits - logits.max(0))
    probs *= (windows.ravel() != PADDING) / probs.sum(0)
    return probs.reshape(-1, *windows.shape)


def _backprop_through_time(
    recurrent: np.ndarray, cache: list, state_grads: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return gradients for the gate inputs, shaped `(gate, step, window, unit)`, and `recurrent`."""
    gate_grads = np.empty((3, *state_grads.shape), state_grads.dtype)
    recurrent_grads = np.zeros_like(recurrent)
    hidden_grad = np.zeros_like(state_grads[0])
    for step in reversed(range(len(cache))):
        prev_state, gates, hidden_proj = cache[step]
        update, reset, candidate = gates
        hidden_grad += state_grads[step]
        step_grads = np.empty_like(gates)
        step_grads[_CANDIDATE] = hidden_grad * update * (1 - np.abs(candidate)) ** 2
        step_grads[_UPDATE] = hidden_grad * (candidate - prev_state)
        step_grads[_RESET] = step_grads[_CANDIDATE] * hidden_proj
        step_grads[:_CANDIDATE] *= (gates[:_CANDIDATE] > 0) & (gates[:_CANDIDATE] < 1)
        gate_grads[:, step] = step_grads
        step_grads[_CANDIDATE] *= reset
        recurrent_grads += prev_state.T @ step_grads
        hidden_grad = hidden_grad * (1 - update) + (
            step_grads @ recurrent.transpose(0, 2, 1)
        ).sum(0)
    return gate_grads, recurrent_grads
