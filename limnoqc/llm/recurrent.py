"""A small bidirectional gated recurrent network (GRU; Cho et al., 2014) that labels every byte.

Input is a matrix of tokens, one window per column. `PADDING` fills short windows: it closes the
update gate, leaving the hidden state unchanged in both directions.

The windows of a text run in parallel, but the hidden state still propagates through all of them.
Each starts from an estimate of its neighbours' final states, and is rerun until that estimate
converges (multiple shooting). Each iteration corrects the outermost wrong estimate, so the result
always converges to that of a single pass over the whole text. Because the influence of distant
inputs decays, one iteration is nearly always enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256

_VOCAB_SIZE = 257
_UPDATE, _RESET, _CANDIDATE = range(3)
_CLOSED_GATE_LOGIT = -100.0
_INFERENCE_BATCH_SIZE = 512
_WARMUP_STEPS = 160
_STATE_TOLERANCE = 1e-4
_TRAIN_BATCH_SIZE = 128
_LEARNING_RATE = 0.03
_MOMENTUM, _VARIANCE_MEMORY = 0.9, 0.99


class _StepState(NamedTuple):
    """Activations of one time step in both directions, each of shape (direction, window, unit)."""

    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    after: np.ndarray


class BidirectionalRnn(NamedTuple):
    """Weights of a bidirectional GRU. The gate biases are included in `inputs`."""

    inputs: np.ndarray  # gate, direction * token, unit
    recurrent: np.ndarray  # gate, direction, unit, unit
    outputs: np.ndarray  # direction, label, unit
    biases: np.ndarray  # label, 1

    @classmethod
    def untrained(
        cls, hidden_size: int, n_labels: int, rng: np.random.Generator
    ) -> BidirectionalRnn:
        """Initialize a network with small random weights."""
        shapes = (
            (3, 2 * _VOCAB_SIZE, hidden_size),
            (3, 2, hidden_size, hidden_size),
            (2, n_labels, hidden_size),
            (n_labels, 1),
        )
        network = cls(
            *(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes)
        )
        network.inputs[_UPDATE, [PADDING, _VOCAB_SIZE + PADDING]] = _CLOSED_GATE_LOGIT
        return network

    def label(
        self, windows: np.ndarray, initial_state: np.ndarray | float = 0
    ) -> np.ndarray:
        """Return probabilities of shape (position, label, window), with zeros for padding."""
        return self._run(windows, initial_state)[0]

    def label_totals(self, windows: np.ndarray, has_next: np.ndarray) -> np.ndarray:
        """Sum probabilities over positions by (window, label), carrying state across each text.

        Args:
            has_next: For each window but the last, whether the next belongs to the same text.
        """

        def split_batches(indices: np.ndarray) -> list[np.ndarray]:
            return np.array_split(indices, len(indices) // _INFERENCE_BATCH_SIZE + 1)

        def propagate_states() -> np.ndarray:
            states = np.zeros_like(final_states)
            states[0, 1:], states[1, :-1] = (
                np.stack([final_states[0, :-1], final_states[1, 1:]])
                * has_next[:, None]
            )
            return states

        pending = np.arange(windows.shape[1])
        totals = np.zeros((len(pending), len(self.biases)))
        final_states = np.zeros(
            (2, len(pending), self.inputs.shape[2]), self.inputs.dtype
        )
        for batch in split_batches(pending):
            for step in self._steps(
                _bidirectional_indices(windows[:, batch])[-_WARMUP_STEPS:], 0
            ):
                warmup_state = step.after
            final_states[:, batch] = warmup_state
        initial_states = propagate_states()
        while len(pending):
            for batch in split_batches(pending):
                probs, final_states[:, batch] = self._run(
                    windows[:, batch], initial_states[:, batch]
                )
                totals[batch] = probs.sum(axis=0).T
            propagated = propagate_states()
            pending = np.flatnonzero(
                np.abs(propagated - initial_states).max(axis=(0, 2)) > _STATE_TOLERANCE
            )
            initial_states[:, pending] = propagated[:, pending]
        return totals

    def _run(
        self, windows: np.ndarray, initial_state: np.ndarray | float
    ) -> tuple[np.ndarray, np.ndarray]:
        states = np.stack(
            [
                step.after
                for step in self._steps(_bidirectional_indices(windows), initial_state)
            ]
        )
        return self._probabilities(states) * (windows != PADDING)[:, None], states[-1]

    def gradient(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        initial_state: np.ndarray | float = 0,
    ) -> tuple[BidirectionalRnn, np.ndarray]:
        """Compute the cross-entropy gradients by backpropagation through time.

        The loss is averaged over positions, then windows. Also returns the final hidden states.
        """
        token_ids = _bidirectional_indices(windows)
        steps = list(self._steps(token_ids, initial_state))
        states = np.stack([step.after for step in steps])
        is_byte = windows != PADDING
        d_logits = self._probabilities(states)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits *= (is_byte / is_byte.sum(axis=0) / len(labels))[:, None]
        d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_output_states = d_direction_logits.swapaxes(2, 3) @ self.outputs

        d_input_proj = np.empty((3, *states.shape), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_carry = 0
        for position, step in reversed(list(enumerate(steps))):
            d_state = d_carry + d_output_states[position]
            d_candidate = d_state * step.update * (1 - step.candidate**2)
            d_update = (
                d_state
                * (step.candidate - step.before)
                * step.update
                * (1 - step.update)
            )
            d_reset = d_candidate * step.recalled * step.reset * (1 - step.reset)
            d_input_proj[:, position] = d_update, d_reset, d_candidate
            d_hidden_proj = np.stack([d_update, d_reset, d_candidate * step.reset])
            d_recurrent += step.before.swapaxes(1, 2) @ d_hidden_proj
            d_carry = d_state * (1 - step.update) + (
                d_hidden_proj @ self.recurrent.swapaxes(2, 3)
            ).sum(0)

        d_inputs = np.empty_like(self.inputs)
        for gate, unit in np.ndindex(3, d_inputs.shape[2]):
            token_grads = d_input_proj[gate, ..., unit].ravel()
            d_inputs[gate, :, unit] = np.bincount(
                token_ids.ravel(), token_grads, 2 * _VOCAB_SIZE
            )
        grads = BidirectionalRnn(
            d_inputs,
            d_recurrent,
            (d_direction_logits @ states).sum(0),
            d_logits.sum((0, 2))[:, None],
        )
        return grads, states[-1]

    def _steps(
        self, token_ids: np.ndarray, initial_state: np.ndarray | float
    ) -> Iterator[_StepState]:
        state = np.full(
            (*token_ids.shape[1:], self.inputs.shape[2]),
            initial_state,
            self.inputs.dtype,
        )
        for step_tokens in token_ids:
            input_proj = self.inputs.take(step_tokens, axis=1)
            hidden_proj = state @ self.recurrent
            update, reset = 0.5 + 0.5 * np.tanh(
                0.5 * (input_proj[:_CANDIDATE] + hidden_proj[:_CANDIDATE])
            )
            candidate = np.tanh(
                input_proj[_CANDIDATE] + reset * hidden_proj[_CANDIDATE]
            )
            next_state = state + update * (candidate - state)
            yield _StepState(
                state, update, reset, hidden_proj[_CANDIDATE], candidate, next_state
            )
            state = next_state

    def _probabilities(self, states: np.ndarray) -> np.ndarray:
        direction_logits = self.outputs @ states.swapaxes(2, 3)
        logits = direction_logits[:, 0] + direction_logits[::-1, 1] + self.biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into the input weights, of shape (step, direction, window)."""
    return np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1).astype(
        np.intp, order="C"
    )


def _epoch(
    windows: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches covering every byte exactly once, splitting some windows to mimic short texts."""
    sizes = (windows != PADDING).sum(axis=0)
    split_points = np.minimum(rng.integers(1, 3 * len(windows), len(sizes)), sizes)
    starts = np.r_[0 * split_points, split_points]
    lengths = np.r_[split_points, sizes - split_points]
    order = rng.permutation(np.flatnonzero(lengths))
    positions = np.arange(len(windows))[:, None]
    for batch in np.array_split(order, -(-len(order) // _TRAIN_BATCH_SIZE)):
        tokens = windows[(starts[batch] + positions) % len(windows), batch % len(sizes)]
        yield np.where(positions < lengths[batch], tokens, PADDING), labels[
            batch % len(sizes)
        ]


def train_network(
    windows: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    min_steps: int,
    seed: int = 0,
) -> BidirectionalRnn:
    """Train on one label per non-empty window, using Adam with a learning rate decaying to zero.

    Training runs whole epochs until it has taken at least `min_steps` steps. Half the windows start
    from the final state of an unrelated one, so the network learns to handle a change of label.
    """
    rng = np.random.default_rng(seed)
    network = BidirectionalRnn.untrained(hidden_size, labels.max() + 1, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    batches = []
    final_states = np.zeros((2, _TRAIN_BATCH_SIZE, hidden_size), np.float32)
    while len(batches) < min_steps:
        batches += _epoch(windows, labels, rng)
    for step, (batch, targets) in enumerate(batches, 1):
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / len(batches))
        learning_rate *= (1 - _VARIANCE_MEMORY**step) ** 0.5 / (1 - _MOMENTUM**step)
        initial_state = final_states[:, : len(targets)] * rng.integers(
            2, size=(2, len(targets), 1)
        )
        grads, final_states[:, : len(targets)] = network.gradient(
            batch, targets, initial_state
        )
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += (1 - _MOMENTUM) * (grad - m)
            v += (1 - _VARIANCE_MEMORY) * (grad**2 - v)
            weights -= learning_rate * m / (np.sqrt(v) + 1e-6)
    return network
