"""A NumPy bidirectional GRU for per-byte classification (Cho et al., 2014).

Byte windows and both directions are batched together, so each time step is a few vectorized operations.
Shapes use these axis names: P positions, D directions, W windows, H hidden units, L labels, and G the update,
reset and candidate gates.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

PADDING = 256
_VOCAB_SIZE = PADDING + 1


def split_into_windows(
    texts: Sequence[bytes], length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split ASCII-lowercased texts into padded windows (W, P), and return them with each window's text index."""
    window_counts = np.array([-(-len(text) // length) for text in texts], np.int64)
    token_ids = np.full(window_counts.sum() * length, PADDING, np.int16)
    for text, start in zip(texts, (np.cumsum(window_counts) - window_counts) * length):
        token_ids[start : start + len(text)] = np.frombuffer(text.lower(), np.uint8)
    return token_ids.reshape(-1, length), np.repeat(
        np.arange(len(texts)), window_counts
    )


@dataclass(frozen=True)
class ByteGru:
    """Weights: ``inputs`` (G, D x vocab, H), ``recurrent`` (G, D, H, H), ``outputs`` (D, L, H), ``bias`` (L, 1)."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, n_hidden: int, n_labels: int, rng: np.random.Generator
    ) -> "ByteGru":
        """Initialize random weights. Hidden units start with memory timescales of one to about twenty bytes."""
        shapes = [
            (3, 2 * _VOCAB_SIZE, n_hidden),
            (3, 2, n_hidden, n_hidden),
            (2, n_labels, n_hidden),
            (n_labels, 1),
        ]
        input_weights, *other_weights = (
            rng.normal(0, 0.3, shape).astype(np.float32) for shape in shapes
        )
        input_weights[0] += np.linspace(2, -3, n_hidden, dtype=np.float32)
        # Close the update gate on padding, so the hidden state passes through unchanged.
        input_weights[0, PADDING::_VOCAB_SIZE] = -30
        return cls(input_weights, *other_weights)

    @property
    def weights(self) -> list[np.ndarray]:
        """The trainable parameters, in the same order as ``gradients``."""
        return [self.inputs, self.recurrent, self.outputs, self.bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the probability of each label at each position (P, L, W), with zeros at padded positions."""
        steps = self._steps(_bidirectional_indices(windows))
        return self._labelled(
            np.stack([self.outputs @ state.swapaxes(1, 2) for state, *_ in steps]),
            windows,
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients by backpropagation through time.

        The loss is the mean cross-entropy of all unpadded positions against their window's label.
        """
        indices = _bidirectional_indices(windows)
        states, updates, resets, candidates, hidden_proj = map(
            np.stack, zip(*self._steps(indices))
        )
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])

        valid_mask = windows.T != PADDING
        grad_logits = self._labelled(self.outputs @ states.swapaxes(2, 3), windows)
        grad_logits[:, labels, np.arange(len(windows))] -= valid_mask
        grad_logits /= valid_mask.sum()
        grad_direction_logits = np.stack([grad_logits, grad_logits[::-1]], axis=1)
        grad_from_outputs = grad_direction_logits.swapaxes(2, 3) @ self.outputs

        # Partial derivatives of the hidden state with respect to each gate's input and recurrent projection.
        d_candidate = updates * (1 - candidates * candidates)
        d_update = (candidates - prev_states) * updates * (1 - updates)
        d_reset = d_candidate * hidden_proj * resets * (1 - resets)
        d_input = np.stack([d_update, d_reset, d_candidate], axis=1)
        d_proj = np.stack([d_update, d_reset, d_candidate * resets], axis=1)

        grad_states, grad_next = np.empty_like(states), 0
        for t in reversed(range(len(indices))):
            grad_states[t] = grad = grad_from_outputs[t] + grad_next
            grad_next = grad * (1 - updates[t]) + (
                grad * d_proj[t] @ self.recurrent.swapaxes(2, 3)
            ).sum(axis=0)

        grad_states = grad_states[:, None]
        return [
            self._summed_by_row(grad_states * d_input, indices),
            (prev_states.swapaxes(2, 3)[:, None] @ (grad_states * d_proj)).sum(axis=0),
            (grad_direction_logits @ states).sum(axis=0),
            grad_logits.sum(axis=(0, 2))[:, None],
        ]

    def _steps(self, indices: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each time step's hidden state and the activations needed for backpropagation, each (D, W, H)."""
        state = np.zeros((*indices.shape[1:], self.inputs.shape[2]), self.inputs.dtype)
        for step_indices in indices:
            gates = self.inputs.take(step_indices, axis=1)
            hidden_proj = state @ self.recurrent
            update, reset, candidate = gates
            gates[:2] += hidden_proj[:2]
            _scaled_sigmoid_inplace(gates[:2], 1)
            candidate += reset * hidden_proj[2]
            _scaled_sigmoid_inplace(candidate, 2)
            candidate -= 1
            state = state + update * (candidate - state)
            yield state, update, reset, candidate, hidden_proj[2]

    def _labelled(
        self, direction_logits: np.ndarray, windows: np.ndarray
    ) -> np.ndarray:
        logits = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits * ((windows.T != PADDING) / exp_logits.sum(axis=1))[:, None]

    def _summed_by_row(self, values: np.ndarray, indices: np.ndarray) -> np.ndarray:
        n_gates, n_embeddings, n_hidden = self.inputs.shape
        columns = values.transpose(1, 4, 0, 2, 3).reshape(n_gates * n_hidden, -1)
        sums = np.stack(
            [np.bincount(indices.ravel(), column, n_embeddings) for column in columns]
        )
        return (
            sums.reshape(n_gates, n_hidden, n_embeddings)
            .swapaxes(1, 2)
            .astype(self.inputs.dtype)
        )


def _scaled_sigmoid_inplace(values: np.ndarray, scale: int) -> None:
    """Compute ``scale * sigmoid(scale * values)`` in place. Scale 2 gives tanh + 1, twice as fast as ``np.tanh``."""
    values *= -scale
    with np.errstate(over="ignore"):
        np.exp(values, out=values)
    values += 1
    np.divide(scale, values, out=values)


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return the row indices into the input weights for each time step and direction (P, D, W)."""
    return np.ascontiguousarray(
        np.stack([windows.T, windows.T[::-1] + _VOCAB_SIZE], axis=1), np.intp
    )
