"""A bidirectional gated recurrent unit (GRU) network that classifies every byte of a window.

Given a byte's per-gate embedding ``x`` and the hidden state ``h``, each direction computes::

    update = gate(x_update + h U_update)
    reset = gate(x_reset + h U_reset)
    candidate = tanh(x_candidate + reset * (h U_candidate))
    h = update * h + (1 - update) * candidate

where ``gate(a) = (1 + tanh a) / 2``. Each step is vectorized over both directions and all windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Pads the last window of a text. It never occurs in UTF-8 and leaves a zero hidden state unchanged.
PAD = 0xFF

_VOCAB_SIZE = 256
_NUM_GATES = 3


class ByteGru(NamedTuple):
    """Byte-level GRU weights. The second half of the embeddings is for the backward direction."""

    embeddings: np.ndarray  # (gates, directions * vocab size, units)
    recurrent: np.ndarray  # (gates, directions, units, units)
    readout: np.ndarray  # (directions, labels, units)
    bias: np.ndarray  # (labels, 1)

    @classmethod
    def initial(cls, num_labels: int, units: int, rng: np.random.Generator) -> ByteGru:
        """Initialize small random weights, with update gates biased towards keeping the state."""
        embeddings = rng.normal(0, 0.2, (_NUM_GATES, 2 * _VOCAB_SIZE, units))
        embeddings[0] += np.linspace(-0.5, 1.5, units)
        embeddings[:, PAD::_VOCAB_SIZE] = 0
        recurrent = rng.normal(0, 0.5 / np.sqrt(units), (_NUM_GATES, 2, units, units))
        readout = rng.normal(0, 0.3, (2, num_labels, units))
        weights = embeddings, recurrent, readout, np.zeros((num_labels, 1))
        return cls(*(array.astype(np.float32) for array in weights))

    def label_positions(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (positions, labels, windows), with zeros for padding."""
        states = np.stack(
            [state for state, *_ in self._steps(_embedding_indices(windows))]
        )
        return self._probabilities(states, windows)

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, ByteGru]:
        """Compute the mean cross-entropy loss and its gradients by backpropagation through time."""
        input_ids = _embedding_indices(windows)
        states, gates, candidates, hidden_proj = map(
            np.stack, zip(*self._steps(input_ids))
        )
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])

        grad_logits = self._probabilities(states, windows)
        valid_mask = windows.T != PAD
        target_index = (slice(None), labels, np.arange(len(labels)))
        loss = -np.log(grad_logits[target_index][valid_mask] + 1e-30).mean()
        grad_logits[target_index] -= valid_mask
        grad_logits /= int(valid_mask.sum())
        grad_by_direction = np.stack([grad_logits, grad_logits[::-1]], axis=1)
        grad_outputs = grad_by_direction.mT @ self.readout

        # Loss gradients with respect to each gate's input embedding and hidden state projection.
        grad_input = np.empty((_NUM_GATES, *states.shape), states.dtype)
        grad_proj = np.empty_like(grad_input)
        grad_next = np.zeros_like(states[0])
        for t in reversed(range(len(states))):
            (update, reset), candidate = gates[t], candidates[t]
            grad_state = grad_next + grad_outputs[t]
            grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
            grad_update = (
                grad_state * (prev_states[t] - candidate) * 2 * update * (1 - update)
            )
            grad_reset = grad_candidate * hidden_proj[t] * 2 * reset * (1 - reset)
            grad_input[:, t] = grad_update, grad_reset, grad_candidate
            grad_proj[:, t] = grad_update, grad_reset, grad_candidate * reset
            grad_next = grad_state * update + (grad_proj[:, t] @ self.recurrent.mT).sum(
                axis=0
            )

        units = states.shape[-1]
        flat_indices = (input_ids[..., None] * units + np.arange(units)).ravel()
        sums = [
            np.bincount(flat_indices, grad.ravel(), 2 * _VOCAB_SIZE * units)
            for grad in grad_input
        ]
        grad_embeddings = np.reshape(sums, self.embeddings.shape).astype(states.dtype)
        grad_embeddings[:, PAD::_VOCAB_SIZE] = 0
        grad_recurrent = (prev_states.mT @ grad_proj).sum(axis=1)
        grad_readout = (grad_by_direction @ states).sum(axis=0)
        return loss, ByteGru(
            grad_embeddings,
            grad_recurrent,
            grad_readout,
            grad_logits.sum(axis=(0, 2))[:, None],
        )

    def _steps(self, input_ids: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the new state, both gates, the candidate and ``h U_candidate`` per time step."""
        state = np.zeros(
            (*input_ids.shape[1:], self.recurrent.shape[-1]), self.recurrent.dtype
        )
        for step_ids in input_ids:
            inputs = self.embeddings.take(step_ids, axis=1)
            hidden_proj = state @ self.recurrent
            gates, candidate = inputs[:2], inputs[2]
            gates += hidden_proj[:2]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate += gates[1] * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            state = state - candidate
            state *= gates[0]
            state += candidate
            yield state, gates, candidate, hidden_proj[2]

    def _probabilities(self, states: np.ndarray, windows: np.ndarray) -> np.ndarray:
        logits = self.readout @ states.mT
        logits = logits[:, 0] + logits[::-1, 1] + self.bias
        probs = np.exp(logits - logits.max(axis=1, keepdims=True))
        probs *= (windows.T != PAD)[:, None] / probs.sum(axis=1, keepdims=True)
        return probs


def train_gru(
    windows: np.ndarray,
    labels: np.ndarray,
    units: int,
    steps: int,
    batch_size: int = 64,
    learning_rate: float = 0.03,
    seed: int = 0,
) -> ByteGru:
    """Train a GRU on windows with zero-based labels, using Adam with linear learning rate decay."""
    rng = np.random.default_rng(seed)
    model = ByteGru.initial(labels.max() + 1, units, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(windows), size=batch_size)
        _, gradients = model.gradients(windows[batch_indices], labels[batch_indices])
        grad_norm = float(
            np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
        )
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, m, v in zip(
            model, gradients, first_moments, second_moments
        ):
            gradient /= max(grad_norm, 1.0)
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
    return model


def _embedding_indices(windows: np.ndarray) -> np.ndarray:
    """Return embedding row indices of shape (time steps, directions, windows)."""
    forward = np.ascontiguousarray(windows.T).astype(np.intp)
    return np.stack([forward, forward[::-1] + _VOCAB_SIZE], axis=1)
