"""A bidirectional gated recurrent unit (GRU) network (Cho et al., 2014) for per-byte classification."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from lapsewatch.llm.arrays import sizes_to_offsets

# Right-padding token. Its embedding stays zero, so it does not change the reverse direction's initial state.
PADDING = 256

_EMBEDDING_SIZE = 8
_TRAINING_WINDOW = 64
_TRAINING_BATCH = 96
_LEARNING_RATE = 0.03
_ADAM_DECAYS = (0.9, 0.99)


class _StepState(NamedTuple):
    """Activations of both directions at one time step, each with shape (direction, feature, window)."""

    inputs: np.ndarray
    previous: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


class ByteGru(NamedTuple):
    """GRU weights. Gate rows are ordered update, reset, candidate; a leading axis of size 2 is the direction."""

    embedding: np.ndarray
    input_weights: np.ndarray
    state_weights: np.ndarray
    output_weights: np.ndarray

    @classmethod
    def untrained(
        cls, num_classes: int, hidden_size: int, rng: np.random.Generator
    ) -> "ByteGru":
        """Initialize random weights. The first embedding dimension starts at 1 and acts as the gate bias."""

        def init_weights(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

        embedding = init_weights(PADDING + 1, _EMBEDDING_SIZE)
        input_weights = init_weights(2, 3 * hidden_size, _EMBEDDING_SIZE)
        embedding[:, 0], embedding[PADDING] = 1, 0
        # Bias most update gates toward keeping the previous state so gradients flow across many time steps.
        input_weights[:, :hidden_size, 0] = np.linspace(-1, 3, hidden_size)
        return cls(
            embedding,
            input_weights,
            init_weights(2, 3 * hidden_size, hidden_size),
            init_weights(2, num_classes, hidden_size),
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities of shape (position, class, window) for bytes of shape (position, window).

        Unlike training, this stores no activations: each step is one fused matmul and a few passes over cache-sized buffers.
        """
        (seq_len, batch_size), dtype = windows.shape, self.embedding.dtype
        _, num_classes, hidden_size = self.output_weights.shape
        weights = self._fused_weights()
        inputs_and_state = np.zeros(
            (2, _EMBEDDING_SIZE + hidden_size, batch_size), dtype
        )
        inputs, state = np.split(inputs_and_state, [_EMBEDDING_SIZE], axis=1)
        projections = np.empty((2, 4 * hidden_size, batch_size), dtype)
        update, reset, candidate_state_proj, candidate = np.split(
            projections, 4, axis=1
        )
        gates = projections[:, : 2 * hidden_size]
        logits = np.empty((seq_len, 2, num_classes, batch_size), dtype)
        for symbols, step_logits in zip(_stack_bidirectional(windows), logits):
            inputs[:] = self.embedding.take(symbols, axis=0).mT
            np.matmul(weights, inputs_and_state, out=projections)
            np.tanh(gates, out=gates)
            candidate_state_proj *= reset
            candidate += candidate_state_proj
            np.tanh(candidate, out=candidate)
            update *= 0.5
            update += 0.5
            state -= candidate
            state *= update
            state += candidate
            np.matmul(self.output_weights, state, out=step_logits)
        return _bidirectional_softmax(logits)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteGru":
        """Compute gradients of the mean per-byte cross-entropy loss using backpropagation through time."""
        steps = list(self._steps(windows))
        logit_grads = _bidirectional_softmax(
            np.stack([self.output_weights @ step.state for step in steps])
        )
        logit_grads[:, labels, np.arange(len(labels))] -= 1
        valid_mask = windows != PADDING
        logit_grads *= (valid_mask / valid_mask.sum())[:, None, :]
        logit_grads = _stack_bidirectional(logit_grads)

        embedding_grad, input_weights_grad, state_weights_grad, output_weights_grad = (
            map(np.zeros_like, self)
        )
        hidden_size = self.state_weights.shape[-1]
        state_grad, input_grads = 0, []
        for step, logit_grad in zip(reversed(steps), logit_grads[::-1]):
            state_grad = state_grad + self.output_weights.mT @ logit_grad
            update = step.gates[:, :hidden_size]
            reset = step.gates[:, hidden_size:]
            candidate_grad = state_grad * (1 - update) * (1 - step.candidate**2)
            gate_grads = np.hstack(
                [
                    state_grad * (step.previous - step.candidate),
                    candidate_grad * step.recalled,
                ]
            )
            gate_grads *= step.gates * (1 - step.gates)
            input_proj_grad = np.hstack([gate_grads, candidate_grad])
            state_proj_grad = np.hstack([gate_grads, candidate_grad * reset])
            output_weights_grad += logit_grad @ step.state.mT
            input_weights_grad += input_proj_grad @ step.inputs.mT
            state_weights_grad += state_proj_grad @ step.previous.mT
            input_grads.append(self.input_weights.mT @ input_proj_grad)
            state_grad = state_grad * update + self.state_weights.mT @ state_proj_grad

        symbols = _stack_bidirectional(windows)[::-1].ravel()
        for dim, dim_grads in enumerate(np.stack(input_grads).transpose(2, 0, 1, 3)):
            embedding_grad[:PADDING, dim] = np.bincount(
                symbols, dim_grads.ravel(), PADDING
            )[:PADDING]
        return ByteGru(
            embedding_grad, input_weights_grad, state_weights_grad, output_weights_grad
        )

    def _fused_weights(self) -> np.ndarray:
        """Build one matrix projecting input and state to the update, reset, recurrent candidate and candidate terms.

        Gates are ``(1 + tanh(x / 2)) / 2``. The halving of x and the reset gate's scale and offset are folded in.
        """
        gate_rows = 2 * self.state_weights.shape[-1]
        w_gates = (
            np.concatenate([self.input_weights, self.state_weights], axis=2)[
                :, :gate_rows
            ]
            / 2
        )
        w_candidate_input = self.input_weights[:, gate_rows:]
        w_candidate_state = self.state_weights[:, gate_rows:] / 2
        return np.block(
            [
                [w_gates],
                [np.zeros_like(w_candidate_input), w_candidate_state],
                [w_candidate_input, w_candidate_state],
            ]
        )

    def _steps(self, windows: np.ndarray) -> Iterator[_StepState]:
        hidden_size = self.state_weights.shape[-1]
        prev_state = np.zeros((2, hidden_size, windows.shape[1]), self.embedding.dtype)
        for symbols in _stack_bidirectional(windows):
            inputs = self.embedding.take(symbols, axis=0).mT
            input_proj = self.input_weights @ inputs
            state_proj = self.state_weights @ prev_state
            gates = _sigmoid_in_place(
                input_proj[:, : 2 * hidden_size] + state_proj[:, : 2 * hidden_size]
            )
            candidate_state_proj = state_proj[:, 2 * hidden_size :]
            candidate = gates[:, hidden_size:] * candidate_state_proj
            candidate += input_proj[:, 2 * hidden_size :]
            np.tanh(candidate, out=candidate)
            state = prev_state - candidate
            state *= gates[:, :hidden_size]
            state += candidate
            yield _StepState(
                inputs, prev_state, gates, candidate_state_proj, candidate, state
            )
            prev_state = state


def train(
    texts: Sequence[bytes],
    labels: np.ndarray,
    hidden_size: int,
    num_steps: int,
    seed: int = 0,
) -> ByteGru:
    """Train a model with Adam on randomly sampled windows. Texts must be non-empty and labels zero-indexed."""
    rng = np.random.default_rng(seed)
    model = ByteGru.untrained(labels.max() + 1, hidden_size, rng)
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(text) for text in texts])
    offsets = sizes_to_offsets(lengths)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in _ADAM_DECAYS
    )
    beta1, beta2 = _ADAM_DECAYS
    for step in range(1, num_steps + 1):
        batch_indices = rng.integers(len(texts), size=_TRAINING_BATCH)
        starts = offsets[batch_indices] + rng.integers(
            np.maximum(lengths[batch_indices] - _TRAINING_WINDOW, 0) + 1
        )
        grads = model.gradients(
            extract_windows(data, starts, offsets[batch_indices + 1], _TRAINING_WINDOW),
            labels[batch_indices],
        )
        clip_divisor = max(np.sqrt(sum(np.sum(grad**2) for grad in grads)), 1)
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / (num_steps + 1)))
        for weights, grad, m, v in zip(model, grads, first_moments, second_moments):
            m += (1 - beta1) * (grad / clip_divisor - m)
            v += (1 - beta2) * ((grad / clip_divisor) ** 2 - v)
            weights -= (
                learning_rate
                * m
                / (1 - beta1**step)
                / (np.sqrt(v / (1 - beta2**step)) + 1e-8)
            )
    return model


def extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return ``width`` bytes from each start, with shape (position, window), padded from the corresponding end."""
    positions = starts + np.arange(width)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.int64(PADDING)
    )


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


def _sigmoid_in_place(values: np.ndarray) -> np.ndarray:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
    return values


def _bidirectional_softmax(logits: np.ndarray) -> np.ndarray:
    """Sum the logits of both directions at each position and apply softmax over the classes."""
    scores = logits[:, 0] + logits[::-1, 1]
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores
