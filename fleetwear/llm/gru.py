"""A bidirectional gated recurrent unit (GRU) network that predicts class probabilities for every byte of a window.

Inputs are time-major token matrices with one column per window, so each time step processes the whole batch.
"""

from collections.abc import Iterable
from dataclasses import dataclass, fields

import numpy as np

# Padding token. Its update gate is saturated at 1, so it leaves the hidden state unchanged.
PAD = 256

_DIRECTION_SLICES = (slice(None), slice(None, None, -1))


@dataclass(frozen=True)
class ByteGru:
    """GRU parameters: input (`drive`), recurrent and output (`readout`) weights, and the output bias.

    The first axis of each weight tensor is the direction. Gates are ordered update, reset, candidate.
    """

    drive: np.ndarray  # (direction, gate, token, unit)
    recurrent: np.ndarray  # (direction, gate, unit, unit)
    readout: np.ndarray  # (direction, class, unit)
    bias: np.ndarray  # (class, 1)

    @classmethod
    def untrained(
        cls,
        num_classes: int,
        hidden_size: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ) -> "ByteGru":
        """Initialize random weights, with update gate biases giving time scales from a byte or two to a few dozen."""
        input_weights = rng.normal(0, 0.3, (2, 3, PAD + 1, hidden_size))
        input_weights[:, 0] += np.linspace(-1, 3, hidden_size)
        input_weights[:, 0, PAD] = 100
        recurrent_weights = rng.normal(
            0, hidden_size**-0.5, (2, 3, hidden_size, hidden_size)
        )
        output_weights = rng.normal(0, hidden_size**-0.5, (2, num_classes, hidden_size))
        return cls(
            *[
                weights.astype(dtype)
                for weights in (
                    input_weights,
                    recurrent_weights,
                    output_weights,
                    np.zeros((num_classes, 1)),
                )
            ]
        )

    @property
    def weights(self) -> list[np.ndarray]:
        return [getattr(self, field.name) for field in fields(self)]

    def probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return probabilities with shape (class, position, window). Padded positions are all 0."""
        states = [
            self._run(direction, tokens[order])[1:][order]
            for direction, order in enumerate(_DIRECTION_SLICES)
        ]
        return self._classify(states, tokens)

    def gradients(self, tokens: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean per-byte cross-entropy, in `weights` order, given one label per window."""
        caches = [], []
        raw_states = [
            self._run(direction, tokens[order], caches[direction])
            for direction, order in enumerate(_DIRECTION_SLICES)
        ]
        states = [raw[1:][order] for raw, order in zip(raw_states, _DIRECTION_SLICES)]
        mask = tokens != PAD
        grad_logits = self._classify(states, tokens)
        grad_logits -= (np.arange(len(grad_logits))[:, None, None] == labels) & mask
        grad_logits /= max(mask.sum(), 1)
        grad_states = [
            np.tensordot(grad_logits, readout, (0, 0)) for readout in self.readout
        ]
        bptt_grads = [
            self._unroll(
                direction,
                tokens[order],
                raw_states[direction],
                caches[direction],
                grad_states[direction][order],
            )
            for direction, order in enumerate(_DIRECTION_SLICES)
        ]
        grad_readout = np.stack(
            [np.tensordot(grad_logits, state, 2) for state in states]
        )
        return [
            *map(np.stack, zip(*bptt_grads)),
            grad_readout,
            grad_logits.sum(axis=(1, 2))[:, None],
        ]

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> None:
        """Run one Adam step per batch and learning rate, clipping the global gradient norm to 1."""
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in self.weights] for _ in range(2)
        )
        for step, (lr, batch) in enumerate(zip(learning_rates, batches), 1):
            gradients = self.gradients(*batch)
            clip_divisor = max(
                1.0, float(np.sqrt(sum((gradient**2).sum() for gradient in gradients)))
            )
            for weights, gradient, m, v in zip(
                self.weights, gradients, first_moments, second_moments
            ):
                m += 0.1 * (gradient / clip_divisor - m)
                v += 0.01 * ((gradient / clip_divisor) ** 2 - v)
                weights -= (
                    lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
                )

    def _run(
        self, direction: int, tokens: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Run the forward pass in one direction, returning the initial hidden state and the state after each token.

        If `cache` is given, the activations that `_unroll` needs for backpropagation are appended to it.
        """
        states = np.zeros(
            (len(tokens) + 1, tokens.shape[1], self.drive.shape[-1]), self.drive.dtype
        )
        for step, step_tokens in enumerate(tokens):
            gates = self.drive[direction].take(step_tokens, axis=1)
            hidden_proj = states[step] @ self.recurrent[direction]
            # This loop dominates inference time on a corpus, so it uses in-place operations.
            update, reset, candidate = gates
            gates[:2] += hidden_proj[:2]
            _sigmoid_inplace(gates[:2])
            candidate += reset * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            state = np.subtract(states[step], candidate, out=states[step + 1])
            state *= update
            state += candidate
            if cache is not None:
                cache.append((update, reset, candidate, hidden_proj[2]))
        return states

    def _classify(self, states: list[np.ndarray], tokens: np.ndarray) -> np.ndarray:
        forward, backward = (
            readout @ state.transpose(0, 2, 1)
            for readout, state in zip(self.readout, states)
        )
        logits = (forward + backward + self.bias).transpose(1, 0, 2)
        exp_logits = np.exp(logits - logits.max(axis=0))
        return exp_logits * ((tokens != PAD) / exp_logits.sum(axis=0))

    def _unroll(
        self,
        direction: int,
        tokens: np.ndarray,
        states: np.ndarray,
        cache: list,
        grad_states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate the hidden state gradients through time and return the `drive` and `recurrent` gradients."""
        grad_input_proj, grad_hidden_proj = (
            np.empty((3, *grad_states.shape), grad_states.dtype) for _ in range(2)
        )
        recurrent_transposed = self.recurrent[direction].transpose(0, 2, 1)
        grad_from_next = 0
        for step in reversed(range(len(tokens))):
            update, reset, candidate, hidden_proj = cache[step]
            grad_state = grad_states[step] + grad_from_next
            grad_candidate = grad_state * (1 - update) * (1 - candidate * candidate)
            grad_hidden_proj[0, step] = (
                grad_state * (states[step] - candidate) * update * (1 - update)
            )
            grad_hidden_proj[1, step] = (
                grad_candidate * hidden_proj * reset * (1 - reset)
            )
            grad_hidden_proj[2, step] = grad_candidate * reset
            grad_input_proj[2, step] = grad_candidate
            grad_from_next = grad_state * update + (
                grad_hidden_proj[:, step] @ recurrent_transposed
            ).sum(axis=0)
        grad_input_proj[:2] = grad_hidden_proj[:2]
        hidden_size = states.shape[-1]
        flat_indices = (
            tokens.reshape(-1, 1).astype(np.intp) * hidden_size + np.arange(hidden_size)
        ).ravel()
        grad_drive = np.stack(
            [
                np.bincount(flat_indices, grad_gate.ravel(), (PAD + 1) * hidden_size)
                for grad_gate in grad_input_proj
            ]
        )
        return grad_drive.reshape(3, -1, hidden_size), states[:-1].reshape(
            -1, hidden_size
        ).T @ grad_hidden_proj.reshape(3, -1, hidden_size)


def _sigmoid_inplace(values: np.ndarray) -> None:
    """Apply the sigmoid function in place, using the tanh form to avoid overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5
