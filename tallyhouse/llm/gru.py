"""Bidirectional GRU (Cho et al., 2014) for byte-level sequence labelling.

Texts, or text windows during training, are batched as the columns of a (time, window) array. The forward and backward
directions are stacked on a leading axis and computed together. The gate order is update, reset, candidate.
"""

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import Texts
from tallyhouse.llm.learning import sigmoid, softmax

# This byte never occurs in UTF-8, so it is safe for right-padding short windows.
PADDING = 0xFF
# Approximate number of positions whose hidden states are kept in memory at once.
POSITIONS_PER_BATCH = 1 << 14


class BiGru(NamedTuple):
    inputs: np.ndarray  # (gate, direction * byte, hidden)
    recurrent: np.ndarray  # (gate, direction, hidden, hidden)
    outputs: np.ndarray  # (direction, class, hidden)
    bias: np.ndarray  # (class, 1)

    @classmethod
    def random(
        cls, hidden: int, classes: int, rng: np.random.Generator, dtype=np.float32
    ) -> "BiGru":
        inputs = rng.normal(0, 0.3, (3, 2 * 256, hidden))
        inputs[
            0
        ] += 1  # Bias the update gate so that it initially retains most of the hidden state.
        recurrent = rng.normal(0, 0.5 / hidden**0.5, (3, 2, hidden, hidden))
        outputs = rng.normal(0, 0.5 / hidden**0.5, (2, classes, hidden))
        return cls(
            *(
                weights.astype(dtype)
                for weights in (inputs, recurrent, outputs, np.zeros((classes, 1)))
            )
        )

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Return class probabilities with shape (class, byte). Each direction keeps its state across a whole text.

        Texts are batched in descending order of length and removed from the batch as they finish.
        """
        order = np.argsort(-texts.lengths)
        data = np.append(texts.data, np.uint8(PADDING))
        first_pos = texts.offsets[order]
        last_pos = texts.offsets[order + 1] - 1
        lengths = texts.lengths[order]
        logits = np.repeat(self.bias, len(data), axis=1)
        offset = 0
        state = np.zeros((2, len(order), self.inputs.shape[2]), self.inputs.dtype)
        while n_active := np.count_nonzero(lengths > offset):
            steps = np.arange(
                offset,
                min(
                    offset + 1 + POSITIONS_PER_BATCH // n_active, lengths[n_active // 2]
                ),
            )[:, None]
            positions = np.stack(
                [first_pos[:n_active] + steps, last_pos[:n_active] - steps], axis=1
            )
            positions = np.where(
                (steps < lengths[:n_active])[:, None], positions, len(data) - 1
            )
            states = self._states(
                data[positions] + np.array([[0], [256]]), state[:, :n_active]
            )
            for class_logits, batch_logits in zip(
                logits, np.moveaxis(self.outputs @ states.swapaxes(2, 3), 2, 0)
            ):
                np.add.at(class_logits, positions.ravel(), batch_logits.ravel())
            state, offset = states[-1], offset + len(steps)
        for chunk in np.array_split(
            logits, 1 + len(data) // POSITIONS_PER_BATCH, axis=1
        ):
            chunk[:] = softmax(chunk, axis=0)
        return logits[:, :-1]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, "BiGru"]:
        """Return the mean per-position cross-entropy loss and its gradient, using backpropagation through time."""
        cache = []
        initial_state = np.zeros(
            (2, windows.shape[1], self.inputs.shape[2]), self.inputs.dtype
        )
        states = self._states(_input_indices(windows), initial_state, cache)
        probabilities = self._read_out(states, windows)
        targets = (labels[:, None] == np.arange(len(self.bias))[:, None]) & (
            windows != PADDING
        )[:, None]
        d_logits = (probabilities - targets) / int(targets.sum())
        d_stacked_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_states = d_stacked_logits.swapaxes(2, 3) @ self.outputs

        d_preactivations = np.empty((len(windows), 3, *states.shape[1:]), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_prev_state = 0
        for step in reversed(range(len(windows))):
            prev_state, update, reset, candidate_proj, candidate = cache[step]
            d_state = d_states[step] + d_prev_state
            d_gates = d_preactivations[step]
            d_gates[2] = d_state * (1 - update) * (1 - candidate**2)
            d_gates[1] = d_gates[2] * candidate_proj * reset * (1 - reset)
            d_gates[0] = d_state * (prev_state - candidate) * update * (1 - update)
            d_proj = np.stack([d_gates[0], d_gates[1], d_gates[2] * reset])
            d_recurrent += prev_state.swapaxes(1, 2) @ d_proj
            d_prev_state = d_state * update + (
                d_proj @ self.recurrent.swapaxes(2, 3)
            ).sum(axis=0)

        flat_indices = (
            np.arange(self.inputs.size)
            .reshape(self.inputs.shape)[:, _input_indices(windows)]
            .swapaxes(0, 1)
        )
        d_inputs = np.bincount(
            flat_indices.ravel(), d_preactivations.ravel(), self.inputs.size
        ).reshape(self.inputs.shape)
        gradient = BiGru(
            d_inputs,
            d_recurrent,
            (d_stacked_logits @ states).sum(axis=0),
            d_logits.sum(axis=(0, 2))[:, None],
        )
        return float(-np.log(probabilities[targets] + 1e-30).mean()), gradient

    @np.errstate(over="ignore")
    def _states(
        self, input_rows: np.ndarray, state: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Run from `state` and return all states as (step, direction, window, hidden). `cache` collects activations."""
        states = np.empty((len(input_rows), *state.shape), state.dtype)
        # `exp` is much faster than `tanh`, so apply each gate by dividing by 1 + exp(-x) and compute the candidate as
        # 2 / (1 + exp(-2x)) - 1. The scale factors are folded into the weights, and each step runs in place.
        one, two, factors = (
            np.array(value, state.dtype) for value in (1, 2, [[[-1]], [[-1]], [[-2]]])
        )
        inputs = self.inputs * factors
        recurrent = self.recurrent * factors[:, None]
        buffer, proj = np.empty((2, 3, *state.shape), state.dtype)
        gates, (update, reset, candidate), gate_proj, candidate_proj = (
            buffer[:2],
            buffer,
            proj[:2],
            proj[2],
        )
        for rows, next_state in zip(input_rows, states):
            inputs.take(rows, 1, buffer, "clip")
            np.matmul(state, recurrent, proj)
            gates += gate_proj
            np.exp(gates, gates)
            gates += one
            candidate += np.divide(candidate_proj, reset, next_state)
            np.exp(candidate, candidate)
            candidate += one
            np.divide(two, candidate, candidate)
            candidate -= one
            if cache is not None:
                cache.append(
                    (
                        state,
                        1 / update,
                        1 / reset,
                        candidate_proj / -2,
                        candidate.copy(),
                    )
                )
            state = np.subtract(state, candidate, next_state)
            state /= update
            state += candidate
        return states

    def _read_out(self, states: np.ndarray, windows: np.ndarray) -> np.ndarray:
        logits = self.outputs @ states.swapaxes(2, 3)
        return (
            softmax(logits[:, 0] + logits[::-1, 1] + self.bias, axis=1)
            * (windows != PADDING)[:, None]
        )


def _input_indices(windows: np.ndarray) -> np.ndarray:
    """Return the input embedding index for each time step and direction."""
    return np.stack([windows, windows[::-1].astype(np.intp) + 256], axis=1)
