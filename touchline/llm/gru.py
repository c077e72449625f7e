"""A bidirectional gated recurrent network with attention pooling, and its gradients, in NumPy.

Arrays are laid out as (step, direction, feature, window), so that one step of all windows is a few matrix operations.
"""

from dataclasses import dataclass

import numpy as np

from touchline.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    sums,
)
from touchline.llm.training import Parameters, sigmoid


def init_parameters(
    inputs: int, hidden: int, random: np.random.Generator
) -> Parameters:
    """Random weights for both directions. The gates are stacked as reset, update and candidate."""
    shapes = {
        "input": (2, 3 * hidden, inputs),
        "recurrent": (2, 3 * hidden, hidden),
        "heads": (2, 2 * hidden),
    }
    weights = {
        name: random.normal(0, 0.5 * shape[-1] ** -0.5, shape)
        for name, shape in shapes.items()
    }
    biases = {"gate_bias": np.zeros((2, 3 * hidden, 1)), "bias": np.zeros(1)}
    return {
        name: values.astype(np.float32) for name, values in (weights | biases).items()
    }


def _stack_bidirectional(steps: np.ndarray) -> np.ndarray:
    return np.stack([steps, steps[::-1]], axis=1)


class ForwardPass:
    """One pass over windows of inputs (step, feature, window), of which ``present`` (step, window) marks the real ones.

    For each step, ``relevance`` is the attention logit and ``verdicts`` the output layer applied to its state. That
    layer is linear, so pooling the verdicts equals applying it to the pooled states.
    """

    def __init__(
        self,
        parameters: Parameters,
        inputs: np.ndarray,
        present: np.ndarray,
        *,
        learning: bool = False
    ):
        self._parameters, self._trace = parameters, []
        self._inputs = _stack_bidirectional(inputs)
        self._present = _stack_bidirectional(present[:, None].astype(inputs.dtype))
        hidden = parameters["recurrent"].shape[-1]
        states = np.zeros((len(inputs) + 1, 2, hidden, inputs.shape[-1]), inputs.dtype)
        for step, (before, after) in enumerate(zip(states, states[1:])):
            driven = parameters["input"] @ self._inputs[step] + parameters["gate_bias"]
            recalled = parameters["recurrent"] @ before
            gates = sigmoid(driven[:, : 2 * hidden] + recalled[:, : 2 * hidden])
            reset = gates[:, :hidden]
            update = gates[:, hidden:]
            recalled = recalled[:, 2 * hidden :]
            candidate = np.tanh(driven[:, 2 * hidden :] + reset * recalled)
            np.add(
                before, update * self._present[step] * (candidate - before), out=after
            )
            if learning:
                self._trace.append((before, reset, update, recalled, candidate))
        self._states = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
        relevance, self.verdicts = (parameters["heads"] @ self._states).swapaxes(0, 1)
        self.relevance = np.where(present, relevance, -np.inf)

    def gradients(
        self, of_relevance: np.ndarray, of_verdicts: np.ndarray
    ) -> tuple[Parameters, np.ndarray]:
        """Propagate back through time, to the weights and to the inputs."""
        parameters = self._parameters
        hidden = self._parameters["recurrent"].shape[-1]
        of_heads = np.stack([of_relevance, of_verdicts], axis=1).astype(
            self._states.dtype
        )
        of_states = parameters["heads"].T @ of_heads
        of_states = np.stack([of_states[:, :hidden], of_states[::-1, hidden:]], axis=1)
        gradients = {
            name: np.zeros_like(parameters[name])
            for name in ("input", "recurrent", "gate_bias")
        }
        gradients["heads"] = (of_heads @ self._states.mT).sum(axis=0)
        of_inputs = np.empty_like(self._inputs)
        of_state = np.zeros_like(of_states[0])
        for step, (before, reset, update, recalled, candidate) in reversed(
            list(enumerate(self._trace))
        ):
            of_state += of_states[step]
            of_change = of_state * update * self._present[step]
            of_candidate = of_change * (1 - candidate**2)
            of_gates = of_candidate * recalled * reset * (1 - reset), of_change * (
                candidate - before
            ) * (1 - update)
            of_driven = np.concatenate([*of_gates, of_candidate], axis=1)
            of_recalled = np.concatenate([*of_gates, of_candidate * reset], axis=1)
            gradients["input"] += of_driven @ self._inputs[step].mT
            gradients["recurrent"] += of_recalled @ before.mT
            gradients["gate_bias"] += of_driven.sum(axis=-1, keepdims=True)
            of_inputs[step] = parameters["input"].mT @ of_driven
            of_state += parameters["recurrent"].mT @ of_recalled - of_change
        return gradients, of_inputs[:, 0] + of_inputs[::-1, 1]


@dataclass(frozen=True)
class Pooled:
    """Attention-weighted means of verdicts, with the logarithm of the attention that each stands for."""

    relevance: np.ndarray
    verdicts: np.ndarray

    @classmethod
    def per_window(cls, reading: ForwardPass) -> "Pooled":
        """Pool the steps of each window."""
        peak = reading.relevance.max(axis=0)
        attention = np.exp(reading.relevance - peak)
        total = attention.sum(axis=0)
        return cls(
            peak + np.log(total), (attention * reading.verdicts).sum(axis=0) / total
        )

    def per_run(self, starts: np.ndarray, lengths: np.ndarray) -> "Pooled":
        """Pool runs of one or more windows, with the result that pooling all their steps at once would have."""
        windows = concat_ranges(starts, lengths)
        offsets = lengths_to_offsets(lengths)
        relevance = self.relevance[windows].astype(np.float64)
        total = np.logaddexp.reduceat(relevance, offsets[:-1])
        return Pooled(
            total,
            sums(
                np.exp(relevance - total[offsets_to_segment_ids(offsets)])
                * self.verdicts[windows],
                offsets,
            ),
        )
