"""A gated recurrent network that predicts the next unit of a text, as one task runs it.

Units are small integers, and every text closes with ``END``. The output is factored: one softmax
picks a class of consecutive units, and a second one picks the unit within that class.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import prod
from typing import NamedTuple

import numpy as np

from tickbars.llm.batches import lengths_to_offsets

END_UNIT = 0
_LANES = 512
_MIN_UPDATES = 100
_ADAM_BETAS = 0.9, 0.99


class Weights(NamedTuple):
    """Views into one flat vector. Gates come in the order update, reset, candidate."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    class_rows: np.ndarray
    class_bias: np.ndarray
    unit_rows: np.ndarray
    unit_bias: np.ndarray


class _ForwardCache(NamedTuple):
    """What the backward pass needs from a window, by step and lane."""

    embedded: np.ndarray
    before: np.ndarray
    recalled: np.ndarray
    gates: np.ndarray
    after: np.ndarray


@dataclass(frozen=True)
class Network:
    """The network's sizes. ``window`` is the number of steps through which gradients flow back."""

    hidden: int = 16
    classes: int = 16
    class_size: int = 16
    window: int = 16

    @property
    def n_units(self) -> int:
        return self.classes * self.class_size

    def initial_weights(self, counts: np.ndarray, seed: int = 0) -> np.ndarray:
        """Weights that predict every unit by its share of the counts, whatever came before."""
        size = sum(map(prod, self._shapes()))
        flat = (
            np.random.default_rng(seed)
            .normal(0, self.hidden**-0.5, size)
            .astype(np.float32)
        )
        weights = self.view(flat)
        by_class = np.maximum(counts, 1e-9).reshape(self.classes, self.class_size, 1)
        weights.class_rows[:] = weights.unit_rows[:] = 0
        weights.class_bias[:] = np.log(by_class.sum(1) / by_class.sum())
        weights.unit_bias[:] = np.log(by_class / by_class.sum(1, keepdims=True))
        return flat

    def view(self, flat: np.ndarray) -> Weights:
        shapes = self._shapes()
        parts = np.split(flat, np.cumsum([prod(shape) for shape in shapes[:-1]]))
        return Weights(*(part.reshape(shape) for part, shape in zip(parts, shapes)))

    def train(self, flat: np.ndarray, units: np.ndarray, rate: float) -> None:
        """Improve the weights in place by one pass of Adam over a stream of texts.

        The stream is folded into lanes that advance together. A lane's state carries on from one
        window to the next, but gradients stop at the window's start.
        """
        lanes = int(np.clip(len(units) // (self.window * _MIN_UPDATES), 1, _LANES))
        steps = -(-len(units) // lanes)
        inputs, targets = (
            np.resize(run, (lanes, steps)).T for run in (np.roll(units, 1), units)
        )
        state = np.zeros((lanes, self.hidden), flat.dtype)
        mean = np.zeros_like(flat)
        square = np.zeros_like(flat)
        fast, slow = _ADAM_BETAS
        for update, start in enumerate(range(0, steps, self.window), 1):
            span = slice(start, start + self.window)
            gradient, state = self.gradient(flat, inputs[span], targets[span], state)
            mean += (1 - fast) * (gradient - mean)
            square += (1 - slow) * (gradient * gradient - square)
            spread = np.sqrt(square / (1 - slow**update)) + 1e-6
            flat -= rate / (1 - fast**update) * mean / spread

    def log_probabilities(self, flat: np.ndarray, units: np.ndarray) -> np.ndarray:
        """The natural log of each unit's probability, given all of its text before it.

        Lanes hold whole texts, and their states carry on from window to window.
        """
        weights = self.view(flat)
        inputs = np.roll(units, 1)
        text_starts = np.flatnonzero(inputs == END_UNIT)
        starts = text_starts[
            np.unique(text_starts * _LANES // len(units), return_index=True)[1]
        ]
        ends = np.append(starts[1:], len(units))
        state = np.zeros((len(starts), self.hidden), flat.dtype)
        logs = np.empty(len(units), flat.dtype)
        while len(starts):
            steps = min(self.window * _LANES // len(starts), (ends - starts).max())
            places = starts + np.arange(steps)[:, None]
            after = _forward(weights, inputs.take(places, mode="clip"), state).after
            scored = self._output(weights, after, units.take(places, mode="clip"))
            logs[places[places < ends]] = scored[places < ends]
            going = starts + steps < ends
            starts = starts[going] + steps
            ends = ends[going]
            state = after[-1, going]
        return logs

    def gradient(
        self,
        flat: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """The gradient of a window's mean loss, and the state after the window."""
        gradient = np.zeros_like(flat)
        weights = self.view(flat)
        slopes = self.view(gradient)
        trace = _forward(weights, inputs, state)
        states = trace.after.reshape(-1, self.hidden)
        classes, members = np.divmod(targets.ravel(), self.class_size)

        def back(rows, bias, some_states, chosen):
            errors = _softmax(rows, bias, some_states)
            errors[chosen, np.arange(len(chosen))] -= 1
            return errors @ some_states, errors.sum(1, keepdims=True), errors.T @ rows

        slopes.class_rows[:], slopes.class_bias[:], by_class = back(
            weights.class_rows, weights.class_bias, states, classes
        )
        by_unit = np.empty_like(by_class)
        for number, places in _group_by_class(classes):
            slopes.unit_rows[number], slopes.unit_bias[number], by_unit[places] = back(
                weights.unit_rows[number],
                weights.unit_bias[number],
                states.take(places, 0),
                members[places],
            )
        _backward(
            weights,
            slopes,
            inputs,
            trace,
            (by_class + by_unit).reshape(trace.after.shape),
        )
        return gradient / targets.size, trace.after[-1]

    def _output(
        self, weights: Weights, after: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        states = after.reshape(-1, self.hidden)
        classes, members = np.divmod(targets.ravel(), self.class_size)
        of_class = _softmax(weights.class_rows, weights.class_bias, states)
        logs = np.log(of_class[classes, np.arange(len(classes))])
        for number, places in _group_by_class(classes):
            rows = weights.unit_rows[number]
            bias = weights.unit_bias[number]
            of_unit = _softmax(rows, bias, states.take(places, 0))
            logs[places] += np.log(of_unit[members[places], np.arange(len(places))])
        return logs.reshape(targets.shape)

    def _shapes(self) -> list[tuple[int, ...]]:
        hidden = self.hidden
        by_class = (self.classes, self.class_size)
        gates = [(3, hidden, hidden)] * 2
        output = [(self.classes, hidden), (self.classes, 1)]
        return [
            (self.n_units, hidden),
            *gates,
            *output,
            (*by_class, hidden),
            (*by_class, 1),
        ]


def _forward(weights: Weights, inputs: np.ndarray, state: np.ndarray) -> _ForwardCache:
    """Run the lanes through a window. A lane forgets its state where a new text begins."""
    embedded = weights.embedding.take(inputs, 0)
    before, after, recalled = (np.empty_like(embedded) for _ in range(3))
    gates = np.empty((len(inputs), 3, *state.shape), state.dtype)
    begins = inputs == END_UNIT
    for step, gate in enumerate(gates):
        before[step] = state
        before[step, begins[step]] = 0
        np.matmul(embedded[step], weights.from_input, out=gate)
        from_state = before[step] @ weights.from_state
        _sigmoid(np.add(gate[:2], from_state[:2], out=gate[:2]))
        update, reset, candidate = gate
        candidate += np.multiply(reset, from_state[2], out=recalled[step])
        np.tanh(candidate, out=candidate)
        state = np.add(candidate, update * (before[step] - candidate), out=after[step])
    return _ForwardCache(embedded, before, recalled, gates, after)


def _backward(
    weights: Weights,
    slopes: Weights,
    inputs: np.ndarray,
    trace: _ForwardCache,
    by_output: np.ndarray,
) -> None:
    """Carry the output's errors back through a window, adding to the slopes."""
    to_input = weights.from_input.transpose(0, 2, 1).copy()
    to_state = weights.from_state.transpose(0, 2, 1).copy()
    by_gate = np.empty_like(trace.gates[0])
    by_input = np.empty_like(trace.embedded)
    carried = np.zeros_like(by_output[0])
    for step in reversed(range(len(inputs))):
        update, reset, candidate = trace.gates[step]
        error = by_output[step] + carried
        carried = error * update
        error -= carried
        np.multiply(error, trace.after[step] - candidate, out=by_gate[0])
        np.multiply(error, 1 - candidate * candidate, out=by_gate[2])
        np.multiply(by_gate[2] * trace.recalled[step], 1 - reset, out=by_gate[1])
        slopes.from_input[:] += trace.embedded[step].T @ by_gate
        np.add.reduce(by_gate @ to_input, out=by_input[step])
        by_gate[2] *= reset
        slopes.from_state[:] += trace.before[step].T @ by_gate
        carried += np.add.reduce(by_gate @ to_state)
        carried[inputs[step] == END_UNIT] = 0
    hidden = by_input.shape[-1]
    cells = inputs.astype(np.intp)[..., None] * hidden + np.arange(hidden)
    slopes.embedding.flat = np.bincount(
        cells.ravel(), by_input.ravel(), slopes.embedding.size
    )


def _sigmoid(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


def _softmax(rows: np.ndarray, bias: np.ndarray, states: np.ndarray) -> np.ndarray:
    """One column of probabilities per state."""
    values = rows @ states.T
    values += bias
    values -= values.max(0)
    np.exp(values, out=values)
    values *= 1 / values.sum(0)
    return values


def _group_by_class(classes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each class that occurs, with the places at which it does."""
    order = np.argsort(classes, kind="stable")
    sizes = np.bincount(classes)
    offsets = lengths_to_offsets(sizes)
    for number in np.flatnonzero(sizes):
        yield number, order[offsets[number] : offsets[number + 1]]
