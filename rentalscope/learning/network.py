"""The matrix arithmetic that tasks run on their own rows: forward pass and mini-batch Adam.

Hidden layers are dense, ReLU, batch normalisation and dropout, in that order. They feed one head
per task: a sigmoid unit for two classes, a softmax for more. MLlib's perceptron has a single label
and none of these layers.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise, zip_longest
from typing import NamedTuple

import numpy as np

NORMALISATION_EPSILON = 1e-3
NORMALISATION_MOMENTUM = 0.99
ADAM_BETA_1 = 0.9
ADAM_BETA_2 = 0.999
ADAM_EPSILON = 1e-7
PROBABILITY_FLOOR = 1e-7

# Rows per step of a forward pass, few enough for the activations to stay in the CPU cache.
ROWS_PER_STEP = 512

_BATCHES_PER_BLOCK = 16
_NEGLIGIBLE = 1e-30

_CACHE_LINE = 64
# Adam goes over its arrays ten times, so it takes them in pieces that stay in the CPU cache.
_WEIGHTS_PER_PIECE = 2**15


class HiddenLayer(NamedTuple):
    """A hidden layer. ``kernel[i, j]`` weighs input i for unit j."""

    kernel: np.ndarray
    bias: np.ndarray
    gamma: np.ndarray
    beta: np.ndarray
    moving_mean: np.ndarray
    moving_variance: np.ndarray


class DenseLayer(NamedTuple):
    """A plain affine map."""

    kernel: np.ndarray
    bias: np.ndarray


@dataclass(frozen=True)
class Topology:
    """The shape of a network: its input and hidden ``widths``, and the ``classes`` of each task.

    All weights of a network lie in one flat vector, which makes an optimiser step, or the average
    of several networks, a single array operation.
    """

    widths: tuple[int, ...]
    classes: tuple[int, ...]

    @property
    def head_units(self) -> list[int]:
        """The number of output units of each task."""
        return [1 if count == 2 else count for count in self.classes]

    @property
    def shapes(self) -> list[tuple[int, ...]]:
        """The shapes of the arrays in a weight vector, in order."""
        outputs = sum(self.head_units)
        hidden = [
            [(inputs, units), *[(units,)] * 5]
            for inputs, units in pairwise(self.widths)
        ]
        return [*sum(hidden, []), (self.widths[-1], outputs), (outputs,)]

    def views(self, weights: np.ndarray) -> tuple[list[HiddenLayer], DenseLayer]:
        """The hidden layers and the heads, side by side, as writable views of ``weights``.

        Of a stack of weight vectors, each array is a stack of matrices, with vectors as one row.
        """
        shapes = self.shapes
        ends = np.cumsum([math.prod(shape) for shape in shapes])
        if weights.ndim > 1:
            shapes = [(len(weights), -1, shape[-1]) for shape in shapes]
        arrays = [
            part.reshape(s) for part, s in zip(np.split(weights, ends, axis=-1), shapes)
        ]
        layers = [
            HiddenLayer(*arrays[start : start + 6])
            for start in range(0, len(arrays) - 2, 6)
        ]
        return layers, DenseLayer(*arrays[-2:])

    def initial_weights(self, random: np.random.Generator) -> np.ndarray:
        """He-uniform hidden kernels, Glorot-uniform heads and neutral normalisation."""
        weights = np.zeros(sum(map(math.prod, self.shapes)), np.float32)
        layers, heads = self.views(weights)
        for layer in layers:
            limit = math.sqrt(6 / len(layer.kernel))
            layer.kernel[:] = random.uniform(-limit, limit, layer.kernel.shape)
            layer.gamma[:] = layer.moving_variance[:] = 1
        limits = np.sqrt(
            6 / (self.widths[-1] + np.repeat(self.head_units, self.head_units))
        )
        heads.kernel[:] = random.uniform(-limits, limits, heads.kernel.shape)
        return weights

    def class_grid(self, dtype: np.dtype) -> DenseLayer:
        """The map from output units to a grid of class by task, on which all heads are softmaxes.

        A sigmoid is a softmax whose class 0 has logit 0. Classes that a task lacks get no weight.
        """
        tasks = len(self.classes)
        kernel = np.zeros((sum(self.head_units), max(self.classes), tasks), dtype)
        bias = np.zeros(kernel.shape[1:], dtype)
        unit = 0
        for task, (count, units) in enumerate(zip(self.classes, self.head_units)):
            kernel[unit : unit + units, count - units : count, task] = np.eye(units)
            bias[count:, task] = -np.inf
            unit += units
        return DenseLayer(kernel.reshape(unit, -1), bias.ravel())

    def softmax(self, grid_logits: np.ndarray) -> np.ndarray:
        """Probabilities by class, task and row, from logits by grid cell and row."""
        logits = grid_logits.reshape(
            max(self.classes), len(self.classes), grid_logits.shape[1]
        )
        scores = np.exp(logits - logits.max(axis=0))
        return scores / scores.sum(axis=0)

    def predicted(self, probabilities: np.ndarray) -> np.ndarray:
        """The class by task and row: 1 from one half for two classes, else the first maximum."""
        # Whole classes are compared, because argmax would start a loop for every row and task.
        is_lower = probabilities[:-1] < probabilities.max(axis=0)
        classes = sum(accumulate(is_lower, np.logical_and))
        for task in np.flatnonzero(np.equal(self.classes, 2)):
            classes[task] = probabilities[1, task] >= 0.5
        return classes


def cross_entropy(probabilities: np.ndarray, actual: np.ndarray) -> np.ndarray:
    """The loss by task and row. Probabilities are kept off 0 and 1, so that it is finite."""
    cells = actual.T.astype(np.intp, order="C")
    cells *= actual.size
    cells += np.arange(actual.size).reshape(actual.shape).T
    losses = probabilities.take(cells).astype(np.float64)
    losses.clip(PROBABILITY_FLOOR, 1 - PROBABILITY_FLOOR, out=losses)
    return np.negative(np.log(losses, out=losses), out=losses).T


class Predictor:
    """A network prepared for scoring, without dropout and with its moving statistics.

    As ReLU(x + bias) is max(x, -bias) + bias, a layer's bias and normalisation both fold into the
    next layer. One matrix product and one maximum per layer remain.
    """

    def __init__(
        self, topology: Topology, weights: np.ndarray, dtype: type = np.float64
    ) -> None:
        layers, heads = topology.views(weights.astype(np.float64))
        scale = np.ones(topology.widths[0])
        shift = np.zeros(topology.widths[0])
        self.topology = topology
        self.kernels = []
        self.floors = []
        for layer in layers:
            bias = layer.bias + shift @ layer.kernel
            self.kernels.append((scale[:, None] * layer.kernel).astype(dtype))
            self.floors.append(np.tile(-bias.astype(dtype), (ROWS_PER_STEP, 1)))
            scale = layer.gamma / np.sqrt(layer.moving_variance + NORMALISATION_EPSILON)
            shift = layer.beta + (bias - layer.moving_mean) * scale
        grid = topology.class_grid(np.float64)
        self.kernels.append((scale[:, None] * heads.kernel @ grid.kernel).astype(dtype))
        offsets = (heads.bias + shift @ heads.kernel) @ grid.kernel + grid.bias
        self.offsets = offsets.astype(dtype)[:, None]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Class probabilities by class, task and row, for features by row and input."""
        steps = np.split(features, range(ROWS_PER_STEP, len(features), ROWS_PER_STEP))
        with np.errstate(all="ignore"):
            return np.dstack([self.finish(rows @ self.kernels[0]) for rows in steps])

    def finish(self, sums: np.ndarray) -> np.ndarray:
        """As ``probabilities``, from one step's product with the first kernel, which is lost."""
        for floor, kernel in zip(self.floors, self.kernels[1:]):
            sums = np.maximum(sums, floor[: len(sums)], out=sums) @ kernel
        logits = np.ascontiguousarray(sums.T)
        if not np.isfinite(logits).all():
            logits = np.nan_to_num(logits)
        return self.topology.softmax(logits + self.offsets)


def aligned_zeros(shape: Sequence[int], dtype: np.dtype) -> np.ndarray:
    """Zeros that start on a cache line. Elsewhere, every wide vector load would straddle two."""
    size = math.prod(shape) * np.dtype(dtype).itemsize
    memory = np.zeros(size + _CACHE_LINE, np.uint8)
    return np.ndarray(shape, dtype, memory, -memory.ctypes.data % _CACHE_LINE)


class _LayerCache(NamedTuple):
    """A hidden layer's arrays by copy, row and unit. The backward pass writes over them."""

    is_active: np.ndarray
    centred: np.ndarray
    factors: np.ndarray
    output: np.ndarray
    # NumPy takes the maximum with an array several times faster than with a number.
    zeros: np.ndarray


class AdamTrainer:
    """Mini-batch Adam on the sum of the tasks' mean cross-entropies.

    ``state`` has three rows, the weights and Adam's two moments, and is updated in place. Batches
    are so small that allocations and calls cost more than arithmetic, so all steps reuse the same
    arrays. For the same reason each row may be a stack of vectors: independent copies of the
    network that take their steps in the same calls, each on its own batch.
    """

    def __init__(
        self, topology: Topology, state: np.ndarray, steps: int, dropout: float
    ) -> None:
        self.topology = topology
        self.state = state
        self.steps = steps
        self.dropout = dropout
        stack = state if state.ndim > 2 else state[:, None]
        gradients = aligned_zeros(stack.shape[1:], state.dtype)
        self.gradient = gradients.reshape(state.shape[1:])
        self._copies = len(gradients)
        self._layers, self._heads = topology.views(stack[0])
        self._layer_slopes, self._head_slopes = topology.views(gradients)
        self._pieces = _pieces(*stack, gradients)
        self._traces: dict[int, list[_LayerCache]] = {}
        self._grid = topology.class_grid(state.dtype)
        self._unit_cells = np.divmod(
            self._grid.kernel.argmax(axis=1), len(topology.classes)
        )

    def run(
        self,
        features: np.ndarray,
        targets: np.ndarray,
        batch_size: int,
        learning_rate: float,
        random: np.random.Generator,
    ) -> None:
        """Learn from every row once, in random order."""
        room = self._empty_block(batch_size * _BATCHES_PER_BLOCK)
        for block in self._blocks(features, targets, random, room):
            self._learn(block, batch_size, learning_rate)
            self._flush()

    def run_each(
        self, shards: Sequence[tuple], batch_size: int, learning_rate: float
    ) -> list[int]:
        """``run`` each copy of a stack on its own features, targets and generator.

        The copies keep in step while all have a full batch, and finish one by one. Each ends with
        the very bits that it would have alone. Returns the step count of each.
        """
        copies = [
            AdamTrainer(self.topology, state, self.steps, self.dropout)
            for state in self.state.swapaxes(0, 1)
        ]
        stacks = self._empty_block(len(copies), batch_size * _BATCHES_PER_BLOCK)
        readers = [
            self._blocks(*shard, room)
            for shard, *room in zip(shards, *stacks, strict=True)
        ]
        for blocks in zip_longest(*readers):
            batches = (
                min(len(block[0]) if block else 0 for block in blocks) // batch_size
            )
            common = batches * batch_size if len(blocks) > 1 else 0
            self._learn(
                [stack[:, :common] for stack in stacks], batch_size, learning_rate
            )
            for copy, block in zip(copies, blocks, strict=True):
                if block:
                    copy.steps += common // batch_size
                    copy._learn(
                        [part[common:] for part in block], batch_size, learning_rate
                    )
                    copy._flush()
        return [copy.steps for copy in copies]

    def _empty_block(self, *shape: int) -> list[np.ndarray]:
        """Room for features and for what ``prepare`` gives."""
        (inputs, *hidden), outputs = self.topology.widths, len(self._grid.kernel)
        numbers = [
            np.empty((*shape, width), self.state.dtype) for width in (inputs, outputs)
        ]
        return numbers + [np.empty((*shape, units), bool) for units in hidden]

    def _blocks(
        self,
        features: np.ndarray,
        targets: np.ndarray,
        random: np.random.Generator,
        room: list,
    ) -> Iterator[list[np.ndarray]]:
        """The prepared rows in random order. Each block replaces the one before in ``room``."""
        order = random.permutation(len(features))
        features = np.ascontiguousarray(features)
        for start in range(0, len(order), len(room[0])):
            rows = order[start : start + len(room[0])]
            inputs, *prepared = [part[: len(rows)] for part in room]
            inputs[:] = features.take(rows, axis=0)
            yield [inputs, *self.prepare(targets.take(rows, axis=0), random, prepared)]

    def _learn(
        self, block: Sequence[np.ndarray], batch_size: int, learning_rate: float
    ) -> None:
        for first in range(0, block[0].shape[-2], batch_size):
            self.differentiate(
                *[part[..., first : first + batch_size, :] for part in block]
            )
            self._descend(learning_rate)

    def _flush(self) -> None:
        """The moments of idle weights decay into subnormal numbers, on which CPUs crawl."""
        for *rows, _, spare in self._pieces:
            for row in rows:
                np.copyto(spare, np.abs(row, out=spare) > _NEGLIGIBLE)
                row *= spare

    def prepare(
        self, targets: np.ndarray, random: np.random.Generator, room: list | None = None
    ) -> list[np.ndarray]:
        """The targets as marks on the output units, then the units that dropout keeps per layer."""
        marks, *kept = room or self._empty_block(len(targets))[1:]
        classes, tasks = self._unit_cells
        marks.T[:] = targets.T[tasks] == classes.astype(targets.dtype)[:, None]
        highest = round((1 - self.dropout) * 2**16) - 1
        for is_kept in kept:
            draws = random.bit_generator.random_raw(is_kept.size // 4 + 1).view(
                np.uint16
            )
            np.less_equal(
                draws[: is_kept.size].reshape(is_kept.shape), highest, out=is_kept
            )
        return [marks, *kept]

    def _traces_for(self, size: int) -> list[_LayerCache]:
        if size not in self._traces:
            shapes = [(self._copies, size, units) for units in self.topology.widths[1:]]
            self._traces[size] = [
                _LayerCache(
                    aligned_zeros(shape, bool),
                    *aligned_zeros((4, *shape), self.state.dtype)
                )
                for shape in shapes
            ]
        return self._traces[size]

    def differentiate(
        self, signal: np.ndarray, truth: np.ndarray, *kept: np.ndarray
    ) -> np.ndarray:
        """Set ``gradient`` for one prepared batch and return the batch's probabilities."""
        size = signal.shape[-2]
        dtype = self.state.dtype.type
        adding = np.ones((1, size), dtype)
        averaging = adding / size
        # Until there are enough batches for the momentum, moving statistics are plain means.
        pull = max(1 - NORMALISATION_MOMENTUM, 1 / (self.steps + 1))
        signal = signal.reshape(self._copies, size, -1)
        passed = []
        for layer, trace, is_kept in zip(self._layers, self._traces_for(size), kept):
            is_active, units, factors, output, zeros = trace
            np.matmul(signal, layer.kernel, out=units)
            units += layer.bias
            np.greater(units, 0, out=is_active)
            np.maximum(units, zeros, out=units)
            mean = averaging @ units
            units -= mean
            variance = averaging @ np.square(units, out=output)
            for moving, current in (layer.moving_mean, mean), (
                layer.moving_variance,
                variance,
            ):
                moving += pull * (current - moving)
            inverse_sd = 1 / np.sqrt(variance + NORMALISATION_EPSILON)
            gain = layer.gamma * inverse_sd
            np.copyto(factors, is_kept.view(np.uint8))
            factors *= dtype(1 / (1 - self.dropout))
            passed.append((signal, trace, inverse_sd, gain))
            signal = np.multiply(units, gain, out=output)
            signal += layer.beta
            signal *= factors

        slope = signal @ self._heads.kernel
        slope += self._heads.bias
        by_row = slope.reshape(-1, slope.shape[-1])
        logits = self._grid.kernel.T @ by_row.T
        logits += self._grid.bias[:, None]
        probabilities = self.topology.softmax(logits)
        np.matmul(
            probabilities.reshape(logits.shape).T, self._grid.kernel.T, out=by_row
        )
        slope -= truth
        slope /= size

        above = self._heads
        above_slopes = self._head_slopes
        for layer, slopes in zip(reversed(self._layers), reversed(self._layer_slopes)):
            np.matmul(signal.mT, slope, out=above_slopes.kernel)
            np.matmul(adding, slope, out=above_slopes.bias)
            signal, (is_active, centred, factors, output, _), inverse_sd, gain = (
                passed.pop()
            )
            slope = np.matmul(slope, above.kernel.mT, out=output)
            slope *= factors
            np.matmul(adding, slope, out=slopes.beta)
            products = np.multiply(slope, centred, out=factors)
            np.multiply(adding @ products, inverse_sd, out=slopes.gamma)
            centred *= slopes.gamma * inverse_sd / size
            slope -= centred
            slope -= slopes.beta / size
            slope *= gain
            np.copyto(factors, is_active.view(np.uint8))
            slope *= factors
            above, above_slopes = layer, slopes
        np.matmul(signal.mT, slope, out=above_slopes.kernel)
        np.matmul(adding, slope, out=above_slopes.bias)
        return probabilities

    def _descend(self, learning_rate: float) -> None:
        """One Adam step. The moments are kept as decayed sums; the step size makes up for it."""
        self.steps += 1
        first_scale = (1 - ADAM_BETA_1) / (1 - ADAM_BETA_1**self.steps)
        second_scale = math.sqrt((1 - ADAM_BETA_2) / (1 - ADAM_BETA_2**self.steps))
        step_size = learning_rate * first_scale / second_scale
        numbers = ADAM_BETA_1, ADAM_BETA_2, ADAM_EPSILON / second_scale, step_size
        beta_1, beta_2, epsilon, step_size = [
            np.array(n, self.state.dtype) for n in numbers
        ]
        for weights, first, second, gradient, spare in self._pieces:
            first *= beta_1
            first += gradient
            second *= beta_2
            second += np.square(gradient, out=spare)
            np.sqrt(second, out=spare)
            spare += epsilon
            np.divide(first, spare, out=spare)
            spare *= step_size
            weights -= spare


def _pieces(*stacks: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Matching views that together cover equal ``stacks`` of vectors, each beside a spare one."""
    copies, length = stacks[0].shape
    rows = min(max(_WEIGHTS_PER_PIECE // length, 1), copies)
    columns = min(length, _WEIGHTS_PER_PIECE)
    spare = aligned_zeros((rows, columns), stacks[0].dtype)
    return [
        (
            *[stack[row : row + rows, column : column + columns] for stack in stacks],
            spare[: copies - row, : length - column],
        )
        for row in range(0, copies, rows)
        for column in range(0, length, columns)
    ]
