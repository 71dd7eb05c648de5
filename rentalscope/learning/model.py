"""A trained network with its input layout, and the UDF that applies it to a feature column."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from rentalscope.domain import CLASS_COUNTS, LABELS
from rentalscope.errors import InvalidModelError
from rentalscope.learning.network import HiddenLayer, Predictor, Topology
from rentalscope.operators.encoding import InputSlot

# Models are serialised to every scoring task, so they are processed in groups of this size.
MODELS_PER_GROUP = 25


def build_topology(
    num_inputs: int, hidden_layers: Sequence[int], tasks: Sequence[str] = LABELS
) -> Topology:
    """Build the topology of a network that predicts the labels in ``tasks``."""
    return Topology(
        (num_inputs, *hidden_layers), tuple(CLASS_COUNTS[task] for task in tasks)
    )


def to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix. Null entries become NaN."""
    return list_array.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


@dataclass(frozen=True, eq=False)
class Model:
    """A model ready for scoring. ``inputs`` holds the input order, scalers and vocabularies."""

    number: int
    name: str
    inputs: tuple[InputSlot, ...]
    topology: Topology
    weights: np.ndarray
    tasks: tuple[str, ...] = LABELS

    def probabilities(self, features: Column) -> Column:
        """Return a column of double-precision class probabilities, one array per task, in order."""
        topology = self.topology
        weights = self.weights
        width = len(self.inputs)
        class_counts = topology.classes
        task_indices = np.repeat(range(len(class_counts)), class_counts)
        class_indices = np.concatenate([np.arange(count) for count in class_counts])

        def to_offsets(lengths: np.ndarray) -> np.ndarray:
            return np.append(0, np.cumsum(lengths)).astype(np.int32)

        @F.arrow_udf("array<array<double>>")
        def predict(vectors: pa.Array) -> pa.Array:
            grid = Predictor(topology, weights).probabilities(to_matrix(vectors, width))
            flat_probs = grid[class_indices, task_indices].T.ravel()
            task_probs = pa.ListArray.from_arrays(
                to_offsets(np.tile(class_counts, len(vectors))), flat_probs
            )
            return pa.ListArray.from_arrays(
                to_offsets(np.full(len(vectors), len(class_counts))), task_probs
            )

        return predict(features)

    def to_record(self) -> dict:
        """Serialise the model to a row of the saved models table."""
        layers, heads = self.topology.views(self.weights)
        split_indices = np.cumsum(self.topology.head_units)[:-1]
        kernels = np.split(heads.kernel, split_indices, axis=1)
        biases = np.split(heads.bias, split_indices)
        return {
            "model_no": self.number,
            "model_name": self.name,
            "inputs": [slot._asdict() for slot in self.inputs],
            "layers": [
                {k: v.tolist() for k, v in layer._asdict().items()} for layer in layers
            ],
            "heads": [
                {"task": task, "kernel": kernel.tolist(), "bias": bias.tolist()}
                for task, kernel, bias in zip(self.tasks, kernels, biases, strict=True)
            ],
        }

    @classmethod
    def from_record(cls, record: dict) -> "Model":
        """Deserialise a row of the saved models table, rejecting missing or inconsistent fields."""
        try:
            return cls._assemble(record)
        except (KeyError, TypeError, ValueError) as error:
            raise InvalidModelError(
                f"Model {record.get('model_no')} is incomplete or inconsistent: {error!r}"
            ) from error

    @classmethod
    def _assemble(cls, record: dict) -> "Model":
        inputs = tuple(
            InputSlot(slot["feature"], float(slot["center"]), float(slot["spread"]))
            for slot in record["inputs"]
        )
        heads_by_task = {head["task"]: head for head in record["heads"]}
        arrays = [
            np.float32(layer[field])
            for layer in record["layers"]
            for field in HiddenLayer._fields
        ]
        for field in ("kernel", "bias"):
            arrays.append(
                np.hstack([np.float32(heads_by_task[task][field]) for task in LABELS])
            )

        topology = build_topology(
            len(inputs), [len(layer["bias"]) for layer in record["layers"]]
        )
        weights = np.concatenate([array.ravel() for array in arrays])
        if [array.shape for array in arrays] != topology.shapes:
            raise ValueError(
                "the shapes of inputs, layers and heads do not fit together"
            )
        if not np.isfinite(weights).all() or not all(
            slot.spread > 0 for slot in inputs
        ):
            raise ValueError("a weight is not finite or a spread is not positive")
        return cls(record["model_no"], record["model_name"], inputs, topology, weights)
