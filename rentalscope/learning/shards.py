"""Pack training examples into shards on shared storage, and train or evaluate networks on them.

A shard is a random, bounded group of examples, stored as one row with a matrix per subset, so it
loads into NumPy without any per-value conversion. A wave is the set of shards processed at once.
Every Spark task is a pure function of its shards and pass requests, so it is safe to retry.

A trained state can be larger than the shard it was trained on, so each task pre-aggregates the
states of its shards before emitting them. They are summed by pairwise tree reduction in shard
order, so the total is bit-identical however the shards are assigned to tasks.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalscope.domain import LABELS, RENTAL_ID
from rentalscope.learning.network import (
    AdamTrainer,
    Predictor,
    Topology,
    aligned_zeros,
    cross_entropy,
)
from rentalscope.operators.encoding import FEATURES, TARGETS
from rentalscope.operators.sampling import FIT, SUBSET, TEST, VALIDATION, Split
from rentalscope.runtime import (
    new_scratch_folder,
    session_settings,
    get_shuffle_partitions,
)
from rentalscope.sources import files

_SHARDS_PER_FILE = 64
# Write one row group per shard, so that a reader decodes one shard at a time.
_ROW_GROUP_PER_ROW = {
    "parquet.block.row.count.limit": "1",
    "parquet.enable.dictionary": "false",
}
_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "64g",
    "spark.sql.files.openCostInBytes": "64g",
}
# Stream shards to the worker as they are read, instead of buffering a whole file in one batch.
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "512k"}

# Approximate number of task outputs merged at each node of the aggregation tree.
FAN_IN = 32
# Partial aggregates up to this total size are cheaper to sum on the driver than in another stage.
_COLLECTED_BYTES = 2 * 1024 * 1024

# A task trains on several shards in lockstep. These limits cap the number of shards, their size in
# bytes and the total number of weights in their network replicas.
_STACKED_SHARDS = 16
_STACKED_BYTES = 32 * 1024 * 1024
_STACKED_WEIGHTS = 2**18

_SUBSETS = (FIT, VALIDATION, TEST)
_SHARD_SCHEMA = "shard bigint, fit binary, validation binary, test binary"
_SUMS_SCHEMA = "order_no bigint, part bigint, span bigint, state binary, tallies binary"


class Layout(NamedTuple):
    """How training data is sharded. With the data and the seed, this fully determines the weights.

    Each shard runs its mini-batch steps independently, and then up to ``shards_per_wave`` of them
    are averaged. Smaller shards take too few steps between averages to train well, and larger ones
    diverge from each other. A wave is one Spark job, so raise both for a very large dataset.

    A task holds a whole shard in memory. When large vocabularies make the rows wide, a shard is
    therefore capped at ``fit_values_per_shard`` input values in total. The default keeps it below
    about 50 MB, and takes effect at 800 or more inputs.
    """

    fit_rows_per_shard: int = 10_000
    shards_per_wave: int = 4096
    fit_values_per_shard: int = 8_000_000

    def shard_rows(self, width: int) -> float:
        """Return the maximum fit rows per shard under both limits, for rows of ``width`` inputs."""
        return min(self.fit_rows_per_shard, max(self.fit_values_per_shard / width, 1))

    def divide(self, fit_rows: int, width: int) -> tuple[int, int]:
        """Return the number of waves and the number of shards per wave."""
        num_shards = fit_rows / self.shard_rows(width)
        num_waves = math.ceil(num_shards / self.shards_per_wave)
        return num_waves, max(math.ceil(num_shards / num_waves), 2)


class TrainingSpec(NamedTuple):
    """The initial state and hyperparameters for training a network on each shard."""

    state: np.ndarray
    steps: int
    dropout: float
    batch_size: int
    learning_rate: float
    seed: tuple[int, ...]


class PassRequest(NamedTuple):
    """The work for one network: evaluate the ``measure`` weights, train per ``lesson``, or both."""

    topology: Topology
    tasks: tuple[str, ...]
    measure: np.ndarray | None = None
    lesson: TrainingSpec | None = None


class WaveResult(NamedTuple):
    """The result of a pass request on one wave.

    ``state`` and ``steps`` are averages over the shards, weighted by fit rows. ``tallies`` has the
    row count, summed loss and summed accuracy of each evaluated subset.
    """

    state: np.ndarray | None
    steps: int
    tallies: np.ndarray


class _PartialAggregate(NamedTuple):
    """A request's result summed over ``span`` shards, starting at index ``part`` in their wave.

    ``state`` is the sum of the trained states weighted by fit rows. The first row of ``tallies``
    holds the fit row count and the row-weighted steps, followed by one row per evaluated subset.
    """

    part: int
    span: int
    state: np.ndarray
    tallies: np.ndarray


@dataclass(frozen=True)
class Shards:
    """The packed examples of one split."""

    spark: SparkSession
    folder: str
    width: int
    waves: int
    per_wave: int
    per_file: int

    @classmethod
    def pack(
        cls, examples_df: DataFrame, split: Split, width: int, layout: Layout
    ) -> "Shards":
        """Shuffle the result of ``assemble_features`` into shards, once for all networks.

        Cluster size affects only which shards share a file, which does not change the results.
        """
        spark = examples_df.sparkSession
        num_waves, shards_per_wave = layout.divide(split.sizes.fit, width)
        shard_id = F.pmod(
            F.xxhash64(F.lit("shard"), RENTAL_ID), F.lit(shards_per_wave * num_waves)
        )
        cores = spark.sparkContext.defaultParallelism
        shards_per_file = _shards_per_file(shards_per_wave, cores)
        files_per_wave = math.ceil(shards_per_wave / shards_per_file)
        num_partitions = min(
            files_per_wave * num_waves,
            max(files_per_wave, cores, get_shuffle_partitions(spark)),
        )
        wave = F.floor(F.col("shard") / shards_per_wave)
        file_id = wave * files_per_wave + F.floor(
            F.col("shard") % shards_per_wave / shards_per_file
        )
        values = F.concat(FEATURES, F.col(TARGETS).cast("array<float>"))
        packed_df = (
            examples_df.select(
                shard_id.alias("shard"), RENTAL_ID, split.subset, values.alias("values")
            )
            .withColumn("packer", (file_id % num_partitions).cast("int"))
            .repartitionById(num_partitions, "packer")
            .groupBy("packer", "shard")
            .applyInArrow(_pack_shard, _SHARD_SCHEMA)
            .withColumn("wave", wave)
        )
        folder = new_scratch_folder(spark, "shards")
        packed_df.write.options(**_ROW_GROUP_PER_ROW).partitionBy("wave").parquet(
            folder
        )
        return cls(spark, folder, width, num_waves, shards_per_wave, shards_per_file)

    def run_wave(
        self, wave: int, requests: Sequence[PassRequest], subsets: Sequence[str]
    ) -> list[WaveResult]:
        """Execute all ``requests`` in one Spark job, evaluating on ``subsets``.

        Only the required subsets are read, so test rows cannot leak into training.
        """
        is_training = any(request.lesson for request in requests)
        required_subsets = [
            name
            for name in _SUBSETS
            if name in subsets or (is_training and name == FIT)
        ]
        shards_df = _read_wave(
            self.spark, f"{self.folder}/wave={wave}", *required_subsets
        )
        if shards_df is None:
            return [WaveResult(None, 0, np.zeros((len(subsets), 3))) for _ in requests]
        process_partition = partial(_work, requests, subsets, self.width, self.per_wave)
        aggregates_df = shards_df.mapInArrow(process_partition, _SUMS_SCHEMA)
        state_bytes = sum(
            request.lesson.state.nbytes for request in requests if request.lesson
        )
        if self.per_wave > FAN_IN or self.per_wave * state_bytes > _COLLECTED_BYTES:
            aggregates_df = self._added_up(aggregates_df)
        with session_settings(self.spark, _TASK_PER_FILE | _SMALL_BATCHES):
            collected = aggregates_df.toArrow()
        request_tables = [
            collected.filter(pc.field("order_no") == n) for n in range(len(requests))
        ]
        return [
            _build_wave_result(_sum_aggregates(_tree_reduce(table, self.per_wave)))
            for table in request_tables
        ]

    def _added_up(self, aggregates_df: DataFrame) -> DataFrame:
        """Tree-aggregate to one row per request, so driver memory does not grow with the wave."""
        shards_per_wave = self.per_wave
        branch_span = self.per_file * FAN_IN

        def merge_partial(table: pa.Table) -> pa.Table:
            return _aggregates_to_table(
                table["order_no"][0].as_py(), _tree_reduce(table, shards_per_wave)
            )

        def merge_final(table: pa.Table) -> pa.Table:
            return _aggregates_to_table(
                table["order_no"][0].as_py(),
                [_sum_aggregates(_tree_reduce(table, shards_per_wave))],
            )

        while branch_span < shards_per_wave:
            branches_df = aggregates_df.withColumn(
                "branch", F.floor(F.col("part") / branch_span)
            )
            aggregates_df = branches_df.groupBy("branch", "order_no").applyInArrow(
                merge_partial, _SUMS_SCHEMA
            )
            branch_span *= FAN_IN
        return aggregates_df.groupBy("order_no").applyInArrow(merge_final, _SUMS_SCHEMA)


def _shards_per_file(shards_per_wave: int, cores: int) -> int:
    """Split a wave evenly, rounding up to three significant bits to suit pairwise reduction."""
    num_tasks = cores * math.ceil(shards_per_wave / (cores * _SHARDS_PER_FILE))
    shards_per_task = math.ceil(shards_per_wave / num_tasks)
    alignment = 2 ** max(shards_per_task.bit_length() - 3, 0)
    return math.ceil(shards_per_task / alignment) * alignment


@lru_cache(maxsize=8)
def _read_wave(spark: SparkSession, path: str, *subsets: str) -> DataFrame | None:
    """Read a wave, or return None if it is empty. Shards are immutable, so epochs share a plan."""
    if not files.exists(spark, path):
        return None
    return spark.read.schema(_SHARD_SCHEMA).parquet(path).select("shard", *subsets)


def _pack_shard(examples: pa.Table) -> pa.Table:
    values = (
        examples["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(examples), -1)
    )
    sorted_indices = pc.sort_indices(examples[RENTAL_ID])
    subsets = examples[SUBSET].take(sorted_indices)

    def pack_subset(subset: str) -> bytes:
        return _pack_rows(
            values[sorted_indices.filter(pc.equal(subsets, subset)).to_numpy()]
        )

    return pa.table(
        {"shard": examples["shard"][:1], **{s: [pack_subset(s)] for s in _SUBSETS}}
    )


def _pack_rows(values: np.ndarray) -> bytes:
    """Serialise rows as the count of leading float columns, those columns, and the rest as int8.

    Indicators and targets make up most of a row, and every epoch reads them again.
    """
    with np.errstate(invalid="ignore"):
        int8_values = values.astype(np.int8)
    num_floats = np.int32(len(np.trim_zeros((int8_values != values).any(axis=0), "b")))
    return b"".join(
        part.tobytes()
        for part in (num_floats, values[:, :num_floats], int8_values[:, num_floats:])
    )


def _unpack_rows(
    packed: bytes | pa.Buffer, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise packed rows with ``width`` inputs into features and targets."""
    num_floats = int(np.frombuffer(packed, np.int32, 1)[0])
    num_ints = width + len(LABELS) - num_floats
    num_rows = (len(packed) - 4) // (4 * num_floats + num_ints)
    int8_values = np.ndarray(
        (num_rows, num_ints), np.int8, packed, 4 + 4 * num_floats * num_rows
    )
    feature_blocks = (
        np.ndarray((num_rows, num_floats), np.float32, packed, 4),
        int8_values[:, : -len(LABELS)],
    )
    return (
        np.hstack(feature_blocks, dtype=np.float32),
        int8_values[:, -len(LABELS) :].copy(),
    )


def _work(
    requests: Sequence[PassRequest],
    subsets: Sequence[str],
    width: int,
    shards_per_wave: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each request's partial aggregates over all shards of one partition."""
    aggregates_by_request = [[] for _ in requests]
    for shards in _iter_shard_groups(batches, width):
        for request, aggregates in zip(requests, aggregates_by_request, strict=True):
            for result in _execute_request(request, shards, subsets):
                _append_and_merge(
                    aggregates,
                    result._replace(part=result.part % shards_per_wave),
                    shards_per_wave,
                )
    for request_index, aggregates in enumerate(aggregates_by_request):
        if aggregates:
            yield from _aggregates_to_table(request_index, aggregates).to_batches()


def _iter_shard_groups(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[list[dict]]:
    """Yield size-bounded groups of shards, unpacking each shard once for all requests."""
    shards, group_bytes = [], 0
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        unpacked = {
            s: _unpack_rows(row[s][0].as_buffer(), width) for s in row.column_names[1:]
        }
        shards.append({"shard": row["shard"][0].as_py(), **unpacked})
        group_bytes += sum(
            array.nbytes for arrays in unpacked.values() for array in arrays
        )
        if len(shards) == _STACKED_SHARDS or group_bytes >= _STACKED_BYTES:
            yield shards
            shards, group_bytes = [], 0
    if shards:
        yield shards


def _execute_request(
    order: PassRequest, shards: Sequence[dict], subsets: Sequence[str]
) -> Iterator[_PartialAggregate]:
    """Execute the request ``order`` and yield one partial aggregate per shard."""
    topology, tasks, eval_weights, spec = order
    predictor = (
        None if eval_weights is None else Predictor(topology, eval_weights, np.float32)
    )

    def get_examples(shard: dict, subset: str) -> tuple[np.ndarray, np.ndarray]:
        features, targets = shard[subset]
        return features, (
            targets if tasks == LABELS else targets[:, [*map(LABELS.index, tasks)]]
        )

    max_replicas = max(_STACKED_WEIGHTS // spec.state.shape[1], 1) if spec else 1
    for group in batched(shards, max_replicas):
        states = np.empty((3, len(group), 0), np.float32)
        metrics = np.zeros((len(group), len(subsets) + 1, 3))
        if predictor:
            metrics[:, 1:] = [
                [_compute_metrics(predictor, *get_examples(s, n)) for n in subsets]
                for s in group
            ]
        if spec:
            rngs = [
                np.random.default_rng([*spec.seed, shard["shard"]]) for shard in group
            ]
            examples = [
                (*get_examples(shard, FIT), rng) for shard, rng in zip(group, rngs)
            ]
            states = aligned_zeros(
                (3, len(group), spec.state.shape[1]), spec.state.dtype
            )
            states[:] = spec.state[:, None]
            trainer = AdamTrainer(topology, states, spec.steps, spec.dropout)
            steps = trainer.run_each(examples, spec.batch_size, spec.learning_rate)
            row_counts = np.array([len(features) for features, _, _ in examples])
            states *= np.float32(row_counts)[:, None]
            metrics[:, 0, 0], metrics[:, 0, 1] = row_counts, row_counts * steps
        for i, shard in enumerate(group):
            yield _PartialAggregate(
                shard["shard"], 1, states[:, i].flatten(), metrics[i]
            )


def _compute_metrics(
    predictor: Predictor, features: np.ndarray, targets: np.ndarray
) -> tuple:
    probabilities = predictor.probabilities(features)
    actual = np.ascontiguousarray(targets.T)
    loss = cross_entropy(probabilities, actual).sum()
    num_correct = np.count_nonzero(
        predictor.topology.predicted(probabilities) == actual
    )
    return len(features), loss, num_correct / targets.shape[1]


def _append_and_merge(
    aggregates: list[_PartialAggregate],
    current: _PartialAggregate,
    shards_per_wave: int,
) -> None:
    """Append ``current``, merging it with the last aggregate for as long as they are tree siblings.

    If the wave fits in one tree node, its shards are left for ``_sum_aggregates`` to add in order.
    """
    while aggregates and shards_per_wave > FAN_IN:
        start, span, state, metrics = aggregates[-1]
        if start % (2 * span) or (current.part, current.span) != (start + span, span):
            break
        aggregates.pop()
        current = _PartialAggregate(
            start, 2 * span, state + current.state, metrics + current.tallies
        )
    aggregates.append(current)


def _tree_reduce(table: pa.Table, shards_per_wave: int) -> list[_PartialAggregate]:
    """Return one request's partial aggregates in shard order, with all sibling pairs merged."""
    aggregates = []
    for row in sorted(table.to_pylist(), key=lambda row: row["part"]):
        arrays = np.frombuffer(row["state"], np.float32), np.frombuffer(row["tallies"])
        _append_and_merge(
            aggregates,
            _PartialAggregate(row["part"], row["span"], *arrays),
            shards_per_wave,
        )
    return aggregates


def _sum_aggregates(aggregates: Sequence[_PartialAggregate]) -> _PartialAggregate:
    starts, *addends = zip(*aggregates)
    return _PartialAggregate(starts[0], *map(sum, addends))


def _aggregates_to_table(
    request_index: int, aggregates: Iterable[_PartialAggregate]
) -> pa.Table:
    rows = [
        (request_index, agg.part, agg.span, agg.state.tobytes(), agg.tallies.tobytes())
        for agg in aggregates
    ]
    return pa.table(
        list(map(list, zip(*rows))), names=["order_no", *_PartialAggregate._fields]
    )


def _build_wave_result(total: _PartialAggregate) -> WaveResult:
    (fit_rows, weighted_steps, _), *metrics = total.tallies.reshape(-1, 3)
    if not fit_rows:
        return WaveResult(None, 0, np.array(metrics))
    return WaveResult(
        total.state.reshape(3, -1) / int(fit_rows),
        round(weighted_steps / fit_rows),
        np.array(metrics),
    )
