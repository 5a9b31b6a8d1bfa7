"""Cached point blocks for iterative algorithms that repeatedly scan a dataset with a small model.

Duplicate rows are aggregated into one weighted point, and the points are packed into matrices once.
Each pass then runs as a single stage without shuffling the data: tasks reduce their own matrices,
and only model-sized partial results are merged.
"""

from __future__ import annotations

import functools
import math
import pickle
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabwright.functions.draws import uniform_from_ids
from tabwright.functions.vectors import to_matrix
from tabwright.runtime import checkpoint, choose_num_partitions

MERGE_FAN_IN = 64


class PointBlock(NamedTuple):
    """A block of deduplicated points. ``weight`` is each point's source row count and ``id`` its minimum row id."""

    id: np.ndarray
    weight: np.ndarray
    label: np.ndarray
    vector: np.ndarray

    def take(self, indexer) -> PointBlock:
        """Select points by boolean mask, slice or indices."""
        return PointBlock(*[column[indexer] for column in self])


def add(left: Any, right: Any) -> Any:
    """Add two numbers or arrays, recursing into lists or tuples with matching structure."""
    return (
        [add(*pair) for pair in zip(left, right)]
        if isinstance(left, (list, tuple))
        else left + right
    )


def lowest(count: int, scores: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """Return the ``count`` lowest scores in ascending order, followed by the corresponding values of each column."""
    indices = (
        np.argpartition(scores, count)[:count]
        if len(scores) > count
        else np.arange(len(scores))
    )
    indices = indices[np.argsort(scores[indices])]
    return [column[indices] for column in (scores, *columns)]


def merge_lowest(count: int, left: list, right: list) -> list[np.ndarray]:
    """Merge two partial results from ``lowest``."""
    return lowest(count, *map(np.concatenate, zip(left, right)))


class PointBlocks:
    """Cached blocks built from a DataFrame with an integer ``id``, a ``vector`` and an optional integer ``label``.

    Use as a context manager to unpersist on exit. Lost partitions are recomputed from the source DataFrame.
    With ``by_label``, each matrix holds only a few consecutive labels.
    """

    def __init__(self, points: DataFrame, by_label: bool = False):
        self.spark = points.sparkSession
        self.points = points
        self.n_rows = points.count()
        self._tasks = choose_num_partitions(self.spark, self.n_rows)
        label = expr(
            "bigint(label) AS label" if "label" in points.columns else "0L AS label"
        )
        deduplicated = points.select("id", label, "vector").groupBy("label", "vector")
        deduplicated = deduplicated.agg(
            expr("bigint(min(id)) AS id"), expr("double(count(*)) AS weight")
        )
        partitioned = deduplicated.repartition(self._tasks, "id")
        partitioned = (
            partitioned.sortWithinPartitions("label", "id") if by_label else partitioned
        )
        self._packed = partitioned.mapInArrow(_pack, "packed binary").persist()

    def __enter__(self) -> PointBlocks:
        return self

    def __exit__(self, *_) -> None:
        self._packed.unpersist()

    def reduce(
        self,
        map_fn: Callable[[PointBlock], Any],
        combine_fn: Callable[[Any, Any], Any] = add,
    ) -> Any:
        """Apply ``map_fn`` to each block and tree-reduce with ``combine_fn`` in one pass. Return None for empty input."""
        partials = self._packed.mapInArrow(
            _make_partition_reducer(
                lambda columns: map_fn(PointBlock(*columns)), combine_fn
            ),
            "packed binary",
        )
        n_partitions = self._tasks
        while n_partitions > MERGE_FAN_IN:
            n_partitions = math.ceil(n_partitions / MERGE_FAN_IN)
            partials = partials.repartition(n_partitions).mapInArrow(
                _make_partition_reducer(lambda value: value, combine_fn),
                "packed binary",
            )
        results = [pickle.loads(row.packed) for row in partials.collect()]
        return functools.reduce(combine_fn, results) if results else None

    def update(self, transform_fn: Callable[[PointBlock], PointBlock]) -> None:
        """Replace each block with the result of ``transform_fn`` in one pass and checkpoint to shared storage."""

        def transform_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for packed in (packed for batch in batches for packed in batch["packed"]):
                updated_block = transform_fn(
                    PointBlock(*pickle.loads(packed.as_buffer()))
                )
                yield pa.record_batch({"packed": [pickle.dumps(list(updated_block))]})

        previous, self._packed = self._packed, checkpoint(
            self._packed.mapInArrow(transform_partition, "packed binary")
        )
        previous.unpersist()

    def sample(
        self, size: int, importance_fn: Callable[[PointBlock], np.ndarray], seed: int
    ) -> tuple[PointBlock, np.ndarray]:
        """Return up to ``size`` points and their inclusion probabilities, which increase with weight times importance.

        Uses priority sampling (Duffield et al., 2007): dividing weight by probability gives unbiased estimates of sums.
        """

        def sample_block(block: PointBlock) -> list[np.ndarray]:
            sampling_weights = block.weight * importance_fn(block)
            return lowest(
                size + 1,
                uniform_from_ids(block.id, seed) / sampling_weights,
                sampling_weights,
                *block,
            )

        priorities, sampling_weights, *columns = self.reduce(
            sample_block, functools.partial(merge_lowest, size + 1)
        )
        inclusion_probs = (
            np.minimum(sampling_weights[:size] * priorities[size], 1)
            if len(sampling_weights) > size
            else np.ones(len(sampling_weights))
        )
        return PointBlock(*columns).take(slice(size)), inclusion_probs

    def coreset(self, size: int, seed: int) -> PointBlock:
        """Build a lightweight coreset: a representative weighted sample that favors outliers (Bachem et al., 2018)."""
        sums, sum_squares = self.reduce(
            lambda block: (block.weight @ block.vector, block.weight @ block.vector**2)
        )
        mean = sums / self.n_rows
        variance = max((sum_squares / self.n_rows - mean**2).sum(), 0) or 1.0
        sampled, inclusion_probs = self.sample(
            size,
            lambda block: 1 + ((block.vector - mean) ** 2).sum(axis=1) / variance,
            seed,
        )
        return sampled._replace(weight=sampled.weight / inclusion_probs)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [batch[name].to_numpy() for name in ("id", "weight", "label")]
        yield pa.record_batch(
            {"packed": [pickle.dumps([*columns, to_matrix(batch["vector"])])]}
        )


def _make_partition_reducer(map_fn: Callable, combine_fn: Callable) -> Callable:
    """Build a ``mapInArrow`` function that reduces a partition's pickled values to a single result."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            map_fn(pickle.loads(packed.as_buffer()))
            for batch in batches
            for packed in batch["packed"]
        )
        first = next(results, None)
        if first is not None:
            yield pa.record_batch(
                {"packed": [pickle.dumps(functools.reduce(combine_fn, results, first))]}
            )

    return reduce_partition
