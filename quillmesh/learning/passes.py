"""Training data for fitting many models at once, sharing each pass over the data.

A grid search fits hundreds of models to nearly the same rows, and each iteration of each fit needs
one aggregation over them. Executors cache the rows as blocks of arrays, and a single Spark job
aggregates for all folds and parameter combinations. Only the model-sized aggregates are collected.
The blocks are stored in an RDD so that they stay cached as NumPy arrays between passes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, chain
from operator import add
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quillmesh.learning.tuning import DRAW_COL, training_set
from quillmesh.session import distribute_package

# Sentinel held-out fold for a model trained on all rows.
NO_FOLD = -1

# Each row is used in hundreds of fits, so even a small task is worth its scheduling overhead.
_ROWS_PER_TASK = 1_000
_MAX_ROWS_PER_TASK = 200_000
_ROWS_PER_BLOCK = 4_000
_ENCODE_BATCH_BLOCKS = 8
_UPDATES_PER_CHECKPOINT = 10

_Sum = TypeVar("_Sum")
_Piece = TypeVar("_Piece")
_Result = TypeVar("_Result")


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in COO format: the ``row``, ``column`` and ``value`` of non-zero entries."""

    shape: tuple[int, int]
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def squared(self) -> SparseRows:
        """Return the element-wise square."""
        return replace(self, value=self.value**2)

    def dot_rows(self, vectors: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with each vector along the last axis."""
        return self._products(vectors, self.column, self.row, self.shape[0])

    def dot_columns(self, vectors: np.ndarray) -> np.ndarray:
        """Return the dot product of each column with each vector along the last axis."""
        return self._products(vectors, self.row, self.column, self.shape[1])

    def _products(
        self,
        vectors: np.ndarray,
        input_idx: np.ndarray,
        output_idx: np.ndarray,
        size: int,
    ) -> np.ndarray:
        flat = vectors.reshape(-1, vectors.shape[-1])
        sums = [
            np.bincount(output_idx, self.value * vector[input_idx], size)
            for vector in flat
        ]
        return np.reshape(sums, (*vectors.shape[:-1], size))


@dataclass(frozen=True)
class Block:
    """A batch of rows: features ``x``, label ``y``, ``fold``, random ``draw`` and fit ``state``."""

    x: np.ndarray | SparseRows
    y: np.ndarray
    fold: np.ndarray
    draw: np.ndarray | None = None
    state: np.ndarray | float = 0.0

    def weights(self, held_out_folds: Sequence[int]) -> np.ndarray:
        """Return sample weights per row and fit: 0 if the row's fold is held out, else 1."""
        return (self.fold[:, None] != np.asarray(held_out_folds)).astype(np.float64)


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _to_dense_blocks(rows: Iterator[Row]) -> Iterator[Block]:
    for batch in batched(rows, _ROWS_PER_BLOCK):
        x, y, fold, draw = map(np.array, zip(*batch))
        yield Block(x, y.astype(np.float64), fold, draw.view(np.uint64))


def _to_sparse_blocks(rows: Iterator[Row]) -> Iterator[Block]:
    for batch in batched(rows, _ROWS_PER_BLOCK):
        vector_sizes, indices, values, y, fold = zip(*batch)
        x = SparseRows(
            shape=(len(batch), vector_sizes[0]),
            row=np.repeat(np.arange(len(batch)), list(map(len, indices))),
            column=np.fromiter(chain.from_iterable(indices), np.int64),
            value=np.fromiter(chain.from_iterable(values), np.float64),
        )
        yield Block(x, np.array(y), np.array(fold))


def _encode_blocks(
    code: Callable[[np.ndarray], np.ndarray], blocks: Iterator[Block]
) -> Iterator[Block]:
    for batch in batched(blocks, _ENCODE_BATCH_BLOCKS):
        parts = [(code(block.x), block.y, block.fold, block.draw) for block in batch]
        yield Block(*map(np.concatenate, zip(*parts)))


class BlockDataset:
    """The ``rows`` of a training set, with aggregations over their cached blocks."""

    def __init__(self, rows: DataFrame, blocks: RDD[Block]) -> None:
        self.rows, self._blocks = rows, blocks
        self._states: list[RDD[Block]] = []

    @property
    def tasks(self) -> int:
        """The number of tasks per pass."""
        return self._blocks.getNumPartitions()

    def total(self, map_fn: Callable[[Block], _Sum]) -> _Sum:
        """Sum the results of ``map_fn`` over all blocks. Requires at least one block."""
        return self._blocks.map(map_fn).treeReduce(add, depth=self._levels())

    def by_group(
        self,
        map_fn: Callable[[Block], Iterable[tuple[int, _Piece]]],
        reduce_fn: Callable[[int, Iterable[_Piece]], _Result],
        num_groups: int,
        groups_per_task: int,
    ) -> dict[int, _Result]:
        """Group the key-value pairs from ``map_fn`` by key and collect ``reduce_fn`` per group."""
        num_tasks = min(
            num_groups,
            _round_up_to_core_multiple(self.rows, num_groups / groups_per_task),
        )
        grouped = self._blocks.flatMap(map_fn).groupByKey(num_tasks, int)
        return grouped.map(lambda group: (group[0], reduce_fn(*group))).collectAsMap()

    def update(self, state_fn: Callable[[Block], np.ndarray]) -> None:
        """Lazily update each block's ``state``. The next pass computes and caches it."""
        self._blocks = self._blocks.map(
            lambda block: replace(block, state=state_fn(block))
        ).cache()
        self._states.append(self._blocks)
        if len(self._states) % _UPDATES_PER_CHECKPOINT == 0:
            self._blocks.checkpoint()
        if len(self._states) > 2:
            self._states[-3].unpersist()

    @contextmanager
    def recoded(
        self, code: Callable[[np.ndarray], np.ndarray]
    ) -> Iterator[BlockDataset]:
        """Yield a copy with larger blocks and the features ``x`` compactly encoded by ``code``.

        A fit can :meth:`update` the copy without affecting concurrent fits.
        """
        blocks = self._blocks.mapPartitions(partial(_encode_blocks, code)).cache()
        encoded = BlockDataset(self.rows, blocks)
        try:
            yield encoded
        finally:
            for cached_rdd in (blocks, *encoded._states[-2:]):
                cached_rdd.unpersist()

    def _levels(self) -> int:
        """Return a ``treeReduce`` depth at which no node merges more than a few dozen results."""
        return 1 + (self.tasks.bit_length() - 1) // 5


def _round_up_to_core_multiple(rows: DataFrame, min_tasks: float) -> int:
    """Round ``min_tasks`` up to a positive multiple of the core count."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return num_cores * max(1, math.ceil(min_tasks / num_cores))


@contextmanager
def shared_passes(rows: DataFrame) -> Iterator[BlockDataset]:
    """Cache ``features`` and optional ``label`` and ``fold`` as dense blocks for many passes."""
    distribute_package(rows.sparkSession)
    optional_cols = [
        name if name in rows.columns else F.lit(0).alias(name)
        for name in ("label", "fold")
    ]
    features_df = rows.select(
        vector_to_array(F.col("features")).alias("x"), *optional_cols
    )
    with training_set(features_df, _ROWS_PER_TASK, keep_draw=True) as train_df:
        # Every task returns model-sized aggregates on every pass, so keep the task count low.
        partitioned_df = train_df.select("x", "label", "fold", DRAW_COL)
        num_tasks = _round_up_to_core_multiple(
            rows, train_df.count() / _MAX_ROWS_PER_TASK
        )
        if partitioned_df.rdd.getNumPartitions() > num_tasks:
            partitioned_df = partitioned_df.repartition(
                num_tasks, DRAW_COL
            ).sortWithinPartitions(DRAW_COL)
        blocks = partitioned_df.rdd.mapPartitions(_to_dense_blocks).cache()
        try:
            yield BlockDataset(train_df, blocks)
        finally:
            blocks.unpersist()


@contextmanager
def sparse_passes(rows: DataFrame, features: str, label: str) -> Iterator[BlockDataset]:
    """Cache the sparse vectors of a :func:`training_set` with folds as blocks for many passes."""
    distribute_package(rows.sparkSession)
    vector_cols = [
        F.unwrap_udt(features)[field] for field in ("size", "indices", "values")
    ]
    blocks = (
        rows.select(*vector_cols, label, "fold")
        .rdd.mapPartitions(_to_sparse_blocks)
        .cache()
    )
    try:
        yield BlockDataset(rows, blocks)
    finally:
        blocks.unpersist()
