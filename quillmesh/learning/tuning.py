"""Parameter grids, grid search results, and training data partitioned for repeated fits."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillmesh.operators.sampling import COPY_NUMBER_COL, number_copies
from quillmesh.session import estimate_partition_count

ParamMap = Mapping[str, float]
ParamGrid = Mapping[str, Sequence[float]]

DRAW_COL = "_draw"


def format_params(params: ParamMap) -> str:
    """Format a param map as a string, such as "depth=2 rounds=20 step=1"."""
    return " ".join(f"{name}={value:g}" for name, value in params.items())


def expand_param_grid(grid: ParamGrid) -> list[ParamMap]:
    """Return every combination of the grid's values. Each is identified by its list index."""
    return [dict(zip(grid, values, strict=True)) for values in product(*grid.values())]


@contextmanager
def training_set(
    rows: DataFrame,
    rows_per_task: int = 10_000,
    folds: int = 0,
    keep_draw: bool = False,
) -> Iterator[DataFrame]:
    """Cache ``rows``, backed by a checkpoint, with the partition count sized to the data.

    Spark ML's random sampling depends on row position. Rows are therefore partitioned and sorted
    by a content hash, so the same rows produce the same model regardless of input order.
    ``keep_draw`` keeps that hash as a column. If ``folds`` is set, a ``fold`` column is assigned
    round-robin within each partition, which needs no extra shuffle.
    """
    numbered_df = number_copies(rows)
    num_partitions = estimate_partition_count(
        rows.sparkSession, numbered_df.count(), rows_per_task
    )
    hashed_df = numbered_df.withColumn(DRAW_COL, F.xxhash64(*numbered_df.columns)).drop(
        COPY_NUMBER_COL
    )
    partitioned_df = hashed_df.repartition(
        num_partitions, DRAW_COL
    ).sortWithinPartitions(DRAW_COL)
    if folds:
        round_robin_idx = F.monotonically_increasing_id() + F.spark_partition_id()
        partitioned_df = partitioned_df.withColumn(
            "fold", (round_robin_idx % folds).cast("int")
        )
    cached_df = (
        partitioned_df if keep_draw else partitioned_df.drop(DRAW_COL)
    ).persist()
    try:
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()


@dataclass(frozen=True)
class GridSearchResult:
    """The result of a grid search, with ``scores`` keyed by param map index, then by fold."""

    settings: Sequence[ParamMap]
    scores: Mapping[int, Mapping[int, float]]
    fold_sizes: Mapping[int, int] = field(default_factory=dict)

    def mean_score(self, param_idx: int) -> float | None:
        """Return the mean score over the evaluated folds, or None if there were none."""
        return (
            fmean(self.scores[param_idx].values()) if param_idx in self.scores else None
        )

    @property
    def best_number(self) -> int:
        """The index of the param map with the highest mean score; the lowest index on ties."""
        return max(sorted(self.scores), key=self.mean_score, default=0)

    @property
    def best(self) -> ParamMap:
        return self.settings[self.best_number]
