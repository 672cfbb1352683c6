"""Class balancing, shuffling and data splits, deterministic per seed regardless of input order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmesh.functions.draws import random_choice, random_fraction, random_long
from quillmesh.operators.ordering import number_rows
from quillmesh.scratch import materialize_with_metrics
from quillmesh.session import get_task_slots

COPY_NUMBER_COL = "copy_no"
TRAIN, TEST = "train", "test"

_COPIES_PER_BLOCK = 10_000


def number_copies(df: DataFrame) -> DataFrame:
    """Make duplicate rows unique by numbering them from 1 in ``copy_no``.

    Otherwise, all duplicates of a row would get the same random number. Duplicates are counted
    before the shuffle and exploded afterwards, with large groups split into blocks across tasks.
    A DataFrame that already has the column is returned unchanged.
    """
    if COPY_NUMBER_COL in df.columns:
        return df
    # Group by a struct: plain columns would reuse the partitioning of an upstream join on a subset
    # of them, which prevents adaptive query execution from splitting that join's skewed partitions.
    counts_df = df.groupBy(F.struct(*df.columns).alias("_row")).agg(
        F.count("*").alias("_copies")
    )
    groups_df, metrics = materialize_with_metrics(counts_df, largest=F.max("_copies"))
    block_starts = F.sequence(F.lit(1), "_copies", F.lit(_COPIES_PER_BLOCK))
    blocks_df = groups_df.withColumn("_first", F.explode(block_starts))
    if (metrics["largest"] or 0) > _COPIES_PER_BLOCK:
        overflow_df = blocks_df.filter(F.col("_first") > 1).repartition(
            get_task_slots(df.sparkSession)
        )
        blocks_df = groups_df.withColumn("_first", F.lit(1).cast("bigint")).unionByName(
            overflow_df
        )
    block_end = F.least("_copies", F.col("_first") + (_COPIES_PER_BLOCK - 1))
    return blocks_df.select(
        "_row.*", F.explode(F.sequence("_first", block_end)).alias(COPY_NUMBER_COL)
    )


def class_distribution(df: DataFrame, label_col: str, *aggregates: Column) -> DataFrame:
    """Return each class's row count ``n``, ``share`` of all rows, and any extra ``aggregates``."""
    counts_df, metrics = materialize_with_metrics(
        df.groupBy(label_col).agg(F.count("*").alias("n"), *aggregates), n=F.sum("n")
    )
    share = F.col("n") / F.lit(metrics["n"])
    return counts_df.select(
        label_col, "n", share.alias("share"), *counts_df.columns[2:]
    )


def mark_balanced_sample(
    df: DataFrame, label_col: str, seed: int, ratio: float = 2.0, threshold: float = 0.6
) -> DataFrame:
    """Add a ``kept`` flag that downsamples the majority class to about ``ratio`` times the rest.

    Applies only if that class's fraction of the rows is above ``threshold`` and below 1. Its rows,
    including duplicates, are sampled with equal probability. All other rows are kept.
    """
    numbered_df = number_copies(df)
    counts_df = numbered_df.groupBy(label_col).agg(F.count("*").alias("n"))
    majority_label, n_majority, n_total = counts_df.agg(
        F.max_by(label_col, "n"), F.max("n"), F.sum("n")
    ).first()
    is_kept = F.lit(True)
    if n_total and n_majority < n_total and n_majority / n_total > threshold:
        is_sampled = (
            random_fraction(seed, "balance", *numbered_df.columns)
            < ratio * (n_total - n_majority) / n_majority
        )
        is_kept = is_sampled | ~F.col(label_col).eqNullSafe(majority_label)
    return numbered_df.select(*df.columns, is_kept.alias("kept"))


def rebalance(
    df: DataFrame, label_col: str, seed: int, ratio: float = 2.0, threshold: float = 0.6
) -> DataFrame:
    """Downsample the majority class, keeping the rows flagged by :func:`mark_balanced_sample`."""
    return (
        mark_balanced_sample(df, label_col, seed, ratio, threshold)
        .filter("kept")
        .drop("kept")
    )


def shuffle_rows(df: DataFrame, seed: int, output_col: str = "position") -> DataFrame:
    """Number all rows from 1 in a random order."""
    numbered_df = number_copies(df)
    keyed_df = numbered_df.withColumn(
        "_draw", random_long(seed, "shuffle", *numbered_df.columns)
    )
    return number_rows(keyed_df, ["_draw", *numbered_df.columns], output_col).select(
        *df.columns, output_col
    )


def assign_split(keys: Sequence[str], seed: int, train_share: float = 0.7) -> Column:
    """Assign each row to "train" or "test". Rows with equal ``keys`` always get the same split."""
    if not 0 <= train_share <= 1:
        raise ValueError(f"train_share must lie between 0 and 1, not {train_share}")
    return F.when(random_fraction(seed, "split", *keys) < train_share, TRAIN).otherwise(
        TEST
    )


def assign_fold(keys: Sequence[str], seed: int, n_folds: int) -> Column:
    """Assign a 0-based cross-validation fold. Rows with equal ``keys`` always get the same fold."""
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, not {n_folds}")
    return random_choice(n_folds, seed, "fold", *keys)


def train_test_split(
    df: DataFrame,
    keys: Sequence[str],
    seed: int,
    train_share: float = 0.7,
    n_folds: int = 5,
) -> DataFrame:
    """Add the split as ``role`` and, for training rows only, a ``fold``. Requires no shuffle."""
    split = assign_split(keys, seed, train_share)
    return df.withColumns(
        {
            "role": split,
            "fold": F.when(split == TRAIN, assign_fold(keys, seed, n_folds)),
        }
    )
