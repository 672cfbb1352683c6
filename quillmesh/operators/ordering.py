"""Ranking and row numbering that never sort an entire table or group in a single task."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillmesh.scratch import materialize

SortOrder = Sequence[Column | str]

# Scores are rounded before ranking so that floating-point summation order cannot affect ranks.
SCORE_DECIMALS = 9


def order_by_score(score_col: str, *tie_breakers: str) -> list[Column | str]:
    """Return a sort order of rounded ``score_col`` descending, then ``tie_breakers`` ascending."""
    return [F.round(score_col, SCORE_DECIMALS).desc(), *tie_breakers]


def top_k(
    df: DataFrame, order_by: SortOrder, k: int, output_col: str = "position"
) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1. Each task emits at most ``k`` rows."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    k: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1.

    Spark also applies the limit before the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so even a skewed group shuffles at most
    ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= k)


def number_rows(
    df: DataFrame, order_by: SortOrder, output_col: str = "position", start: int = 1
) -> DataFrame:
    """Add consecutive row numbers by ``order_by``, or in the existing row order if it is empty.

    The sort range-partitions the rows. Each partition numbers its rows locally, offset by the row
    counts of the preceding partitions. Only one summary row per partition reaches the driver.
    """
    partitioned_df = materialize(
        (df.orderBy(*order_by) if order_by else df).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        partitioned_df.groupBy("_range").agg(F.count("*"), F.min("_serial")).collect()
    )
    offsets = [0] * (
        1 + max((partition_id for partition_id, _, _ in partition_stats), default=0)
    )
    for partition_id, row_count, min_row_id in sorted(partition_stats):
        offsets[partition_id] = start - min_row_id
        start += row_count
    offset = F.get(F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), "_range")
    return partitioned_df.select(
        *df.columns, (F.col("_serial") + offset).alias(output_col)
    )


def running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, including the current row.

    A group may span any number of range partitions. Only the first group in a partition can start
    in an earlier one, so the broadcast offsets have at most one row per partition.
    """
    partitioned_df = materialize(
        df.withColumns({"_group": F.struct(F.lit(0), *group_by), "_value": value})
        .repartitionByRange(*group_by, *order_by)
        .withColumn("_range", F.spark_partition_id())
    )
    keys = ["_group", "_range"]
    offset_window = Window.partitionBy("_group").orderBy("_range")
    offsets_df = (
        partitioned_df.groupBy(*keys)
        .agg(F.sum("_value").alias("_value"))
        .select(
            *keys,
            F.sum("_value").over(
                offset_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .toDF(*keys, "_carried")
        .filter(F.col("_carried").isNotNull())
    )
    local_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.sum("_value").over(local_window) + F.coalesce("_carried", F.lit(0))
    return partitioned_df.join(F.broadcast(offsets_df), keys, "left").select(
        *df.columns, total.alias(output_col)
    )


def number_within_groups(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    output_col: str = "position",
) -> DataFrame:
    """Add 1-based row numbers within each group. Scales to groups of any size."""
    return running_total(df, group_by, order_by, F.lit(1), output_col)
