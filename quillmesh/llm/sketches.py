"""Mergeable quantile sketches for non-negative numbers, stored as rows of ``bin`` and ``n``.

Bins grow geometrically, so every quantile is within 1% of the true value (Masson, Rim and Lee,
"DDSketch", 2019). A sketch has a few hundred bins regardless of input size. Merging sums the bin
counts, so results are independent of partitioning and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
_BIN_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)

# Values at or below this threshold share the lowest bin and are treated as zero.
_ZERO_THRESHOLD = 1e-6
_ZERO_BIN = math.ceil(math.log(_ZERO_THRESHOLD, _BIN_GROWTH_FACTOR))


def build_quantile_sketches(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Build one sketch per group from the non-null values in ``value_col``."""
    bin_index = F.ceil(
        F.log(_BIN_GROWTH_FACTOR, F.greatest(value_col, F.lit(_ZERO_THRESHOLD)))
    )
    non_null_df = df.filter(F.col(value_col).isNotNull())
    return non_null_df.groupBy(*group_cols, bin_index.alias("bin")).agg(
        F.count("*").alias("n")
    )


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches by ``group_cols`` to roll up finer-grained groups or combine batches."""
    return sketches.groupBy(*group_cols, "bin").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's value count ``n`` and one quantile column per name in ``probabilities``.

    Each estimate is the smallest bin value whose cumulative fraction is at least that probability.
    """
    window = Window.partitionBy(*group_cols)
    bin_value = F.pow(_BIN_GROWTH_FACTOR, "bin") * (1 - RELATIVE_ERROR)
    bins = sketches.select(
        *group_cols,
        F.when(F.col("bin") > _ZERO_BIN, bin_value).otherwise(0.0).alias("value"),
        F.sum("n").over(window.orderBy("bin")).alias("so_far"),
        F.sum("n").over(window).alias("total"),
    )
    rank_conditions = {
        name: F.col("so_far") >= p * F.col("total") for name, p in probabilities.items()
    }
    quantiles = [
        F.min(F.when(condition, F.col("value"))).alias(name)
        for name, condition in rank_conditions.items()
    ]
    return bins.groupBy(*group_cols).agg(F.max("total").alias("n"), *quantiles)
