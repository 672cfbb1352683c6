"""Classification metrics, returned as DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillmesh.operators.ordering import running_total
from quillmesh.scratch import materialize_with_metrics
from quillmesh.sources.tables import empty_table

LABEL_METRIC_NAMES = ("precision", "recall", "false_positive_rate", "f1")

_ROC_CURVE_SCHEMA = (
    "point int, threshold double, true_positive_rate double, false_positive_rate double"
)


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def confusion_counts(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Return each confusion matrix cell's row count ``n`` and its ``share`` of the label's rows."""
    cells = df.groupBy(label, prediction).agg(F.count("*").alias("n"))
    return cells.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy(label))
    )


def label_metrics(
    df: DataFrame, label: str, prediction: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute classification metrics for each true ``label``.

    Returns ``support``, ``precision``, ``recall``, ``false_positive_rate`` and ``f1``. Rows with a
    null label or prediction are ignored. A metric with a zero denominator is 0.
    """
    valid_df = df.filter(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    unpivoted_df = valid_df.select(
        *group_cols,
        (F.col(label) == F.col(prediction)).alias("agrees"),
        F.stack(F.lit(2), label, F.lit(True), prediction, F.lit(False)).alias(
            "label", "is_truth"
        ),
    )
    class_counts = unpivoted_df.groupBy(*group_cols, "label").agg(
        F.count_if("is_truth").alias("support"),
        F.count_if(F.col("is_truth") & F.col("agrees")).alias("hits"),
        F.count_if(~F.col("is_truth") & ~F.col("agrees")).alias("false_alarms"),
    )
    support = F.col("support")
    tp = F.col("hits")
    fp = F.col("false_alarms")
    num_negatives = F.sum("support").over(Window.partitionBy(*group_cols)) - support
    return class_counts.select(
        *group_cols,
        "label",
        "support",
        _safe_divide(tp, tp + fp).alias("precision"),
        _safe_divide(tp, support).alias("recall"),
        _safe_divide(fp, num_negatives).alias("false_positive_rate"),
        _safe_divide(2 * tp, support + tp + fp).alias("f1"),
    ).filter(support > 0)


def weighted_metrics(per_label: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate :func:`label_metrics` into ``n``, ``accuracy`` and ``weighted_*`` means per group.

    The means are weighted by support, and are null if there are no rows.
    """

    def weighted_mean(name: str) -> Column:
        return F.sum(F.col(name) * F.col("support")) / F.sum("support")

    return per_label.groupBy(*group_cols).agg(
        F.coalesce(F.sum("support"), F.lit(0)).alias("n"),
        weighted_mean("recall").alias("accuracy"),
        *(weighted_mean(name).alias(f"weighted_{name}") for name in LABEL_METRIC_NAMES),
    )


def binary_prediction_metrics(
    df: DataFrame,
    is_positive: Column,
    is_predicted_positive: Column,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute binary confusion matrix counts, ``accuracy``, ``roc_area`` and ``pr_area``.

    Both curves have a single interior point. A metric with a zero denominator is null.
    """
    counts = df.groupBy(*group_cols).agg(
        F.count_if(is_positive & is_predicted_positive).alias("tp"),
        F.count_if(~is_positive & is_predicted_positive).alias("fp"),
        F.count_if(is_positive & ~is_predicted_positive).alias("fn"),
        F.count_if(~is_positive & ~is_predicted_positive).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(name) for name in ("tp", "fp", "fn", "tn"))
    num_rows = tp + fp + fn + tn
    recall = F.try_divide(tp, tp + fn)
    precision = F.try_divide(tp, tp + fp)
    prevalence = F.try_divide(tp + fn, num_rows)
    return counts.withColumns(
        {
            "accuracy": F.try_divide(tp + tn, num_rows),
            "roc_area": (recall + F.try_divide(tn, tn + fp)) / 2,
            "pr_area": recall * precision + (1 - recall) * (precision + prevalence) / 2,
        }
    )


def _filter_valid_scores(df: DataFrame, score: str, is_positive: Column) -> DataFrame:
    return df.filter(
        F.col(score).isNotNull() & ~F.isnan(score) & is_positive.isNotNull()
    )


def roc_area(
    df: DataFrame, score: str, is_positive: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and the ROC AUC (``roc_area``).

    The AUC is exact for any number of scores. It is the fraction of positive-negative pairs in
    which the positive row scores higher, with ties counting as half. It is null unless both classes
    are present. Null and NaN scores are ignored.
    """
    score_counts = (
        _filter_valid_scores(df, score, is_positive)
        .groupBy(*group_cols, score)
        .agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
        )
    )
    cumulative_counts = running_total(
        score_counts, group_cols, [score], F.col("negatives"), "negatives_so_far"
    )
    u_statistic = F.sum(
        F.col("positives") * (F.col("negatives_so_far") - F.col("negatives") / 2)
    )
    num_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return cumulative_counts.groupBy(*group_cols).agg(
        F.coalesce(F.sum("positives"), F.lit(0)).alias("n_positive"),
        F.coalesce(F.sum("negatives"), F.lit(0)).alias("n_negative"),
        F.try_divide(u_statistic, num_pairs).alias("roc_area"),
    )


def estimate_roc_curve(
    df: DataFrame,
    score: str,
    is_positive: Column,
    num_points: int = 100,
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute the ROC curve at ``num_points`` thresholds that split rows into roughly equal bins.

    To avoid a sort, thresholds are approximate score quantiles with a relative rank error of at
    most ``1 / accuracy``. The rates at each threshold are exact. The result is empty unless both
    classes are present.
    """
    scores, totals = materialize_with_metrics(
        _filter_valid_scores(df, score, is_positive)
        .select(score, is_positive)
        .toDF("score", "positive"),
        positives=F.count_if("positive"),
        lowest=F.min("score"),
    )
    num_rows = totals["rows"]
    num_positives = totals["positives"]
    if not 0 < num_positives < num_rows:
        return empty_table(df.sparkSession, _ROC_CURVE_SCHEMA)

    ranks = [
        max(1, round(num_rows * point / num_points)) for point in range(1, num_points)
    ]
    quantiles = [(num_rows - rank + 0.5) / num_rows for rank in ranks]
    thresholds = F.lit(
        [*scores.approxQuantile("score", quantiles, 1 / accuracy), totals["lowest"]]
    )
    num_thresholds_above = F.size(
        F.filter(thresholds, lambda threshold: threshold > F.col("score"))
    )
    bin_counts = scores.groupBy(
        (num_thresholds_above + 1).alias("first_point"), "positive"
    ).count()
    point_counts = bin_counts.withColumn(
        "point", F.explode(F.sequence("first_point", F.lit(num_points)))
    )

    def compute_rate(in_class: Column, class_size: int) -> Column:
        return F.sum(F.when(in_class, F.col("count")).otherwise(0)) / class_size

    threshold = F.element_at(thresholds, F.col("point"))
    return point_counts.groupBy("point", threshold.alias("threshold")).agg(
        compute_rate(F.col("positive"), num_positives).alias("true_positive_rate"),
        compute_rate(~F.col("positive"), num_rows - num_positives).alias(
            "false_positive_rate"
        ),
    )
