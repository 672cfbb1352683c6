"""Test correctness and partition balance of joins, row numbering and sampling under data skew.

In the skewed inputs, one hot key accounts for a third of the rows.
"""

import math
import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from quillmesh.operators import sampling
from quillmesh.operators.joins import LookupTable
from quillmesh.operators.ordering import (
    order_by_score,
    number_rows,
    running_total,
    top_k,
    top_k_per_group,
)
from quillmesh.plans.reviews import label_reviews
from tests.support import get_executed_plan, table, collect_sorted_rows


@pytest.fixture(scope="module")
def wide_spark(spark):
    """Create a session that uses 16 shuffle partitions regardless of data size."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


def make_skewed_df(spark, n_rows):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5_000)
    return spark.range(n_rows, numPartitions=32).withColumn("key", key)


def max_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_small_lookup_is_broadcast(spark):
    facts_df = make_skewed_df(spark, 3_000)
    joined_df = LookupTable(facts_df.groupBy("key").count(), "key", "count").attach(
        facts_df, "key", "count"
    )
    assert "hashpartitioning" not in get_executed_plan(joined_df)


@pytest.mark.parametrize(
    "columns", [["key", "id"], ["key"]], ids=["distinct rows", "copies"]
)
def test_large_lookup_salts_hot_key(wide_spark, columns):
    facts_df = make_skewed_df(wide_spark, 60_000).select(*columns)
    counts_df = facts_df.groupBy("key").agg(F.count("*").alias("n"))
    joined_df = LookupTable(counts_df, "key", "n").attach(facts_df, "key", "n")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts_df.join(counts_df, "key")
    )
    assert max_partition_fraction(joined_df) < 0.2


def test_salted_left_join_preserves_unmatched_rows_and_duplicate_keys(wide_spark):
    facts_df = make_skewed_df(wide_spark, 9_000).union(
        table(wide_spark, [(0, None)], "id long, key long")
    )
    rows = [(-1, 3_000, "a"), (-1, 3_000, "b"), (1, 2, "c")]
    lookup_df = table(wide_spark, rows, "key long, n int, value string")
    lookup = LookupTable(lookup_df, "key", "n", repeated_keys=True)
    assert lookup.hot_keys is not None
    expected_df = facts_df.join(lookup_df.drop("n"), "key", "left")
    assert collect_sorted_rows(
        lookup.attach(facts_df, "key", "value", how="left")
    ) == collect_sorted_rows(expected_df)


def test_aqe_splits_skewed_review_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    session.conf.set("spark.sql.shuffle.partitions", "32")
    join_keys = ["string(key) AS user_id", "'p' AS prod_id", "'d' AS review_date"]
    content_df = make_skewed_df(session, 60_000).selectExpr(
        *join_keys, "sha(string(id)) AS review"
    )
    meta_df = (
        session.range(-1, 5_000)
        .toDF("key")
        .selectExpr(*join_keys, "'' AS rating", "'1' AS label")
    )
    labelled_pdf = (
        label_reviews(meta_df, content_df)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert len(labelled_pdf) == 60_000
    assert labelled_pdf.task.value_counts(normalize=True).max() < 0.1


def test_rows_are_numbered_across_partitions(wide_spark):
    df = make_skewed_df(wide_spark, 6_000)
    numbered_df = number_rows(df, [F.desc("key"), "id"], start=0)
    expected = sorted(df.collect(), key=lambda row: (-row.key, row.id))
    assert collect_sorted_rows(numbered_df) == sorted(
        (*row, position) for position, row in enumerate(expected)
    )
    assert max_partition_fraction(numbered_df) < 0.2
    assert "from_json" not in get_executed_plan(
        numbered_df
    ), "the offsets must be folded to a constant"


def test_running_totals_accumulate_across_partitions(wide_spark):
    rng = random.Random(2)
    teams = [rng.choice([None, "hot", f"g{n % 40}"]) for n in range(3_000)]
    rows = [(team, n, rng.randint(-3, 9)) for n, team in enumerate(teams)]
    df = table(wide_spark, rows, "team string, n int, points int")
    expected = {}
    for team in {row[0] for row in rows}:
        team_rows = [row for row in rows if row[0] == team]
        expected.update(
            zip(
                (n for _, n, _ in team_rows),
                accumulate(points for *_, points in team_rows),
            )
        )
    totals_df = running_total(df, ["team"], ["n"], F.col("points"), "total")
    assert {row.n: row.total for row in totals_df.collect()} == expected


def test_scores_within_rounding_error_are_tied(spark):
    scores_df = table(
        spark, zip("bacd", [0.1 + 0.2, 0.3, 0.4, 0.0]), "id string, s double"
    )
    top_df = top_k(scores_df, order_by_score("s", "id"), 3)
    assert collect_sorted_rows(top_df.select("position", "id")) == [
        (1, "c"),
        (2, "a"),
        (3, "b"),
    ]


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_k_per_group(make_skewed_df(spark, 300), ["key"], [F.desc("id")], 2)
    assert "Partial" in get_executed_plan(top_df)
    assert collect_sorted_rows(top_df.where("key = -1")) == [(294, -1, 2), (297, -1, 1)]


def make_labelled_df(spark, n_negative, n_positive):
    """Build a DataFrame with a binary ``label``, where a third of each class is identical rows."""
    text = F.when(F.col("id") % 3 == 0, "copied").otherwise(F.col("id").cast("string"))
    label = (F.col("id") >= n_negative).cast("int")
    return spark.range(n_negative + n_positive).select(
        label.alias("label"), text.alias("text")
    )


def test_large_duplicate_group_is_numbered_across_partitions(wide_spark):
    numbered_df = sampling.number_copies(
        wide_spark.range(100_001).select(F.lit("same").alias("text"))
    )
    assert sorted(row.copy_no for row in numbered_df.collect()) == list(
        range(1, 100_002)
    )
    assert max_partition_fraction(numbered_df) < 0.25


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ((1_000, 9_000), (1_000, 2_000)),
        ((9_000, 1_000), (2_000, 1_000)),
        ((38, 62), (38, 62)),
        ((40, 60), (40, 60)),
        ((0, 50), (0, 50)),
        ((0, 0), (0, 0)),
    ],
)
def test_rebalance_downsamples_only_dominant_class(spark, sizes, expected):
    rebalanced_df = sampling.rebalance(make_labelled_df(spark, *sizes), "label", seed=1)
    counts = Counter(row.label for row in rebalanced_df.collect())
    for label, (n_original, n_expected) in enumerate(zip(sizes, expected, strict=True)):
        assert abs(counts[label] - n_expected) <= (
            0 if n_expected == n_original else 4 * math.sqrt(n_expected)
        )


def test_sampling_and_shuffling_are_deterministic_per_seed(spark):
    labelled_df = make_labelled_df(spark, 100, 900)
    reordered_df = labelled_df.orderBy(F.rand(5)).repartition(3)

    def sample_and_shuffle(df, seed):
        return collect_sorted_rows(
            sampling.shuffle_rows(
                sampling.mark_balanced_sample(df, "label", seed), seed
            )
        )

    baseline = sample_and_shuffle(labelled_df, 1)
    assert (
        baseline
        == sample_and_shuffle(reordered_df, 1)
        != sample_and_shuffle(labelled_df, 2)
    )
    assert [row[:2] for row in baseline] == collect_sorted_rows(labelled_df)
    assert sorted(position for *_, position in baseline) == list(range(1, 1_001))
    duplicate_positions = [
        position for _, text, _, position in baseline if text == "copied"
    ]
    assert sum(duplicate_positions) / len(duplicate_positions) == pytest.approx(
        500, abs=60
    )


def test_train_test_split_keeps_equal_keys_together(spark):
    df = spark.range(20_000).select((F.col("id") % 10_000).alias("key"))
    assignments = sampling.train_test_split(df, ["key"], seed=100).distinct().collect()
    assert len(assignments) == 10_000
    counts = Counter((row.role, row.fold) for row in assignments)
    expected = {("test", None): 3_000, **{("train", fold): 1_400 for fold in range(5)}}
    assert counts == pytest.approx(expected, abs=150)
