"""Latent Dirichlet allocation over a vocabulary of any size.

Spark ML keeps the topic-term matrix on one machine, which limits the vocabulary. Here the model is
a table, fitted by expectation maximisation (Asuncion et al., "On smoothing and inference for topic
models", 2009). The table stores the expected count per topic for every term and every document.

The sparse document-term matrix is packed once into blocks of bounded size. Each iteration joins
every block to the model rows for its terms and documents, then sums the expected counts across
blocks. A term is therefore shuffled once per block rather than once per document containing it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmesh.functions.draws import random_fraction
from quillmesh.operators.joins import LookupTable
from quillmesh.operators.ordering import top_k_per_group
from quillmesh.scratch import materialize, refresh_statistics
from quillmesh.session import distribute_package

# Standard Dirichlet priors as pseudo-counts: per term and topic, and per document over all topics.
TERM_PRIOR = 0.1
DOCUMENT_PRIOR = 50.0

# Minimum initial weight. Updates are multiplicative, so a term initialised near zero in its true
# topic would never converge to it.
_MIN_LEANING = 0.1

# Terms and documents share the column "node": terms count up from 0, documents down from -1.
_IS_TERM = "node >= 0"

# Block schema: the node IDs and, per matrix entry, a count and the term and document indices into
# the node array.
_BLOCK = "nodes array<bigint>, term array<int>, document array<int>, n array<double>"

# Half a million matrix entries per block at the default Arrow batch size.
_BATCHES_PER_BLOCK = 50


@dataclass(frozen=True)
class TopicModel:
    """A fitted LDA model.

    ``term_weights`` has ``topic``, ``term_id`` and ``weight``, which sums to 1 per topic.
    ``document_shares`` has ``doc_id``, ``n_terms``, ``topic`` and ``share``, which sums to 1 per
    document.
    """

    term_weights: DataFrame
    document_shares: DataFrame

    def top_terms(self, k: int = 10) -> DataFrame:
        """Return the ``k`` highest-weighted terms of each topic, ranked in ``position``."""
        return top_k_per_group(
            self.term_weights, ["topic"], [F.desc("weight"), "term_id"], k
        )


def _pack_blocks(
    at_a_time: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, at_a_time)):
        term_nodes, doc_nodes, n = (
            column.to_numpy() for column in pa.Table.from_batches(chunk)
        )
        nodes, node_indices = np.unique(
            np.append(term_nodes, doc_nodes), return_inverse=True
        )
        arrays = nodes, *node_indices.astype(np.int32).reshape(2, -1), n
        list_arrays = [
            pa.ListArray.from_arrays([0, len(array)], array) for array in arrays
        ]
        yield pa.record_batch(list_arrays, ["nodes", "term", "document", "n"])


def _to_blocks(counts: DataFrame) -> DataFrame:
    """Pack the counts into one row per ``block``, keeping each document's entries contiguous."""
    distribute_package(counts.sparkSession)
    entries_df = counts.selectExpr(
        "bigint(term_id)", "-1L - doc_id AS document", "double(n)"
    )
    sorted_df = entries_df.repartition("document").sortWithinPartitions(
        "document", "term_id"
    )
    packed_df = sorted_df.mapInArrow(partial(_pack_blocks, _BATCHES_PER_BLOCK), _BLOCK)
    return materialize(packed_df.withColumn("block", F.monotonically_increasing_id()))


def _expected_block_counts(block: pa.Table, factors: pa.Table) -> pa.Table:
    """Run the E-step on a block: split each ``n`` across topics, then sum by term and document."""
    nodes, term_idx, doc_idx, n = (
        column[0].values.to_numpy() for column in block.columns[:4]
    )
    sorted_factors = factors.sort_by("node").drop_columns(["block", "node"])
    topic_factors = [column.to_numpy() for column in sorted_factors]
    term_idx, doc_idx = term_idx.astype(np.intp), doc_idx.astype(np.intp)

    def sum_by_node(values: np.ndarray) -> np.ndarray:
        return np.bincount(term_idx, values, len(nodes)) + np.bincount(
            doc_idx, values, len(nodes)
        )

    scale = n / sum(factor[term_idx] * factor[doc_idx] for factor in topic_factors)
    topic_counts = [
        sum_by_node(scale * factor[term_idx] * factor[doc_idx])
        for factor in topic_factors
    ]
    return pa.table(
        [nodes, sum_by_node(n), *topic_counts],
        ["node", "n", *sorted_factors.column_names],
    )


def _expected_counts(
    blocks: DataFrame, factors: DataFrame, topics: Sequence[str], iteration: int
) -> LookupTable:
    """Compute the expected topic counts of each node across all blocks.

    An entry's topic probabilities are proportional to the product of its nodes' ``factors``.
    """
    sum_cols = ["n", *topics]
    expected_df = (
        blocks.groupBy("block")
        .cogroup(factors.select("block", "node", *topics).groupBy("block"))
        .applyInArrow(
            _expected_block_counts,
            ", ".join(["node bigint", *(f"{c} double" for c in sum_cols)]),
        )
        .groupBy("node")
        .agg(
            F.expr("count(*) AS blocks"),
            *(F.expr(f"sum({c}) AS {c}") for c in sum_cols),
        )
    )
    topic_totals = {
        topic: F.expr(f"sum({topic}) FILTER (WHERE {_IS_TERM})") for topic in topics
    }
    vocab_size = F.expr(f"count_if({_IS_TERM})")
    return LookupTable(
        refresh_statistics(expected_df, iteration),
        "node",
        "blocks",
        terms=vocab_size,
        **topic_totals,
    )


def _initial_factor(topic: str, seed: int) -> Column:
    initial_weight = _MIN_LEANING + random_fraction(seed, topic, "term_id")
    return F.when(F.expr(_IS_TERM), initial_weight).otherwise(1.0)


def _factor(expected: LookupTable, topic: str, k: int) -> Column:
    """Return the smoothed topic-term weight for terms, or document-topic weight for documents."""
    topic_total = expected.totals[topic] + expected.totals["terms"] * TERM_PRIOR
    term_weight = f"({topic} + {TERM_PRIOR}D) / {topic_total}D"
    return F.expr(
        f"if({_IS_TERM}, {term_weight}, {topic} + {DOCUMENT_PRIOR / k}D) AS {topic}"
    )


def fit_topics(
    counts: DataFrame, k: int = 5, iterations: int = 10, seed: int = 0
) -> TopicModel:
    """Fit ``k`` topics to rows of ``doc_id``, ``term_id`` (both 0-based) and positive count ``n``.

    Topic weights are randomly initialised per term. Initialising per occurrence would average out
    in a large corpus and make the topics indistinguishable.
    """
    if k < 1 or iterations < 0:
        raise ValueError(
            "a topic model needs at least one topic and no negative iterations"
        )
    topics = [f"topic_{i}" for i in range(k)]
    blocks = _to_blocks(counts)
    dtypes = dict(counts.dtypes)
    block_nodes = blocks.select(
        F.col("block").alias("block"), F.explode("nodes").alias("node")
    )
    factors = block_nodes.withColumn(
        "term_id", F.col("node").try_cast(dtypes["term_id"])
    )
    factors = factors.withColumns(
        {topic: _initial_factor(topic, seed) for topic in topics}
    )
    expected = _expected_counts(blocks, factors, topics, iteration=1)
    for iteration in range(iterations if expected.totals["rows"] else 0):
        factors = expected.attach(
            block_nodes, "node", *(_factor(expected, topic, k) for topic in topics)
        )
        expected = _expected_counts(blocks, factors, topics, iteration + 2)

    (sum_field,) = counts.select(F.sum("n")).schema
    weights = F.array(
        *(F.col(topic) / F.lit(expected.totals[topic]) for topic in topics)
    )
    shares = F.array(*(F.col(topic) / F.col("n") for topic in topics))
    return TopicModel(
        term_weights=expected.table.filter(_IS_TERM).select(
            F.col("node").alias("term_id"),
            F.posexplode(weights).alias("topic", "weight"),
        ),
        document_shares=expected.table.filter(f"NOT {_IS_TERM}").select(
            (-1 - F.col("node")).alias("doc_id"),
            F.col("n").cast(sum_field.dataType).alias("n_terms"),
            F.posexplode(shares).alias("topic", "share"),
        ),
    )
