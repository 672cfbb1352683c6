"""ID assignment for documents, terms and labels, and term counts over a vocabulary."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmesh.operators.joins import LookupTable
from quillmesh.operators.ordering import number_rows

# The error of a frequent-items sketch is at most 3.5 * total occurrences / sketch size.
_SKETCH_ERROR_FACTOR = 3.5
_SKETCH_MERGERS = 64
_DISTINCT_PRECISION = 14


def assign_doc_ids(documents: DataFrame, key: str) -> DataFrame:
    """Add a sequential 0-based ``doc_id``, ordered by a unique ``key``. Only keys are sorted."""
    ids_df = number_rows(
        documents.select(key, F.lit(1).alias("rows")), [key], "doc_id", start=0
    )
    return LookupTable(ids_df, key, "rows").attach(documents, key, "doc_id")


def index_labels(
    df: DataFrame, label_col: str, output_col: str = "label_index"
) -> DataFrame:
    """Index labels as 0.0, 1.0, ... by descending frequency, then label. Drop null-label rows."""
    counts_df = df.filter(F.col(label_col).isNotNull()).groupBy(label_col).count()
    ids_df = number_rows(counts_df, [F.desc("count"), label_col], output_col, start=0)
    indexed_df = LookupTable(ids_df, label_col, "count").attach(
        df, label_col, F.col(output_col).cast("double")
    )
    return indexed_df.select(*df.columns, output_col)


def term_counts(documents: DataFrame, counts: Column | str = "counts") -> DataFrame:
    """Aggregate ``token_counts`` by ``term`` into a total count ``n`` and ``n_documents``."""
    return (
        documents.select(F.inline(counts))
        .groupBy("term")
        .agg(F.sum("n").alias("n"), F.count("*").alias("n_documents"))
    )


class Vocabulary:
    """Terms from :func:`term_counts`, indexed from 0 by descending ``n``.

    The ``drop_top`` most frequent terms are excluded.
    """

    def __init__(self, terms: DataFrame, drop_top: int = 20) -> None:
        self._ranked = number_rows(
            terms, [F.desc("n"), "term"], "term_id", start=-drop_top
        )

    @property
    def terms(self) -> DataFrame:
        """The ``term``, ``term_id`` and ``n`` of every term in the vocabulary."""
        return self._ranked.filter(F.col("term_id") >= 0).select("term", "term_id", "n")

    def count_vectors(self, documents: DataFrame, key: str) -> DataFrame:
        """Convert ``counts`` to sparse vectors, as rows of ``key``, ``term_id`` and ``n``.

        Out-of-vocabulary terms are ignored, so a document may have no rows.
        """
        # The dropped terms stay in the lookup because they are the most skewed join keys.
        id_lookup = LookupTable(self._ranked.drop("n"), "term", "n_documents")
        entries_df = id_lookup.attach(
            documents.select(key, F.inline("counts")), "term", "term_id"
        )
        return entries_df.filter(F.col("term_id") >= 0).select(key, "term_id", "n")


def estimate_frequent_terms(
    documents: DataFrame, terms: Column, support: float = 0.001
) -> DataFrame:
    """Estimate frequent terms in one pass, shuffling only fixed-size sketches.

    Every term with a relative frequency of at least ``support`` is returned, and none below half
    of that. Each row has ``term``, ``n_estimate``, the exact ``n_total`` and an estimate of
    ``distinct_terms``.
    """
    max_error = support / 4
    sketch_size = F.lit(math.ceil(_SKETCH_ERROR_FACTOR / max_error))
    n_candidates = F.lit(math.ceil(2 / support))
    merge_bucket = F.spark_partition_id() % _SKETCH_MERGERS
    occurrences = documents.select(
        merge_bucket.alias("merger"), F.explode(terms).alias("term")
    )
    partial_sketches = occurrences.groupBy("merger").agg(
        F.call_function("approx_top_k_accumulate", F.col("term"), sketch_size).alias(
            "frequent"
        ),
        F.hll_sketch_agg("term", _DISTINCT_PRECISION).alias("distinct"),
        F.count("*").alias("n"),
    )
    merged_df = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function("approx_top_k_combine", F.col("frequent"), sketch_size).alias(
            "frequent"
        ),
        F.sum("n").alias("n_total"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct")).alias("distinct_terms"),
    )
    top_terms = F.call_function(
        "approx_top_k_estimate", F.col("frequent"), n_candidates
    )
    estimates_df = merged_df.select(
        F.inline(top_terms).alias("term", "n_estimate"), "n_total", "distinct_terms"
    )
    return estimates_df.filter(
        F.col("n_estimate") >= (support - max_error) * F.col("n_total")
    )
