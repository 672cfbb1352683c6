"""Shared DataFrame helpers for corpus operators: document keys, case folding and sampling."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmesh.operators.joins import LookupTable
from quillmesh.scratch import materialize

DOCUMENT_KEY_TYPE = "struct<anonymous: boolean, doc_id: bigint, text_hash: bigint>"


def document_key() -> Column:
    """Build a struct key that distinguishes documents even if ids are null or duplicated.

    Keys sort by their ``doc_id`` field, nulls last, and then by a hash of the text.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("anonymous"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A to Z, leaving other characters unchanged. Null becomes an empty string."""
    return F.translate(
        F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )


def balanced_sample(df: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` distinct rows to fit a model to, about equally many of each ``label``.

    A label with less than its share is taken whole, and rows without a label are never taken.
    The draw hashes the row, so it does not depend on order or partitioning.
    """
    labelled = df.filter(F.col(label_col).isNotNull())
    class_sizes = LookupTable(
        labelled.groupBy(label_col).agg(F.count("*").alias("_size")), label_col, "_size"
    )
    quota = max_rows / max(1, class_sizes.totals["rows"])
    uniform_hash = F.shiftrightunsigned(F.xxhash64(*df.columns), 11) / float(1 << 53)
    ranked = class_sizes.attach(labelled, label_col, "_size").withColumn(
        "_rank", uniform_hash * F.col("_size")
    )
    sample = (
        ranked.filter(F.col("_rank") < quota)
        .distinct()
        .orderBy("_rank")
        .limit(max_rows)
    )
    n_partitions = df.sparkSession.sparkContext.defaultParallelism
    return materialize(sample.select(*df.columns).repartition(n_partitions))
