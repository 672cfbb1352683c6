"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmesh.graph.components import component_labels
from quillmesh.llm.batches import release_memory, iter_slices
from quillmesh.llm.documents import DOCUMENT_KEY_TYPE, ascii_lower, document_key
from quillmesh.llm.gray_index import GrayIndex
from quillmesh.operators.joins import LookupTable
from quillmesh.scratch import store
from quillmesh.session import distribute_package

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def _shingle_hashes(words: Column, size: int) -> Column:
    def hash_shingle(start: Column) -> Column:
        return F.xxhash64(
            F.concat_ws(" ", *(F.get(words, start + i) for i in range(size)))
        )

    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - size, F.lit(0)))
    return F.when(F.size(words) > 0, F.transform(starts, hash_shingle))


def _majority_bits(hashes: pa.ListArray) -> pa.Array:
    lengths = pc.list_value_length(hashes).fill_null(0).to_numpy()
    row_offsets = np.repeat(np.arange(len(lengths)) * 256, lengths)
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
    set_bit_counts = [
        np.bincount(row_offsets + byte, minlength=256 * len(lengths)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.flatten().to_numpy().view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(set_bit_counts) > lengths[:, None]
    return pa.array(np.packbits(majority, bitorder="little").view(np.int64))


def _compute_simhash_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in (
            batch[row_slice]
            for row_slice in iter_slices(batch["hashes"], max_rows=1000)
        ):
            simhashes = _majority_bits(chunk["hashes"])
            yield pa.record_batch({"key": chunk["key"], "fingerprint": simhashes})
    release_memory()


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return the document ``key`` and 64-bit SimHash ``fingerprint`` for each row.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes, counting duplicates; ties give 0. Text with fewer than
    ``shingle_words`` words forms a single shingle. Null text or text without words has fingerprint 0.
    """
    words = F.regexp_extract_all(ascii_lower("text"), F.lit(_WORD_PATTERN), 0)
    distribute_package(docs.sparkSession)
    return (
        docs.select(document_key().alias("key"), words.alias("words"))
        .select("key", _shingle_hashes(F.col("words"), shingle_words).alias("hashes"))
        .mapInArrow(
            _compute_simhash_batches, f"key {DOCUMENT_KEY_TYPE}, fingerprint bigint"
        )
    )


def _find_component_representatives(
    fingerprints_df: DataFrame, max_distance: int, page_size: int
) -> DataFrame:
    """Find the representative key (``leader``) of each ``fingerprint``'s connected component.

    The result also includes each fingerprint's row count (``copies``) and minimum key (``first``).
    """
    agg_exprs = F.min("key").alias("first"), F.count("*").alias("copies")
    distinct_df = store(
        fingerprints_df.groupBy("fingerprint").agg(*agg_exprs), "distinct-fingerprints"
    )
    edges = store(
        GrayIndex(distinct_df, max_distance, page_size).links(), "fingerprint-links"
    )
    labels = component_labels(edges).withColumnRenamed("vertex", "fingerprint")
    labeled_df = store(distinct_df.join(labels, "fingerprint"), "linked-fingerprints")
    representative = F.min("first").alias("leader")
    components = labeled_df.groupBy("label").agg(
        representative, F.count("*").alias("n")
    )
    members_df = LookupTable(components, "label", "n").attach(
        labeled_df, "label", "leader"
    )
    joined_df = distinct_df.join(
        members_df.select("fingerprint", "leader"), "fingerprint", "left"
    )
    return joined_df.withColumn("leader", F.coalesce("leader", "first"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    page_size: int = 4096,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and near-duplicate ``component_id``.

    :func:`fingerprints` are linked if their Hamming distance is at most ``max_distance``, so all
    texts without words share a group. ``component_id`` is the smallest ``doc_id`` in the connected
    component, and is null only if all of its ids are null. Fingerprints are deduplicated before
    building the :class:`GrayIndex`.
    """
    fingerprints_df = store(fingerprints(docs, shingle_words), "fingerprints")
    representatives = _find_component_representatives(
        fingerprints_df, max_distance, page_size
    )
    components = representatives.select(
        "fingerprint", "copies", F.col("leader.doc_id").alias("component_id")
    )
    joined_df = LookupTable(components, "fingerprint", "copies").attach(
        fingerprints_df, "fingerprint", "component_id"
    )
    return joined_df.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    page_size: int = 4096,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the :func:`near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept. Ties on both id and text are broken arbitrarily.
    """
    representatives = _find_component_representatives(
        fingerprints(docs, shingle_words), max_distance, page_size
    )
    keys_to_keep = representatives.filter(F.col("first") == F.col("leader")).select(
        F.col("first").alias("key")
    )
    keyed_df = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    return (
        keyed_df.dropDuplicates(["key"])
        .join(keys_to_keep, "key", "left_semi")
        .select("row.*")
    )
