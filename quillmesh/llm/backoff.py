"""Stupid-backoff language model scores (Brants et al., "Large language models in MT", 2007).

The model is one count table per n-gram length, partitioned by the n-gram's 64-bit hash. To score a
corpus, its n-grams are exploded and joined to those tables bucket by bucket, and the per-word log
scores are summed per document. Both sides are pre-aggregated per chunk before the shuffle, so
frequent words do not cause bucket skew. No table is ever collected or broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillmesh.llm.batches import dense_codes
from quillmesh.llm.hashed_corpus import Chunk, HashedCorpus
from quillmesh.llm.packing import BLOCK_SCHEMA, RecordPacker
from quillmesh.scratch import store_and_clean_shuffle

_COUNT_DTYPE = np.dtype([("hash", "u8"), ("count", "i8")])
# A slot is an n-gram's rank among the distinct n-grams of the same length in its chunk.
_NGRAM_DTYPE = np.dtype([("hash", "u8"), ("chunk", "u4"), ("slot", "i4")])
_MATCH_DTYPE = np.dtype(
    [("chunk", "u4"), ("slot", "i4"), ("size", "u1"), ("count", "i8")]
)


@dataclass(frozen=True)
class NgramCounts:
    """Stored count ``tables``, keyed by n-gram length, for a corpus of ``n_words`` words."""

    tables: dict[int, DataFrame]
    packing: RecordPacker
    n_words: int


def _build_count_table(
    corpus: HashedCorpus, size: int, packer: RecordPacker, min_count: int
) -> DataFrame:
    def count_chunk(chunk: Chunk) -> pa.RecordBatch:
        hashes, counts = np.unique(chunk.ngrams(size)[1], return_counts=True)
        return packer.pack(hash=hashes, count=counts)

    def merge_counts(bucket: pa.Table) -> pa.Table:
        partial_counts = packer.unpack(bucket)
        hashes, inverse = np.unique(partial_counts["hash"], return_inverse=True)
        counts = np.bincount(inverse, partial_counts["count"])
        is_frequent = counts >= min_count
        return pa.table(
            packer.pack(hash=hashes[is_frequent], count=counts[is_frequent])
        )

    counts_df = packer.by_bucket(corpus.emit(count_chunk)).applyInArrow(
        merge_counts, BLOCK_SCHEMA
    )
    return store_and_clean_shuffle(counts_df, "ngram-counts")


def count_ngrams(
    corpus: HashedCorpus, order: int = 3, min_count: int = 1
) -> NgramCounts:
    """Count n-grams of up to ``order`` words, keeping those seen at least ``min_count`` times."""
    if order < 1:
        raise ValueError("the order of a model is at least 1")
    packer = corpus.by_hash(_COUNT_DTYPE)
    tables = {
        size: _build_count_table(corpus, size, packer, min_count)
        for size in range(1, order + 1)
    }
    return NgramCounts(tables, packer, corpus.n_words)


def _build_ngram_packer(corpus: HashedCorpus, model: NgramCounts) -> RecordPacker:
    """Build a packer with a power-of-two bucket count sized for the larger side of the join."""
    return RecordPacker(
        _NGRAM_DTYPE, max(model.packing.buckets, corpus.by_hash(_NGRAM_DTYPE).buckets)
    )


def _slot_order(
    hashes: np.ndarray, ngram_packer: RecordPacker, undo: bool = False
) -> np.ndarray:
    """Rotate the bucket bits to the high end, so a block has consecutive slots, which pack well."""
    shift = ngram_packer.buckets.bit_length() - 1
    shift = 64 - shift if undo else shift
    return hashes >> shift | hashes << (64 - shift)


def _join_counts(corpus: HashedCorpus, model: NgramCounts, size: int) -> DataFrame:
    """Inner-join n-grams of length ``size`` to the model's counts and pack the matches by chunk."""
    ngram_packer = _build_ngram_packer(corpus, model)
    match_packer = corpus.by_chunk(_MATCH_DTYPE)
    count_packer = RecordPacker(_COUNT_DTYPE, ngram_packer.buckets)
    counts_df = model.tables[size]
    if count_packer != model.packing:
        counts_df = count_packer.repacked(counts_df)

    def explode_ngrams(chunk: Chunk) -> pa.RecordBatch:
        sorted_keys, _ = np.unique(
            _slot_order(chunk.ngrams(size)[1], ngram_packer), return_counts=True
        )
        hashes = _slot_order(sorted_keys, ngram_packer, undo=True)
        return ngram_packer.pack(
            hash=hashes, chunk=chunk.number, slot=np.arange(len(hashes))
        )

    def join_bucket(ngram_bucket: pa.Table, count_bucket: pa.Table) -> pa.Table:
        ngrams = ngram_packer.unpack(ngram_bucket)
        model_counts = count_packer.unpack(count_bucket)
        match_idx = pc.index_in(
            ngrams["hash"].copy(), pa.array(model_counts["hash"].copy())
        )
        matched = ngrams.take(pc.indices_nonzero(match_idx.is_valid()).cast(pa.int64()))
        counts = model_counts["count"].take(match_idx.drop_null())
        packed = match_packer.pack(
            chunk=matched["chunk"], slot=matched["slot"], size=size, count=counts
        )
        return pa.table(packed)

    cogrouped = ngram_packer.by_bucket(corpus.emit(explode_ngrams)).cogroup(
        count_packer.by_bucket(counts_df)
    )
    return store_and_clean_shuffle(
        cogrouped.applyInArrow(join_bucket, BLOCK_SCHEMA), "ngram-matches"
    )


def score_corpus(
    corpus: HashedCorpus,
    model: NgramCounts,
    backoff: float = 0.4,
    leave_out: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_unknown``, ``log10_score`` and ``perplexity`` per row.

    A word's score is the count of the longest known n-gram ending in it, divided by the count of
    that n-gram without its last word, times ``backoff`` for each context word dropped. Context
    never crosses a document boundary. An unknown word backs off once more, to a count of 1.

    Set ``leave_out`` if the model was built from this corpus: each row's own n-grams are then
    subtracted from the counts, so a document cannot inflate its own score. A text that is null or
    has no words gets a score of 0 and a null perplexity.
    """
    order = len(model.tables)
    model_word_count = model.n_words
    log_backoff = math.log10(backoff)
    ngram_packer = _build_ngram_packer(corpus, model)

    def get_counts_by_last_word(
        chunk: Chunk, matches: np.ndarray, size: int
    ) -> np.ndarray:
        starts, hashes = chunk.ngrams(size)
        slots = dense_codes(_slot_order(hashes, ngram_packer))
        slot_counts = np.zeros(len(starts), np.int64)
        size_mask = matches["size"] == size
        slot_counts[matches["slot"][size_mask]] = matches["count"][size_mask]
        ngram_counts = slot_counts[slots]
        if leave_out:
            doc_ngram_ids = dense_codes(
                chunk.words.owners[starts] * len(starts) + slots
            )
            ngram_counts -= np.bincount(doc_ngram_ids)[doc_ngram_ids]
        counts = np.zeros(len(chunk.words.codes), np.int64)
        counts[starts + size - 1] = ngram_counts
        return counts

    def score_chunk(chunk: Chunk, matches: np.ndarray) -> pa.Table:
        words = chunk.words
        max_order = np.minimum(
            np.arange(len(words.codes)) - words.starts[words.owners] + 1, order
        )
        total_words = np.maximum(1, model_word_count - leave_out * words.lengths)[
            words.owners
        ]
        counts = get_counts_by_last_word(chunk, matches, 1)
        is_unknown = counts <= 0
        scores = (
            np.log10(np.maximum(counts, 1) / total_words)
            + (max_order - 1 + is_unknown) * log_backoff
        )
        for size in range(2, order + 1):
            lower_order_counts = counts
            counts = get_counts_by_last_word(chunk, matches, size)
            pos = np.flatnonzero(counts > 0)
            context_counts = np.maximum(lower_order_counts[pos - 1], counts[pos])
            scores[pos] = (
                np.log10(counts[pos] / context_counts)
                + (max_order[pos] - size) * log_backoff
            )
        return pa.table(
            {
                "doc_id": chunk.keys.field("doc_id"),
                "n_words": words.lengths,
                "n_unknown": words.total(is_unknown).astype(np.int64),
                "log10_score": words.total(scores),
            }
        )

    # The longest n-grams produce the largest shuffle, so join them first, while storage use is low.
    match_dfs = [_join_counts(corpus, model, size) for size in range(order, 0, -1)]
    all_matches_df = reduce(DataFrame.unionByName, match_dfs)
    schema = "doc_id bigint, n_words bigint, n_unknown bigint, log10_score double"
    scored_df = corpus.receive(
        all_matches_df, corpus.by_chunk(_MATCH_DTYPE), score_chunk, schema
    )
    return scored_df.withColumn(
        "perplexity", F.pow(10.0, -F.try_divide("log10_score", "n_words"))
    )


def score_leave_one_out(
    docs_df: DataFrame, order: int = 3, backoff: float = 0.4, **memory_options: int
) -> DataFrame:
    """Score each row as in :func:`score_corpus`, using a model built from all other rows.

    Duplicates count as other rows. Singleton n-grams are pruned, which does not affect scores: only
    their own document could match them. ``memory_options`` is forwarded to :class:`HashedCorpus`.
    """
    corpus = HashedCorpus(docs_df, **memory_options)
    return score_corpus(
        corpus, count_ngrams(corpus, order, min_count=2), backoff, leave_out=True
    )
