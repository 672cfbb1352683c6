"""Substring deduplication by compacting the corpus's De Bruijn graph.

Each window of k words is an edge from its first k - 1 words to its last k - 1, and a document is a
walk over these edges. A repeated passage is a chain of edges that are traversed more than once.

1. Group edges by hash. Each repeated edge is identified by one canonical position, its origin.
2. Origins are consecutive along a nonbranching chain, so each run of consecutive origins in a
   document is encoded as one row. The graph branches exactly where such a run starts or ends.
3. Join the runs to those junctions to compact them into the graph's nonbranching paths without
   iterating (based on Minkin, Pham and Medvedev, "TwoPaCo", 2017). A path always occurs in full.
4. Verify each occurrence of a path against the source text. Occurrences with identical words are
   true duplicates and only the earliest is kept, so edge hash collisions never remove text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillmesh.llm.batches import (
    EncodedWords,
    dense_codes,
    to_list_array,
    sliced_udf,
    iter_slices,
    to_struct_array,
)
from quillmesh.llm.documents import DOCUMENT_KEY_TYPE, document_key
from quillmesh.llm.hashed_corpus import Chunk, HashedCorpus
from quillmesh.llm.packing import BLOCK_SCHEMA
from quillmesh.operators.joins import LookupTable
from quillmesh.scratch import store_and_clean_shuffle

_EDGE = np.dtype([("hash", "u8"), ("chunk", "u4"), ("at", "i4"), ("again", "?")])
_REPEAT = np.dtype([("chunk", "u4"), ("at", "i4"), ("origin", "i8")])

# Origins are split into segments of this many edges, and paths never cross a segment boundary.
# This bounds the size of the junction list joined to each run.
_SEGMENT = 256


def _find_repeated_edges(corpus: HashedCorpus, window: int) -> DataFrame:
    """Return packed records of each repeated edge's origin and first position in each chunk."""
    edge_packer = corpus.by_hash(_EDGE)
    repeat_packer = corpus.by_chunk(_REPEAT)

    def pack_distinct_edges(chunk: Chunk) -> pa.RecordBatch:
        positions, hashes = chunk.ngrams(window)
        unique_hashes, first_idx, counts = np.unique(
            hashes, return_index=True, return_counts=True
        )
        return edge_packer.pack(
            hash=unique_hashes,
            chunk=chunk.number,
            at=positions[first_idx],
            again=counts > 1,
        )

    def assign_origins(bucket: pa.Table) -> pa.Table:
        edges = edge_packer.unpack(bucket)
        edge_ids = dense_codes(edges["hash"])
        is_repeated = edges["again"] | (np.bincount(edge_ids)[edge_ids] > 1)
        origins = np.full(len(edges), np.iinfo(np.int64).max)
        edge_ids = edge_ids[is_repeated]
        chunk_ids = edges["chunk"][is_repeated]
        positions = edges["at"][is_repeated]
        np.minimum.at(origins, edge_ids, chunk_ids.astype(np.int64) << 31 | positions)
        return pa.table(
            repeat_packer.pack(chunk=chunk_ids, at=positions, origin=origins[edge_ids])
        )

    repeated_edges = edge_packer.by_bucket(
        corpus.emit(pack_distinct_edges)
    ).applyInArrow(assign_origins, BLOCK_SCHEMA)
    return store_and_clean_shuffle(repeated_edges, "repeated-edges")


def _find_repeated_edge_runs(corpus: HashedCorpus, window: int) -> DataFrame:
    """Return one row per run of repeated edges with consecutive origins.

    Each row has the document ``key``, the ``start`` word offset, the number of ``edges`` and the
    ``origin`` of the first edge.
    """

    def encode_runs(chunk: Chunk, repeats: np.ndarray) -> pa.Table:
        positions, hashes = chunk.ngrams(window)
        edge_ids = dense_codes(hashes)
        origin_by_edge = np.full(len(positions), -1)
        origin_by_edge[edge_ids[np.searchsorted(positions, repeats["at"])]] = repeats[
            "origin"
        ]
        origins = origin_by_edge[edge_ids]
        positions = positions[origins >= 0]
        origins = origins[origins >= 0]
        is_run_start = (np.diff(positions, prepend=-2) != 1) | (
            np.diff(origins, prepend=-2) != 1
        )
        is_run_start |= np.diff(chunk.words.owners[positions], prepend=-1) != 0
        run_starts = np.flatnonzero(is_run_start | (origins % _SEGMENT == 0))
        text_idx = chunk.words.owners[positions[run_starts]]
        return pa.table(
            {
                "key": chunk.keys.take(text_idx),
                "start": (positions[run_starts] - chunk.words.starts[text_idx]).astype(
                    np.int32
                ),
                "edges": np.diff(run_starts, append=len(positions)).astype(np.int32),
                "origin": origins[run_starts],
            }
        )

    schema = f"key {DOCUMENT_KEY_TYPE}, start int, edges int, origin bigint"
    repeated_edges = _find_repeated_edges(corpus, window)
    runs = corpus.receive(repeated_edges, corpus.by_chunk(_REPEAT), encode_runs, schema)
    return store_and_clean_shuffle(runs, "stretches")


def find_repeated_paths(corpus: HashedCorpus, window: int) -> DataFrame:
    """Return the repeated nonbranching ``paths`` for each document ``key`` that has any.

    Each path is a range of window positions, from ``start`` (inclusive) to ``stop`` (exclusive).
    """
    entry_offset = (F.col("origin") % _SEGMENT).cast("int")
    runs = _find_repeated_edge_runs(corpus, window).select(
        "key",
        (F.col("origin") - entry_offset).alias("segment"),
        entry_offset.alias("entry"),
        (entry_offset + F.col("edges")).alias("exit"),
        (F.col("start") - entry_offset).alias("shift"),
    )
    junctions = (
        runs.select("segment", F.explode(F.array("entry", "exit")).alias("junction"))
        .groupBy("segment")
        .agg(
            F.sort_array(F.collect_set("junction")).alias("junctions"),
            F.count("*").alias("ends"),
        )
    )
    entry_idx, exit_idx = (
        F.array_position("junctions", F.col(name)) for name in ("entry", "exit")
    )
    paths = F.zip_with(
        F.slice("junctions", entry_idx, exit_idx - entry_idx),
        F.slice("junctions", entry_idx + 1, exit_idx - entry_idx),
        lambda start, stop: F.struct(
            (start + F.col("shift")).alias("start"),
            (stop + F.col("shift")).alias("stop"),
        ),
    )
    joined = LookupTable(junctions, "segment", "ends").attach(
        runs, "segment", "junctions"
    )
    return joined.groupBy("key").agg(F.flatten(F.collect_set(paths)).alias("paths"))


def _path_word_offsets(
    paths: pa.Array, words: EncodedWords
) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-text path ranges to start and stop offsets in the flattened word array."""
    text_offsets = np.repeat(
        words.starts, pc.list_value_length(paths).fill_null(0).to_numpy()
    )
    start, stop = paths.flatten().flatten()
    return text_offsets + start.to_numpy(), text_offsets + stop.to_numpy()


def _compute_path_digests(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each path's first occurrence in each text, with a digest of the words it covers."""
    for batch in batches:
        batch = batch.filter(batch["paths"].is_valid())
        for rows in (batch[row_slice] for row_slice in iter_slices(batch["text"])):
            words = EncodedWords.of(rows["text"])
            start, stop = map(np.sort, _path_word_offsets(rows["paths"], words))
            text_bytes = b" ".join(words.joined().cast(pa.binary()).to_pylist())
            byte_lengths = pc.binary_length(words.vocabulary).to_numpy()[words.codes]
            offsets = np.append(0, np.cumsum(byte_lengths + 1))
            spans = zip(
                offsets[start].tolist(), (offsets[stop + window - 1] - 1).tolist()
            )
            digests = pa.array(
                [hashlib.sha256(text_bytes[a:b]).digest()[:16] for a, b in spans]
            )
            digest_ids = digests.dictionary_encode().indices.to_numpy()
            text_idx = words.owners[start]
            _, first_idx = np.unique(
                text_idx * len(digests) + digest_ids, return_index=True
            )
            yield pa.record_batch(
                {
                    "digest": digests,
                    "key": rows["key"].take(text_idx),
                    "start": (start - words.starts[text_idx]).astype(np.int32),
                    "stop": (stop - words.starts[text_idx]).astype(np.int32),
                }
            ).take(first_idx)


def _remove_duplicate_spans(
    window: int, texts: pa.Array, paths: pa.Array, originals: pa.Array
) -> pa.StructArray:
    words = EncodedWords.of(texts)

    def build_span_mask(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        size = len(words.codes) + 1
        deltas = np.bincount(start, minlength=size) - np.bincount(stop, minlength=size)
        return np.cumsum(deltas[:-1]) > 0

    is_repeated, is_original = (
        build_span_mask(*_path_word_offsets(ranges, words))
        for ranges in (paths, originals)
    )
    duplicate_starts = np.flatnonzero(is_repeated & ~is_original)
    is_removed = build_span_mask(duplicate_starts, duplicate_starts + window)

    positions = np.flatnonzero(is_removed)
    first_idx = np.flatnonzero(
        np.diff(positions + words.owners[positions], prepend=-2) != 1
    )
    text_idx = words.owners[positions[first_idx]]
    start = positions[first_idx] - words.starts[text_idx]
    spans = to_struct_array(
        start=start, stop=start + np.diff(first_idx, append=len(positions))
    )
    return to_struct_array(
        n_words=words.lengths,
        n_removed=words.total(is_removed).astype(np.int64),
        removed=to_list_array(spans, np.bincount(text_idx, minlength=len(texts))),
        text=words.joined(~is_removed),
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, **memory_options: int
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. Earlier means a smaller ``doc_id``
    (nulls last), or an earlier start in the same text. Duplicates are detected on the input text,
    before any removal.

    For each row, returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans of word
    positions and the remaining ``text``, joined by single spaces. Null text becomes empty, and text
    shorter than a window keeps all its words. Identical rows are treated as the same document, not
    as duplicates of each other. ``memory_options`` are forwarded to :class:`HashedCorpus`.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    paths = store_and_clean_shuffle(
        find_repeated_paths(HashedCorpus(docs, **memory_options), window), "paths"
    )
    docs_with_paths = docs.select(document_key().alias("key"), "text").join(
        paths, "key", "left"
    )
    path_digests = docs_with_paths.mapInArrow(
        partial(_compute_path_digests, window),
        f"digest binary, key {DOCUMENT_KEY_TYPE}, start int, stop int",
    )
    originals = (
        path_digests.groupBy("digest")
        .agg(F.min(F.struct("key", "start", "stop")).alias("earliest"))
        .select("earliest.*")
        .groupBy("key")
        .agg(F.collect_list(F.struct("start", "stop")).alias("originals"))
    )
    deduplicate_udf = sliced_udf(
        docs.sparkSession,
        partial(_remove_duplicate_spans, window),
        "n_words bigint, n_removed bigint, removed array<struct<start: bigint, stop: bigint>>, "
        "text string",
    )
    return (
        docs_with_paths.join(originals, "key", "left")
        .select(
            "key.doc_id", deduplicate_udf("text", "paths", "originals").alias("cut")
        )
        .select("doc_id", "cut.*")
    )
