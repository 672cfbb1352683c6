"""Store a corpus as numbered chunks of hashed words, for jobs that look up every n-gram.

A chunk holds a few megabytes of whole documents. Lookups are deduplicated within each chunk, so
even the most frequent or widely copied n-gram costs only one record per chunk. Chunks are
checkpointed, so a chunk number and position identify the same word across task retries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillmesh.llm.batches import EncodedWords, to_list_array, iter_slices
from quillmesh.llm.documents import DOCUMENT_KEY_TYPE, document_key
from quillmesh.llm.packing import BLOCK_SCHEMA, RecordPacker, compress, decompress
from quillmesh.operators.ordering import number_rows
from quillmesh.session import distribute_package

_CHUNK_SCHEMA = f"keys array<{DOCUMENT_KEY_TYPE}>, lengths binary, codes binary, hashes binary, n_words bigint"

# 2 ** 64 divided by the golden ratio: an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Chunk:
    """A batch of document ``keys`` and ``words``, encoded with a vocabulary of 64-bit hashes."""

    number: int
    keys: pa.StructArray
    words: EncodedWords

    @classmethod
    def from_row(cls, row: pa.Table | pa.RecordBatch) -> Chunk:
        """Deserialize a chunk from a single-row table or batch."""
        words = EncodedWords(
            pa.array(decompress(row["hashes"], np.dtype("u8"))),
            decompress(row["codes"], np.dtype("i4")),
            decompress(row["lengths"], np.dtype("i8")),
        )
        return cls(row["chunk"][0].as_py(), row["keys"][0].values, words)

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and 64-bit hash of each ``size``-word n-gram in each text."""
        word_hashes = self.words.vocabulary.to_numpy()[self.words.codes]
        ngram_hashes = np.zeros(max(0, len(word_hashes) - size + 1), np.uint64)
        for offset in range(size):
            ngram_hashes ^= ngram_hashes >> np.uint64(32)
            ngram_hashes *= _HASH_MULTIPLIER
            ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
        positions = self.words.windows(size)
        return positions, ngram_hashes[positions]


class HashedCorpus:
    """A corpus of hashed words, tokenized on ASCII whitespace with no other normalization.

    A task holds ``chunk_bytes`` of text (or one longer document) and about ``bucket_records``
    records of a hash bucket in memory at a time. Neither setting affects the results.
    """

    def __init__(
        self, docs: DataFrame, chunk_bytes: int = 1 << 23, bucket_records: int = 1 << 19
    ) -> None:
        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in iter_slices(batch["text"], chunk_bytes):
                    keys = batch["key"][row_slice]
                    words = EncodedWords.of(batch["text"][row_slice])
                    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(
                        zero_copy_only=False
                    )
                    hashes = np.fromiter(
                        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64
                    )
                    yield pa.record_batch(
                        {
                            "keys": to_list_array(keys, [len(keys)]),
                            "lengths": compress([words.lengths]),
                            "codes": compress([words.codes]),
                            "hashes": compress([hashes]),
                            "n_words": [len(words.codes)],
                        }
                    )

        spark = docs.sparkSession
        distribute_package(spark)
        encoded = docs.select(document_key().alias("key"), "text").mapInArrow(
            encode, _CHUNK_SCHEMA
        )
        self._chunks = number_rows(encoded, (), "chunk", start=0)
        n_chunks, n_words = self._chunks.agg(F.count("*"), F.sum("n_words")).first()
        self._n_chunks = max(1, n_chunks)
        self.n_words = n_words or 0
        min_buckets = max(
            self.n_words // bucket_records, spark.sparkContext.defaultParallelism
        )
        self._n_buckets = 1 << min_buckets.bit_length()

    def by_hash(self, dtype: np.dtype) -> RecordPacker:
        """Return a packer for up to one record per word, with an n-gram hash as the first field."""
        return RecordPacker(dtype, self._n_buckets)

    def by_chunk(self, dtype: np.dtype) -> RecordPacker:
        """Return a packer for records whose first field is the destination chunk number."""
        return RecordPacker(dtype, self._n_chunks)

    def emit(self, map_fn: Callable[[Chunk], pa.RecordBatch]) -> DataFrame:
        """Apply ``map_fn`` to every chunk and return the packed records it produces."""

        def map_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index in range(batch.num_rows):
                    yield map_fn(Chunk.from_row(batch.slice(row_index, 1)))

        return self._chunks.mapInArrow(map_chunks, BLOCK_SCHEMA)

    def receive(
        self,
        packed: DataFrame,
        packer: RecordPacker,
        process_fn: Callable[[Chunk, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each chunk with the records keyed by its number, and apply ``process_fn``."""

        def process_chunk(chunk: pa.Table, blocks: pa.Table) -> pa.Table:
            return process_fn(Chunk.from_row(chunk), packer.unpack(blocks))

        cogrouped = self._chunks.groupBy("chunk").cogroup(packer.by_bucket(packed))
        return cogrouped.applyInArrow(process_chunk, schema)
