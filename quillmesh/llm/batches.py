"""Executor-side helpers for the corpus operators: size-bounded batch slicing and word encoding."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from quillmesh.session import distribute_package

MAX_SLICE_SIZE = 1 << 21
MAX_SLICE_ROWS = 10_000


def iter_slices(
    values: pa.Array, max_size: int = MAX_SLICE_SIZE, max_rows: int = MAX_SLICE_ROWS
) -> Iterator[slice]:
    """Yield slices of up to ``max_size`` bytes or list items; a larger value gets its own slice."""
    size_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(size_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(values):
        stop_by_size = np.searchsorted(
            end_offsets, max_size + (end_offsets[start - 1] if start else 0), "right"
        )
        stop = int(np.clip(stop_by_size, start + 1, start + max_rows))
        yield slice(start, stop)
        start = stop


def release_memory() -> None:
    """Release freed memory to the OS, since a worker outlives its task and then sits idle."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def sliced_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    max_size: int = MAX_SLICE_SIZE,
    max_rows: int = MAX_SLICE_ROWS,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to batch slices sized by the first column."""
    distribute_package(spark)

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(columns[0], max_size, max_rows):
                yield func(*(column[row_slice] for column in columns))
        release_memory()

    return F.arrow_udf(apply_in_slices, return_type)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Group consecutive ``values`` into lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def dense_codes(values: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each value."""
    return np.unique(values, return_inverse=True)[1]


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words: flat ``codes`` into a ``vocabulary``, and ``lengths`` per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split texts on ASCII whitespace and encode the words. A null text has no words."""
        return cls.from_lists(pc.ascii_split_whitespace(texts.fill_null("")))

    @classmethod
    def from_lists(cls, token_lists: pa.ListArray) -> EncodedWords:
        """Encode one list of tokens per text, dropping empty strings."""
        tokens = token_lists.flatten()
        is_non_empty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_non_empty).cast(pa.string()).dictionary_encode()
        text_idx = pc.list_parent_indices(token_lists).to_numpy()[is_non_empty]
        lengths = np.bincount(text_idx, minlength=len(token_lists))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), lengths)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    @cached_property
    def starts(self) -> np.ndarray:
        """The offset of each text's first word."""
        return np.cumsum(self.lengths) - self.lengths

    def windows(self, size: int) -> np.ndarray:
        """Return the start offsets of all ``size``-word windows that lie within a single text."""
        end_text_idx = self.owners[size - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_idx)] == end_text_idx)

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the per-word values for each text."""
        return np.bincount(self.owners, word_values, len(self.lengths)).astype(
            np.float64
        )

    def joined(self, mask: np.ndarray | None = None) -> pa.Array:
        """Join each text's words with single spaces, optionally filtered by a boolean ``mask``."""
        codes = self.codes if mask is None else self.codes[mask]
        lengths = self.lengths if mask is None else self.total(mask)
        return pc.binary_join(to_list_array(self.vocabulary.take(codes), lengths), " ")
