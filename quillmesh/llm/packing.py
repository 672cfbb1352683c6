"""Store per-word corpus records as compressed blocks, with many records per row.

One Spark row per n-gram would take several times the space of the text and dominate job runtime.
Instead, tasks pack the records of each hash bucket into a compressed block, Spark shuffles and
groups the blocks, and the task that receives a bucket unpacks it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from quillmesh.llm.batches import iter_slices

BLOCK_SCHEMA = "bucket bigint, block binary"
_RELAY_BYTES = 1 << 22


def compress(arrays: list[np.ndarray]) -> pa.Array:
    """Compress each array into one block, grouping bytes by significance to improve compression."""
    compressor = zstandard.ZstdCompressor(level=1)
    byte_planes = (
        array.view(np.uint8).reshape(-1, array.itemsize).T.tobytes() for array in arrays
    )
    return pa.array(map(compressor.compress, byte_planes), pa.binary())


def decompress(blocks: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Decompress blocks and concatenate them into one array."""
    decompressor = zstandard.ZstdDecompressor()
    itemsize = dtype.itemsize
    byte_planes = [np.empty((itemsize, 0), np.uint8)]
    for block in blocks:
        content = decompressor.decompress(block.as_buffer())
        byte_planes.append(np.frombuffer(content, np.uint8).reshape(itemsize, -1))
    return np.concatenate(byte_planes, axis=1).T.flatten().view(dtype)


@dataclass(frozen=True)
class RecordPacker:
    """Packs records of one ``dtype`` into blocks, bucketed by their first field modulo ``buckets``.

    A task writes to at most ``fan_out`` bucket ranges. If there are more buckets, an additional
    shuffle splits each range, so blocks stay full regardless of corpus size.
    """

    dtype: np.dtype
    buckets: int
    fan_out: int = 8192

    def pack(self, **fields: np.ndarray | int) -> pa.RecordBatch:
        """Pack records, given as one argument per field, into ``bucket`` and ``block`` rows."""
        records = np.empty(len(fields[self.dtype.names[0]]), self.dtype)
        for name in self.dtype.names:
            records[name] = fields[name]
        return self._blocks(records, self._range_widths()[0])

    def unpack(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Return all records in the packed rows."""
        return decompress(rows["block"], self.dtype)

    def repacked(self, packed: DataFrame) -> DataFrame:
        """Repack rows that were packed with a different bucket count."""
        return packed.mapInArrow(
            partial(self._divide, self._range_widths()[0]), BLOCK_SCHEMA
        )

    def by_bucket(self, packed: DataFrame) -> GroupedData:
        """Group packed rows so that each group holds all records of one bucket."""
        for width in self._range_widths()[1:]:
            rebalanced = packed.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket"
            )
            packed = rebalanced.mapInArrow(partial(self._divide, width), BLOCK_SCHEMA)
        return packed.toDF("bucket", "block").groupBy("bucket")

    def _range_widths(self) -> list[int]:
        """Return the number of buckets a block may span at each shuffle, ending with 1."""
        widths = [1]
        while (
            split_factor := math.ceil(self.buckets / (widths[0] * self.fan_out))
        ) > 1:
            widths.insert(0, widths[0] * min(split_factor, self.fan_out))
        return widths

    def _divide(
        self, width: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["block"], _RELAY_BYTES):
                yield self._blocks(self.unpack(batch[row_slice]), width)

    def _blocks(self, records: np.ndarray, width: int) -> pa.RecordBatch:
        range_ids = records[self.dtype.names[0]] % self.buckets // width
        order = np.argsort(
            range_ids.astype(np.min_scalar_type(self.buckets // width)), kind="stable"
        )
        range_ids = range_ids[order].astype(np.int64)
        starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
        blocks = compress(np.split(records.take(order), starts)[1:])
        return pa.record_batch({"bucket": range_ids[starts], "block": blocks})
