"""Test that packed records reach the correct bucket intact, including across multiple shuffles."""

import numpy as np
import pyarrow as pa
import pytest

from quillmesh.llm.batches import iter_slices
from quillmesh.llm.packing import BLOCK_SCHEMA, RecordPacker
from quillmesh.session import distribute_package
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("fan_out", [3, 64])
def test_records_are_routed_to_correct_bucket(spark, fan_out):
    distribute_package(spark)
    packer = RecordPacker(np.dtype([("key", "u8"), ("value", "i4")]), 37, fan_out)

    def pack(batches):
        for batch in batches:
            packed = packer.pack(
                key=batch["id"].to_numpy(), value=-batch["id"].to_numpy()
            )
            assert packed.num_rows <= fan_out
            yield packed

    def unpack(blocks):
        records = packer.unpack(blocks)
        buckets = pa.repeat(blocks["bucket"][0], len(records))
        return pa.table({"bucket": buckets, "value": records["value"].copy()})

    grouped = packer.by_bucket(
        spark.range(1000, numPartitions=3).mapInArrow(pack, BLOCK_SCHEMA)
    )
    actual = grouped.applyInArrow(unpack, "bucket bigint, value int")
    assert collect_sorted_rows(actual) == sorted(
        (key % 37, -key) for key in range(1000)
    )


def test_slices_are_bounded_without_splitting_texts():
    texts = pa.array(["aaa", None, "bb", "c" * 10, "", "d", "e", "f"])
    assert list(iter_slices(texts, 5, 3)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 7),
        slice(7, 8),
    ]
