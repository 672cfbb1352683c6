"""A hierarchical index for exact Hamming-distance search over 64-bit fingerprints.

Fingerprints are sorted by Gray rank, so neighbours share most of their leading bits. Each node
covers consecutive fingerprints and stores their common bits as ``ones`` and ``zeros`` masks
(Tang et al., "Efficient processing of Hamming-distance-based similarity-search queries", 2015). The
search traverses node pairs top-down and prunes a pair once too many of their common bits differ.

A threshold of four differences prunes little on a few leading bits. The bits are therefore treated
as a ring of ``distance + 1`` blocks, with one tree per block rotation. Any two close fingerprints
have a rotation in which the first j blocks contain fewer than j differences, for every j (Qin and
Xiao, "Pigeonring", 2018). Each tree prunes with this tighter bound, and no match is lost overall.

The upper nodes are tables that Spark joins level by level. The subtree for each page of
fingerprints is built in the task that searches it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmesh.graph.components import merge_roots
from quillmesh.graph.structure import to_undirected_edges
from quillmesh.operators.ordering import number_rows
from quillmesh.scratch import store
from quillmesh.session import distribute_package, get_task_slots

_FINGERPRINT_BITS = 64
_TABLE_FAN_OUT = 16
_PAGE_FAN_OUT = 2
_PAIR_BATCH_SIZE = 1 << 16


def _prefix_masks(distance: int) -> list[int]:
    """Return signed masks of the first 1, 2, ... blocks. Index j allows j differing bits."""
    n_blocks = distance + 1
    return [
        -1 << (_FINGERPRINT_BITS - (_FINGERPRINT_BITS * j) // n_blocks)
        for j in range(1, n_blocks + 1)
    ]


def _rotate_left(bits: Column, shift: Column) -> Column:
    wrapped = F.call_function("shiftrightunsigned", bits, _FINGERPRINT_BITS - shift)
    return F.call_function("shiftleft", bits, shift).bitwiseOR(wrapped)


def gray_rank(bits: Column) -> Column:
    """Return a sort key that orders bit patterns by their position in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits.bitwiseXOR(F.lit(-1 << (_FINGERPRINT_BITS - 1)))


def _build_subtree(
    page: np.ndarray, height: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Compute each node's common ones and zeros masks, level by level from the leaves up."""
    levels = [(page, ~page)]
    for _ in range(height):
        starts = np.arange(0, len(levels[-1][0]), _PAGE_FAN_OUT)
        levels.append(
            tuple(np.bitwise_and.reduceat(masks, starts) for masks in levels[-1])
        )
    return levels


def _find_close_pairs(
    page_a: np.ndarray, page_b: np.ndarray, distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs into two pages whose fingerprints satisfy every prefix bound."""
    masks = np.array(_prefix_masks(distance)).view(np.uint64)
    height = max(len(page_a), len(page_b)).bit_length()
    same_page = page_a[0] == page_b[0]
    trees = _build_subtree(page_a, height), _build_subtree(page_b, height)
    child_a, child_b = np.divmod(np.arange(_PAGE_FAN_OUT**2), _PAGE_FAN_OUT)
    stack = [(height, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, a, b = stack.pop()
        if level == 0:
            yield a, b
            continue
        (ones_a, zeros_a), (ones_b, zeros_b) = (tree[level - 1] for tree in trees)
        a = (a[:, None] * _PAGE_FAN_OUT + child_a).ravel()
        b = (b[:, None] * _PAGE_FAN_OUT + child_b).ravel()
        is_valid = (a < len(ones_a)) & (b < len(ones_b)) & ((a <= b) | ~same_page)
        a, b = a[is_valid], b[is_valid]
        diff_bits = ones_a[a] & zeros_b[b] | zeros_a[a] & ones_b[b]
        is_close = reduce(
            and_, (np.bitwise_count(diff_bits & m) <= j for j, m in enumerate(masks))
        )
        a, b = a[is_close], b[is_close]
        for start in range(0, len(a), _PAIR_BATCH_SIZE):
            batch_slice = slice(start, start + _PAIR_BATCH_SIZE)
            stack.append((level - 1, a[batch_slice], b[batch_slice]))


def _search_pages(
    distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of each page pair's matches, with fewer rows than fingerprints."""
    for batch in batches:
        for rotation, *pages in zip(*batch.columns):
            page_a, page_b = (page.values.to_numpy().view(np.uint64) for page in pages)
            vertices, vertex_ids = np.unique(
                np.append(page_a, page_b).view(np.int64), return_inverse=True
            )
            roots = np.arange(len(vertices))
            for a, b in _find_close_pairs(page_a, page_b, distance):
                roots = merge_roots(roots, vertex_ids[a], vertex_ids[len(page_a) + b])
            non_roots = np.flatnonzero(roots != np.arange(len(vertices)))
            rotations = pa.repeat(rotation, len(non_roots))
            yield pa.record_batch(
                {
                    "turn": rotations,
                    "a": vertices[non_roots],
                    "b": vertices[roots[non_roots]],
                }
            )


class GrayIndex:
    """A Hamming-distance index over a DataFrame of distinct ``fingerprint`` values.

    ``pages`` has one row per rotation (``turn``) and page of up to ``page_size`` fingerprints. A
    task searches only two pages at a time, however densely the fingerprints are clustered.
    """

    def __init__(
        self, fingerprints: DataFrame, distance: int, page_size: int = 4096
    ) -> None:
        if not 0 <= distance < _FINGERPRINT_BITS:
            raise ValueError("the distance must be between 0 and 63")
        self._distance, n_blocks = distance, distance + 1
        rotations = F.explode(
            F.lit(
                [(_FINGERPRINT_BITS * block) // n_blocks for block in range(n_blocks)]
            )
        )
        rotated = fingerprints.select("fingerprint", rotations.alias("turn")).select(
            "turn", _rotate_left(F.col("fingerprint"), F.col("turn")).alias("bits")
        )
        ordered = number_rows(rotated, ["turn", gray_rank(F.col("bits"))], start=0)
        n_fingerprints = max(1, ordered.count() // n_blocks)
        page_id = F.floor(F.col("position") % n_fingerprints / page_size).alias("node")
        pages = ordered.groupBy("turn", page_id).agg(
            F.bit_and("bits").alias("ones"),
            F.bit_and(F.bitwise_not("bits")).alias("zeros"),
            F.sort_array(F.collect_list(F.struct("position", "bits")))["bits"].alias(
                "page"
            ),
        )
        self.pages = store(pages, "gray-pages")
        self._height = 0
        while page_size * _TABLE_FAN_OUT**self._height < n_fingerprints:
            self._height += 1

    def level(self, height: int) -> DataFrame:
        """Return ``ones`` and ``zeros`` per ``turn`` and ``node`` at ``height`` above the pages."""
        node = F.floor(F.col("node") / _TABLE_FAN_OUT**height).alias("node")
        common_bits = [F.bit_and(name).alias(name) for name in ("ones", "zeros")]
        return self.pages.groupBy("turn", node).agg(*common_bits)

    def page_pairs(self) -> DataFrame:
        """Return the candidate page pairs ``a`` <= ``b`` left after pruning, for each ``turn``."""
        diff_bits = F.expr("ones_a & zeros_b | zeros_a & ones_b")
        bounds = enumerate(_prefix_masks(self._distance))
        is_close = reduce(
            and_, (F.bit_count(diff_bits.bitwiseAND(m)) <= j for j, m in bounds)
        )
        pairs = self.level(self._height).selectExpr("turn", "node AS a", "node AS b")
        for height in reversed(range(self._height)):
            for side in "ab":
                first_child = F.col(side) * _TABLE_FAN_OUT
                children = F.explode(
                    F.sequence(first_child, first_child + _TABLE_FAN_OUT - 1)
                )
                nodes = self.level(height).toDF(
                    "turn", side, f"ones_{side}", f"zeros_{side}"
                )
                pairs = pairs.withColumn(side, children).join(nodes, ["turn", side])
            pairs = pairs.filter((F.col("a") <= F.col("b")) & is_close).select(
                "turn", "a", "b"
            )
        return pairs

    def links(self) -> DataFrame:
        """Return edges ``a`` < ``b`` with the same connected components as all matching pairs."""
        spark = self.pages.sparkSession
        pairs = self.page_pairs()
        distribute_package(spark)
        for side in "ab":
            pages = self.pages.select("turn", "node", "page").toDF(
                "turn", side, f"page_{side}"
            )
            pairs = pairs.join(pages, ["turn", side])
        edges = (
            pairs.repartition(get_task_slots(spark), "turn", "a", "b")
            .select("turn", "page_a", "page_b")
            .mapInArrow(
                partial(_search_pages, self._distance), "turn int, a bigint, b bigint"
            )
        )
        unrotated = [
            _rotate_left(F.col(side), _FINGERPRINT_BITS - F.col("turn")).alias(side)
            for side in "ab"
        ]
        return to_undirected_edges(edges.select(*unrotated), "a", "b")
