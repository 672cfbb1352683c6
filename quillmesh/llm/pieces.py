"""SentencePiece encoding and decoding that exactly matches the reference library's output.

A sequence of pieces is the BPE encoding of a text if and only if every adjacent pair is compatible,
meaning its concatenation encodes to the same pair (van Antwerpen and Neubeck, "So many tokens, so
little time", 2024). The encoder therefore never runs BPE merges over a full text. It takes the
longest match at each position and backtracks to shorter ones while the piece is incompatible with
its predecessor. Failed positions are never revisited, which keeps encoding linear in text length.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from functools import cached_property, lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from quillmesh.llm.batches import (
    EncodedWords,
    to_list_array,
    sliced_udf,
    to_struct_array,
)
from quillmesh.llm.piece_model import SPACE_MARKER, PieceModel

_SEGMENT_CACHE_SIZE = 1 << 18
_PAIR_CACHE_SIZE = 1 << 18
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")
_PAIR_BITS = 22

# Intermediate arrays use roughly 30 times as much memory as the input text.
_MAX_SLICE_SIZE = 1 << 19


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _pair_slots(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash character pairs to table slots. A collision only skips a possible segment split."""
    return (first << _PAIR_BITS // 2 ^ second) & (1 << _PAIR_BITS) - 1


class _Encoder:
    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._suits = lru_cache(_PAIR_CACHE_SIZE)(
            lambda a, b: self._merge(a + b) == [a, b]
        )
        self._segment_ids = lru_cache(_SEGMENT_CACHE_SIZE)(self._packed_ids)
        self._joinable = np.zeros(1 << _PAIR_BITS, bool)
        pairs = "".join(
            {piece[i : i + 2] for piece in model.ids for i in range(len(piece) - 1)}
        )
        self._joinable[_pair_slots(*_code_points(pairs).reshape(-1, 2).T)] = True
        self._matcher = ahocorasick.Automaton()
        for piece in model.ids:
            if len(piece) > 1 and self._merge(piece) == [piece]:
                self._matcher.add_word(piece, piece)
        self._matcher.make_automaton()
        self._shorter = {
            piece: self._longest_prefix(piece) for piece in self._matcher.values()
        }
        self._packed = {
            piece: array("i", [i]).tobytes() for piece, i in model.ids.items()
        }

    def encode(self, texts: pa.Array) -> pa.ListArray:
        escaped = pc.replace_substring(texts.fill_null(""), " ", SPACE_MARKER)
        prefixed = pc.binary_replace_slice(escaped, 0, 0, self._model.prefix)
        escaped = pc.if_else(pc.equal(escaped, ""), escaped, prefixed)
        segments = EncodedWords.from_lists(self._segments(escaped))
        packed = list(
            map(self._segment_ids, segments.vocabulary.to_numpy(zero_copy_only=False))
        )
        sizes = np.fromiter(map(len, packed), np.int64) // 4
        ids = to_list_array(np.frombuffer(b"".join(packed), np.int32), sizes)
        return to_list_array(
            ids.take(segments.codes).flatten(), segments.total(sizes[segments.codes])
        )

    def _segments(self, texts: pa.Array) -> pa.ListArray:
        """Split texts between characters that are never adjacent in a piece, e.g. at word boundaries.

        No merge crosses these boundaries, so each distinct segment only needs to be encoded once.
        """
        content = b"".join(texts.cast(pa.binary()).to_pylist())
        row_offsets = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy()))
        code_points = _code_points(content.decode())
        char_offsets = np.flatnonzero(np.frombuffer(content, np.uint8) >> 6 != 0b10)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[char_offsets[1:]] = ~self._joinable[
            _pair_slots(code_points[:-1], code_points[1:])
        ]
        is_boundary[row_offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        segments = pa.StringArray.from_buffers(
            len(boundaries) - 1, *map(pa.py_buffer, (boundaries, content))
        )
        return to_list_array(
            segments, np.diff(np.searchsorted(boundaries, row_offsets))
        )

    def _merge(self, text: str) -> list[str]:
        """Run standard BPE: repeatedly merge the highest-scoring adjacent pair, leftmost on ties."""
        pieces, scores = list(text), self._model.scores
        while True:
            best_score, best_index = None, 0
            for i in range(len(pieces) - 1):
                score = scores.get(pieces[i] + pieces[i + 1])
                if score is not None and (best_score is None or score > best_score):
                    best_score, best_index = score, i
            if best_score is None:
                return pieces
            pieces[best_index] += pieces.pop(best_index + 1)

    def _longest_prefix(self, piece: str) -> str:
        prefixes = (piece[:length] for length in range(len(piece) - 1, 1, -1))
        return next(filter(self._matcher.exists, prefixes), piece[0])

    def _split(self, text: str) -> list[str]:
        longest_matches = [*text, ""]
        size = len(text)
        is_compatible = self._suits
        fallbacks = self._shorter
        for last_index, piece in self._matcher.iter(text):
            longest_matches[last_index + 1 - len(piece)] = piece
        failed_bitset = bytearray(size // 8 + 1)
        pieces, pos, piece = [], 0, longest_matches[0]
        while pos < size:
            end = pos + len(piece)
            if not failed_bitset[end >> 3] >> (end & 7) & 1 and (
                not pos or is_compatible(pieces[-1], piece)
            ):
                pieces.append(piece)
                pos, piece = end, longest_matches[end]
                continue
            while len(piece) == 1:
                failed_bitset[pos >> 3] |= 1 << (pos & 7)
                piece = pieces.pop()
                pos -= len(piece)
            piece = fallbacks[piece]
        return pieces

    def _packed_ids(self, segment: str) -> bytes:
        get_packed_id = self._packed.get
        return b"".join(
            [
                get_packed_id(piece) or self._in_bytes(piece)
                for piece in self._split(segment)
            ]
        )

    def _in_bytes(self, character: str) -> bytes:
        return array(
            "i", [self._model.byte_ids[byte] for byte in character.encode()]
        ).tobytes()


class _Codec:
    def __init__(self, content: bytes) -> None:
        self._model = PieceModel.parse(content)
        self._surfaces = pa.array(
            self._model.surfaces + self._model.opening_surfaces, pa.binary()
        )
        self._visible = np.array([bool(surface) for surface in self._model.surfaces])

    @cached_property
    def _encoder(self) -> _Encoder:
        return _Encoder(self._model)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._encoder.encode(texts)

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return to_struct_array(ids=ids, decoded=self.decode(ids))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy().copy()
        vocab_size = len(self._visible)
        if ((ids < 0) | (ids >= vocab_size)).any():
            raise ValueError(f"piece ids must lie between 0 and {vocab_size - 1}")
        row_offsets = np.append(
            0, np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        )
        visible_positions = np.flatnonzero(self._visible[ids])
        # Control ids produce no output, but a UTF-8 sequence must not be decoded across one.
        boundaries = np.union1d(row_offsets, np.flatnonzero(~self._visible[ids]))
        first_visible = np.unique(np.searchsorted(visible_positions, row_offsets))
        ids[
            visible_positions[first_visible[first_visible < len(visible_positions)]]
        ] += vocab_size
        byte_runs = pc.binary_join(
            to_list_array(self._surfaces.take(ids), np.diff(boundaries)), b""
        ).to_pylist()
        texts = pa.array(map(_decode_utf8, byte_runs), pa.string())
        return pc.binary_join(
            to_list_array(texts, np.diff(np.searchsorted(boundaries, row_offsets))), ""
        )


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", content.decode(errors="surrogateescape"))


@lru_cache(maxsize=1)
def _get_cached_codec(content: bytes) -> _Codec:
    """Return this Python worker's codec, reusing its automaton and segment cache across tasks."""
    return _Codec(content)


class PieceTokenizer:
    """Column functions for a BPE model that is loaded from a local file and shipped with the tasks.

    Rows are processed independently, so duplicate rows and other columns don't affect the result.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._content = Path(path).read_bytes()
        PieceModel.parse(self._content)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids, without BOS or EOS. Null or empty text gives ``[]``."""
        return self._apply(_Codec.encode, "array<int>", text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. Null input decodes to an empty string.

        Invalid UTF-8 bytes become U+FFFD, and out-of-range ids raise an error. Round trips are
        lossless, except that the space marker U+2581 decodes to a space.
        """
        return self._apply(_Codec.decode, "string", ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in one UDF call, returning a struct of ``ids`` and ``decoded``."""
        return self._apply(_Codec.round_trip, "ids array<int>, decoded string", text)

    def _apply(
        self, method: Callable[..., pa.Array], return_type: str, column: Column | str
    ) -> Column:
        content = self._content
        udf = sliced_udf(
            self._spark,
            lambda values: method(_get_cached_codec(content), values),
            return_type,
            _MAX_SLICE_SIZE,
        )
        return udf(column)
