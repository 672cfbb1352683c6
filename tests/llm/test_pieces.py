"""Test token ids and decoded text against the sentencepiece library."""

import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from quillmesh.llm.piece_model import PieceModel
from quillmesh.llm.queries import PIECE_MODEL, piece_tokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, corpus
from tests.support import table, collect_sorted_rows


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def test_round_trip_matches_sentencepiece(spark, library):
    rng = random.Random(0)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(len(library))]
    edge_cases = [
        " ",
        "  ",
        "▁",
        "\n",
        "\t",
        "\x00",
        "🦜",
        "\U0010ffff",
        "�",
        "=",
        "a",
        "<s>",
    ]
    texts = ["".join(rng.choices(pieces, k=60)) for _ in range(1500)]
    texts += [
        "".join(rng.choices(edge_cases, k=rng.randint(1, 12))) for _ in range(500)
    ]
    texts += [
        f"{char * n}{suffix}"
        for char in " =a-."
        for n in range(70)
        for suffix in ("", "the")
    ]
    texts += [
        "ab" * 100_000,
        " " * 50_001 + "x",
        "".join(rng.choices("etaoin", k=200_000)),
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    round_trip = piece_tokenizer(spark).round_trip("text")
    actual = corpus(spark, rows).select("doc_id", round_trip).collect()
    encoded = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    expected = Counter(
        (doc_id, tuple(ids), library.decode(ids)) for doc_id, ids in encoded
    )
    assert (
        Counter((doc_id, tuple(ids), decoded) for doc_id, (ids, decoded) in actual)
        == expected
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library):
    rng = random.Random(1)
    token_ids = [0, 1, 2, 3, 35, 131, 172, 198, 229, 259, 261, 262, 28705, 31999]
    sequences = [rng.choices(token_ids, k=rng.randint(0, 5)) for _ in range(3000)]
    df = table(spark, enumerate([*sequences, None]), "n int, ids array<int>")
    actual = collect_sorted_rows(df.select("n", piece_tokenizer(spark).decode("ids")))
    assert actual == list(enumerate(library.decode(ids) for ids in [*sequences, []]))


def test_rejects_non_bpe_model():
    with pytest.raises(ValueError, match="not of the merge type"):
        PieceModel.parse(b"")


def test_handles_empty_input(spark):
    assert (
        corpus(spark, []).select(piece_tokenizer(spark).encode("text")).collect() == []
    )
