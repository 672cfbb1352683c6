"""Test text, time and message column functions and term lookups. All texts are synthetic."""

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from quillmesh.functions import text
from quillmesh.functions.messages import (
    decode_sentiment,
    encode_sentiment,
    sentiment_name,
)
from quillmesh.functions.times import utc_date, window_start
from quillmesh.operators import lexicon as lexicon_module
from quillmesh.operators.dictionary import TermDictionary
from quillmesh.operators.lexicon import Lexicon, lemmatize_text, tag_word_classes
from quillmesh.operators.search import search_once
from quillmesh.operators.sentiment import score_posts, score_sentences
from tests.odd_rows import at, encode_message_value
from tests.support import get_executed_plan, table, collect_sorted_rows


def evaluate_column(spark, column):
    return spark.range(1).select(column).first()[0]


@pytest.mark.parametrize(
    ("raw", "normalized"),
    [
        ("Été, it's a_b!", "été its a_b"),
        ("a\u00a0b\u200bc\u0301 \t½🙂", "abc \t½"),
        ("end.Next", "endnext"),
    ],
)
def test_normalize_text(spark, raw, normalized):
    assert evaluate_column(spark, text.normalize_text(F.lit(raw))) == normalized


def test_tokenize_splits_only_on_ascii_whitespace(spark):
    assert evaluate_column(spark, text.tokenize(F.lit(" A  b,\x0bc\u00a0d "))) == [
        "a",
        "b,",
        "c\u00a0d",
    ]


def test_blank_tokens_are_dropped_after_trimming(spark):
    assert evaluate_column(
        spark, text.drop_blank_tokens(F.lit(["", " a\t", None, "\n", "b c"]))
    ) == [
        "a",
        "b c",
    ]


def test_stop_word_removal_preserves_order_and_duplicates(spark):
    tokens = F.lit(["b", "the", "a", "b"])
    assert evaluate_column(spark, text.remove_stop_words(tokens, ["the"])) == [
        "b",
        "a",
        "b",
    ]
    assert evaluate_column(spark, text.remove_stop_words(tokens, [])) == [
        "b",
        "the",
        "a",
        "b",
    ]


def test_content_terms_excludes_tokens_with_punctuation(spark):
    terms = text.content_terms(F.lit("The door, stood open about ten 4four"), ["about"])
    assert evaluate_column(spark, terms) == ["stood", "open"]


def test_ngrams_and_token_counts_match_python(spark):
    rng = random.Random(1)
    token_lists = [
        rng.choices(["a", "b", "é", "石", "aa"], k=size) for size in range(12)
    ]
    df = table(
        spark, [(tokens,) for tokens in [*token_lists, None]], "tokens array<string>"
    )
    *actual, null_row = df.select(
        text.ngrams("tokens"), text.ngrams("tokens", 3), text.token_counts("tokens")
    ).collect()
    assert tuple(null_row) == (None, None, None)
    for tokens, (bigrams, trigrams, counts) in zip(token_lists, actual, strict=True):
        assert bigrams == [" ".join(ngram) for ngram in zip(tokens, tokens[1:])]
        assert trigrams == [
            " ".join(ngram) for ngram in zip(tokens, tokens[1:], tokens[2:])
        ]
        assert counts == sorted(Counter(tokens).items())


@pytest.mark.parametrize(
    ("post", "matches"),
    [
        ("#Rain", True),
        ("RAIN!", True),
        ("rain's", True),
        ("rainy", False),
        ("rain_fan", False),
    ],
)
def test_has_word(spark, post, matches):
    assert evaluate_column(spark, text.has_word(F.lit(post), "Rain")) is matches


def test_hashtags_are_distinct_and_lowercase(spark):
    assert evaluate_column(spark, text.hashtags(F.lit("#A x#b#a # c #é_1!"))) == [
        "a",
        "b",
        "é_1",
    ]


def test_message_values_round_trip(spark):
    encoded = encode_sentiment("id")
    actual = spark.range(5).select(encoded, decode_sentiment(encoded)).collect()
    assert actual == [(encode_message_value(n), n) for n in range(5)]
    assert evaluate_column(spark, sentiment_name(F.lit(4))) == "very positive"


def test_time_buckets_ignore_session_time_zone(shuffling_spark):
    timestamps_df = table(
        shuffling_spark, [(at(0),), (at(29.999),), (at(30),), (at(60),)], "t timestamp"
    )
    actual = timestamps_df.select(
        F.unix_seconds(window_start("t")), utc_date("t")
    ).collect()
    assert [start for start, _ in actual] == [at(m).timestamp() for m in (0, 0, 30, 60)]
    assert [day for _, day in actual] == [date(2025, 3, 7)] * 3 + [date(2025, 3, 8)]


@pytest.mark.parametrize("max_broadcast_terms", [2, 1], ids=["in tasks", "by join"])
def test_dictionary_lookup_preserves_order_duplicates_and_nulls(
    shuffling_spark, max_broadcast_terms
):
    entries_df = table(shuffling_spark, [("a", 1), ("é", 2)], "term string, value int")
    token_lists = [
        ["é", "x", "a", "a"],
        None,
        [],
        ["a", None],
        ["x"],
        ["x"],
        ["a"] * 3_000,
    ]
    tokens_df = table(
        shuffling_spark, enumerate(token_lists), "n int, tokens array<string>"
    ).coalesce(1)
    actual = TermDictionary(entries_df, max_broadcast_terms).look_up(
        tokens_df, "tokens", "values"
    )
    expected = [[2, None, 1, 1], None, [], [1, None], [None], [None], [1] * 3_000]
    assert [values for _, _, values in collect_sorted_rows(actual)] == expected


def test_lemmatization_uses_part_of_speech_without_shuffle(spark, lexicon):
    texts_df = table(
        spark, [("The best doors: saw leaves, stood better",)], "text string"
    )
    tagged_df = tag_word_classes(lemmatize_text(texts_df, "text", lexicon), lexicon)
    row = tagged_df.first()
    assert row.classes == ["adjective", "noun", "verb", "noun", "noun", "adverb"]
    assert row.lemmas == ["better", "the", "see", "leaf", "stood", "better"]
    assert "Exchange" not in get_executed_plan(tagged_df)


def test_builtin_lexicon_only_removes_stop_words(spark):
    english_lexicon = Lexicon.english(spark)
    texts_df = table(spark, [("The leaves",)], "text string")
    assert len(english_lexicon.stop_words) == 181
    assert lemmatize_text(texts_df, "text", english_lexicon).first().lemmas == [
        "leaves"
    ]


def test_large_and_small_stop_word_lists_give_same_results(spark):
    entries_df = spark.range(30_000).selectExpr(
        "concat('w', id) AS term", "true AS is_stop"
    )
    large_stop_list = Lexicon(entries_df).stop_words
    rows = [(0, ["b", "w7", None, "é", "b", "w29999"]), (1, ["w7"]), (2, []), (3, None)]
    tokens_df = table(spark, rows, "n int, tokens array<string>")
    for stop_words in (large_stop_list, ["w7", "w29999"]):
        filtered_tokens = text.remove_stop_words("tokens", stop_words)
        assert collect_sorted_rows(
            tokens_df.select("n", filtered_tokens, text.token_counts(filtered_tokens))
        ) == [
            (0, ["b", "é", "b"], [("b", 2), ("é", 1)]),
            (1, [], []),
            (2, [], []),
            (3, None, None),
        ]
    documents_df = table(
        spark, [(1, "w7 rain"), (2, "w8 sun")], "doc_id bigint, text string"
    )
    assert collect_sorted_rows(
        search_once(documents_df, "W8 rain", large_stop_list).select("doc_id")
    ) == [(1,)]


def test_oversized_stop_word_list_raises(lexicon, monkeypatch):
    monkeypatch.setattr(lexicon_module, "MAX_STOP_WORDS", 3)
    with pytest.raises(ValueError, match="stop words"):
        assert Lexicon(lexicon.entries).stop_words


@pytest.mark.parametrize(
    ("post", "sentences", "sentiment"),
    [
        ("Best match. Trash pitch.", [(2, 3), (2, 0)], 3),
        ("trash trash\nbetter good", [(4, 1)], 1),
        ("better better?! ... not", [(2, 4), (1, 1)], 4),
        ("?! 🙂", [], 2),
    ],
)
def test_sentiment_is_clamped_after_summing(spark, lexicon, post, sentences, sentiment):
    posts_df = table(spark, [(post,)], "text string")
    assert score_sentences(posts_df, lexicon).first().sentences == sentences
    assert score_posts(posts_df, lexicon).first() == (post, len(sentences), sentiment)


def test_million_word_text_is_processed_without_truncation(spark, lexicon):
    book_df = spark.range(1).select(
        F.repeat(F.lit("Saw the best doors. "), 250_000 + F.col("id"))
    )
    book_df = lemmatize_text(book_df.toDF("text"), "text", lexicon)
    bigrams = book_df.select(text.token_counts(text.ngrams("lemmas"))).first()[0]
    assert bigrams == [
        ("better the", 250_000),
        ("see better", 250_000),
        ("the see", 249_999),
    ]
    assert score_posts(book_df, lexicon).select("n_sentences", "sentiment").first() == (
        250_000,
        3,
    )
