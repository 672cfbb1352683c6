r"""Text normalisation and tokenization.

Whitespace always means ASCII whitespace (Java's ``\s``), so a non-breaking space never separates
tokens. Letters and numbers include all scripts (Unicode categories L and N).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{N}_]+"

# The ASCII classes come first because they are the quickest to test and match most characters.
_NON_PUNCTUATION_PATTERN = r"[\w\s\p{L}\p{N}]+"

# Each literal adds query planning time, so larger stop word lists are not inlined.
_MAX_INLINE_STOP_WORDS = 10_000


def let(value: Column | str, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row instead of once per reference."""
    return F.get(F.transform(F.array(value), body), 0)


def empty_to_null(value: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(value, F.lit(""))


def normalize_text(text: Column | str) -> Column:
    """Keep only letters, numbers, underscores and whitespace, then lowercase the result."""
    return F.lower(
        F.array_join(F.regexp_extract_all(text, F.lit(_NON_PUNCTUATION_PATTERN), 0), "")
    )


def tokenize(text: Column | str) -> Column:
    """Lowercase and split on whitespace into non-empty tokens, preserving punctuation."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\S+"), 0)


def drop_blank_tokens(tokens: Column | str) -> Column:
    """Trim each token of pre-tokenized input, then drop null and empty tokens."""
    trimmed = F.transform(
        tokens, lambda token: F.regexp_replace(token, r"\A\s+|\s+\z", "")
    )
    return F.filter(trimmed, lambda token: token != "")


def remove_stop_words(tokens: Column | str, stop_words: Collection[str]) -> Column:
    """Remove stop words, preserving order and duplicates among the remaining tokens.

    Typical lists are inlined in the query plan. Very large ones are sent to a UDF as a hash set.
    """
    if len(stop_words) <= _MAX_INLINE_STOP_WORDS:
        return F.filter(tokens, lambda token: ~token.isin(sorted(stop_words)))
    excluded = frozenset([None, *stop_words])

    @F.arrow_udf("array<string>")
    def filter_stop_words(batch: pa.Array) -> pa.Array:
        filtered = [
            row and [word for word in row if word not in excluded]
            for row in batch.to_pylist()
        ]
        return pa.array(filtered, pa.list_(pa.string()))

    return filter_stop_words(tokens)


def clean_tokens(text: Column | str, stop_words: Collection[str]) -> Column:
    """Normalise and tokenize text, then remove stop words.

    Punctuation is stripped first, so "Don't" becomes "dont" and no longer matches a stop word.
    """
    tokens = F.regexp_extract_all(normalize_text(text), F.lit(r"\S+"), 0)
    return remove_stop_words(tokens, stop_words)


def content_terms(
    text: Column | str, stop_words: Collection[str], min_length: int = 4
) -> Column:
    """Extract alphabetic tokens of at least ``min_length`` letters, excluding stop words.

    Tokens containing punctuation or digits are dropped rather than cleaned.
    """
    term_pattern = F.lit(rf"(?<!\S)\p{{L}}{{{min_length},}}+(?!\S)")
    return remove_stop_words(
        F.regexp_extract_all(F.lower(text), term_pattern, 0), stop_words
    )


def _concat_pairwise(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda x, y: F.concat(x, F.lit(" "), y))


def ngrams(tokens: Column | str, n: int = 2) -> Column:
    """Return the n-grams of a token array as space-separated strings."""
    if n < 1:
        raise ValueError(f"n must be at least 1, not {n}")

    def build_ngrams(items: Column) -> Column:
        count = F.greatest(F.size(items) - (n - 1), F.lit(0))
        return reduce(
            _concat_pairwise,
            (F.slice(items, start, count) for start in range(1, n + 1)),
        )

    return let(tokens, build_ngrams)


def token_counts(tokens: Column | str) -> Column:
    """Return each distinct ``term`` in a token array with its count ``n``, sorted by term.

    Run-length encoding the sorted array avoids the shuffle required by explode and groupBy.
    """

    def run_length_encode(terms: Column) -> Column:
        def get_run_end(term: Column, i: Column) -> Column:
            return F.when(~term.eqNullSafe(F.get(terms, i + 1)), i + 1)

        def build_counts(run_ends: Column) -> Column:
            def encode_run(end: Column, i: Column) -> Column:
                length = end - F.coalesce(F.get(run_ends, i - 1), F.lit(0))
                term = F.get(terms, end - 1)
                return F.struct(term.alias("term"), length.cast("bigint").alias("n"))

            return F.transform(run_ends, encode_run)

        return let(F.array_compact(F.transform(terms, get_run_end)), build_counts)

    return let(F.sort_array(tokens), run_length_encode)


def words(text: Column | str) -> Column:
    """Extract lowercase words, defined as sequences of letters, numbers and underscores."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)


def has_word(text: Column | str, word: str) -> Column:
    """Check for a case-insensitive whole-word match: "rain" matches "#Rain!" but not "rainy"."""
    target = F.lower(F.lit(word))
    # The substring check is much cheaper than tokenizing and rules out most texts.
    return F.contains(F.lower(text), target) & F.array_contains(words(text), target)


def hashtags(text: Column | str) -> Column:
    """Extract distinct lowercase hashtags without the leading "#"."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(f"#({WORD})"), 1))


def matches_topic(text: Column | str, topic: str) -> Column:
    """Check whether text contains every space-separated term in ``topic``, in any case and order.

    Plain terms match whole words with or without a leading "#". "#rain" matches only the hashtag.
    """
    terms = topic.split()
    if not terms or not all(re.fullmatch(r"#?\w+", term) for term in terms):
        raise ValueError(f"a topic consists of words and hashtags, unlike {topic!r}")
    word_conditions = [has_word(text, term.removeprefix("#")) for term in terms]
    tags = [F.lower(F.lit(term[1:])) for term in terms if term.startswith("#")]
    return reduce(
        and_,
        [*word_conditions, *(F.array_contains(hashtags(text), tag) for tag in tags)],
    )
