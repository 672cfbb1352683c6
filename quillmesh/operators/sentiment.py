"""Sentiment of sentences and posts from word weights, on the scale 0 to 4.

Everything happens inside the row, so a stream can be scored without state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmesh.functions.messages import NEUTRAL, VERY_NEGATIVE, VERY_POSITIVE
from quillmesh.functions.text import WORD
from quillmesh.operators.dictionary import TermDictionary
from quillmesh.operators.lexicon import Lexicon

SENTENCE_TERMINATORS = ".!?"


def _score(start: Column, end: Column) -> Column:
    """The score of the ``_weights`` from place ``start`` up to the sentence end at ``end``.

    They are read in place, because ``slice`` would copy the whole array for every sentence.
    """

    def add(total: Column, place: Column) -> Column:
        return total + F.coalesce(
            F.when(place < end, F.element_at("_weights", place)), F.lit(0)
        )

    total = F.rint(F.aggregate(F.sequence(start, end), F.lit(float(NEUTRAL)), add))
    return F.least(F.greatest(total, F.lit(VERY_NEGATIVE)), F.lit(VERY_POSITIVE)).cast(
        "int"
    )


def weigh_sentences(
    df: DataFrame,
    weights: TermDictionary,
    text: str = "text",
    factors: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add ``sentences``: the ``n_words`` and ``sentiment`` of each sentence that has words.

    A sentence scores 2 plus the weights of its words; the sum is rounded and clamped to the scale.
    ``factors`` maps the words of one sentence to a number for each, by which its weight is scaled.
    """
    closed_text = F.concat(F.lower(text), F.lit("."))
    tokens = F.regexp_extract_all(
        closed_text, F.lit(f"{WORD}|[{SENTENCE_TERMINATORS}]"), 0
    )
    weighted = weights.look_up(df.withColumn("_tokens", tokens), "_tokens", "_weights")
    if factors:
        by_sentence = F.transform(
            F.split(F.lower(text), f"[{SENTENCE_TERMINATORS}]"),
            lambda piece: F.array_append(
                factors(F.regexp_extract_all(piece, F.lit(WORD), 0)), 0.0
            ),
        )
        scaled = F.zip_with(
            "_weights", F.flatten(by_sentence), lambda weight, by: weight * by
        )
        # Exploding one element makes this a column of its own, computed once and not per word.
        weighted = weighted.withColumn("_weights", F.explode_outer(F.array(scaled)))
    ends = F.transform(
        "_tokens", lambda token, i: F.when(token.isin(*SENTENCE_TERMINATORS), i + 1)
    )

    def sentence(end: Column, index: Column) -> Column:
        start = F.coalesce(F.get("_ends", index - 1), F.lit(0)) + 1
        return F.struct(
            (end - start).alias("n_words"), _score(start, end).alias("sentiment")
        )

    sentences = F.filter(
        F.transform("_ends", sentence), lambda piece: piece["n_words"] > 0
    )
    return (
        weighted.withColumn("_ends", F.array_compact(ends))
        .withColumn("sentences", sentences)
        .drop("_tokens", "_weights", "_ends")
    )


def score_sentences(df: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """:func:`weigh_sentences` by the word weights of a lexicon."""
    return weigh_sentences(df, lexicon.weights, text)


def score_posts(df: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Add ``n_sentences`` and ``sentiment``: the highest sentence score, or neutral without any."""
    best = F.array_max(F.col("sentences")["sentiment"])
    summary = {
        "n_sentences": F.size("sentences"),
        "sentiment": F.coalesce(best, F.lit(NEUTRAL)),
    }
    return score_sentences(df, lexicon, text).withColumns(summary).drop("sentences")
