"""Lexical resources: stop words, word classes, lemmas and sentiment weights."""

from __future__ import annotations

from functools import cached_property

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmesh.functions.text import clean_tokens
from quillmesh.operators.dictionary import MAX_BROADCAST_TERMS, TermDictionary
from quillmesh.sources import schemas
from quillmesh.sources.tables import empty_table, read_table

# Maps the first letter of a part-of-speech tag to its word class.
WORD_CLASSES = {"N": "noun", "V": "verb", "J": "adjective", "R": "adverb"}
DEFAULT_WORD_CLASS = "noun"

# Every task and saved classifier holds the full stop word list. Typical lists have a few hundred.
MAX_STOP_WORDS = MAX_BROADCAST_TERMS


def word_class(pos_tag: Column | str) -> Column:
    """Map a part-of-speech tag to its word class. Unknown and null tags default to noun."""
    class_map = F.create_map(
        *(F.lit(item) for entry in WORD_CLASSES.items() for item in entry)
    )
    tag_prefix = F.substring(pos_tag, 1, 1)
    return F.coalesce(
        F.try_element_at(class_map, tag_prefix), F.lit(DEFAULT_WORD_CLASS)
    )


class Lexicon:
    """The word lists for a language, each loaded lazily and cached.

    ``entries`` has one row per ``term`` with ``is_stop``, ``pos_tag`` and ``weight``.
    ``lemma_forms`` has one row per ``term`` and ``word_class`` with its ``lemma``. If omitted,
    every word is its own lemma.
    """

    def __init__(
        self, entries: DataFrame, lemma_forms: DataFrame | None = None
    ) -> None:
        self.entries = entries
        if lemma_forms is None:
            lemma_forms = empty_table(entries.sparkSession, schemas.LEMMA_FORMS)
        self.lemma_forms = lemma_forms

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> Lexicon:
        """Load the ``lexicon`` table and the optional ``lemma_forms`` table from ``data_dir``."""
        entries = read_table(spark, data_dir, "lexicon")
        return cls(entries, read_table(spark, data_dir, "lemma_forms", optional=True))

    @classmethod
    def english(cls, spark: SparkSession) -> Lexicon:
        """Create a lexicon containing only Spark's default English stop words."""
        stop_words = StopWordsRemover.loadDefaultStopWords("english")
        rows = [(term, True, None, None) for term in stop_words]
        return cls(spark.createDataFrame(rows, schemas.LEXICON))

    @cached_property
    def stop_words(self) -> list[str]:
        rows = self.entries.filter("is_stop").select("term").take(MAX_STOP_WORDS + 1)
        if len(rows) > MAX_STOP_WORDS:
            raise ValueError(
                f"the lexicon marks more than {MAX_STOP_WORDS} terms as stop words"
            )
        return sorted(row.term for row in rows)

    @cached_property
    def word_classes(self) -> TermDictionary:
        """A mapping from term to word class, excluding nouns."""
        classes = self.entries.select("term", word_class("pos_tag").alias("value"))
        return TermDictionary(classes.filter(F.col("value") != DEFAULT_WORD_CLASS))

    @cached_property
    def lemmas(self) -> TermDictionary:
        """A mapping from term to lemma, for terms that have a lemma in their own word class."""
        tagged = self.lemma_forms.join(
            self.entries.select("term", "pos_tag"), "term", "left"
        )
        matching = tagged.filter(F.col("word_class") == word_class("pos_tag"))
        return TermDictionary(matching.withColumnRenamed("lemma", "value"))

    @cached_property
    def weights(self) -> TermDictionary:
        """A mapping from term to sentiment weight, for terms with a nonzero weight."""
        weighted = self.entries.filter(F.col("weight") != 0)
        return TermDictionary(weighted.withColumnRenamed("weight", "value"))


def tag_word_classes(
    df: DataFrame, lexicon: Lexicon, tokens: str = "tokens", output: str = "classes"
) -> DataFrame:
    """Add the word class of every token, in token order."""
    mapped_df = lexicon.word_classes.look_up(df, tokens, output)
    classes = F.transform(
        output, lambda value: F.coalesce(value, F.lit(DEFAULT_WORD_CLASS))
    )
    return mapped_df.withColumn(output, classes)


def lemmatize(
    df: DataFrame, lexicon: Lexicon, tokens: str = "tokens", output: str = "lemmas"
) -> DataFrame:
    """Add the lemma of every token, in token order. Tokens without a lemma are kept unchanged."""
    mapped_df = lexicon.lemmas.look_up(df, tokens, output)
    lemmas = F.zip_with(output, tokens, lambda lemma, token: F.coalesce(lemma, token))
    return mapped_df.withColumn(output, lemmas)


def lemmatize_text(df: DataFrame, text: str, lexicon: Lexicon) -> DataFrame:
    """Tokenize a text column, adding the cleaned ``tokens`` and their ``lemmas``."""
    return lemmatize(
        df.withColumn("tokens", clean_tokens(text, lexicon.stop_words)), lexicon
    )
