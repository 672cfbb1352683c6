"""Vocabulary and topic modelling for ``book_files``, which has one row per text file.

Terms are alphabetic tokens of four or more characters, excluding stop words. The vocabulary omits
the 20 most frequent terms, which would otherwise dominate every topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmesh.functions.text import content_terms, token_counts
from quillmesh.operators.lexicon import Lexicon
from quillmesh.operators.topics import TopicModel, fit_topics
from quillmesh.operators.vocabulary import (
    Vocabulary,
    assign_doc_ids,
    estimate_frequent_terms,
    term_counts,
)
from quillmesh.scratch import materialize, store
from quillmesh.sources import filesystem
from quillmesh.sources.files import read_whole_files, set_aside_hidden
from quillmesh.sources.reports import headed, write_text_report
from quillmesh.sources.tables import read_texts

NO_TERM = -1


def _count_file_terms(files_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    counts = token_counts(content_terms("content", lexicon.stop_words))
    return files_df.select("file_path", counts.alias("counts"))


def _read_book_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _count_file_terms(
        read_texts(spark, data_dir, "book_files"), Lexicon.load(spark, data_dir)
    )


class BookCorpus:
    """Books with their term ``counts``, tokenised once, and the vocabulary built from them."""

    def __init__(self, counts_df: DataFrame) -> None:
        self.books = materialize(
            counts_df.withColumn("doc_id", F.monotonically_increasing_id())
        )
        self.vocabulary = Vocabulary(term_counts(self.books))

    def fit_topics(self, topics: int = 5, iterations: int = 10) -> TopicModel:
        """Fit a topic model to all books."""
        return fit_topics(
            self.vocabulary.count_vectors(self.books, "doc_id"), topics, iterations
        )


def run_topic_report(
    spark: SparkSession,
    books: str,
    output: str,
    lexicon: Lexicon,
    topics: int = 5,
    iterations: int = 10,
) -> DataFrame:
    """Fit a topic model to a directory of text files and write the top ten terms per topic."""
    filesystem.require_path_absent(spark, output)
    counts_df = _count_file_terms(read_whole_files(spark, books), lexicon)
    # The scan creates a task for every few small files. Repartition so that downstream stages
    # do not inherit its partition count.
    corpus = BookCorpus(counts_df.repartition("file_path"))
    model = corpus.fit_topics(topics, iterations)
    top_terms_df = model.top_terms().join(corpus.vocabulary.terms, "term_id")
    report_df = materialize(top_terms_df.select("topic", "position", "term", "weight"))
    line = headed(
        F.concat_ws("\t", "term", "weight"), F.lit("TOPIC:"), F.col("position") == 1
    )
    write_text_report(report_df, line, ["topic", "position"], output)
    set_aside_hidden(spark, books, output)
    return report_df


def load_books(
    spark: SparkSession, books: str, output: str, percent_encoded: bool = False
) -> DataFrame:
    """Load a directory of text files into a table with one ``doc_id`` per non-empty file."""
    files_df = read_whole_files(spark, books, percent_encoded)
    corpus_df = assign_doc_ids(files_df, "file_path").select(
        "file_path",
        "doc_id",
        "content",
        F.length("content").cast("bigint").alias("n_chars"),
    )
    stored_df = store(corpus_df, "books", output)
    set_aside_hidden(spark, books, output)
    return stored_df


def book_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's total count and the number of files containing it."""
    return term_counts(_read_book_term_counts(spark, data_dir)).withColumnRenamed(
        "n_documents", "n_files"
    )


def book_frequent_terms_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent terms and distinct term count without building the vocabulary."""
    terms = content_terms("content", Lexicon.load(spark, data_dir).stop_words)
    return estimate_frequent_terms(read_texts(spark, data_dir, "book_files"), terms)


def book_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vocabulary, indexed from 0 by descending frequency."""
    return Vocabulary(term_counts(_read_book_term_counts(spark, data_dir))).terms


def book_count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vocabulary term counts per file. A file with none gets one row with ``term_id`` -1."""
    corpus = BookCorpus(_read_book_term_counts(spark, data_dir))
    vectors_df = corpus.vocabulary.count_vectors(corpus.books, "file_path")
    unmatched_df = corpus.books.join(
        vectors_df.select("file_path").distinct(), "file_path", "left_anti"
    )
    return vectors_df.union(unmatched_df.select("file_path", F.lit(NO_TERM), F.lit(0)))


def book_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of every vocabulary term in each of five topics."""
    corpus = BookCorpus(_read_book_term_counts(spark, data_dir))
    weights_df = corpus.fit_topics().term_weights.join(
        corpus.vocabulary.terms, "term_id"
    )
    return weights_df.select("topic", "term", "n", "weight")


def book_topic_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution over five topics for each file that contains a vocabulary term."""
    corpus = BookCorpus(_read_book_term_counts(spark, data_dir))
    mixtures_df = corpus.fit_topics().document_shares.join(corpus.books, "doc_id")
    return mixtures_df.select("file_path", "topic", "n_terms", "share")
