"""TF-IDF search over movie ``plot_summaries`` and the generic ``documents`` table."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmesh.operators.lexicon import Lexicon
from quillmesh.operators.search import (
    SearchIndex,
    top_documents_per_term,
    search,
    search_once,
)
from quillmesh.operators.similarity import similar_documents
from quillmesh.scratch import new_scratch_path
from quillmesh.sources.files import (
    MALFORMED,
    read_document_lines,
    read_query_lines,
    well_formed,
)
from quillmesh.sources.tables import read_texts, repartition_small_input

DEFAULT_PHRASE = "rewh orre thatin"
DEFAULT_TERM = "rewh"


def read_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the plot summaries as documents with ``doc_id`` and ``text`` columns."""
    return read_texts(spark, data_dir, "plot_summaries").toDF("doc_id", "text")


def _load_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    return Lexicon.load(spark, data_dir).stop_words


def _rename_to_movie_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("doc_id", "movie_id")


def run_movie_search(
    spark: SparkSession, corpus: str, query_file: str, lexicon: Lexicon, k: int = 10
) -> DataFrame:
    """Return the top ``k`` movies for each query in ``query_file``.

    Each line of ``corpus`` has a tab-separated movie ID and summary. Lines that do not start with
    an ID are skipped, with a warning that gives their count and an example.
    """
    lines_df = read_document_lines(spark, corpus)
    n_malformed, example = lines_df.agg(
        F.count(MALFORMED), F.max(F.left(MALFORMED, F.lit(80)))
    ).first()
    if n_malformed:
        warnings.warn(
            f"{n_malformed} lines of {corpus} start with no movie id, such as {example!r}"
        )
    index = SearchIndex.build(
        repartition_small_input(well_formed(lines_df)), lexicon.stop_words
    )
    return _rename_to_movie_id(search(index, read_query_lines(spark, query_file), k))


def plot_tfidf_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and store the search index, and return its postings."""
    index = SearchIndex.build(
        read_plots(spark, data_dir), _load_stop_words(spark, data_dir)
    )
    saved_index = index.save(output or new_scratch_path(spark, "plot-index"))
    return _rename_to_movie_id(
        saved_index.postings.select("term", "doc_id", "tf", "df", "tfidf", "norm")
    )


def term_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the top ten movies per term, so that single-term searches become lookups."""
    plots_df = read_plots(spark, data_dir)
    return _rename_to_movie_id(
        top_documents_per_term(plots_df, _load_stop_words(spark, data_dir))
    )


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each movie, return up to ten movies with the most similar summaries."""
    index = SearchIndex.build(
        read_plots(spark, data_dir), _load_stop_words(spark, data_dir)
    )
    return _rename_to_movie_id(similar_documents(index))


def document_phrase_search(
    spark: SparkSession, data_dir: str, phrase: str = DEFAULT_PHRASE
) -> DataFrame:
    """Return the top ten ``documents`` by cosine similarity to ``phrase``."""
    documents = read_texts(spark, data_dir, "documents")
    return search_once(documents, phrase, _load_stop_words(spark, data_dir))


def document_term_search(
    spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM
) -> DataFrame:
    """Return the top ten ``documents`` by the TF-IDF weight of ``term``."""
    return document_phrase_search(spark, data_dir, term)
