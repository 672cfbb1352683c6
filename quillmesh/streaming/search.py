"""Streaming search: incrementally index plot summaries and answer incoming queries."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmesh.functions.text import clean_tokens, token_counts
from quillmesh.operators.lexicon import Lexicon
from quillmesh.operators.search import SearchIndex, search
from quillmesh.operators.tfidf import inverse_document_frequency
from quillmesh.plans.movies import read_plots
from quillmesh.scratch import materialize
from quillmesh.sources.keyed_tables import UpsertTable, append_new_rows
from quillmesh.sources.snapshots import get_or_create_snapshot
from quillmesh.streaming.job import StreamJob, stream_table

TERM_COUNTS = "term_counts"
INDEX = "index"
ANSWERS = "answers"


def _get_movie_terms_table(job: StreamJob) -> UpsertTable:
    schema = "movie_id bigint, counts array<struct<term string, n bigint>>"
    return UpsertTable(job.path(TERM_COUNTS), schema, key=("movie_id",))


def start_index_updates(
    job: StreamJob, summaries: DataFrame, stop_words: Collection[str]
) -> None:
    """Upsert a movie's term counts whenever its ``summary`` arrives.

    Only counts are stored. TF-IDF weights depend on the whole corpus and are computed on read, so a
    batch never touches the rest of the index. Summaries have no timestamp: if a batch contains
    several for the same movie, an arbitrary one is kept.
    """
    counts = token_counts(clean_tokens("summary", stop_words)).alias("counts")
    job.for_each_batch(
        summaries.select("movie_id", counts),
        TERM_COUNTS,
        _get_movie_terms_table(job).upsert,
    )


def read_live_index(job: StreamJob, stop_words: Collection[str]) -> SearchIndex:
    """Build the current index from stored counts, without rereading or tokenising summaries."""
    movie_terms = (
        _get_movie_terms_table(job)
        .read(job.spark)
        .withColumnRenamed("movie_id", "doc_id")
    )
    return SearchIndex.from_counts(movie_terms, stop_words)


def read_term_statistics(job: StreamJob) -> DataFrame:
    """Return ``df``, ``total_tf``, ``idf`` and ``max_tfidf`` per ``term`` in the current index."""
    movie_terms = _get_movie_terms_table(job).read(job.spark)
    idf = inverse_document_frequency(
        F.count("*"), movie_terms.agg(F.count("*")).scalar()
    )
    return (
        movie_terms.select(F.inline("counts"))
        .groupBy("term")
        .agg(
            F.count("*").alias("df"),
            F.sum("n").alias("total_tf"),
            idf.alias("idf"),
            (idf * F.max("n")).alias("max_tfidf"),
        )
    )


def start_query_answers(
    job: StreamJob,
    queries: DataFrame,
    plots: DataFrame,
    stop_words: Collection[str],
    k: int = 10,
) -> None:
    """Answer a stream of queries (``line_no``, ``query_text``) using an index of ``plots``.

    The index is built and saved on the first run, then reused.
    """
    index_path = get_or_create_snapshot(
        job.spark,
        job.path(INDEX),
        lambda path: SearchIndex.build(plots, stop_words).save(path),
    )
    index = SearchIndex.load(job.spark, index_path, stop_words)

    def answer_batch(batch_df: DataFrame, _: int) -> None:
        hits = materialize(search(index, batch_df, k)).withColumnRenamed(
            "doc_id", "movie_id"
        )
        answers = batch_df.join(hits, "query_text").select(
            "line_no", "position", "movie_id", "score"
        )
        append_new_rows(answers, job.path(ANSWERS), ["line_no", "position"])

    job.for_each_batch(queries, ANSWERS, answer_batch)


def read_answers(job: StreamJob) -> DataFrame:
    """Read the search results written by :func:`start_query_answers`."""
    return job.read(
        ANSWERS, "line_no bigint, position int, movie_id bigint, score double"
    )


def stream_search_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``search_queries`` as a stream and return the top ten movies for each query."""
    job = StreamJob.catch_up_once(spark, "query-answers")
    queries = stream_table(spark, data_dir, "search_queries")
    stop_words = Lexicon.load(spark, data_dir).stop_words
    start_query_answers(job, queries, read_plots(spark, data_dir), stop_words)
    return read_answers(job)
