"""Ranked search over an inverted TF-IDF index, evaluating a batch of queries in a single join."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillmesh.functions.text import clean_tokens, token_counts
from quillmesh.operators.joins import LookupTable
from quillmesh.operators.ordering import order_by_score, top_k_per_group
from quillmesh.operators.tfidf import WeightedCorpus

_POSTINGS_SCHEMA = "doc_id bigint, term string, tf bigint, df bigint, tfidf double, norm double, shelf int"
_TERMS_SCHEMA = "term string, df bigint, idf double, shelf int"
_POSTINGS_PER_PARTITION = 5_000_000
_MAX_INDEX_PARTITIONS = 100_000

# Maximum number of query terms to push down as a filter on the postings scan.
_MAX_PUSHDOWN_TERMS = 100


@dataclass(frozen=True)
class SearchIndex:
    """An inverted index with terms weighted by ``tf * ln(N / df)``.

    ``postings`` has ``doc_id``, ``term``, ``tf``, ``df``, ``tfidf`` and the document's ``norm``.
    ``terms`` has ``term``, ``df`` and ``idf``. Queries are cleaned with the same ``stop_words``.
    On disk, both tables are partitioned by ``shelf``, the term's hash modulo the partition count
    ``shelves``.
    """

    postings: DataFrame
    terms: DataFrame
    stop_words: Collection[str]
    shelves: int = 1

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        stop_words: Collection[str],
        only_for: str | None = None,
    ) -> SearchIndex:
        """Build an index from documents with a unique ``doc_id`` and a ``text`` column.

        If ``only_for`` is set to a query, documents that cannot match it get no postings.
        """
        counts_df = documents.withColumn(
            "counts", token_counts(clean_tokens("text", stop_words))
        )
        return cls.from_counts(counts_df, stop_words, only_for)

    @classmethod
    def from_counts(
        cls,
        documents: DataFrame,
        stop_words: Collection[str],
        only_for: str | None = None,
    ) -> SearchIndex:
        """Like :meth:`build`, but use precomputed token counts from the ``counts`` column."""
        corpus = WeightedCorpus(documents, ["doc_id"], F.col("counts"))
        query_terms = (
            None if only_for is None else clean_tokens(F.lit(only_for), stop_words)
        )
        norm = F.sqrt(F.sum(F.col("tfidf") ** 2).over(Window.partitionBy("doc_id")))
        return cls(
            corpus.weights(query_terms).withColumn("norm", norm),
            corpus.terms,
            stop_words,
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, stop_words: Collection[str]
    ) -> SearchIndex:
        """Load an index written by :meth:`save`."""
        postings = spark.read.schema(_POSTINGS_SCHEMA).parquet(f"{path}/postings")
        terms = spark.read.schema(_TERMS_SCHEMA).parquet(f"{path}/terms")
        (n_partitions,) = (
            spark.read.schema("shelves int").parquet(f"{path}/layout").first()
        )
        return cls(postings, terms, stop_words, n_partitions)

    def save(
        self, path: str, postings_per_shelf: int = _POSTINGS_PER_PARTITION
    ) -> SearchIndex:
        """Write the index to a new path and return the stored index.

        Partitioning by term hash enables partition pruning, and sorting each file by term lets a
        search skip most Parquet pages. A partition skewed by a very common term is written by
        several tasks.
        """
        spark, (n_postings,) = (
            self.terms.sparkSession,
            self.terms.agg(F.sum("df")).first(),
        )
        n_partitions = min(
            1 + (n_postings or 0) // postings_per_shelf, _MAX_INDEX_PARTITIONS
        )
        for name, df in (("postings", self.postings), ("terms", self.terms)):
            partitioned_df = df.withColumn("shelf", _term_partition(n_partitions)).hint(
                "rebalance", "shelf"
            )
            writer = partitioned_df.sortWithinPartitions("shelf", "term").write
            writer.partitionBy("shelf").parquet(f"{path}/{name}")
        spark.range(1).select(F.lit(n_partitions).alias("shelves")).write.parquet(
            f"{path}/layout"
        )
        return self.load(spark, path, self.stop_words)

    def narrowed_to(self, queries: DataFrame) -> SearchIndex:
        """Return the index pruned to the partitions needed for the terms in ``query_text``."""
        if self.shelves == 1:
            return self
        terms = queries.select(
            F.explode(clean_tokens("query_text", self.stop_words)).alias("term")
        )
        partitions = [
            partition
            for (partition,) in terms.select(_term_partition(self.shelves))
            .distinct()
            .collect()
        ]
        predicate = F.col("shelf").isin(partitions)
        return replace(
            self,
            postings=self.postings.filter(predicate),
            terms=self.terms.filter(predicate),
        )


def _term_partition(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("term"), n_partitions).cast("int")


def _query_terms(index: SearchIndex, queries: DataFrame) -> DataFrame:
    """Return each distinct query's indexed terms, with ``weight`` L2-normalized per query."""
    tokenized_df = queries.select("query_text").distinct()
    tokenized_df = tokenized_df.withColumn(
        "tokens", clean_tokens("query_text", index.stop_words)
    )
    mode = F.when(F.size("tokens") == 1, "term").otherwise("cosine")
    counts_df = tokenized_df.select(
        "query_text", mode.alias("mode"), F.inline(token_counts("tokens"))
    )
    matched_df = counts_df.join(index.terms.filter(F.col("idf") > 0), "term")
    weight = F.col("n") * F.col("idf")
    norm = F.sqrt(F.sum(weight**2).over(Window.partitionBy("query_text")))
    return matched_df.select(
        "query_text", "mode", "term", "df", (weight / norm).alias("weight")
    )


def search(index: SearchIndex, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` documents for each distinct ``query_text``.

    A single-token query has ``mode`` "term" and scores documents by that term's TF-IDF weight.
    A longer query has mode "cosine" and scores by the cosine similarity of the TF-IDF vectors.
    The result has ``query_text``, ``position``, ``mode``, ``doc_id`` and a positive ``score``.
    """
    index = index.narrowed_to(queries)
    query_lookup = LookupTable(
        _query_terms(index, queries), "term", "df", repeated_keys=True
    )
    postings = index.postings.select("term", "doc_id", "tfidf", "norm")
    if query_lookup.totals["rows"] <= _MAX_PUSHDOWN_TERMS:
        terms = {row.term for row in query_lookup.table.select("term").collect()}
        postings = postings.filter(F.col("term").isin(sorted(terms)))
    matched_df = query_lookup.attach(postings, "term", "query_text", "mode", "weight")
    cosine_contribution = F.col("weight") * F.col("tfidf") / F.col("norm")
    term_score = F.when(F.col("mode") == "term", F.col("tfidf")).otherwise(
        cosine_contribution
    )
    scores_df = matched_df.groupBy("query_text", "mode", "doc_id").agg(
        F.sum(term_score).alias("score")
    )
    top_df = top_k_per_group(
        scores_df, ["query_text"], order_by_score("score", "doc_id"), k
    )
    return top_df.select("query_text", "position", "mode", "doc_id", "score")


def search_once(
    documents: DataFrame, query: str, stop_words: Collection[str], k: int = 10
) -> DataFrame:
    """Return ``position``, ``doc_id`` and ``score`` for a single query, using a temporary index."""
    index = SearchIndex.build(documents, stop_words, only_for=query)
    queries = documents.sparkSession.range(1).select(F.lit(query).alias("query_text"))
    return search(index, queries, k).select("position", "doc_id", "score")


def top_documents_per_term(
    documents: DataFrame, stop_words: Collection[str], k: int = 10
) -> DataFrame:
    """Return the top ``k`` documents per term: ``term``, ``position``, ``doc_id`` and ``score``."""
    corpus = WeightedCorpus(
        documents, ["doc_id"], token_counts(clean_tokens("text", stop_words))
    )
    top_df = top_k_per_group(corpus.counts(), ["term"], [F.desc("tf"), "doc_id"], k)
    weighted_df = top_df.join(corpus.terms.filter(F.col("idf") > 0), "term")
    score = F.col("tf") * F.col("idf")
    return weighted_df.select("term", "position", "doc_id", score.alias("score"))
