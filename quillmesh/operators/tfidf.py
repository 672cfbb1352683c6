"""TF-IDF over an unbounded vocabulary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmesh.operators.joins import LookupTable
from quillmesh.scratch import materialize_with_metrics


def inverse_document_frequency(
    doc_freq: Column, documents: Column | int, smooth: bool = False
) -> Column:
    """Return ``ln(N / df)``, or ``ln((N + 1) / (df + 1))`` if ``smooth``."""
    return (
        F.log((documents + 1) / (doc_freq + 1))
        if smooth
        else F.log(documents / doc_freq)
    )


class WeightedCorpus:
    """Per-document term counts and corpus-wide term statistics.

    Every row of ``documents`` counts as a document, even if it has no terms. ``counts`` is a
    ``token_counts`` expression, evaluated once. Computing document frequencies shuffles only
    partial counts per term.
    """

    def __init__(
        self,
        documents: DataFrame,
        keep_cols: Sequence[str],
        counts: Column,
        smooth: bool = False,
    ) -> None:
        self._keep = keep_cols
        self._documents, metrics = materialize_with_metrics(
            documents.select(*keep_cols, counts.alias("counts"))
        )
        doc_freqs = (
            self._documents.select(F.explode("counts.term").alias("term"))
            .groupBy("term")
            .agg(F.count("*").alias("df"))
        )
        idf = inverse_document_frequency(F.col("df"), metrics["rows"], smooth)
        self._terms = LookupTable(doc_freqs.withColumn("idf", idf), "term", "df")

    @property
    def terms(self) -> DataFrame:
        """The document frequency (``df``) and ``idf`` of each ``term``."""
        return self._terms.table

    def counts(self, filter_terms: Column | None = None) -> DataFrame:
        """Return one row per document and ``term``, with ``keep_cols`` and term frequency ``tf``.

        If the array ``filter_terms`` is given, only documents containing any of them are included.
        """
        documents = self._documents
        if filter_terms is not None:
            documents = documents.filter(F.arrays_overlap("counts.term", filter_terms))
        return documents.select(*self._keep, F.inline("counts").alias("term", "tf"))

    def weights(self, filter_terms: Column | None = None) -> DataFrame:
        """Return the rows of :meth:`counts` with ``df`` and ``tfidf`` added."""
        weighted_df = self._terms.attach(self.counts(filter_terms), "term", "df", "idf")
        tfidf = F.col("tf") * F.col("idf")
        return weighted_df.select(*self._keep, "term", "tf", "df", tfidf.alias("tfidf"))
