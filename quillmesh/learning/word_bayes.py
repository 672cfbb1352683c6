"""Multinomial naive Bayes on unhashed words. The model is a table, so it can be any size."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmesh.operators.joins import LookupTable
from quillmesh.scratch import materialize


@dataclass(frozen=True)
class NaiveBayesWordModel:
    """Positive-class log odds: a ``prior`` plus each term's log-likelihood ratio (``evidence``)."""

    prior: float
    terms: LookupTable
    evidence: Column

    @classmethod
    def fit(
        cls, df: DataFrame, tokens: Column, is_positive: Column, smoothing: float = 1.0
    ) -> NaiveBayesWordModel:
        """Count the tokens of both classes in one pass. ``smoothing`` is added to every count."""
        # Append a null sentinel to each row, so the null term's counts give the class sizes.
        with_sentinel = F.array_append(tokens, F.lit(None).cast("string"))
        exploded_df = df.select(
            is_positive.alias("positive"), F.explode(with_sentinel).alias("term")
        )
        counts_df = exploded_df.groupBy("term").agg(
            F.count_if("positive").alias("pro"),
            F.count_if(~F.col("positive")).alias("contra"),
            F.count("term").alias("n"),
        )
        is_word = F.col("term").isNotNull()
        terms = LookupTable(
            counts_df,
            "term",
            "n",
            words=F.count("term"),
            pro_tokens=F.sum(F.when(is_word, F.col("pro"))),
            contra_tokens=F.sum(F.when(is_word, F.col("contra"))),
            pro_rows=F.sum(F.when(~is_word, F.col("pro"))),
            contra_rows=F.sum(F.when(~is_word, F.col("contra"))),
        )
        totals = {name: value or 0 for name, value in terms.totals.items()}

        def compute_likelihood(class_name: str) -> Column:
            smoothed_total = (
                totals[f"{class_name}_tokens"] + smoothing * totals["words"]
            )
            return F.try_divide(F.col(class_name) + smoothing, F.lit(smoothed_total))

        prior = math.log(
            (totals["pro_rows"] + smoothing) / (totals["contra_rows"] + smoothing)
        )
        return cls(
            prior,
            terms,
            F.log(compute_likelihood("pro") / compute_likelihood("contra")),
        )

    def score(self, df: DataFrame, tokens: Column, keep_cols: list[str]) -> DataFrame:
        """Return ``keep_cols`` and each row's ``log_odds``, ignoring out-of-vocabulary words."""
        row_id = F.monotonically_increasing_id().alias("_row")
        indexed_df = materialize(df.select(*keep_cols, tokens.alias("_tokens"), row_id))
        exploded_df = indexed_df.select("_row", F.explode("_tokens").alias("term"))
        matched_df = self.terms.attach(
            exploded_df, "term", self.evidence.alias("evidence")
        )
        evidence_df = matched_df.groupBy("_row").agg(
            F.sum("evidence").alias("evidence")
        )
        log_odds = self.prior + F.coalesce("evidence", F.lit(0.0))
        return indexed_df.join(evidence_df, "_row", "left").select(
            *keep_cols, log_odds.alias("log_odds")
        )
