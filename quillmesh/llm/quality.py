"""Quality rules with adaptive thresholds for each language and source.

Typical word lengths and symbol rates differ between, say, German news and English forums, so signal
thresholds are derived from the data. Each signal gets a quantile sketch per language and source,
and a document is rejected if it falls far outside its group's interquartile range. Unlike a
percentile cutoff, this avoids dropping documents from a clean source.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmesh.llm import sketches
from quillmesh.llm.batches import EncodedWords, dense_codes, sliced_udf, to_struct_array
from quillmesh.operators.joins import LookupTable
from quillmesh.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
_SYMBOL_PATTERN = "[#*$%&|<>]"
_COUNTS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    n_lines bigint, n_upper_words bigint
"""


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts, checked for high outliers and, if ``two_sided``, for low outliers.

    ``resolution`` is the minimum interquartile range. Without it, a single symbol would be an
    outlier in a source where most documents have none.
    """

    count: str
    per: str
    resolution: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        """The ratio, which is null for a document without words."""
        return F.try_divide(self.count, self.per)


QUALITY_SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 0.4, two_sided=True),
    "symbols": QualitySignal("n_symbols", "n_words", 0.03),
    "duplicate_lines": QualitySignal("n_dup_lines", "n_lines", 0.1),
    "repeated_words": QualitySignal("n_repeat_words", "n_words", 0.1),
    "upper_case": QualitySignal("n_upper_words", "n_words", 0.05),
}


def _repeated_trigram_mask(words: EncodedWords) -> np.ndarray:
    starts = words.windows(3)
    codes = words.codes
    radix = len(words.vocabulary)
    bigrams = dense_codes(
        (words.owners[starts] * radix + codes[starts]) * radix + codes[starts + 1]
    )
    trigrams = dense_codes(bigrams * radix + codes[starts + 2])
    mask = np.zeros(len(codes), bool)
    mask[starts[np.bincount(trigrams)[trigrams] > 1, None] + np.arange(3)] = True
    return mask


def _compute_batch_counts(texts: pa.Array) -> pa.StructArray:
    def sum_per_doc(encoded: EncodedWords, vocab_values: pa.Array) -> np.ndarray:
        return encoded.total(
            vocab_values.to_numpy(zero_copy_only=False)[encoded.codes]
        ).astype(np.int64)

    words = EncodedWords.of(texts)
    lines = EncodedWords.from_lists(pc.split_pattern(texts.fill_null(""), "\n"))
    has_words = ~pc.ascii_is_space(lines.vocabulary).to_numpy(zero_copy_only=False)[
        lines.codes
    ]
    _, first_indices = np.unique(
        lines.owners * len(lines.vocabulary) + lines.codes, return_index=True
    )
    is_duplicate = has_words.copy()
    is_duplicate[first_indices] = False
    return to_struct_array(
        n_words=words.lengths,
        word_chars=sum_per_doc(words, pc.utf8_length(words.vocabulary)),
        n_symbols=sum_per_doc(
            words, pc.count_substring_regex(words.vocabulary, _SYMBOL_PATTERN)
        ),
        n_dup_lines=lines.total(is_duplicate).astype(np.int64),
        n_repeat_words=words.total(_repeated_trigram_mask(words)).astype(np.int64),
        n_lines=lines.total(has_words).astype(np.int64),
        n_upper_words=sum_per_doc(words, pc.utf8_is_upper(words.vocabulary)),
    )


def compute_text_counts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and the counts used by the quality signals.

    Words are split on ASCII whitespace, and ``word_chars`` is their total length in code points.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that repeat an earlier line.
    ``n_repeat_words`` counts words covered by a repeated trigram, and ``n_upper_words`` counts
    uppercase words. All counts are 0 for null text.
    """
    counts = sliced_udf(docs.sparkSession, _compute_batch_counts, _COUNTS_SCHEMA)(
        "text"
    ).alias("counts")
    metadata_cols = ("doc_id", "lang", "source")
    return docs.select(*metadata_cols, counts).select(*metadata_cols, "counts.*")


def build_signal_sketches(
    counts: DataFrame, signals: Mapping[str, QualitySignal] = QUALITY_SIGNALS
) -> DataFrame:
    """Build a sketch per ``lang``, ``source`` and ``signal`` from :func:`compute_text_counts` output."""
    wide_df = counts.select(
        "lang", "source", *(s.value.alias(name) for name, s in signals.items())
    )
    long_df = wide_df.unpivot(["lang", "source"], list(signals), "signal", "value")
    return sketches.build_quantile_sketches(
        long_df, ["lang", "source", "signal"], "value"
    )


def compute_thresholds(
    signal_sketches: DataFrame,
    signals: Mapping[str, QualitySignal] = QUALITY_SIGNALS,
    tolerance: float = 3.0,
    min_peers: int = 50,
) -> DataFrame:
    """Compute the ``low`` and ``high`` thresholds for each ``lang``, ``source`` and ``signal``.

    Thresholds are ``tolerance`` interquartile ranges outside the quartiles; ``low`` is null unless
    the signal is two-sided. A source with fewer than ``min_peers`` documents in a language falls
    back to the language's merged sketch, or to the corpus-wide sketch if that is also too small.
    ``signal_sketches`` may be a union of :func:`build_signal_sketches` results from several batches.
    """
    signal_sketches = materialize(
        signal_sketches.withColumn("language", F.struct("lang"))
    )

    def estimate_quartiles(name: str, *keys: str) -> DataFrame:
        quartiles = sketches.estimate_quantiles(
            sketches.merge(signal_sketches, keys), keys, {"q1": 0.25, "q3": 0.75}
        )
        return quartiles.select(*keys, F.struct("n", "q1", "q3").alias(name))

    def nullify_small_group(name: str) -> Column:
        return F.when(F.col(f"{name}.n") >= min_peers, F.col(name))

    quartiles_df = (
        estimate_quartiles("of_source", "signal", "language", "source")
        .join(
            estimate_quartiles("of_language", "signal", "language"),
            ["signal", "language"],
        )
        .join(F.broadcast(estimate_quartiles("of_corpus", "signal")), "signal")
    )
    peer_stats = F.coalesce(
        nullify_small_group("of_source"),
        nullify_small_group("of_language"),
        "of_corpus",
    )
    resolutions = [signal.resolution for signal in signals.values()]
    min_iqr = F.map_from_arrays(F.lit(list(signals)), F.lit(resolutions))[
        F.col("signal")
    ]
    margin = tolerance * F.greatest(peer_stats["q3"] - peer_stats["q1"], min_iqr)
    is_two_sided = F.col("signal").isin(
        [name for name, s in signals.items() if s.two_sided]
    )
    low = F.when(is_two_sided, peer_stats["q1"] - margin)
    high = peer_stats["q3"] + margin
    return quartiles_df.select(
        "language.lang", "source", "signal", low.alias("low"), high.alias("high")
    )


def evaluate_quality(
    docs: DataFrame,
    signals: Mapping[str, QualitySignal] = QUALITY_SIGNALS,
    tolerance: float = 3.0,
    min_peers: int = 50,
) -> DataFrame:
    """Return the :func:`compute_text_counts` columns plus ``base_failed``, ``kept`` and ``outliers``.

    ``base_failed`` flags documents that are unusable regardless of source: fewer than 50 words
    (including null and empty text) or more than half of the words repeated. ``outliers`` lists the
    signals outside the inclusive bounds from :func:`compute_thresholds`. A row is kept if it passes
    both checks. A null language or source forms its own group, and duplicate rows each count toward
    the sketches.
    """
    counts = materialize(compute_text_counts(docs))
    group_key = F.struct("lang", "source").alias("peers")
    entries = F.collect_list(F.struct("signal", F.struct("low", "high")))
    thresholds = (
        compute_thresholds(
            build_signal_sketches(counts, signals), signals, tolerance, min_peers
        )
        .groupBy(group_key)
        .agg(F.map_from_entries(entries).alias("limits"))
    )
    threshold_lookup = LookupTable(
        counts.groupBy(group_key).count().join(thresholds, "peers", "left"),
        "peers",
        "count",
    )

    def flag_outlier(name: str) -> Column:
        value = signals[name].value
        bounds = F.col("limits")[name]
        return F.when((value < bounds["low"]) | (value > bounds["high"]), F.lit(name))

    outliers = F.array_compact(F.array(*map(flag_outlier, signals)))
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | is_repetitive
    return threshold_lookup.attach(
        counts.select("*", group_key), "peers", "limits"
    ).select(
        *counts.columns,
        base_failed.alias("base_failed"),
        (~base_failed & (F.size(outliers) == 0)).alias("kept"),
        outliers.alias("outliers"),
    )
