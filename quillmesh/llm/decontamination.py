"""Detect benchmark passages in a corpus with a prefix-filtered set join, without UDFs.

Each window of a benchmark item is a set of word shingles with their offsets. A text can contain a
fraction t of its m shingles only if it has one of the m - ceil(t m) + 1 rarest, the window's prefix
(Xiao et al., "Efficient similarity joins for near duplicate detection", 2008). Only prefixes are
joined to the corpus. Candidates within the text's bounds are then verified shingle by shingle,
over a span of the same length as the window. Shingles are compared as strings, not hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillmesh.llm.documents import ascii_lower, document_key
from quillmesh.operators.joins import LookupTable
from quillmesh.scratch import materialize, materialize_with_metrics, store

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MIXED_CASE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SHINGLE_WORDS = 3
_ROW_OVERHEAD_BYTES = 48


def _words(text_col: str) -> Column:
    return F.regexp_extract_all(ascii_lower(text_col), F.lit(_WORD_PATTERN), 0)


def _explode_shingles(
    df: DataFrame, position_col: str, *keep_cols: Column | str
) -> DataFrame:
    """Explode ``words`` into one row per ``shingle`` of ``width`` words, with its position."""
    position = F.col(position_col)
    last_start = F.size("words") - F.col("width")
    parts = [
        F.when(F.col("width") > i, F.get("words", position + i))
        for i in range(_SHINGLE_WORDS)
    ]
    positions = F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    shingle = F.concat_ws(" ", *parts).alias("shingle")
    return df.withColumn(position_col, positions).select(
        *keep_cols, position_col, shingle
    )


def _extract_benchmark_passages(benchmark: DataFrame, window: int) -> DataFrame:
    """Return distinct (``item``, ``passage``) pairs; a passage is a window's space-joined words."""
    items = benchmark.select(F.col("item_id").cast("string"), _words("text")).toDF(
        "item", "words"
    )
    starts = F.explode(
        F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    )
    passage = F.array_join(F.slice("words", F.col("start"), window), " ").alias(
        "passage"
    )
    non_empty_items = items.filter(F.size("words") > 0)
    return (
        non_empty_items.withColumn("start", starts).select("item", passage).distinct()
    )


def _find_shingle_matches(
    docs: DataFrame, passage_shingles: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Return the document ``key`` and position ``at`` of each benchmark ``shingle`` occurrence."""
    distinct_shingles, metrics = materialize_with_metrics(
        passage_shingles.select("shingle", "width").distinct(),
        bytes=F.sum(F.octet_length("shingle") + _ROW_OVERHEAD_BYTES),
        widths=F.collect_set("width"),
    )
    tokenized = docs.select(document_key().alias("key"), _words("text").alias("words"))
    by_width = tokenized.withColumn(
        "width", F.explode(F.lit(metrics["widths"]).cast("array<int>"))
    )
    doc_shingles = _explode_shingles(
        by_width, "at", "key", F.size("words").alias("n_words")
    )
    if (metrics["bytes"] or 0) <= broadcast_bytes:
        matches = doc_shingles.join(
            F.broadcast(distinct_shingles), "shingle", "left_semi"
        )
    else:
        counts = (
            doc_shingles.groupBy("shingle")
            .count()
            .join(distinct_shingles, "shingle", "left_semi")
        )
        matches = LookupTable(counts, "shingle", "count").attach(
            doc_shingles, "shingle"
        )
    return store(matches.distinct(), "benchmark-shingles")


def _find_passage_matches(
    docs: DataFrame, passages: DataFrame, containment: float, broadcast_bytes: int
) -> DataFrame:
    """Return each ``passage`` match with its document ``key``, word ``start`` and ``length``."""
    length = F.size("words")
    width = F.least(F.size("words"), F.lit(_SHINGLE_WORDS))
    n_shingles = length - width + 1
    min_overlap = F.greatest(F.ceil(F.round(n_shingles * containment, 9)), F.lit(1))
    tokenized = passages.withColumn("words", F.split("passage", " ")).withColumns(
        {
            "width": width,
            "length": length,
            "needed": min_overlap,
            "prefix": n_shingles - min_overlap + 1,
        }
    )
    passage_cols = ("passage", "width", "length", "needed", "prefix")
    passage_shingles = materialize(
        _explode_shingles(tokenized, "offset", *passage_cols)
    )
    shingle_matches = _find_shingle_matches(docs, passage_shingles, broadcast_bytes)

    frequencies = shingle_matches.groupBy("shingle").agg(
        F.count("*").alias("frequency")
    )
    by_rarity = Window.partitionBy("passage").orderBy(
        F.asc_nulls_first("frequency"), "offset"
    )
    prefixes = (
        passage_shingles.join(frequencies, "shingle", "left")
        .withColumn("rank", F.row_number().over(by_rarity))
        .filter((F.col("rank") <= F.col("prefix")) & F.col("frequency").isNotNull())
    )
    start = F.col("at") - F.col("offset")
    candidates = materialize(
        LookupTable(prefixes, "shingle", "frequency", repeated_keys=True)
        .attach(shingle_matches, "shingle", "passage", "offset", "length", "needed")
        .filter(F.col("length") <= F.col("n_words"))
        .filter(start.between(0, F.col("n_words") - F.col("length")))
        .select("key", "passage", start.alias("start"), "length", "needed")
        .distinct()
    )

    shingle_struct = F.struct("offset", "shingle")
    shingle_sets = passage_shingles.groupBy("passage").agg(
        F.collect_list(shingle_struct).alias("set")
    )
    expected = (
        LookupTable(
            candidates.groupBy("passage").count().join(shingle_sets, "passage"),
            "passage",
            "count",
        )
        .attach(candidates, "passage", "set")
        .select(*candidates.columns, F.inline("set"))
        .withColumn("at", F.col("start") + F.col("offset"))
    )
    overlaps = expected.join(shingle_matches, ["key", "at", "shingle"], "left_semi")
    verified = overlaps.groupBy(*candidates.columns).count().filter("count >= needed")
    return materialize(verified.select("key", "passage", "start", "length"))


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    containment: float = 1.0,
    broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Find benchmark passages, returning document ``key``, ``passage``, ``start`` and ``length``.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. A passage is
    ``window`` consecutive words of an item, or the whole item if shorter; null texts have no words.
    A passage matches if at least a ``containment`` fraction of its shingles (by default, all) occur
    at their expected offsets.

    Benchmark shingles are broadcast if their estimated size is at most ``broadcast_bytes``, so only
    matches are shuffled. Otherwise a shuffle join is used, with frequent shingles salted.
    """
    if window < 1 or not 0 < containment <= 1:
        raise ValueError(
            "the window must be positive, and the containment above 0 and at most 1"
        )
    passages = (
        _extract_benchmark_passages(benchmark, window).select("passage").distinct()
    )
    return _find_passage_matches(docs, passages, containment, broadcast_bytes)


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, **search_options: float
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` and matched ``items`` for each input row.

    ``hit_words`` holds the word positions covered by :func:`find_passages`, which receives
    ``search_options``. ``items`` holds the distinct matching ``item_id`` values as sorted strings.
    An item with a null id contributes to ``hit_words`` but is not listed. Both arrays are empty for
    an uncontaminated, empty or null text.
    """
    matches = find_passages(docs, benchmark, window, **search_options)
    span = F.sequence("start", F.col("start") + F.col("length") - 1)
    positions = F.sort_array(F.array_distinct(F.flatten(F.collect_set(span))))
    hits = matches.groupBy("key").agg(positions.alias("hit_words"))
    passage_items = _extract_benchmark_passages(benchmark, window).join(
        matches.groupBy("passage").count(), "passage"
    )
    items = (
        LookupTable(passage_items, "passage", "count", repeated_keys=True)
        .attach(matches, "passage", "item")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
    n_words = F.coalesce(
        F.regexp_count("text", F.lit(_MIXED_CASE_WORD_PATTERN)), F.lit(0)
    )
    return (
        docs.select(
            document_key().alias("key"), n_words.cast("bigint").alias("n_words")
        )
        .join(materialize(hits.join(items, "key")), "key", "left")
        .select(
            "key.doc_id",
            "n_words",
            *(
                F.coalesce(name, F.array()).alias(name)
                for name in ("hit_words", "items")
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **search_options: float
) -> DataFrame:
    """Drop documents matched by :func:`find_passages`, leaving the other rows unchanged."""
    contaminated_keys = (
        find_passages(docs, benchmark, **search_options).select("key").distinct()
    )
    keyed_docs = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    return keyed_docs.join(
        store(contaminated_keys, "contaminated"), "key", "left_anti"
    ).select("row.*")
