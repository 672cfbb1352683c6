"""Queries that run each corpus operator on a data directory's ``documents`` with standard parameters.

Large results (texts, id lists) are returned as SHA-256 digests, so that runs are cheap to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmesh.llm.backoff import score_leave_one_out
from quillmesh.llm.decontamination import measure_contamination
from quillmesh.llm.language import train_language_model
from quillmesh.llm.pieces import PieceTokenizer
from quillmesh.llm.quality import evaluate_quality
from quillmesh.llm.sharding import write_shards
from quillmesh.llm.simhash import near_duplicate_groups
from quillmesh.llm.substrings import remove_repeated_passages
from quillmesh.llm.toxicity import train_toxicity_model
from quillmesh.scratch import new_scratch_path
from quillmesh.sources.tables import repartition_small_input

PIECE_MODEL = "piece_bpe_32k.model"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``labels`` or ``benchmark`` using the schema in its Parquet files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def piece_tokenizer(
    spark: SparkSession, model_dir: str | None = None
) -> PieceTokenizer:
    """Load the 32,000-piece tokenizer from ``model_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return PieceTokenizer(
        spark, os.path.join(model_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def _in_fold(num_folds: int, fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _digest(values: Column | str) -> Column:
    return F.sha2(F.array_join(values, ","), 256)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules for its language and source."""
    quality_df = evaluate_quality(
        repartition_small_input(read_corpus_table(spark, data_dir))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    outliers = F.array_join("outliers", ",").alias("outliers")
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", outliers)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word passages seen earlier in the corpus and summarize each document's remaining text."""
    deduped_df = remove_repeated_passages(
        repartition_small_input(read_corpus_table(spark, data_dir)), window=20
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and near-duplicate group (Hamming distance <= 4)."""
    groups = near_duplicate_groups(
        repartition_small_input(read_corpus_table(spark, data_dir)), 4, max_distance=4
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a fifth of them from training."""
    docs = repartition_small_input(read_corpus_table(spark, data_dir))
    held_out = _in_fold(5, 0)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    score = train_toxicity_model(docs, labels).score(spark)
    scored_df = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matching items."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return measure_contamination(*tables, window=10).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        _digest("items").alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's Stupid Backoff score and perplexity with a leave-one-out trigram model."""
    return score_leave_one_out(
        repartition_small_input(read_corpus_table(spark, data_dir)), order=3
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of them from training."""
    docs = repartition_small_input(read_corpus_table(spark, data_dir))
    held_out = _in_fold(4, 2)
    prediction = train_language_model(docs.filter(~held_out)).predict(spark)
    predictions_df = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return predictions_df.select("doc_id", "held_out", "found.*")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to shared scratch storage as 32 MiB shards and list each shard's documents."""
    shards, _ = write_shards(
        read_corpus_table(spark, data_dir), new_scratch_path(spark, "shards")
    )
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("bigint")
    digest = F.sha2(text, 256)
    return shards.select(
        "doc_id", "shard", size.alias("n_bytes"), digest.alias("text_sha256")
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = piece_tokenizer(spark)
    docs = repartition_small_input(read_corpus_table(spark, data_dir))
    return docs.select("doc_id", tokenizer.round_trip("text").alias("coded")).select(
        "doc_id",
        F.size("coded.ids").cast("bigint").alias("n_tokens"),
        _digest(F.col("coded.ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
