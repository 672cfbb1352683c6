"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage takes a session, the previous stage's output and the data directory. All stages except
the last return exactly the ``documents`` columns. Empty input produces empty output, and nulls in
columns that a stage does not use are preserved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmesh.llm.decontamination import drop_contaminated
from quillmesh.llm.language import filter_identified_language, train_language_model
from quillmesh.llm.queries import piece_tokenizer, read_corpus_table
from quillmesh.llm.secret_scan import redact_secrets
from quillmesh.llm.simhash import drop_near_duplicates
from quillmesh.scratch import store_and_clean_shuffle
from quillmesh.sources.tables import repartition_small_input

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 2 MB instead of relying on the default limit of 10,000 rows.

    The JVM and Python each hold several off-heap copies of a batch and retain that memory.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "2m")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score at least 0.5 for one of the corpus languages.

    The model is trained on rows with a non-null ``lang``; if there are none, the result is empty.
    Null texts and texts without letters are dropped. A null ``lang`` alone does not drop a row.
    """
    _configure_arrow_batch_size(spark)
    docs = repartition_small_input(docs.select(*COLUMNS))
    return filter_identified_language(docs, train_language_model(docs), min_score=0.5)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the smallest ``doc_id`` in each near-duplicate group.

    Uses 4-word shingles and a maximum Hamming distance of 4. Identical rows are also deduplicated,
    texts without words form a single group, and null ids sort last.
    """
    _configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or an entire shorter item.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs.select(*COLUMNS), benchmark, window=10)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars``, preserving rows and nulls."""
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return redact_secrets(docs.select(*COLUMNS)).withColumn("n_chars", length)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and flag whether the round trip is lossless. Null text yields no ids."""
    _configure_arrow_batch_size(spark)
    encoded = docs.select(
        *COLUMNS, piece_tokenizer(spark).round_trip("text").alias("coded")
    )
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        F.size("coded.ids").cast("bigint").alias("n_tokens"),
        F.col("coded.ids").alias("token_ids"),
        (F.col("coded.decoded") == F.coalesce("text", F.lit(""))).alias("lossless"),
    )


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared storage and rereading it."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = store_and_clean_shuffle(stage(spark, docs, sf_dir), name)
    return docs
