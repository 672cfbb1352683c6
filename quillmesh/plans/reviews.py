"""Build clean, labelled, balanced training data from ``review_meta`` and ``review_content``.

The join key is (user, product, date), compared as strings. Both tables can contain duplicate keys.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quillmesh.functions.text import clean_tokens, ngrams, normalize_text, token_counts
from quillmesh.operators import sampling
from quillmesh.operators.lexicon import (
    WORD_CLASSES,
    Lexicon,
    lemmatize_text,
    tag_word_classes,
)
from quillmesh.operators.tfidf import WeightedCorpus
from quillmesh.scratch import store
from quillmesh.sources import filesystem, schemas
from quillmesh.sources.files import MALFORMED, read_tab_separated
from quillmesh.sources.tables import read_table, read_texts, write_with_quarantine

JOIN_KEYS = ["user_id", "prod_id", "review_date"]
SEED = 100

# Raw label codes in the metadata, and the encoded labels used for training.
FAKE_CODE, AUTHENTIC_CODE = "-1", "1"
FAKE, AUTHENTIC = 0, 1

VALID_RATINGS = ("1.0", "2.0", "3.0", "4.0", "5.0")


def _filter_complete_keys(df: DataFrame) -> DataFrame:
    return df.filter(reduce(and_, (F.col(key) != "" for key in JOIN_KEYS)))


def extract_labels(meta: DataFrame) -> DataFrame:
    """Return metadata rows with a complete join key and a valid label, encoded as 0 or 1."""
    valid_meta = _filter_complete_keys(meta).filter(
        F.col("label").isin(FAKE_CODE, AUTHENTIC_CODE)
    )
    return valid_meta.withColumn(
        "label", F.when(F.col("label") == FAKE_CODE, FAKE).otherwise(AUTHENTIC)
    )


def label_reviews(meta: DataFrame, content: DataFrame) -> DataFrame:
    """Join texts to labels many-to-many, returning the keys, ``rating``, ``label`` and ``review``.

    Both inputs feed the join directly, so adaptive query execution can handle skew on either side.
    """
    return extract_labels(meta).join(content.dropna(subset="review"), JOIN_KEYS)


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all reviews with non-null text, whether labelled or not."""
    return read_texts(spark, data_dir, "review_content").dropna(subset="review")


def read_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the join keys, ``label`` and ``review`` of labelled reviews for text processing."""
    meta = read_table(spark, data_dir, "review_meta")
    return label_reviews(meta, read_reviews(spark, data_dir)).drop("rating")


def prepare_training_data(
    labelled_reviews: DataFrame, lexicon: Lexicon, seed: int = SEED
) -> DataFrame:
    """Rebalance and shuffle labelled reviews, then add ``lemmas`` to the sampled rows."""
    balanced = sampling.rebalance(
        sampling.number_copies(labelled_reviews), "label", seed
    )
    lemmatized = lemmatize_text(
        sampling.shuffle_rows(balanced, seed), "review", lexicon
    )
    return lemmatized.select("position", *JOIN_KEYS, "label", "lemmas")


def load_review_tables(
    spark: SparkSession, meta_file: str, content_file: str, output: str
) -> tuple[DataFrame, DataFrame]:
    """Load both TSV files into tables, quarantining rows with the wrong field count."""
    filesystem.require_path_absent(spark, output)

    def load_table(path: str, schema: str, table_name: str) -> DataFrame:
        raw_rows = read_tab_separated(spark, path, StructType.fromDDL(schema).names)
        valid_rows, _ = write_with_quarantine(
            raw_rows, F.col(MALFORMED).isNull(), f"{output}/{table_name}"
        )
        return valid_rows.drop(MALFORMED)

    meta = load_table(meta_file, schemas.REVIEW_META, "meta")
    return meta, load_table(content_file, schemas.REVIEW_CONTENT, "content")


def load_reviews(
    spark: SparkSession, meta_file: str, content_file: str, output: str
) -> DataFrame:
    """Run :func:`load_review_tables` and union both files' valid rows, tagged by ``source``."""
    meta, content = load_review_tables(spark, meta_file, content_file, output)
    combined = meta.withColumn("source", F.lit("meta")).unionByName(
        content.withColumn("source", F.lit("content")), allowMissingColumns=True
    )
    return combined.select("source", *JOIN_KEYS, "rating", "label", "review")


def review_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews joined to their labels (0 = fake, 1 = authentic)."""
    meta = read_table(spark, data_dir, "review_meta")
    return label_reviews(meta, read_table(spark, data_dir, "review_content"))


def review_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report join keys that are unmatched or fan out, and flag conflicting labels."""
    meta = read_table(spark, data_dir, "review_meta").withColumn("in_meta", F.lit(True))
    content = read_table(spark, data_dir, "review_content").withColumn(
        "in_meta", F.lit(False)
    )
    has_fake_label = F.count_if(F.col("label") == FAKE_CODE) > 0
    has_authentic_label = F.count_if(F.col("label") == AUTHENTIC_CODE) > 0
    n_meta = F.count_if("in_meta")
    n_content = F.count_if(~F.col("in_meta"))
    return (
        _filter_complete_keys(meta.unionByName(content, allowMissingColumns=True))
        .groupBy(*JOIN_KEYS)
        .agg(
            n_meta.alias("n_meta"),
            n_content.alias("n_content"),
            (n_meta * n_content).alias("n_joined"),
            (has_fake_label & has_authentic_label).alias("conflicting"),
        )
        .filter(F.col("n_joined") != 1)
    )


def review_class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of labelled reviews, with distinct user and product counts."""
    return sampling.class_distribution(
        review_label_join(spark, data_dir),
        "label",
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("prod_id").alias("n_products"),
    )


def product_fake_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fake reviews per product and compute the mean rating with and without them."""
    is_fake = F.col("label") == FAKE_CODE
    rating = F.when(
        F.col("rating").isin(*VALID_RATINGS), F.col("rating").try_cast("double")
    )
    return (
        read_table(spark, data_dir, "review_meta")
        .filter(
            (F.col("prod_id") != "") & F.col("label").isin(FAKE_CODE, AUTHENTIC_CODE)
        )
        .groupBy("prod_id")
        .agg(
            F.count("*").alias("n_reviews"),
            F.count_if(is_fake).alias("n_fake"),
            (F.count_if(is_fake) / F.count("*")).alias("fake_share"),
            F.avg(rating).alias("mean_rating"),
            F.avg(F.when(~is_fake, rating)).alias("authentic_rating"),
        )
    )


def review_clean_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's normalised text and its tokens with stop words removed."""
    tokens = clean_tokens("review", Lexicon.load(spark, data_dir).stop_words)
    reviews = read_reviews(spark, data_dir).withColumn("tokens", tokens)
    return reviews.select(
        *JOIN_KEYS,
        normalize_text("review").alias("normalized"),
        F.array_join("tokens", " ").alias("tokens"),
        F.size("tokens").alias("n_tokens"),
    )


def review_word_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each token with its part of speech and count each tag's occurrences per review."""
    lexicon = Lexicon.load(spark, data_dir)
    tokens = clean_tokens("review", lexicon.stop_words)
    tagged = tag_word_classes(
        read_reviews(spark, data_dir).withColumn("tokens", tokens), lexicon
    )
    count_columns = [
        (F.size("classes") - F.size(F.array_remove("classes", word_class))).alias(
            f"n_{word_class}"
        )
        for word_class in WORD_CLASSES.values()
    ]
    return tagged.select(
        *JOIN_KEYS, F.array_join("classes", " ").alias("classes"), *count_columns
    )


def _read_lemmatized(spark: SparkSession, data_dir: str) -> DataFrame:
    return lemmatize_text(
        read_reviews(spark, data_dir), "review", Lexicon.load(spark, data_dir)
    )


def review_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's lemmas and the number of tokens changed by lemmatisation."""
    changed_flags = F.zip_with("tokens", "lemmas", lambda token, lemma: token != lemma)
    return _read_lemmatized(spark, data_dir).select(
        *JOIN_KEYS,
        F.array_join("lemmas", " ").alias("lemmas"),
        F.size("tokens").alias("n_tokens"),
        F.size(F.array_remove(changed_flags, False)).alias("n_changed"),
    )


def review_bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lemma bigrams in fake and authentic reviews to identify boilerplate phrases."""
    lexicon = Lexicon.load(spark, data_dir)
    reviews = lemmatize_text(read_labelled(spark, data_dir), "review", lexicon)
    bigram_counts = reviews.select(
        "label", F.inline(token_counts(ngrams("lemmas"))).alias("bigram", "n")
    )
    return bigram_counts.groupBy("bigram").agg(
        F.sum(F.when(F.col("label") == FAKE, F.col("n")).otherwise(0)).alias("n_fake"),
        F.sum(F.when(F.col("label") == AUTHENTIC, F.col("n")).otherwise(0)).alias(
            "n_authentic"
        ),
        F.count("*").alias("n_reviews"),
    )


def review_bigram_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for each review's lemma bigrams, using smoothed IDF."""
    bigram_counts = token_counts(ngrams("lemmas"))
    corpus = WeightedCorpus(
        _read_lemmatized(spark, data_dir), JOIN_KEYS, bigram_counts, smooth=True
    )
    return corpus.weights().withColumnRenamed("term", "bigram")


def review_rebalance(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Return all labelled reviews, with ``kept`` flagging rows in the 2:1 rebalanced sample."""
    return sampling.mark_balanced_sample(read_labelled(spark, data_dir), "label", seed)


def review_shuffle(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Return all labelled reviews with their ``position`` in a reproducible random order."""
    return sampling.shuffle_rows(read_labelled(spark, data_dir), seed)


def review_train_test_split(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Assign a 70:30 train/test split and five training folds by join key to prevent leakage."""
    reviews = review_label_join(spark, data_dir).select(*JOIN_KEYS, "label")
    return sampling.train_test_split(reviews, JOIN_KEYS, seed)


def prepare_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the labelled, balanced, shuffled and lemmatised table used to train classifiers."""
    prepared = prepare_training_data(
        read_labelled(spark, data_dir), Lexicon.load(spark, data_dir)
    )
    return store(
        prepared.withColumn("lemmas", F.array_join("lemmas", " ")), "prepared", output
    )
