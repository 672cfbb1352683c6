"""Test result invariants and held-out model quality for the sampling and ML queries."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from quillmesh.plans import reviews, sentences, tweet_models, tweets
from quillmesh.plans.reviews_sql import REVIEW_LABEL_JOIN, REVIEW_LEMMAS
from quillmesh.plans.tweets_sql import TWEET_TOKENS
from quillmesh.streaming import models
from quillmesh.streaming.streams_sql import (
    STREAM_KEYWORD_FILTER,
    STREAM_SENTENCE_SENTIMENT,
    STREAM_SENTIMENT_PUBLISH,
)
from tests.support import (
    get_data_dir,
    connect_duckdb,
    started,
)

KEYS = reviews.JOIN_KEYS
BATCH_QUERIES = (
    tweet_models.tweet_grid_search,
    tweet_models.tweet_holdout_predictions,
    tweet_models.tweet_sentiment_scores,
    tweet_models.airline_sentiment_shares,
    tweets.tweet_hashed_counts,
    reviews.review_rebalance,
    reviews.review_shuffle,
    reviews.review_train_test_split,
    reviews.prepare_reviews,
    sentences.sentence_model_training,
)
STREAM_QUERIES = (models.stream_model_sentiment, models.stream_pretrained_sentiment)
QUERIES = BATCH_QUERIES + STREAM_QUERIES


@pytest.fixture(scope="module")
def result(spark):
    with started(QUERIES, spark, get_data_dir("sf0.01")) as futures:
        yield lambda query: futures[query].result().to_pandas()


@pytest.fixture(scope="module")
def sql():
    conn = connect_duckdb(get_data_dir("sf0.01"))
    return lambda statement: conn.execute(statement).df()


@pytest.fixture(scope="module")
def labelled(sql):
    return sql(REVIEW_LABEL_JOIN)


def to_row_multiset(df, columns):
    return Counter(df[columns].fillna("<null>").itertuples(index=False, name=None))


def gain_over_majority_baseline(df):
    return (df.prediction == df.label).mean() - df.label.value_counts(
        normalize=True
    ).max()


def test_tweet_hashed_counts(result, sql):
    actual = result(tweets.tweet_hashed_counts)
    tokens_df = sql(TWEET_TOKENS)
    assert to_row_multiset(actual, ["tweet_id", "n_tokens"]) == to_row_multiset(
        tokens_df, ["tweet_id", "n_kept"]
    )
    for row in actual.itertuples():
        assert list(row.buckets) == sorted(set(row.buckets)) and len(row.counts) == len(
            row.buckets
        )
        assert all(row.counts > 0) and row.counts.sum() == row.n_tokens
    used_buckets = set(np.concatenate(actual.buckets))
    assert len(used_buckets) > 900 and used_buckets <= set(range(1_000))


def test_tweet_sentiment_scores(result, sql):
    actual = result(tweet_models.tweet_sentiment_scores)
    assert len(actual) == len(sql(TWEET_TOKENS))
    probabilities = np.stack(actual.probabilities)
    assert probabilities.sum(1) == pytest.approx(1)
    assert list(actual.label.value_counts().index[probabilities.argmax(1)]) == list(
        actual.prediction
    )
    assert gain_over_majority_baseline(actual.dropna()) >= 0.05


def test_tweet_grid_search(result):
    actual = result(tweet_models.tweet_grid_search)
    param_groups = actual.groupby(["buckets", "regularisation"])
    assert param_groups.fold.apply(sorted).tolist() == [list(range(6))] * 6
    assert set(param_groups.n_rows.sum()) == {
        len(result(tweet_models.tweet_holdout_predictions))
    }
    assert actual.n_rows.max() - actual.n_rows.min() <= 1
    assert list(actual.mean_f1) == pytest.approx(
        list(param_groups.f1.transform("mean"))
    )
    assert list(actual[actual.is_best].mean_f1) == [actual.mean_f1.max()] * 6
    assert actual[actual.is_best].buckets.min() > 10


def test_tweet_holdout_predictions(result):
    actual = result(tweet_models.tweet_holdout_predictions)
    assert actual.groupby("tweet_id").role.nunique().max() == 1
    assert (actual.role == "train").mean() == pytest.approx(0.7, abs=0.05)
    assert gain_over_majority_baseline(actual[actual.role == "test"]) >= 0.05


def test_airline_sentiment_shares(result, sql):
    actual = result(tweet_models.airline_sentiment_shares)
    expected = sql(
        """SELECT airline, airline_sentiment AS label, count(*) AS n_labelled FROM airline_tweets
        WHERE airline IS NOT NULL AND label IS NOT NULL AND text IS NOT NULL GROUP BY ALL"""
    )
    assert to_row_multiset(actual, list(expected)) == to_row_multiset(
        expected, list(expected)
    )
    totals = actual.groupby("airline").sum()
    assert list(totals.n_labelled) == list(totals.n_predicted)
    assert list(totals.predicted_share) == pytest.approx([1] * len(totals))
    assert (actual.n_agree <= actual[["n_labelled", "n_predicted"]].min(axis=1)).all()


def test_sampling_queries_preserve_all_labelled_reviews(result, labelled):
    columns = [*KEYS, "label", "review"]
    flagged_df = result(reviews.review_rebalance)
    shuffled_df = result(reviews.review_shuffle)
    assert (
        to_row_multiset(flagged_df, columns)
        == to_row_multiset(shuffled_df, columns)
        == to_row_multiset(labelled, columns)
    )
    assert sorted(shuffled_df.position) == list(range(1, len(labelled) + 1))
    num_fake = (labelled.label == 0).sum()
    sampled_counts = flagged_df.groupby("label").kept.sum()
    assert sampled_counts[0] == num_fake and sampled_counts[1] == pytest.approx(
        2 * num_fake, abs=4 * math.sqrt(2 * num_fake)
    )
    split_df = result(reviews.review_train_test_split)
    assert to_row_multiset(split_df, columns[:-1]) == to_row_multiset(
        labelled, columns[:-1]
    )
    assert list(split_df.fold.isna()) == list(split_df.role == "test")


def test_prepare_reviews(result, sql):
    actual = result(reviews.prepare_reviews)
    flagged_df = result(reviews.review_rebalance)
    assert to_row_multiset(actual, [*KEYS, "label"]) == to_row_multiset(
        flagged_df[flagged_df.kept], [*KEYS, "label"]
    )
    assert set(to_row_multiset(actual, [*KEYS, "lemmas"])) <= set(
        to_row_multiset(sql(REVIEW_LEMMAS), [*KEYS, "lemmas"])
    )
    assert sorted(actual.position) == list(range(1, len(actual) + 1))


def test_saved_model_stream_predictions_agree_with_lexicon_sentiment(result, sql):
    lexicon_sql = f"SELECT DISTINCT post_id, value_hex::INT AS mood FROM ({STREAM_SENTIMENT_PUBLISH})"
    lexicon_scores_df = sql(lexicon_sql)
    joined_df = result(models.stream_model_sentiment).merge(lexicon_scores_df)
    is_positive = joined_df.prediction == "positive"
    assert (
        is_positive[joined_df.mood > 2].mean() > is_positive[joined_df.mood < 2].mean()
    )


def test_sentence_model_generalizes_to_held_out_sentences(result, sql):
    actual = result(sentences.sentence_model_training).merge(
        sql("FROM rated_sentences")
    )
    valid_sql = r"FROM rated_sentences WHERE sentiment BETWEEN 0 AND 4 AND text ~ '(?s).*[\pL\pN_].*'"
    assert sorted(actual.sentence_id) == sorted(sql(valid_sql).sentence_id)
    words = actual.text.map(lambda text: tuple(re.findall(r"\w+", text.lower())))
    roles = actual.groupby(words).role
    assert roles.nunique().max() == 1
    assert (roles.first() == "train").mean() == pytest.approx(0.7, abs=0.03)
    held_out_df = actual[actual.role == "test"]
    negated_df = held_out_df[held_out_df.text.str.contains(" not ")]
    assert (
        gain_over_majority_baseline(held_out_df) >= 0.05
        and held_out_df.prediction.corr(held_out_df.label) >= 0.5
    )
    assert negated_df.prediction.corr(negated_df.label) >= 0.5


def test_sentence_model_scores_every_delivery(result, sql):
    actual = result(models.stream_pretrained_sentiment)
    delivery_keys = ["post_id", "received_at"]
    assert to_row_multiset(actual, [*delivery_keys, "text"]) == to_row_multiset(
        sql(STREAM_KEYWORD_FILTER), [*delivery_keys, "text"]
    )
    assert list(actual.sentiment) == [max(scores) for scores in actual.sentence_scores]
    lexicon_scores_df = sql(
        f"""SELECT post_id, list(sentiment ORDER BY sentence_no) AS moods
        FROM (SELECT DISTINCT * EXCLUDE received_at FROM ({STREAM_SENTENCE_SENTIMENT}))
        GROUP BY ALL"""
    )
    joined_df = actual.merge(lexicon_scores_df)
    model_scores = np.concatenate(joined_df.sentence_scores)
    lexicon_scores = np.concatenate(joined_df.moods)
    assert np.corrcoef(model_scores, lexicon_scores)[0, 1] >= 0.5


def test_queries_return_rows_for_small_edge_case_tables(spark, odd_tables):
    with started(QUERIES, spark, odd_tables) as futures:
        assert all(future.result().num_rows for future in futures.values())


def test_batch_queries_return_no_rows_for_empty_tables(spark, empty_tables):
    with started(BATCH_QUERIES, spark, empty_tables) as futures:
        assert not any(future.result().num_rows for future in futures.values())


@pytest.mark.parametrize("query", STREAM_QUERIES)
def test_stream_query_raises_without_training_data(spark, empty_tables, query):
    with pytest.raises(ValueError, match="no labelled texts"):
        query(spark, empty_tables)
