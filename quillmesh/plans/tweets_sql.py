"""DuckDB SQL equivalents of the tweet queries that have exact results."""

from quillmesh.plans.text_sql import (
    WHITESPACE_CHARS,
    build_sentiment_ctes,
    build_tokens_sql,
)

_LABELLED = """
    SELECT tweet_id, text, airline_sentiment AS label FROM airline_tweets
    WHERE text IS NOT NULL AND airline_sentiment IS NOT NULL
"""

TWEETS_WITHOUT_TEXT = """
    SELECT tweet_id, airline, airline_sentiment, user_name, tweet_created
    FROM airline_tweets WHERE text IS NULL
"""

TWEET_TOKENS = f"""
    WITH tweets AS MATERIALIZED (
        SELECT row_number() OVER () AS row_no, * FROM airline_tweets WHERE text IS NOT NULL
    )
    SELECT tweet_id, len(regexp_extract_all(text, '[^{WHITESPACE_CHARS}]+'))::INT AS n_tokens,
        coalesce(string_agg(term, ' ' ORDER BY place), '') AS kept, count(term)::INT AS n_kept
    FROM tweets LEFT JOIN ({build_tokens_sql("tweets", "row_no", "lower(text)")}) USING (row_no)
    GROUP BY row_no, tweet_id, text
"""

TWEET_LABEL_INDEX = f"""
    SELECT tweet_id, label, (dense_rank() OVER (ORDER BY n DESC, label) - 1)::DOUBLE AS label_index
    FROM (SELECT *, count(*) OVER (PARTITION BY label) AS n FROM ({_LABELLED}))
"""

SENTIMENT_LABEL_METRICS = """
    WITH judged AS (
        SELECT airline_sentiment_gold AS truth, airline_sentiment AS guess FROM airline_tweets
        WHERE truth IS NOT NULL AND guess IS NOT NULL
    ),
    classes AS (
        SELECT truth AS label, count(*) AS support, count(*) FILTER (guess = truth) AS hits,
            (SELECT count(*) FROM judged other WHERE other.guess = own.truth) AS guesses,
            (SELECT count(*) FROM judged other WHERE other.truth <> own.truth) AS others
        FROM judged own GROUP BY truth
    ),
    rates AS (
        SELECT label, support, coalesce(hits / nullif(guesses, 0), 0) AS precision,
            hits / support AS recall,
            coalesce((guesses - hits) / nullif(others, 0), 0) AS false_positive_rate
        FROM classes
    )
    SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM rates
"""

SENTIMENT_WEIGHTED_METRICS = f"""
    SELECT coalesce(sum(support), 0)::BIGINT AS n,
        (SELECT avg((airline_sentiment = airline_sentiment_gold)::INT) FROM airline_tweets)
            AS accuracy,
        weighted_avg(precision, support) AS weighted_precision,
        weighted_avg(recall, support) AS weighted_recall,
        weighted_avg(false_positive_rate, support) AS weighted_false_positive_rate,
        weighted_avg(f1, support) AS weighted_f1
    FROM ({SENTIMENT_LABEL_METRICS})
"""

ROC_AREA_FROM_SCORES = """
    WITH ranked AS (
        SELECT airline_sentiment = airline_sentiment_gold AS positive,
            rank() OVER (ORDER BY airline_sentiment_confidence)
                + (count(*) OVER (PARTITION BY airline_sentiment_confidence) - 1) / 2 AS mid_rank
        FROM airline_tweets
        WHERE positive IS NOT NULL AND NOT isnan(airline_sentiment_confidence)
    )
    SELECT count(*) FILTER (positive) AS n_positive, count(*) FILTER (NOT positive) AS n_negative,
        (sum(mid_rank) FILTER (positive) - n_positive * (n_positive + 1) / 2)
            / nullif(n_positive * n_negative, 0) AS roc_area
    FROM ranked
"""

LEXICON_SENTIMENT_CONFUSION = f"""
    WITH {build_sentiment_ctes(_LABELLED)}
    SELECT label, sentiment, count(*) AS n,
        count(*) / sum(count(*)) OVER (PARTITION BY label) AS share
    FROM scored GROUP BY label, sentiment
"""
