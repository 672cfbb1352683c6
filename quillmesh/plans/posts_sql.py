"""DuckDB SQL equivalents of the batch queries over posts."""

from quillmesh.plans.posts import DEFAULT_KEYWORD
from quillmesh.plans.text_sql import (
    WORD_PATTERN,
    build_window_start_sql,
    build_sentiment_ctes,
)

_IS_ENGLISH = "lang = 'en' AND text IS NOT NULL"

ENGLISH_POSTS = f"SELECT * FROM live_posts WHERE {_IS_ENGLISH}"
KEYWORD_POSTS = f"""
    {ENGLISH_POSTS} AND '{DEFAULT_KEYWORD}' IN regexp_extract_all(lower(text), '{WORD_PATTERN}')
"""
FIRST_DELIVERIES = (
    "SELECT DISTINCT ON (post_id) * FROM live_posts ORDER BY post_id, received_at"
)

POST_SENTIMENT_BACKFILL = f"""
    WITH {build_sentiment_ctes(f"SELECT * FROM ({FIRST_DELIVERIES}) WHERE {_IS_ENGLISH}")}
    SELECT post_id, created_at, n_sentences, sentiment FROM scored
"""

SENTIMENT_SHIFT = f"""
    WITH {build_sentiment_ctes(KEYWORD_POSTS)},
    moods AS (
        SELECT {build_window_start_sql("created_at")} AS window_start, count(*) AS n,
            avg(sentiment) AS mean_sentiment, avg((sentiment < 2)::INT) AS negative_share,
            avg((sentiment > 2)::INT) AS positive_share
        FROM scored GROUP BY window_start
    )
    SELECT *, CASE WHEN lag(window_start) OVER in_time = window_start - INTERVAL 30 MINUTE
        THEN mean_sentiment - lag(mean_sentiment) OVER in_time END AS shift
    FROM moods WINDOW in_time AS (ORDER BY window_start)
"""
