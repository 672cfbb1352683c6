"""DuckDB reference queries for each streaming job's output after it has consumed all input."""

from quillmesh.functions.messages import SENTIMENT_NAMES
from quillmesh.plans.movies_sql import PLOT_INDEX, build_answers_cte
from quillmesh.plans.posts_sql import ENGLISH_POSTS, FIRST_DELIVERIES, KEYWORD_POSTS
from quillmesh.plans.text_sql import (
    WORD_PATTERN,
    build_window_start_sql,
    build_sentiment_ctes,
)
from quillmesh.streaming.monitor import DEFAULT_TOPICS

STREAM_MESSAGE_INDEX = """
    SELECT DISTINCT partition_no, msg_offset, appended_at, msg_key AS text,
        right(hex(msg_value), 1)::INT AS sentiment
    FROM sentiment_messages WHERE regexp_full_match(hex(msg_value), '0000000[0-4]')
"""

SENTIMENT_DASHBOARD = f"""
    SELECT window_start, window_start + INTERVAL 30 MINUTE AS window_end, sentiment,
        {list(SENTIMENT_NAMES)}[sentiment + 1] AS sentiment_name, count(*) AS n
    FROM (SELECT {build_window_start_sql("appended_at")} AS window_start, * FROM ({STREAM_MESSAGE_INDEX}))
    GROUP BY window_start, sentiment
"""

STREAM_POST_ARCHIVE = f"""
    SELECT *, make_timestamp(epoch_us(created_at))::DATE AS post_date FROM ({FIRST_DELIVERIES})
"""

STREAM_KEYWORD_FILTER = (
    f"SELECT post_id, created_at, received_at, text FROM ({KEYWORD_POSTS})"
)

STREAM_SENTENCE_SENTIMENT = f"""
    WITH {build_sentiment_ctes(ENGLISH_POSTS)}
    SELECT post_id, received_at,
        row_number() OVER (PARTITION BY row_no ORDER BY place)::INT AS sentence_no,
        n_words, sentiment
    FROM numbered JOIN sentences USING (row_no)
"""

STREAM_SENTIMENT_PUBLISH = f"""
    WITH {build_sentiment_ctes(KEYWORD_POSTS)}
    SELECT post_id, created_at, text AS msg_key, printf('%08x', sentiment) AS value_hex FROM scored
"""

SENTIMENT_MONITOR = f"""
    WITH {build_sentiment_ctes(KEYWORD_POSTS)}
    SELECT window_start, window_start + INTERVAL 30 MINUTE AS window_end, sentiment, count(*) AS n
    FROM (SELECT {build_window_start_sql("created_at")} AS window_start, sentiment FROM scored)
    GROUP BY window_start, sentiment
"""

STREAM_HASHTAG_SENTIMENT = f"""
    WITH {build_sentiment_ctes(ENGLISH_POSTS)}
    SELECT hashtag, {build_window_start_sql("created_at")} AS window_start, sentiment,
        count(DISTINCT row_no) AS n
    FROM (SELECT *, unnest(regexp_extract_all(lower(text), '#({WORD_PATTERN})', 1)) AS hashtag FROM scored)
    GROUP BY ALL
"""

STREAM_SEARCH_QUERIES = f"""
    WITH {PLOT_INDEX}, {build_answers_cte("SELECT query_text FROM search_queries", "movie_id")}
    SELECT line_no, position, movie_id, score FROM search_queries JOIN answers USING (query_text)
"""

STREAM_TOPIC_TRACKING = f"""
    WITH {build_sentiment_ctes(ENGLISH_POSTS)}
    SELECT topic, {build_window_start_sql("created_at")} AS window_start, sentiment, count(*) AS n
    FROM (SELECT *, unnest({list(DEFAULT_TOPICS)}) AS topic FROM scored)
    WHERE list_has_all(
        regexp_extract_all(lower(text), '{WORD_PATTERN}') || regexp_extract_all(lower(text), '#{WORD_PATTERN}'),
        string_split(lower(topic), ' '))
    GROUP BY ALL
"""
