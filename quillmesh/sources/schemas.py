"""Explicit schemas for all inputs, avoiding the extra read that schema inference requires."""

FLIGHT_ROUTES = "origin string, dest string"
FOLLOW_EDGES = "src string, dst string"
REVIEW_META = (
    "user_id string, prod_id string, rating string, label string, review_date string"
)
REVIEW_CONTENT = "user_id string, prod_id string, review_date string, review string"

# The 15 columns of the tweet CSV, in file order.
AIRLINE_TWEETS = """
    tweet_id bigint, airline_sentiment string, airline_sentiment_confidence double,
    negativereason string, negativereason_confidence double, airline string,
    airline_sentiment_gold string, user_name string, negativereason_gold string,
    retweet_count int, text string, tweet_coord string, tweet_created string,
    tweet_location string, user_timezone string
"""
BOOK_FILES = "file_path string, content string"
PLOT_SUMMARIES = "movie_id bigint, summary string"
SEARCH_QUERIES = "line_no bigint, query_text string"
DOCUMENTS = "doc_id bigint, text string"
LIVE_POSTS = "post_id bigint, created_at timestamp, received_at timestamp, lang string, text string"
SENTIMENT_MESSAGES = """
    msg_offset bigint, partition_no bigint, appended_at timestamp, msg_key string, msg_value binary
"""
LEXICON = "term string, is_stop boolean, pos_tag string, weight int"
LEMMA_FORMS = "term string, word_class string, lemma string"
RATED_SENTENCES = "sentence_id bigint, text string, sentiment int"

TABLES = {
    "flight_routes": FLIGHT_ROUTES,
    "follow_edges": FOLLOW_EDGES,
    "review_meta": REVIEW_META,
    "review_content": REVIEW_CONTENT,
    "airline_tweets": AIRLINE_TWEETS,
    "book_files": BOOK_FILES,
    "plot_summaries": PLOT_SUMMARIES,
    "search_queries": SEARCH_QUERIES,
    "documents": DOCUMENTS,
    "live_posts": LIVE_POSTS,
    "sentiment_messages": SENTIMENT_MESSAGES,
    "lexicon": LEXICON,
    "lemma_forms": LEMMA_FORMS,
    "rated_sentences": RATED_SENTENCES,
}
