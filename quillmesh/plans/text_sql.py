"""DuckDB SQL text-processing fragments shared by the other ``*_sql`` modules."""

WHITESPACE_CHARS = r" \t\n\x0B\f\r"
WORD_PATTERN = r"[\p{L}\p{N}_]+"


def normalized(text_expr: str) -> str:
    """Build an expression that strips punctuation and lowercases the text."""
    return rf"lower(regexp_replace({text_expr}, '[^\p{{L}}\p{{N}}_{WHITESPACE_CHARS}]', '', 'g'))"


def build_tokens_sql(table: str, key: str, text_expr: str) -> str:
    """Build a query returning ``key``, ``place`` and ``term`` per token, excluding stop words."""
    return f"""
        SELECT * FROM (
            SELECT {key}, generate_subscripts(pieces, 1) AS place, unnest(pieces) AS term
            FROM (SELECT {key}, regexp_extract_all({text_expr}, '[^{WHITESPACE_CHARS}]+') AS pieces FROM {table})
        )
        WHERE term NOT IN (SELECT term FROM lexicon WHERE is_stop)
    """


def build_sentiment_ctes(source_sql: str) -> str:
    """Build CTEs that score the sentiment of the ``text`` column returned by ``source_sql``.

    ``sentences`` has one row per sentence; ``scored`` has the input rows with their ``sentiment``.
    """
    return f"""
        numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM ({source_sql})),
        pieces AS (
            SELECT row_no, generate_subscripts(parts, 1) AS place, unnest(parts) AS piece
            FROM (SELECT row_no, regexp_split_to_array(lower(text), '[.!?]') AS parts FROM numbered)
        ),
        sentences AS (
            SELECT row_no, place, count(*)::INT AS n_words,
                least(4, greatest(0, 2 + coalesce(sum(weight), 0)))::INT AS sentiment
            FROM (SELECT *, unnest(regexp_extract_all(piece, '{WORD_PATTERN}')) AS term FROM pieces)
            LEFT JOIN lexicon USING (term)
            GROUP BY row_no, place
        ),
        scored AS (
            SELECT numbered.*, coalesce(n, 0)::INT AS n_sentences, coalesce(best, 2) AS sentiment
            FROM numbered LEFT JOIN (
                SELECT row_no, count(*) AS n, max(sentiment) AS best FROM sentences GROUP BY row_no
            ) USING (row_no)
        )
    """


def build_window_start_sql(timestamp_expr: str) -> str:
    """Build an expression that floors a timestamp to the start of its 30-minute window."""
    return f"to_timestamp(floor(epoch({timestamp_expr}) / 1800) * 1800)"
