"""DuckDB SQL equivalents of the search queries."""

from quillmesh.plans.movies import DEFAULT_PHRASE, DEFAULT_TERM
from quillmesh.plans.text_sql import normalized, build_tokens_sql


def build_index_ctes(table: str, key: str, text: str) -> str:
    """Build the ``terms`` and ``postings`` CTEs of a TF-IDF inverted index."""
    return f"""
        counts AS (
            SELECT {key}, term, count(*) AS tf
            FROM ({build_tokens_sql(table, key, normalized(text))}) GROUP BY ALL
        ),
        terms AS (
            SELECT term, count(*) AS df, ln((SELECT count(*) FROM {table}) / count(*)) AS idf
            FROM counts GROUP BY term
        ),
        postings AS (
            SELECT term, {key}, tf, df, tf * idf AS tfidf,
                sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY {key})) AS norm
            FROM counts JOIN terms USING (term)
        )
    """


def build_answers_cte(queries_sql: str, key: str) -> str:
    """Build the ``answers`` CTE: the top 10 results for each ``query_text`` in ``queries_sql``."""
    return f"""
        asked AS (SELECT DISTINCT query_text FROM ({queries_sql})),
        query_terms AS (
            SELECT query_text, term, count(*) * coalesce(idf, 0) AS weight,
                if(sum(count(*)) OVER whole = 1, 'term', 'cosine') AS mode,
                sqrt(sum(pow(count(*) * coalesce(idf, 0), 2)) OVER whole) AS query_norm
            FROM ({build_tokens_sql("asked", "query_text", normalized("query_text"))})
            LEFT JOIN terms USING (term)
            GROUP BY query_text, term, idf
            WINDOW whole AS (PARTITION BY query_text)
        ),
        scores AS (
            SELECT query_text, mode, {key},
                sum(if(mode = 'term', tfidf, weight * tfidf / (query_norm * norm))) AS score
            FROM query_terms JOIN postings USING (term) WHERE tfidf > 0 GROUP BY ALL
        ),
        answers AS (
            SELECT query_text, row_number() OVER (
                PARTITION BY query_text ORDER BY round(score, 9) DESC, {key}
            )::INT AS position, mode, {key}, score
            FROM scores QUALIFY position <= 10
        )
    """


def _build_document_search_sql(query: str) -> str:
    return f"""
        WITH {build_index_ctes("documents", "doc_id", "text")},
        {build_answers_cte(f"SELECT '{query}' AS query_text", "doc_id")}
        SELECT position, doc_id, score FROM answers
    """


PLOT_INDEX = build_index_ctes("plot_summaries", "movie_id", "summary")

PLOT_TFIDF_INDEX = f"WITH {PLOT_INDEX} SELECT * FROM postings"

TERM_TOP_MOVIES = f"""
    WITH {PLOT_INDEX}
    SELECT term, row_number() OVER (PARTITION BY term ORDER BY tf DESC, movie_id)::INT AS position,
        movie_id, tfidf AS score
    FROM postings WHERE tfidf > 0 QUALIFY position <= 10
"""

DOCUMENT_PHRASE_SEARCH = _build_document_search_sql(DEFAULT_PHRASE)
DOCUMENT_TERM_SEARCH = _build_document_search_sql(DEFAULT_TERM)
