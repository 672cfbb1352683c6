"""DuckDB SQL reference implementations of the exact (non-approximate) book queries."""

from quillmesh.plans.text_sql import build_tokens_sql

_VOCABULARY = rf"""
    occurrences AS (
        SELECT * FROM ({build_tokens_sql("book_files", "file_path", "lower(content)")})
        WHERE regexp_full_match(term, '\p{{L}}{{4,}}')
    ),
    terms AS (
        SELECT term, count(*) AS n, count(DISTINCT file_path) AS n_files
        FROM occurrences GROUP BY term
    ),
    vocabulary AS (
        SELECT term, row_number() OVER (ORDER BY n DESC, term) - 21 AS term_id, n
        FROM terms QUALIFY term_id >= 0
    )
"""

BOOK_TERM_COUNTS = f"WITH {_VOCABULARY} SELECT * FROM terms"
BOOK_VOCABULARY = f"WITH {_VOCABULARY} SELECT * FROM vocabulary"

BOOK_COUNT_VECTORS = f"""
    WITH {_VOCABULARY}
    SELECT file_path, coalesce(term_id, -1) AS term_id, count(term_id) AS n
    FROM book_files LEFT JOIN (occurrences JOIN vocabulary USING (term)) USING (file_path)
    GROUP BY file_path, term_id
"""
