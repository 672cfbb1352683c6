"""DuckDB SQL equivalents of the review queries that have exact results."""

from quillmesh.plans.text_sql import normalized, build_tokens_sql

_JOIN_KEYS = "user_id, prod_id, review_date"
_COMPLETE_KEY_PREDICATE = "user_id <> '' AND prod_id <> '' AND review_date <> ''"

_REVIEW_CTES = f"""
    texts AS MATERIALIZED (
        SELECT row_number() OVER () AS row_no, * FROM review_content WHERE review IS NOT NULL
    ),
    labelled AS (
        SELECT row_no, {_JOIN_KEYS}, rating, (label = '1')::INT AS label, review
        FROM review_meta JOIN texts USING ({_JOIN_KEYS})
        WHERE {_COMPLETE_KEY_PREDICATE} AND review_meta.label IN ('-1', '1')
    ),
    tokens AS ({build_tokens_sql("texts", "row_no", normalized("review"))}),
    tagged AS (
        SELECT row_no, place, term, CASE left(pos_tag, 1)
            WHEN 'J' THEN 'adjective' WHEN 'V' THEN 'verb' WHEN 'R' THEN 'adverb' ELSE 'noun'
        END AS word_class
        FROM tokens LEFT JOIN lexicon USING (term)
    ),
    lemmas AS (
        SELECT row_no, place, term, coalesce(lemma, term) AS lemma
        FROM tagged LEFT JOIN lemma_forms USING (term, word_class)
    ),
    bigrams AS (
        SELECT row_no,
            lemma || ' ' || lead(lemma) OVER (PARTITION BY row_no ORDER BY place) AS bigram
        FROM lemmas QUALIFY bigram IS NOT NULL
    )
"""

REVIEW_LABEL_JOIN = f"WITH {_REVIEW_CTES} SELECT * EXCLUDE (row_no) FROM labelled"

REVIEW_JOIN_AUDIT = f"""
    SELECT {_JOIN_KEYS}, coalesce(m, 0) AS n_meta, coalesce(c, 0) AS n_content,
        n_meta * n_content AS n_joined, coalesce(labels = 2, false) AS conflicting
    FROM (
        SELECT {_JOIN_KEYS}, count(*) AS m, count(DISTINCT label) FILTER (label IN ('-1', '1')) AS labels
        FROM review_meta GROUP BY ALL
    )
    FULL JOIN (SELECT {_JOIN_KEYS}, count(*) AS c FROM review_content GROUP BY ALL) USING ({_JOIN_KEYS})
    WHERE {_COMPLETE_KEY_PREDICATE} AND NOT (n_meta = 1 AND n_content = 1)
"""

REVIEW_CLASS_SHARES = f"""
    WITH {_REVIEW_CTES}
    SELECT label, count(*) AS n, count(*) / sum(count(*)) OVER () AS share,
        count(DISTINCT user_id) AS n_users, count(DISTINCT prod_id) AS n_products
    FROM labelled GROUP BY label
"""

PRODUCT_FAKE_EXPOSURE = """
    SELECT prod_id, count(*) AS n_reviews, count(*) FILTER (label = '-1') AS n_fake,
        n_fake / n_reviews AS fake_share, avg(stars) AS mean_rating,
        avg(stars) FILTER (label = '1') AS authentic_rating
    FROM (
        SELECT *, list_position(['1.0', '2.0', '3.0', '4.0', '5.0'], rating) AS stars
        FROM review_meta
    )
    WHERE prod_id <> '' AND label IN ('-1', '1') GROUP BY prod_id
"""

REVIEW_CLEAN_TOKENS = f"""
    WITH {_REVIEW_CTES}
    SELECT {_JOIN_KEYS}, {normalized("review")} AS normalized,
        coalesce(string_agg(term, ' ' ORDER BY place), '') AS tokens, count(term)::INT AS n_tokens
    FROM texts LEFT JOIN tokens USING (row_no) GROUP BY row_no, {_JOIN_KEYS}, review
"""

REVIEW_WORD_CLASSES = f"""
    WITH {_REVIEW_CTES}
    SELECT {_JOIN_KEYS}, coalesce(string_agg(word_class, ' ' ORDER BY place), '') AS classes,
        count(*) FILTER (word_class = 'noun')::INT AS n_noun,
        count(*) FILTER (word_class = 'verb')::INT AS n_verb,
        count(*) FILTER (word_class = 'adjective')::INT AS n_adjective,
        count(*) FILTER (word_class = 'adverb')::INT AS n_adverb
    FROM texts LEFT JOIN tagged USING (row_no) GROUP BY row_no, {_JOIN_KEYS}
"""

REVIEW_LEMMAS = f"""
    WITH {_REVIEW_CTES}
    SELECT {_JOIN_KEYS}, coalesce(string_agg(lemma, ' ' ORDER BY place), '') AS lemmas,
        count(term)::INT AS n_tokens, count(*) FILTER (lemma <> term)::INT AS n_changed
    FROM texts LEFT JOIN lemmas USING (row_no) GROUP BY row_no, {_JOIN_KEYS}
"""

REVIEW_BIGRAM_COUNTS = f"""
    WITH {_REVIEW_CTES}
    SELECT bigram, count(*) FILTER (label = 0) AS n_fake,
        count(*) FILTER (label = 1) AS n_authentic, count(DISTINCT pair_no) AS n_reviews
    FROM (SELECT row_number() OVER () AS pair_no, * FROM labelled) JOIN bigrams USING (row_no)
    GROUP BY bigram
"""

REVIEW_BIGRAM_TFIDF = f"""
    WITH {_REVIEW_CTES},
    counts AS (
        SELECT row_no, bigram, count(*) AS tf, count(*) OVER (PARTITION BY bigram) AS df
        FROM bigrams GROUP BY row_no, bigram
    )
    SELECT {_JOIN_KEYS}, bigram, tf, df, tf * ln((SELECT count(*) + 1 FROM texts) / (df + 1)) AS tfidf
    FROM texts JOIN counts USING (row_no)
"""

REVIEW_WORD_BAYES_SCORES = f"""
    WITH {_REVIEW_CTES},
    counts AS (
        SELECT term, 1 + count(*) FILTER (label = 1) AS pro,
            1 + count(*) FILTER (label = 0) AS contra
        FROM labelled JOIN tokens USING (row_no) GROUP BY term
    ),
    model AS (
        SELECT term, ln(pro / sum(pro) OVER ()) - ln(contra / sum(contra) OVER ()) AS evidence
        FROM counts
    ),
    scores AS (
        SELECT {_JOIN_KEYS}, coalesce(sum(evidence), 0) + (
            SELECT ln((1 + count(*) FILTER (label = 1)) / (1 + count(*) FILTER (label = 0)))
            FROM labelled
        ) AS log_odds
        FROM texts LEFT JOIN (tokens JOIN model USING (term)) USING (row_no)
        GROUP BY row_no, {_JOIN_KEYS}
    )
    SELECT *, (round(log_odds, 9) > 0)::INT AS prediction FROM scores
"""

AREAS_FROM_PREDICTIONS = """
    WITH outcomes AS (
        SELECT count(*) FILTER (label = '1' AND NOT extreme) AS tp,
            count(*) FILTER (label = '-1' AND NOT extreme) AS fp,
            count(*) FILTER (label = '1' AND extreme) AS fn,
            count(*) FILTER (label = '-1' AND extreme) AS tn
        FROM (SELECT label, coalesce(rating IN ('1.0', '5.0'), false) AS extreme FROM review_meta)
    )
    SELECT tp, fp, fn, tn, (tp + tn) / n AS accuracy, (r + tn / nullif(tn + fp, 0)) / 2 AS roc_area,
        r * p + (1 - r) * (p + (tp + fn) / n) / 2 AS pr_area
    FROM (
        SELECT *, nullif(tp + fp + fn + tn, 0) AS n,
            tp / nullif(tp + fn, 0) AS r, tp / nullif(tp + fp, 0) AS p
        FROM outcomes
    )
"""
