"""SQL implementation of TF-IDF for course descriptions."""

COURSE_TFIDF = r"""
    WITH terms AS (
        SELECT class_id, unnest(regexp_extract_all(
            lower(regexp_replace(description, '<[^<>]*>', '', 'g')), '[\pL\pN_]{2,}'
        )) AS term
        FROM classes
    ),
    counts AS (
        SELECT class_id, term, count(*) AS term_count, count(*) OVER (PARTITION BY term) AS doc_count
        FROM terms WHERE term NOT IN (SELECT word FROM lexicon WHERE is_stop_word)
        GROUP BY class_id, term
    ),
    weighted AS (
        SELECT *, term_count * (ln((1 + (SELECT count(*) FROM classes)) / (1 + doc_count)) + 1) AS x
        FROM counts
    )
    SELECT class_id, term, term_count, doc_count,
        x / sqrt(sum(x * x) OVER (PARTITION BY class_id)) AS weight
    FROM weighted"""
