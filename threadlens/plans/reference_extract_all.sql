-- Every reference of each kind in each comment, numbered per kind.
WITH c AS (
    SELECT * FROM forum_comments
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY retrieved_at DESC) = 1
), m AS (
    SELECT comment_id, 'user' AS kind, regexp_extract_all(body, '/u/[A-Za-z0-9_]+') AS refs FROM c
    UNION ALL
    SELECT comment_id, 'community', regexp_extract_all(body, '/r/[A-Za-z0-9_]+') FROM c
    UNION ALL
    SELECT comment_id, 'url', regexp_extract_all(body, 'https://[^ \t\n\x0B\f\r]+') FROM c
)
SELECT comment_id, kind, CAST(unnest(generate_series(1, len(refs))) AS INTEGER) AS occurrence, unnest(refs) AS reference
FROM m WHERE len(refs) > 0
