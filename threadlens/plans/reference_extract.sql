-- First user, community and URL reference of each comment (latest delivery).
WITH c AS (
    SELECT * FROM forum_comments
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY retrieved_at DESC) = 1
), r AS (
    SELECT comment_id, created_utc, 'user' AS kind, regexp_extract(body, '/u/[A-Za-z0-9_]+') AS reference FROM c
    UNION ALL
    SELECT comment_id, created_utc, 'community', regexp_extract(body, '/r/[A-Za-z0-9_]+') FROM c
    UNION ALL
    SELECT comment_id, created_utc, 'url', regexp_extract(body, 'https://[^ \t\n\x0B\f\r]+') FROM c
)
SELECT comment_id,
       make_timestamp(CAST(floor(created_utc) AS BIGINT) * 1000000) AS event_time,
       kind, reference
FROM r WHERE reference <> ''
