-- References and referencing comments per lower-case community and hour.
WITH c AS (
    SELECT * FROM forum_comments
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY retrieved_at DESC) = 1
), r AS (
    SELECT comment_id, lower(channel) AS channel,
           make_timestamp(CAST(floor(created_utc) AS BIGINT) // 3600 * 3600 * 1000000) AS hour_start,
           unnest([regexp_extract(body, '/u/[A-Za-z0-9_]+'),
                   regexp_extract(body, '/r/[A-Za-z0-9_]+'),
                   regexp_extract(body, 'https://[^ \t\n\x0B\f\r]+')]) AS reference
    FROM c
)
SELECT channel, hour_start, count(*) AS n_references, count(DISTINCT comment_id) AS n_comments
FROM r WHERE reference <> '' GROUP BY ALL
