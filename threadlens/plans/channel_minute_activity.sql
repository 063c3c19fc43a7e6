-- Comments, distinct authors and gone comments per lower-case community and minute.
WITH c AS (
    SELECT * FROM forum_comments
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY retrieved_at DESC) = 1
)
SELECT lower(channel) AS channel,
       make_timestamp(CAST(floor(created_utc) AS BIGINT) // 60 * 60 * 1000000) AS window_start,
       count(*) AS n_comments,
       count(DISTINCT author) AS n_authors,
       count(*) FILTER (WHERE body IS NULL OR body IN ('[deleted]', '[removed]')) AS n_gone
FROM c GROUP BY ALL
