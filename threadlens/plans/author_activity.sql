-- Per author: comments, communities, threads and active period.
WITH c AS (
    SELECT * FROM forum_comments
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY retrieved_at DESC) = 1
)
SELECT author,
       count(*) AS n_comments,
       count(DISTINCT lower(channel)) AS n_channels,
       count(DISTINCT post_id) AS n_threads,
       make_timestamp(min(CAST(floor(created_utc) AS BIGINT)) * 1000000) AS first_at,
       make_timestamp(max(CAST(floor(created_utc) AS BIGINT)) * 1000000) AS last_at
FROM c WHERE author IS NOT NULL GROUP BY author
