-- The ten threads with most comments written in each hour, with the post's latest title.
WITH c AS (
    SELECT * FROM forum_comments
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY retrieved_at DESC) = 1
), p AS (
    SELECT * FROM forum_posts
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
), counts AS (
    SELECT make_timestamp(CAST(floor(created_utc) AS BIGINT) // 3600 * 3600 * 1000000) AS hour_start,
           post_id, count(*) AS n_comments
    FROM c GROUP BY ALL
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY hour_start ORDER BY n_comments DESC, post_id) AS INTEGER) AS rank
    FROM counts
)
SELECT r.hour_start, r.rank, r.post_id, r.n_comments, p.title
FROM ranked r LEFT JOIN p ON p.post_id = r.post_id
WHERE r.rank <= 10
