-- Per thread: comments, top-level comments, distinct authors, first and last
-- comment time, and whether the post is known. Comments in their latest delivery.
WITH c AS (
    SELECT * FROM forum_comments
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY retrieved_at DESC) = 1
), t AS (
    SELECT *, CASE WHEN created_utc >= 0 AND created_utc < 253402300800
                   THEN make_timestamp(CAST(floor(created_utc) AS BIGINT) * 1000000) END AS event_time
    FROM c
)
SELECT post_id,
       count(*) AS n_comments,
       count(*) FILTER (WHERE parent_id IS NULL) AS n_top_level,
       count(DISTINCT author) AS n_authors,
       min(event_time) AS first_comment_at,
       max(event_time) AS last_comment_at,
       post_id IN (SELECT post_id FROM forum_posts) AS has_post
FROM t
GROUP BY post_id
