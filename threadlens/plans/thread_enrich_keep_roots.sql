-- Every comment (latest delivery) with its parent's body and its post's text where found.
WITH c AS (
    SELECT * FROM forum_comments
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY retrieved_at DESC) = 1
), p AS (
    SELECT * FROM forum_posts
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
)
SELECT c.comment_id, c.body AS comment, par.body AS prev_comment, p.selftext AS post,
       coalesce(c.author, 'None') AS author, c.created_utc,
       par.comment_id IS NOT NULL AS has_parent, p.post_id IS NOT NULL AS has_post
FROM c
LEFT JOIN c par ON par.comment_id = c.parent_id
LEFT JOIN p ON p.post_id = c.post_id
