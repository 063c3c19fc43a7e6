-- Every feed row, repeats included, whose parent is a known comment and whose post
-- is known, with the parent's latest body and the post's latest text.
WITH h AS (
    SELECT * FROM forum_comments
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY retrieved_at DESC) = 1
), p AS (
    SELECT * FROM forum_posts
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
)
SELECT c.comment_id, c.body AS comment, par.body AS prev_comment, p.selftext AS post,
       coalesce(c.author, 'None') AS author, c.created_utc
FROM forum_comments c
JOIN h par ON par.comment_id = c.parent_id
JOIN p ON p.post_id = c.post_id
