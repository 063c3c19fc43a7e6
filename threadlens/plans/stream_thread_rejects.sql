-- Every feed row, repeats included, whose parent or post is not in history, with
-- the first missing lookup as its reason.
WITH h AS (
    SELECT * FROM forum_comments
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY retrieved_at DESC) = 1
), p AS (
    SELECT * FROM forum_posts
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
)
SELECT c.comment_id,
       CASE WHEN par.comment_id IS NULL THEN 'missing_parent' ELSE 'missing_post' END AS reason
FROM forum_comments c
LEFT JOIN h par ON par.comment_id = c.parent_id
LEFT JOIN p ON p.post_id = c.post_id
WHERE par.comment_id IS NULL OR p.post_id IS NULL
