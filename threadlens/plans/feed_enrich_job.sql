-- The selected communities' comments whose parent comment and post are both known.
WITH c AS (
    SELECT * FROM forum_comments
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY retrieved_at DESC) = 1
), p AS (
    SELECT * FROM forum_posts
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
)
SELECT c.comment_id, c.body AS comment, par.body AS prev_comment, p.selftext AS post,
       coalesce(c.author, 'None') AS author, c.created_utc
FROM c
JOIN c par ON par.comment_id = c.parent_id
JOIN p ON p.post_id = c.post_id
WHERE lower(upper(c.channel)) IN ('eurocuplive', 'hoopsnight', 'courtline', 'copafanzone')
