-- Comments enrichment skips, a missing parent taking priority over a missing post.
WITH c AS (
    SELECT * FROM forum_comments
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY retrieved_at DESC) = 1
)
SELECT c.comment_id,
       CASE WHEN par.comment_id IS NULL THEN 'missing_parent' ELSE 'missing_post' END AS reason
FROM c
LEFT JOIN c par ON par.comment_id = c.parent_id
WHERE par.comment_id IS NULL OR c.post_id NOT IN (SELECT post_id FROM forum_posts)
