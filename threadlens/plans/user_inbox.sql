-- Every reply and mention that a user is notified of.
WITH firsts AS (
    SELECT * FROM forum_comments
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY retrieved_at) = 1
), named AS (
    SELECT comment_id, retrieved_at, unnest(regexp_extract_all(body, '/u/([A-Za-z0-9_]+)', 1)) AS to_user FROM forum_comments
), notices AS (
    SELECT p.author AS to_user, c.comment_id, 'reply' AS kind, c.author AS from_author, greatest(c.retrieved_at, p.retrieved_at) AS notified_at
    FROM firsts c JOIN firsts p ON p.comment_id = c.parent_id
    UNION ALL
    SELECT to_user, comment_id, 'mention', f.author, min(n.retrieved_at)
    FROM named n JOIN firsts f USING (comment_id) GROUP BY to_user, comment_id, f.author
)
SELECT * FROM notices WHERE to_user IS NOT NULL AND to_user IS DISTINCT FROM from_author
