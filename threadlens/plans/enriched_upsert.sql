-- The enrichment of the feed delivered before the median delivery time, merged by
-- comment id with the enrichment of comments delivered at or after it.
WITH m AS (
    SELECT median(epoch_us(retrieved_at)) AS m FROM forum_comments
), p AS (
    SELECT * FROM forum_posts
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
), early AS (
    SELECT * FROM forum_comments WHERE epoch_us(retrieved_at) < (SELECT m FROM m)
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY retrieved_at DESC) = 1
), a AS (
    SELECT c.comment_id, c.body AS comment, par.body AS prev_comment, p.selftext AS post,
           coalesce(c.author, 'None') AS author, c.created_utc
    FROM early c JOIN early par ON par.comment_id = c.parent_id JOIN p ON p.post_id = c.post_id
), everything AS (
    SELECT * FROM forum_comments
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY retrieved_at DESC) = 1
), b AS (
    SELECT c.comment_id, c.body AS comment, par.body AS prev_comment, p.selftext AS post,
           coalesce(c.author, 'None') AS author, c.created_utc
    FROM everything c JOIN everything par ON par.comment_id = c.parent_id JOIN p ON p.post_id = c.post_id
    WHERE c.comment_id IN (SELECT comment_id FROM forum_comments WHERE epoch_us(retrieved_at) >= (SELECT m FROM m))
)
SELECT * FROM b
UNION ALL
SELECT * FROM a WHERE comment_id NOT IN (SELECT comment_id FROM b)
