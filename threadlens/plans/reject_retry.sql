-- Rejects of the feed delivered before the median delivery time, with whether the
-- whole feed's enrichment now holds the comment.
WITH m AS (
    SELECT median(epoch_us(retrieved_at)) AS m FROM forum_comments
), p AS (
    SELECT * FROM forum_posts
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
), early AS (
    SELECT * FROM forum_comments WHERE epoch_us(retrieved_at) < (SELECT m FROM m)
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY retrieved_at DESC) = 1
), rejects AS (
    SELECT c.comment_id,
           CASE WHEN par.comment_id IS NULL THEN 'missing_parent' ELSE 'missing_post' END AS reason
    FROM early c LEFT JOIN early par ON par.comment_id = c.parent_id
    WHERE par.comment_id IS NULL OR c.post_id NOT IN (SELECT post_id FROM p)
), everything AS (
    SELECT * FROM forum_comments
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY retrieved_at DESC) = 1
), enriched AS (
    SELECT c.comment_id
    FROM everything c JOIN everything par ON par.comment_id = c.parent_id JOIN p ON p.post_id = c.post_id
)
SELECT comment_id, reason, comment_id IN (SELECT comment_id FROM enriched) AS resolved FROM rejects
