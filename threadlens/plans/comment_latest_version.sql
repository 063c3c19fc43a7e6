-- Each comment in its latest delivery.
SELECT * FROM forum_comments
QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY retrieved_at DESC) = 1
