-- Each post in its latest fetch.
SELECT * FROM forum_posts
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
