-- Who mentions whom: every user mention of each author's comments.
WITH c AS (
    SELECT * FROM forum_comments
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY retrieved_at DESC) = 1
), m AS (
    SELECT comment_id, author, unnest(regexp_extract_all(body, '/u/([A-Za-z0-9_]+)', 1)) AS to_user
    FROM c WHERE author IS NOT NULL
)
SELECT author AS from_author, to_user, count(*) AS n_mentions, count(DISTINCT comment_id) AS n_comments
FROM m GROUP BY ALL
