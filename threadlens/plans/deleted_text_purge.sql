WITH first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY retrieved_at) AS k FROM forum_comments) WHERE k = 1
), texts AS (
  SELECT post_id, arg_max(struct_pack(v := selftext), fetched_at).v AS post FROM forum_posts GROUP BY post_id
), parents AS (
  SELECT f.comment_id, arg_max(struct_pack(v := p.body), p.retrieved_at).v AS prev_comment
  FROM first f JOIN forum_comments p ON p.comment_id = f.parent_id AND p.retrieved_at <= f.retrieved_at
  GROUP BY f.comment_id
), latest AS (
  SELECT comment_id, arg_max(struct_pack(v := body), retrieved_at).v AS body FROM forum_comments GROUP BY comment_id
), gone AS (
  SELECT comment_id, body FROM latest WHERE body IS NULL OR body IN ('[deleted]', '[removed]')
)
SELECT f.comment_id,
  CASE WHEN own.comment_id IS NOT NULL THEN own.body ELSE f.body END AS comment,
  CASE WHEN parent.comment_id IS NOT NULL THEN parent.body ELSE prev_comment END AS prev_comment,
  post, coalesce(author, 'None') AS author, created_utc
FROM first f JOIN parents USING (comment_id) JOIN texts USING (post_id)
LEFT JOIN gone own ON own.comment_id = f.comment_id LEFT JOIN gone parent ON parent.comment_id = f.parent_id
