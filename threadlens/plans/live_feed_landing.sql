WITH first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY retrieved_at) AS k FROM forum_comments) WHERE k = 1
), texts AS (
  SELECT post_id, arg_max(struct_pack(v := selftext), fetched_at).v AS post FROM forum_posts GROUP BY post_id
), parents AS (
  SELECT f.comment_id, arg_max(struct_pack(v := p.body), p.retrieved_at).v AS prev_comment
  FROM first f JOIN forum_comments p ON p.comment_id = f.parent_id AND p.retrieved_at <= f.retrieved_at
  GROUP BY f.comment_id
)
SELECT body AS comment, prev_comment, post, coalesce(author, 'None') AS author, created_utc,
  to_timestamp(floor(created_utc)) AS timestamp
FROM first JOIN parents USING (comment_id) JOIN texts USING (post_id)
WHERE lower(channel) IN ('eurocuplive', 'hoopsnight', 'courtline', 'copafanzone')
