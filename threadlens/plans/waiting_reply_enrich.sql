WITH own AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY retrieved_at) AS k FROM forum_comments) WHERE k = 1
), posts AS (
  SELECT post_id, min(fetched_at) AS first_at FROM forum_posts GROUP BY post_id
), released AS (
  SELECT own.*, greatest(own.retrieved_at, p.retrieved_at, posts.first_at) AS released_at
  FROM own JOIN own p ON p.comment_id = own.parent_id JOIN posts ON posts.post_id = own.post_id
)
SELECT r.comment_id, arg_max(struct_pack(v := c.body), c.retrieved_at).v AS comment,
  arg_max(struct_pack(v := p.body), p.retrieved_at).v AS prev_comment, arg_max(struct_pack(v := t.selftext), t.fetched_at).v AS post,
  coalesce(any_value(r.author), 'None') AS author, any_value(r.created_utc) AS created_utc, any_value(r.released_at) AS released_at
FROM released r
JOIN forum_comments c ON c.comment_id = r.comment_id AND c.retrieved_at <= r.released_at
JOIN forum_comments p ON p.comment_id = r.parent_id AND p.retrieved_at <= r.released_at
JOIN forum_posts t ON t.post_id = r.post_id AND t.fetched_at <= r.released_at
GROUP BY r.comment_id
