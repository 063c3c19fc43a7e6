-- Thread root and depth of every comment, walking parent links one hop at a time.
WITH RECURSIVE c AS (
    SELECT comment_id, parent_id FROM forum_comments
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY retrieved_at DESC) = 1
), walk(comment_id, cur, depth) AS (
    SELECT comment_id, comment_id, 0 FROM c
    UNION ALL
    SELECT w.comment_id, p.comment_id, w.depth + 1
    FROM walk w JOIN c cc ON cc.comment_id = w.cur JOIN c p ON p.comment_id = cc.parent_id
), last AS (
    SELECT comment_id, max(depth) AS depth, arg_max(cur, depth) AS cur FROM walk GROUP BY comment_id
)
SELECT l.comment_id,
       CASE WHEN c.parent_id IS NULL THEN l.cur END AS root_id,
       CAST(l.depth AS INTEGER) AS depth,
       c.parent_id IS NULL AS root_found
FROM last l JOIN c ON c.comment_id = l.cur
