-- Raw comment text without exact stop words, order and repeats kept.
WITH c AS (
    SELECT * FROM forum_comments
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY retrieved_at DESC) = 1
), docs AS (
    SELECT comment_id, body, string_split_regex(body, '[ \t\n\x0B\f\r]+') AS pieces FROM c
), kept AS (
    SELECT * FROM (
        SELECT comment_id, unnest(pieces) AS word, unnest(generate_series(1, len(pieces))) AS pos FROM docs
    ) WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words)
)
SELECT d.comment_id,
       CASE WHEN d.body IS NOT NULL THEN coalesce(string_agg(k.word, ' ' ORDER BY k.pos), '') END AS filtered
FROM docs d LEFT JOIN kept k USING (comment_id) GROUP BY d.comment_id, d.body
