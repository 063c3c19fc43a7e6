-- Each comment cleaned, tokenised and without stop words.
WITH c AS (
    SELECT * FROM forum_comments
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY retrieved_at DESC) = 1
), docs AS (
    SELECT comment_id, body, CAST(floor(created_utc) AS BIGINT) // 60 * 60 AS ws,
           string_split_regex(regexp_replace(lower(body), '[^a-z \t\n\x0B\f\r]', '', 'g'), '[ \t\n\x0B\f\r]+') AS pieces
    FROM c
), kept AS (
    SELECT * FROM (
        SELECT comment_id, ws, unnest(pieces) AS word, unnest(generate_series(1, len(pieces))) AS pos FROM docs
    ) WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words)
)
SELECT d.comment_id, coalesce(string_agg(k.word, ' ' ORDER BY k.pos), '') AS filtered_comment,
       CAST(count(k.word) AS INTEGER) AS n_tokens
FROM docs d LEFT JOIN kept k USING (comment_id) GROUP BY d.comment_id
