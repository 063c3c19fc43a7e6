-- Runs of minutes in which a community suddenly writes more, and their words.
WITH c AS (
    SELECT comment_id, lower(channel) AS channel, CAST(floor(created_utc / 60) AS BIGINT) AS minute, body
    FROM (SELECT * FROM forum_comments QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY retrieved_at DESC) = 1)
    WHERE created_utc >= 0 AND created_utc < 253402300800
), m AS (
    SELECT channel, minute, count(*) AS n FROM c GROUP BY ALL
), bursting AS (
    SELECT a.channel, a.minute FROM m a
    WHERE a.n >= 10
      AND 10 * a.n >= (SELECT coalesce(sum(b.n), 0) FROM m b WHERE b.channel = a.channel AND b.minute BETWEEN a.minute - 30 AND a.minute - 1)
      AND EXISTS (SELECT 1 FROM m b WHERE b.channel = a.channel AND b.minute < a.minute - 30)
), runs AS (
    SELECT channel, minute, minute - row_number() OVER (PARTITION BY channel ORDER BY minute) AS run FROM bursting
), moments AS (
    SELECT channel, min(minute) AS a, max(minute) AS b FROM runs GROUP BY channel, run
), near AS (
    SELECT k.channel, k.a, k.b, c.comment_id, c.minute >= k.a AS here, c.body
    FROM moments k JOIN c ON c.channel = k.channel AND c.minute BETWEEN k.a - 30 AND k.b
), sizes AS (
    SELECT channel, a, b, count(*) FILTER (here) AS n_here, count(*) FILTER (NOT here) AS n_before FROM near GROUP BY ALL
), words AS (
    SELECT DISTINCT channel, a, comment_id, here,
           unnest(string_split_regex(regexp_replace(lower(body), '[^a-z \t\n\x0B\f\r]', '', 'g'), '[ \t\n\x0B\f\r]+')) AS word
    FROM near
), rises AS (
    SELECT channel, a, word, round(count(*) FILTER (here) / any_value(n_here)
           - CASE WHEN any_value(n_before) > 0 THEN count(*) FILTER (NOT here) / any_value(n_before) ELSE 0 END, 6) AS rise
    FROM words JOIN sizes USING (channel, a)
    WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words) GROUP BY channel, a, word
), best AS (
    SELECT * FROM rises WHERE rise > 0 QUALIFY row_number() OVER (PARTITION BY channel, a ORDER BY rise DESC, word) <= 5
), lists AS (
    SELECT channel, a, list(word ORDER BY rise DESC, word) AS words FROM best GROUP BY channel, a
)
SELECT channel, to_timestamp(a * 60) AS start_at, to_timestamp((b + 1) * 60) AS end_at, n_here AS n_comments, coalesce(words, []) AS words
FROM sizes LEFT JOIN lists USING (channel, a)
