-- The ten most distinctive words of each lower-case community and hour, each its own corpus.
WITH c AS (
    SELECT * FROM forum_comments
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY retrieved_at DESC) = 1
), docs AS (
    SELECT comment_id, lower(channel) AS channel, date_trunc('hour', to_timestamp(floor(created_utc))) AS hour_start,
           string_split_regex(regexp_replace(lower(body), '[^a-z \t\n\x0B\f\r]', '', 'g'), '[ \t\n\x0B\f\r]+') AS pieces
    FROM c
), kept AS (
    SELECT * FROM (SELECT comment_id, channel, hour_start, unnest(pieces) AS word FROM docs)
    WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words)
), tf AS (
    SELECT channel, hour_start, comment_id, word, count(*) AS tf FROM kept GROUP BY ALL
), n AS (
    SELECT channel, hour_start, count(*) AS n_docs FROM docs GROUP BY ALL
), stats AS (
    SELECT channel, hour_start, word, sum(tf) AS term_count, count(*) AS doc_freq, max(tf) AS max_tf FROM tf GROUP BY ALL
), vocab AS (
    SELECT * FROM stats
    QUALIFY row_number() OVER (PARTITION BY channel, hour_start ORDER BY term_count DESC, word) <= 1000
), best AS (
    SELECT v.channel, v.hour_start, v.word, v.max_tf * ln((n.n_docs + 1) / (v.doc_freq + 1)) AS tfidf FROM vocab v JOIN n USING (channel, hour_start)
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY channel, hour_start ORDER BY round(tfidf, 6) DESC, word) AS INTEGER) AS rank FROM best
)
SELECT channel, hour_start, rank, word, tfidf FROM ranked WHERE rank <= 10
