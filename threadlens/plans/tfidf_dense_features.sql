-- Dense TF-IDF rows over each minute's first 20 vocabulary words, zeros included.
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
), tf AS (
    SELECT ws, comment_id, word, count(*) AS tf FROM kept GROUP BY ALL
), n AS (
    SELECT ws, count(*) AS n_docs FROM docs GROUP BY ws
), stats AS (
    SELECT ws, word, sum(tf) AS term_count, count(*) AS doc_freq FROM tf GROUP BY ALL
), vocab AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY ws ORDER BY term_count DESC, word) - 1 AS INTEGER) AS term_index
    FROM stats QUALIFY term_index < 20
), idf AS (
    SELECT v.*, ln((n.n_docs + 1) / (v.doc_freq + 1)) AS idf FROM vocab v JOIN n USING (ws)
), scores AS (
    SELECT tf.ws, tf.comment_id, tf.word, tf.tf * idf.idf AS tfidf FROM tf JOIN idf USING (ws, word)
)
SELECT make_timestamp(d.ws * 1000000) AS window_start, make_timestamp((d.ws + 60) * 1000000) AS window_end,
       d.comment_id, i.term_index, i.word, coalesce(tf.tf, 0) * i.idf AS tfidf
FROM docs d JOIN idf i ON i.ws = d.ws
LEFT JOIN tf ON tf.comment_id = d.comment_id AND tf.word = i.word
