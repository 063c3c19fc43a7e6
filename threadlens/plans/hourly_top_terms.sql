-- Top ten TF-IDF cells of each hour of landed records; every landed row is a document.
WITH docs AS (
    SELECT row_number() OVER () AS doc, CAST(epoch(timestamp) AS BIGINT) // 3600 * 3600 AS ws,
           string_split_regex(regexp_replace(lower(comment), '[^a-z \t\n\x0B\f\r]', '', 'g'), '[ \t\n\x0B\f\r]+') AS pieces
    FROM landed_records WHERE timestamp IS NOT NULL
), kept AS (
    SELECT * FROM (SELECT doc, ws, unnest(pieces) AS word FROM docs)
    WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words)
), tf AS (
    SELECT ws, doc, word, count(*) AS tf FROM kept GROUP BY ALL
), n AS (
    SELECT ws, count(*) AS n_docs FROM docs GROUP BY ws
), stats AS (
    SELECT ws, word, sum(tf) AS term_count, count(*) AS doc_freq FROM tf GROUP BY ALL
), vocab AS (
    SELECT * FROM stats QUALIFY row_number() OVER (PARTITION BY ws ORDER BY term_count DESC, word) <= 1000
), scores AS (
    SELECT tf.ws, tf.word, tf.tf * ln((n.n_docs + 1) / (v.doc_freq + 1)) AS tfidf
    FROM tf JOIN vocab v USING (ws, word) JOIN n USING (ws)
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY ws ORDER BY round(tfidf, 6) DESC, word) AS INTEGER) AS rank FROM scores
)
SELECT word, tfidf, rank, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 3600) * 1000000) AS window_end
FROM ranked WHERE rank <= 10
