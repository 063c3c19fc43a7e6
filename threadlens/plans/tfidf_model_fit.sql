-- One vocabulary and IDF weights over the whole comment history.
WITH c AS (
    SELECT * FROM forum_comments
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY retrieved_at DESC) = 1
), docs AS (
    SELECT comment_id,
           string_split_regex(regexp_replace(lower(body), '[^a-z \t\n\x0B\f\r]', '', 'g'), '[ \t\n\x0B\f\r]+') AS pieces
    FROM c
), kept AS (
    SELECT * FROM (SELECT comment_id, unnest(pieces) AS word FROM docs)
    WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words)
), tf AS (
    SELECT comment_id, word, count(*) AS tf FROM kept GROUP BY ALL
), stats AS (
    SELECT word, sum(tf) AS term_count, count(*) AS doc_freq FROM tf GROUP BY ALL
), vocab AS (
    SELECT *, CAST(row_number() OVER (ORDER BY term_count DESC, word) - 1 AS INTEGER) AS term_index
    FROM stats QUALIFY term_index < 1000
)
SELECT word, term_index, CAST(term_count AS BIGINT) AS term_count, doc_freq,
       ln(((SELECT count(*) FROM docs) + 1) / (doc_freq + 1)) AS idf
FROM vocab
