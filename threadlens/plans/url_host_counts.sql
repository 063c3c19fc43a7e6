-- First URL references per host, and distinct URL texts per host.
WITH c AS (
    SELECT * FROM forum_comments
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY retrieved_at DESC) = 1
), u AS (
    SELECT regexp_extract(body, 'https://[^ \t\n\x0B\f\r]+') AS url FROM c
)
SELECT lower(regexp_extract(url, '^https://([^/?#)]*)', 1)) AS host, count(*) AS n_urls, count(DISTINCT url) AS distinct_urls
FROM u WHERE url <> '' GROUP BY 1
