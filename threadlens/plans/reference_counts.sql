-- Each distinct reference per 60 s window sliding by 5 s, over landed records.
WITH r AS (
    SELECT CAST(epoch(timestamp) AS BIGINT) AS s,
           unnest([regexp_extract(comment, '/u/[A-Za-z0-9_]+'),
                   regexp_extract(comment, '/r/[A-Za-z0-9_]+'),
                   regexp_extract(comment, 'https://[^ \t\n\x0B\f\r]+')]) AS reference
    FROM landed_records WHERE timestamp IS NOT NULL
), w AS (
    SELECT s // 5 * 5 - 5 * k AS ws, reference FROM r CROSS JOIN range(12) t(k) WHERE reference <> ''
)
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 60) * 1000000) AS window_end,
       reference, count(*) AS count
FROM w GROUP BY ws, reference
