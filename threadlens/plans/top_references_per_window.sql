-- The ten most frequent references of each whole minute, over landed records.
WITH r AS (
    SELECT CAST(epoch(timestamp) AS BIGINT) // 60 * 60 AS ws,
           unnest([regexp_extract(comment, '/u/[A-Za-z0-9_]+'),
                   regexp_extract(comment, '/r/[A-Za-z0-9_]+'),
                   regexp_extract(comment, 'https://[^ \t\n\x0B\f\r]+')]) AS reference
    FROM landed_records WHERE timestamp IS NOT NULL
), counts AS (
    SELECT ws, reference, count(*) AS count FROM r WHERE reference <> '' GROUP BY ALL
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY ws ORDER BY count DESC, reference) AS INTEGER) AS rank FROM counts
)
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 60) * 1000000) AS window_end,
       rank, reference, count
FROM ranked WHERE rank <= 10
