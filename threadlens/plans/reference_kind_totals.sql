-- User, community and URL references per whole minute, over landed records.
WITH r AS (
    SELECT CAST(epoch(timestamp) AS BIGINT) AS s,
           unnest(['user', 'community', 'url']) AS kind,
           unnest([regexp_extract(comment, '/u/[A-Za-z0-9_]+'),
                   regexp_extract(comment, '/r/[A-Za-z0-9_]+'),
                   regexp_extract(comment, 'https://[^ \t\n\x0B\f\r]+')]) AS reference
    FROM landed_records WHERE timestamp IS NOT NULL
)
SELECT make_timestamp(s // 60 * 60 * 1000000) AS window_start, make_timestamp((s // 60 * 60 + 60) * 1000000) AS window_end,
       kind, count(*) AS n_references
FROM r WHERE reference <> '' GROUP BY ALL
