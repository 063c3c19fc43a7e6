-- Landed records as they come back from a JSON round trip: the time is recomputed.
SELECT comment, prev_comment, post, author, created_utc,
       CASE WHEN created_utc >= 0 AND created_utc < 253402300800
            THEN make_timestamp(CAST(floor(created_utc) AS BIGINT) * 1000000) END AS timestamp
FROM landed_records
