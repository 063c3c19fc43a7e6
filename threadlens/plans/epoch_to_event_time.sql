-- Epoch seconds cut to whole seconds, null outside years 1970 to 9999.
SELECT created_utc,
       CASE WHEN created_utc >= 0 AND created_utc < 253402300800
            THEN make_timestamp(CAST(floor(created_utc) AS BIGINT) * 1000000) END AS event_time
FROM landed_records
