-- How each link travels between communities.
WITH c AS (
    SELECT * FROM forum_comments
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY retrieved_at DESC) = 1
), found AS (
    SELECT comment_id, lower(channel) AS channel, author, created_utc,
           unnest(regexp_extract_all(body, 'https://[^ \t\n\x0B\f\r]+')) AS url
    FROM c WHERE created_utc >= 0 AND created_utc < 253402300800
), links AS (
    SELECT DISTINCT comment_id, channel, author, created_utc, rtrim(url, ')].,;:!?*') AS link FROM found
), firsts AS (
    SELECT link, channel, count(*) AS n_comments, min((created_utc, comment_id)) AS brought,
           arg_min(struct_pack(a := author), (created_utc, comment_id)).a AS first_author
    FROM links WHERE link <> 'https://' GROUP BY link, channel
), timed AS (
    SELECT *, CAST(floor(brought[1]) AS BIGINT) AS s, row_number() OVER (PARTITION BY link ORDER BY brought) AS position FROM firsts
)
SELECT link, channel, CAST(position AS INTEGER) AS position, to_timestamp(s) AS first_at,
       s - first(s) OVER (PARTITION BY link ORDER BY position) AS delay_s, first_author, n_comments
FROM timed
