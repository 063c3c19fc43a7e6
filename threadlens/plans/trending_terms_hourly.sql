WITH comments AS (
  SELECT date_trunc('hour', timestamp) AS hour_start, row_number() OVER () AS id, comment
  FROM landed_records WHERE timestamp IS NOT NULL
), sizes AS (
  SELECT hour_start, count(*) AS n FROM comments GROUP BY hour_start
), words AS (
  SELECT DISTINCT hour_start, id, unnest(string_split_regex(regexp_replace(lower(comment), '[^a-z \t\n\x0B\f\r]', '', 'g'), '[ \t\n\x0B\f\r]+')) AS word
  FROM comments
), counts AS (
  SELECT hour_start, word, count(*) AS n_comments FROM words
  WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words) GROUP BY hour_start, word
), rises AS (
  SELECT c.hour_start, c.word, c.n_comments, c.n_comments / s.n AS share, c.n_comments / s.n - coalesce(b.n_comments, 0) / p.n AS rise
  FROM counts c JOIN sizes s USING (hour_start) JOIN sizes p ON p.hour_start = c.hour_start - INTERVAL 1 HOUR
  LEFT JOIN counts b ON b.hour_start = p.hour_start AND b.word = c.word
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY round(rise, 6) DESC, word) AS rank FROM rises WHERE round(rise, 6) > 0
)
SELECT hour_start, CAST(rank AS INTEGER) AS rank, word, n_comments, share, rise FROM ranked WHERE rank <= 10
