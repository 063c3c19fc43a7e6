-- The comment feed without exact repeats.
SELECT DISTINCT * FROM forum_comments
