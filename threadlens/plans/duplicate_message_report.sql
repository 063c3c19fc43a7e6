-- Message lines that arrived more than once.
SELECT value, count(*) AS n_copies, min(received_at) AS first_received, max(received_at) AS last_received
FROM wire_messages GROUP BY value HAVING count(*) >= 2
