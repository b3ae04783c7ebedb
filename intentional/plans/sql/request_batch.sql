-- Distinct requests with their 1-based position within the session.
WITH d AS (SELECT DISTINCT * FROM requests)
SELECT request_id, session_id,
       row_number() OVER (PARTITION BY session_id ORDER BY received_at, request_id) AS position,
       value, received_at
FROM d
